"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return them with their own columns; what a stage decides has been done to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm import mixing, ngram_join, packing, quality, secret_scan
from levelshift.llm.batches import documents
from levelshift.llm.word_tokens import read_vocabulary
from levelshift.session import work_path


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept; they learn from the labels in ``tables``."""
    verdicts = quality.judge(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return _without(docs, verdicts.where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    classes = ngram_join.near_copies(docs)
    return _without(docs, classes.where("doc_id != class_id")).dropDuplicates(["doc_id"])


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: up to three times, or not at all."""
    copies = mixing.take_copies(docs).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    taken = docs.dropDuplicates(["doc_id"]).join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of every piece of every document, ``ids``, and their place in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, read_vocabulary(), with_ids=True))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among those of ``rejected``."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``.

    Each result is written as Parquet to a new folder below the shared work
    folder and read again by the next stage.
    """
    docs = documents(spark, tables)
    folder = work_path(spark, "corpus-pipeline", unique=True)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
