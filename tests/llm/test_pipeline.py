"""The corpus pipeline on a small table set: every stage's decisions take effect."""

import os

import pyarrow as pa

import corpus_pipeline
from levelshift.llm.word_tokens import read_vocabulary, word_tokens


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        seen.append((name, docs.count(), docs.select("doc_id").distinct().count()))
    kept = dict((name, n) for name, n, _ in seen)
    assert before > kept["quality rules"] > kept["near copies"] == kept["secrets"]
    assert seen[1][1] == seen[1][2]
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == seen[-1][2]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_packed_rows_hold_the_tokens(spark):
    texts = {1: "one two three", 2: None, 3: "word " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    for doc, text in texts.items():
        ids = [i for row in packed if row.doc_id == doc for i in row.ids]
        assert ids == [*word_tokens(read_vocabulary()).of_texts(pa.array([text], pa.string()))[0].tolist(), 1]
