"""Quality rules: fixed limits on simple statistics, then boosted trees over more of them.

The trees learn from a bounded sample of labelled documents and reject a
document only if hardly any good one of the sample scores as low.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_texts
from levelshift.llm.boosting import Trees, fit_trees
from levelshift.llm.words import hash_ranges, mix, split_words, text_bytes, windows

LEAST_WORDS = 50
MOST_REPEATED = 0.5
SAMPLE = 20_000
#: Share of the sample's good documents that may score below the limit.
GOOD_LOST = 0.002

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_POINT = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_chars", "n_lines", "n_digits", "n_capitals", "n_points", "n_distinct", "longest_word"]
#: Features of the trees, with the direction in which each may move the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "digits": 0, "capitals": 0, "sentence_words": 0, "distinct_words": 0, "longest_word": 0}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text; a null text has none of anything."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    first, doc, count = words.first, words.doc, len(offsets) - 1

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets]).astype(np.int64)

    characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data])]).astype(np.int64)
    lengths = characters[words.end] - characters[words.start]
    out = {"n_words": np.diff(first), "word_chars": np.bincount(doc, lengths, count).astype(np.int64), "n_symbols": per_text(_SYMBOL[data])}
    out |= {"n_chars": np.diff(characters[offsets]), "n_digits": per_text(_DIGIT[data]), "n_capitals": per_text(_CAPITAL[data]), "n_points": per_text(_POINT[data])}
    out["longest_word"] = np.zeros(count, np.int64)
    np.maximum.at(out["longest_word"], doc, lengths)

    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([breaks + 1, offsets]))
    start, end = edges[:-1], edges[1:] - (data[edges[1:] - 1] == 10) if len(edges) > 1 else edges[:0]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    owner = np.searchsorted(offsets, start, "right") - 1
    out["n_lines"] = np.bincount(owner, minlength=count)
    _, earliest = np.unique(_within(hash_ranges(data, start, end), owner), return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(owner[earliest], minlength=count)

    _, earliest = np.unique(_within(words.code, doc), return_index=True)
    out["n_distinct"] = np.bincount(doc[earliest], minlength=count)
    found = windows(words.code, 3)
    whole = doc[: len(found)] == doc[2:] if len(found) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    _, place, often = np.unique(_within(found[at], doc[at]), return_inverse=True, return_counts=True)
    at = at[often[place] > 1]
    repeated = np.zeros(len(doc), bool)
    for i in range(3):
        repeated[at + i] = True
    out["n_repeat_words"] = np.bincount(doc[repeated], minlength=count)
    return out


def _within(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Codes that are equal only within one text."""
    return code ^ mix(doc.astype(np.uint64) + np.uint64(1))


def statistics(docs: DataFrame) -> DataFrame:
    """One row of counts for each row of ``docs``, with its doc_id."""
    names = BASE + MORE
    return map_texts(docs, ["doc_id", "text"], lambda b: {"doc_id": b.column("doc_id")} | text_statistics(b.column("text")), "doc_id long, " + ", ".join(f"{n} long" for n in names))


def features(rows: pd.DataFrame) -> np.ndarray:
    """The trees' features, in the order of FEATURES."""
    words, chars, lines = (np.maximum(rows[n].to_numpy(float), 1) for n in ("n_words", "n_chars", "n_lines"))
    columns = [np.log(words), rows["word_chars"] / words, rows["n_symbols"] / chars, rows["n_dup_lines"] / lines, rows["n_repeat_words"] / words]
    columns += [rows["n_digits"] / chars, rows["n_capitals"] / chars, words / np.maximum(rows["n_points"], 1), rows["n_distinct"] / np.sqrt(words), np.log1p(rows["longest_word"])]
    return np.stack([np.asarray(c, float) for c in columns], 1)


def fit_quality(counted: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Trees, float] | None:
    """Trees and the lowest accepted score, from at most ``sample`` labelled documents.

    The sample is the same at every run.  A fifth of it sets the limit.  None if
    the labels do not hold both good and bad documents.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    rows = counted.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "quality").limit(sample).toPandas()
    label = rows["quality"].to_numpy(float)
    if len(set(label)) < 2:
        return None
    values, held = features(rows), np.arange(len(rows)) % 5 == 0
    trees = fit_trees(values[~held], label[~held], np.array([*FEATURES.values()]))
    good = trees.margins(values[held & (label == 1)])
    return trees, float(min(np.quantile(good, GOOD_LOST), 0.0)) if len(good) else -np.inf


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document, ``base_failed`` and whether it is ``kept``.

    The fixed limits reject texts of under 50 words and texts of which over half
    lies in repeated three-word windows; the trees may reject more.
    """
    counted = statistics(docs).checkpoint()
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(counted, labels))

    @F.pandas_udf("boolean")
    def accepted(rows: pd.DataFrame) -> pd.Series:
        if model.value is None:
            return pd.Series(True, index=rows.index)
        trees, least = model.value
        return pd.Series(trees.margins(features(rows)) >= least)

    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & accepted(F.struct(*BASE, *MORE)))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")).select("doc_id", *BASE, "base_failed", "kept")
