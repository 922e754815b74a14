"""How likely texts are under models of the whole corpus: one of words, one of bytes.

Both models count everything in all training texts.  What a word or a run of
bytes adds to a text's logarithm depends on nothing but itself, so Spark works
it out once for each that the corpus holds.  Those that make up at least one in
``SHARE`` of all there are, of which there can be no more than ``SHARE``, are
sent to every task.  The others are looked up by a join; as none is frequent,
no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import crc32_of, documents, map_rows, map_texts, slices
from levelshift.llm.byte_model import ORDER, ByteModel, byte_runs, distinct_runs
from levelshift.llm.groups import binary_rows, map_groups
from levelshift.llm.words import split_words, text_bytes

SHARE = 1 << 21
ADDED = 0.1
HELD_ROWS = 3_000_000
WORD, RUN = 0, 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts with A to Z in lower case, and where each text starts."""
    data, offsets = text_bytes(texts)
    return _LOWER[data], offsets


def corpus_counts(docs: DataFrame, training: F.Column) -> DataFrame:
    """Every word (by its hash) and every run of bytes in the texts: kind, code, n and used.

    ``used`` counts all texts, ``n`` only those for which ``training`` holds.
    """

    def flush(kind: int, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        every, n, used = (np.concatenate(column) for column in zip(*held, strict=True))
        codes, place = np.unique(every, return_inverse=True)
        held.clear()
        return pa.RecordBatch.from_pydict({
            "kind": pa.array(np.full(len(codes), kind, np.int32)), "code": codes.view(np.int64),
            "n": np.bincount(place, n, len(codes)).astype(np.int64), "used": np.bincount(place, used, len(codes)).astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], RUN: []}
        for batch in slices(batches):
            taught = batch.column("taught").to_numpy(zero_copy_only=False)
            data, offsets = lower_bytes(batch.column("text"))
            words = split_words(data, offsets)
            runs, first = byte_runs(data, offsets)
            for kind, codes, learned in ((WORD, words.code, taught[words.doc]), (RUN, runs, np.repeat(taught, np.diff(first)))):
                for part in (True, False):
                    found, many = np.unique(codes[learned == part], return_counts=True)
                    held[kind].append((found, many * part, many))
                if sum(len(rows[0]) for rows in held[kind]) > HELD_ROWS:
                    yield flush(kind, held[kind])
        for kind, rows in held.items():
            if rows:
                yield flush(kind, rows)

    texts = docs.select("text", F.coalesce(training, F.lit(False)).alias("taught"))
    return texts.mapInArrow(count, "kind int, code long, n long, used long").groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))


def run_logs(counts: DataFrame) -> DataFrame:
    """The rows of all byte runs with ``log``: the log10 probability of a run's last byte after those before it.

    Runs with the same two bytes before the last one meet in one task, which so
    has all counts of the longer contexts.  Those of the shorter ones, at most
    65,536 pairs of bytes, go to every task.
    """
    runs = counts.where(F.col("kind") == RUN)
    pairs = runs.where("n > 0").groupBy(F.col("code").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    shared = runs.sparkSession.sparkContext.broadcast((pairs["pair"].to_numpy(np.uint64), pairs["n"].to_numpy(np.int64)))

    def judge(table: pa.Table, starts: np.ndarray) -> dict:
        codes, n = table.column("code").to_numpy().view(np.uint64), table.column("n").to_numpy()
        model = ByteModel([_ending(*shared.value, k) if k < 2 else _ending(codes[n > 0], n[n > 0], k) for k in range(ORDER + 1)])
        return {"kind": np.full(len(codes), RUN), "code": table.column("code"), "n": n, "used": table.column("used"), "log": model.log10(codes)}

    before = F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF))
    return map_groups(runs.withColumn("before", before), ["before"], judge, "kind int, code long, n long, used long, log double")


def _ending(codes: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The last k + 1 bytes of the runs, each once, with their counts."""
    ends, place = np.unique(codes & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
    return ends, np.bincount(place, n, len(ends)).astype(np.int64)


def likelihoods(docs: DataFrame, training: F.Column, share: int = SHARE) -> DataFrame:
    """Score each text by models of the texts for which ``training`` holds.

    Returns doc_id, n_tokens (words and an end), n_known (those seen in
    training), train_tokens, base_score (log10 probability by single words, with
    0.1 added to each count) and score (log10 probability of the text's bytes).
    A null text is empty: it has an end alone.  Repeated rows are scored one by
    one.
    """
    counts = corpus_counts(docs, training).checkpoint()
    ends = docs.where(training).count()
    sums = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds"), F.sum("used").alias("used")).collect()}
    total, kinds = (sums[WORD].n + ends, sums[WORD].kinds + (ends > 0)) if WORD in sums else (ends, int(ends > 0))

    logs = counts.where(F.col("kind") == WORD).withColumn("log", F.log10(F.col("n") + ADDED)).unionByName(run_logs(counts)).checkpoint()
    frequent = {}
    for kind in (WORD, RUN):
        least = sums[kind].used / share if kind in sums else 0
        rows = logs.where((F.col("kind") == kind) & (F.col("used") >= least)).select("code", "n", "log").toPandas()  # at most `share` rows
        codes = rows["code"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(codes)
        frequent[kind] = codes[order], rows["log"].to_numpy(np.float64)[order], rows["n"].to_numpy(np.int64)[order] > 0
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def look_up(kind: int, codes: np.ndarray, place: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Per text: the sum of logs, how many were seen in training, and the codes that are not at hand."""
        table, log, seen = shared.value[kind]
        at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
        here = table[at] == codes if len(table) else np.zeros(len(codes), bool)
        log, seen = (np.where(here, column[at], 0) if len(table) else np.zeros(len(codes)) for column in (log, seen))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        away = ~here[place]
        cut = np.concatenate([[0], np.cumsum(away)])[first]
        left = codes[place[away]]
        return (np.bincount(owner, log[place], len(first) - 1), np.bincount(owner, seen[place], len(first) - 1).astype(np.int64),
                [left[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)])

    def score(batch: pa.RecordBatch) -> dict:
        data, offsets = lower_bytes(batch.column("text"))
        words = split_words(data, offsets)
        word_logs, known, rare_words = look_up(WORD, *np.unique(words.code, return_inverse=True), words.first)
        runs, first = byte_runs(data, offsets)
        byte_logs, _, rare_runs = look_up(RUN, *distinct_runs(runs), first)
        return {"doc_id": batch.column("doc_id"), "n_tokens": np.diff(words.first) + 1, "known": known, "word_logs": word_logs, "byte_logs": byte_logs,
                "rare_words": rare_words, "rare_runs": rare_runs}

    scored = map_texts(docs, ["doc_id", "text"], score, "doc_id long, n_tokens long, known long, word_logs double, byte_logs double, rare_words binary, rare_runs binary")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    def spread(batch: pa.RecordBatch) -> dict:
        parts = [(kind, *binary_rows(batch.column(name), np.int64)) for kind, name in ((WORD, "rare_words"), (RUN, "rare_runs"))]
        rows = batch.column("row").to_numpy()
        return {"row": np.concatenate([np.repeat(rows, np.diff(first)) for _, _, first in parts]), "code": np.concatenate([codes for _, codes, _ in parts]),
                "kind": np.repeat([kind for kind, _, _ in parts], [len(codes) for _, codes, _ in parts])}

    rare = map_rows(scored.select("row", "rare_words", "rare_runs").where("length(rare_words) + length(rare_runs) > 0"), spread, "row long, code long, kind int")
    is_word = F.col("kind") == WORD
    looked_up = rare.join(logs.select("kind", "code", "n", "log"), ["kind", "code"]).groupBy("row").agg(
        F.count_if(is_word & (F.col("n") > 0)).alias("more_known"), F.sum(F.when(is_word, F.col("log"))).alias("more_word_logs"), F.sum(F.when(~is_word, F.col("log"))).alias("more_byte_logs"))

    def whole(column: str) -> F.Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    return scored.drop("rare_words", "rare_runs").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (whole("known") + int(ends > 0)).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (whole("word_logs") + float(np.log10(ends + ADDED)) - F.col("n_tokens") * float(np.log10(total + ADDED * (kinds + 1)))).alias("base_score"),
        whole("byte_logs").alias("score"))


def text_likelihood_report(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document, learned from nine of ten folds; the tenth is held out."""
    held_out = F.coalesce(crc32_of("doc_id") % 10 == 0, F.lit(False))
    return likelihoods(documents(spark, tables), ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
