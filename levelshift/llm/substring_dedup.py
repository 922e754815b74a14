"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one text.  Its minimiser is
the smallest hash of the short word runs inside it, so equal windows have equal
minimisers, and neighbouring windows mostly share theirs.  Such neighbours
travel together, as one piece of the text, to the task of their minimiser,
where sorting finds the windows that occur twice.  Minimisers that occur only
once in the corpus cannot belong to a repeated window, so such pieces stay.

A minimiser that very many pieces share is dealt out to several tasks.  Windows
met twice in one of them are settled; one of each kind goes on to meet those of
the other tasks, by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_rows, map_texts
from levelshift.llm.groups import binary_rows, map_groups
from levelshift.llm.words import Words, mix, split_words, text_bytes, windows

WINDOW = 35
#: Words in the runs that minimisers are taken from.
RUN = 5
#: Pieces with one minimiser that a task takes; more are dealt out.
TOGETHER = 5_000


def window_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser.

    Returns their first word, number of windows and minimiser, and whether a run
    may hold a window twice, as in a text that repeats a phrase.
    """
    lowest = windows(words.code, RUN)
    doc = words.doc
    if len(doc) < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    width, covered = window - RUN + 1, 1
    twice = np.zeros(len(lowest) + 1, np.int64)
    for step in range(1, min(width + 1, len(lowest))):
        twice[1:-step] |= lowest[step:] == lowest[:-step]
    twice = np.cumsum(twice)
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    at = np.flatnonzero(doc[: len(lowest)] == doc[window - 1 :])
    key = lowest[at]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1])
    first = np.flatnonzero(new)
    start, count = at[first], np.diff(np.append(first, len(at)))
    return start, count, key[first].view(np.int64), (twice[start + count + width - 1] > twice[start]).astype(np.int64)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words covered by windows that also start elsewhere: doc_id, low, high.

    Words count from 0 and ``high`` is not included.  A doc_id's stretches may
    touch or overlap.  Rows with the same doc_id count as copies of each other.
    """

    def runs(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column("text")))
        start, count, key, twice = window_runs(words, window)
        doc = np.searchsorted(words.first, start, "right") - 1
        cut = np.searchsorted(doc, np.arange(len(batch) + 1))
        rows = np.stack([key, (start - words.first[doc]) << 32 | twice << 31 | count], 1)
        return {"doc_id": batch.column("doc_id"), "runs": [rows[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]}

    def spread(batch: pa.RecordBatch) -> dict:
        numbers, first = binary_rows(batch.column("runs"), np.int64)
        key, place = numbers.reshape(-1, 2).T
        return {"doc_id": np.repeat(batch.column("doc_id").to_numpy(), np.diff(first) // 2), "key": key, "place": place}

    found = map_texts(docs.where("doc_id is not null"), ["doc_id", "text"], runs, "doc_id long, runs binary").where("length(runs) > 0").checkpoint()
    rows = map_rows(found, spread, "doc_id long, key long, place long")
    twice = F.shiftright("place", 31).bitwiseAND(F.lit(1))
    shared = rows.groupBy("key").agg(F.count("*").alias("pieces"), F.max(twice).alias("twice")).where("pieces > 1 or twice = 1").drop("twice")
    share = F.pmod(F.xxhash64("doc_id", "place"), F.ceil(F.col("pieces") / TOGETHER))
    wanted = rows.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", share.alias("share"), (F.col("pieces") > TOGETHER).alias("dealt"))).alias("runs"))
    texts = _texts(docs).join(wanted, "doc_id")

    def pieces(batch: pa.RecordBatch) -> dict:
        words = split_words(*text_bytes(batch.column("text")))
        runs = batch.column("runs").flatten()
        key, place, share, dealt = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        doc = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(batch.column("runs")).to_numpy())
        low = words.first[doc] + (place >> 32)
        high = np.minimum(low + (place & 0x7FFFFFFF) + window - 1, words.first[doc + 1])
        kept = high - low >= window
        data = words.data.tobytes()
        text = [data[a:b] for a, b in zip(words.start[low[kept]].tolist(), words.end[high[kept] - 1].tolist(), strict=True)]
        return {"key": key[kept], "share": share[kept], "dealt": dealt[kept], "doc_id": batch.column("doc_id").to_numpy()[doc[kept]], "low": place[kept] >> 32, "piece": text}

    cut = map_texts(texts, ["doc_id", "text", "runs"], pieces, "key long, share long, dealt boolean, doc_id long, low long, piece binary")
    schema = "key long, doc_id long, low long, high long, piece binary"
    first = map_groups(cut, ["key", "share"], lambda table, starts: _repeated(table, starts, window, True), schema)
    return map_groups(first, ["key"], lambda table, starts: _repeated(table, starts, window, False), schema).select("doc_id", "low", "high")


def _texts(docs: DataFrame) -> DataFrame:
    """Texts dealt by doc_id; both joins that need them share this exchange."""
    return docs.select("doc_id", "text").where("doc_id is not null").repartition("doc_id")


def _repeated(table: pa.Table, starts: np.ndarray, window: int, dealt: bool) -> dict:
    """Stretches covered by windows that occur twice in their group.

    Rows without a piece are such stretches already.  With ``dealt``, each window
    of a dealt-out group goes on once as a piece of its own.
    """
    piece = table.column("piece").combine_chunks()
    doc_id, low, key = (table.column(n).to_numpy() for n in ("doc_id", "low", "key"))
    words = split_words(*text_bytes(piece.cast(pa.string())))
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    row = words.doc
    code = windows(words.code, window)
    at = np.flatnonzero(row[: len(code)] == row[window - 1 :]) if len(code) else np.empty(0, np.int64)
    own = code[at] ^ mix(group[row[at]].astype(np.uint64) + np.uint64(1))
    _, once, place, often = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    hit = at[often[place] > 1]
    new = np.ones(len(hit), bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
    first = np.flatnonzero(new)
    begin, last = hit[first], hit[np.append(first[1:], len(hit)) - 1] if len(hit) else hit
    begins, ends = low[row[begin]] + begin - words.first[row[begin]], low[row[begin]] + last - words.first[row[begin]] + window
    out = {"key": doc_id[row[begin]], "doc_id": doc_id[row[begin]], "low": begins, "high": ends, "piece": [None] * len(begin)}
    if dealt:
        alone = at[np.sort(once)]
        alone = alone[table.column("dealt").to_numpy()[row[alone]]]
        data = words.data.tobytes()
        text = [data[a:b] for a, b in zip(words.start[alone].tolist(), words.end[alone + window - 1].tolist(), strict=True)]
        more = {"key": code[alone].view(np.int64), "doc_id": doc_id[row[alone]], "low": low[row[alone]] + alone - words.first[row[alone]], "high": np.zeros(len(alone), np.int64), "piece": text}
    else:
        done = np.flatnonzero(piece.is_null().to_numpy(zero_copy_only=False))
        more = {"key": key[done], "doc_id": doc_id[done], "low": low[done], "high": table.column("high").to_numpy()[done], "piece": [None] * len(done)}
    return {name: [*out[name], *more[name]] if name == "piece" else np.concatenate([out[name], more[name]]) for name in out}


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of each text: doc_id, n_words, n_removed and ``kept``, its remaining words joined by spaces.

    Every word covered by a repeated window goes, in all places where the window
    stands.  Null texts have no words.  Rows without a doc_id are left out.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def remove(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "kept": []}
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = kept = (text or b"").split()
            if spans:
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    edges[min(span["low"], len(words))] += 1
                    edges[min(span["high"], len(words))] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept"].append(b" ".join(kept).decode())
        return out

    texts = _texts(docs).join(spans, "doc_id", "left")
    return map_texts(texts, ["doc_id", "text", "spans"], remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeated passages of 35 words or more cover, and a digest of the rest."""
    return without_repeats(documents(spark, tables)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
