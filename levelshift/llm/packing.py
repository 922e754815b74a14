"""Packing of documents into training sequences of a fixed number of tokens.

Only how many pieces there are of each length decides how sequences are
filled, so the plan is made from that histogram, which has at most as many
rows as a sequence has tokens.  Pieces of over a third of a sequence fit at
most two to a sequence: the longest is matched with the longest that still
fits beside it.  Shorter pieces then go, longest first, where they leave the
least room.  Every piece has a rank among those of its length, and the plan
says for runs of ranks which sequence and place they take.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_texts
from levelshift.llm.word_tokens import read_vocabulary, word_tokens

CAPACITY = 4096
END_OF_DOCUMENT = 1
RANKED_TOGETHER = 100_000


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize each document, end it with the end id, and cut those beyond the capacity into pieces.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids
    themselves.  A null text counts as empty and gives one piece that holds the
    end id alone.  Repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch):
        ids, first = word_tokens(shared.value).of_texts(batch.column("text"))
        out = defaultdict(list)
        for doc, low, high in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
            own = np.append(ids[low:high], np.uint32(END_OF_DOCUMENT)).astype("<u4")
            for piece, start in enumerate(range(0, len(own), capacity)):
                part = own[start : start + capacity]
                row = {"doc_id": doc, "piece": piece, "start": start, "length": len(part), "ids_crc32": zlib.crc32(part)}
                for name, value in (row | ({"ids": part.astype(np.int32)} if with_ids else {})).items():
                    out[name].append(value)
        return out

    return map_texts(docs, ["doc_id", "text"], work, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def fill_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go, given how many there are of each length.

    A row covers ``count`` pieces of one length from rank ``rank`` on: each run
    of ``each`` of them fills one sequence, from ``sequence`` on, starting at
    ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if any(not 0 < n <= capacity for n in left):
        raise ValueError("every length must lie between 1 and the capacity")
    taken: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences
    gaps: list[int] = []

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, taken[length], count, sequence, each, offset))
        taken[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap > 0 and count > 0:
            room[gap].append((sequence, count))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= capacity - n and left[m] > (m == n)), None)
            many = left[n] if mate is None else left[n] // 2 if mate == n else min(left[n], left[mate])
            put(n, many * (1 + (mate == n)), sequences, 1 + (mate == n), 0)
            if mate not in (None, n):
                put(mate, many, sequences, 1, n)
            leave(capacity - n - (mate or 0), sequences, many)
            sequences += many
    gaps = sorted(room)
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        fits = [g for g in gaps if g >= n]
        heapq.heapify(fits)
        while left[n]:
            if not fits:
                each = capacity // n
                many = -(-left[n] // each)
                room[capacity].append((sequences, many))
                sequences += many
                heapq.heappush(fits, capacity)
            gap = fits[0]
            sequence, many = room[gap].pop()
            if not room[gap]:
                heapq.heappop(fits)
            each = min(gap // n, left[n])
            full = min(many, left[n] // each)
            put(n, full * each, sequence, each, capacity - gap)
            leave(gap - each * n, sequence, full)
            if full < many:
                room[gap].append((sequence + full, many - full))
                if gap not in fits:
                    heapq.heappush(fits, gap)
        gaps = sorted(g for g, runs in room.items() if runs)
    return pd.DataFrame(rows, columns=["length", "rank", "count", "sequence", "each", "offset"]).astype("int64").sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has doc_id, piece and length; its other columns stay.  It is
    written once to the checkpoint folder, as it is read three times.  Ranks
    within a length are counted in shares of rows, so a length that many pieces
    have is not ranked by one task.
    """
    pieces = pieces.checkpoint()
    lengths = pieces.groupBy("length").count().toPandas()  # at most `capacity` rows
    plan = fill_plan(dict(zip(lengths["length"].tolist(), lengths["count"].tolist(), strict=True)), capacity)
    shares = 1 + int(lengths["count"].sum()) // RANKED_TOGETHER
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = dealt.groupBy("length", "_share").count().select(
        "length", "_share", (F.sum("count").over(Window.partitionBy("length").orderBy("_share")) - F.col("count")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_own", own - 1).join(before, ["length", "_share"]).withColumn("_rank", F.col("_own") + F.col("_before"))

    first = {n: g[["rank", "sequence", "each", "offset"]].to_numpy() for n, g in plan.groupby("length")}
    shared = pieces.sparkSession.sparkContext.broadcast(first)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, at in length.groupby(length.to_numpy()).indices.items():
            runs, ranks = shared.value[n], rank.to_numpy()[at]
            run = runs[np.searchsorted(runs[:, 0], ranks, "right") - 1]
            ahead = ranks - run[:, 0]
            out[at, 0] = run[:, 1] + ahead // run[:, 2]
            out[at, 1] = run[:, 3] + ahead % run[:, 2] * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return pack(token_pieces(documents(spark, tables), read_vocabulary()))
