"""Mixing of sources to target weights by whole documents.

Each source gets a target number of words; a document's expected number of
copies is the same throughout its source.  Its whole part is taken as it is.
The fractions are settled by pivotal rounding: two documents trade words, at
random but fairly, until one of them is taken a whole number of times.  The
words taken from a source change only when its last open document is settled.
Groups of documents are rounded side by side and leave one open document each;
those are grouped again until each source has one left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents
from levelshift.llm.words import WORD_PATTERN

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
ROUNDED_TOGETHER = 20_000
SURVIVORS_TOGETHER = 1_000


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Number rows from 0 by ``column``, null last, without sending them all to one task."""
    ordered = rows.orderBy(F.col(column).asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(ordered.groupBy(part.alias("part")).count().collect())  # one row per partition
    before = np.concatenate([[0], np.cumsum([n for _, n in counts])])
    starts = [x for (p, _), n in zip(counts, before.tolist(), strict=False) for x in (F.lit(p), F.lit(n))]
    first = F.create_map(*starts)[part] if starts else F.lit(0)
    return ordered.withColumn("number", place + first).drop("_at")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target of every source: its weight's share of all words, at most ``most`` times its own.

    ``sizes`` has source and source_size.  Weights are dealt to the sources in
    code point order, null last, and repeat.  What a source cannot take is
    shared by the others by weight, until none is above its limit.
    """
    weighed = numbered(sizes, "source").withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    share = 0.0
    while True:
        full = F.col("weight") * F.lit(share) > limit
        total, taken, rest = weighed.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = ((total or 0) - (taken or 0)) / rest if rest else share
        if new <= share:
            break
        share = new
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(share), limit.cast("double")).alias("target"))


def round_copies(size: np.ndarray, part: np.ndarray, draw: np.ndarray, settle: bool) -> np.ndarray:
    """Settle fractions ``part`` of documents, keeping the sum of size x part; at most one stays open.

    With ``settle`` the last open one is rounded to the nearer whole number, and
    shorter documents are taken or left instead to make up for the difference.
    Documents come in order of falling size.
    """
    free = np.flatnonzero((part > 0) & (part < 1)).tolist()
    part = part.tolist()
    sizes = size.tolist()
    held = -1
    for i, luck in enumerate(draw.tolist()):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = part[held] * sizes[held], part[i] * sizes[i]
        up, down = min(sizes[held] - a, b), min(a, sizes[i] - b)
        moved = up if luck * (up + down) < down else -down
        for at, words in ((held, a + moved), (i, b - moved)):
            share = words / sizes[at]
            part[at] = float(round(share)) if abs(share - round(share)) < 1e-9 else share
        held = held if 0 < part[held] < 1 else i if 0 < part[i] < 1 else -1
    if settle and held >= 0:
        over = (float(part[held] >= 0.5) - part[held]) * sizes[held]
        part[held] = float(part[held] >= 0.5)
        for i in free:
            if i != held and sizes[i] <= abs(over) and part[i] == (over > 0):
                part[i] = 1.0 - part[i]
                over -= sizes[i] if over > 0 else -sizes[i]
    return np.array(part, float)


def take_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target and copies, one
    row for each row given; repeated rows are rounded one by one.  A null text
    has no words; documents without words are taken as often as the whole part
    of their source's copies says.  The same input and seed give the same mix.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    sources = sources.select(F.col("source").alias("_source"), "_docs").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source").checkpoint()
    groups = F.ceil(F.col("_docs") / ROUNDED_TOGETHER)
    widest = sources.agg(F.max(groups)).first()[0] or 1
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(mean).alias("copies"),
        F.when(F.col("size") > 0, mean - F.floor(mean)).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups).alias("group"))
    schema = rows.schema

    def rounding(settle: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
            draw = np.random.default_rng([seed, int(rows["group"].iloc[0]), len(rows), int(rows["size"].sum())]).random(len(rows))
            return rows.assign(part=round_copies(rows["size"].to_numpy(), rows["part"].to_numpy(), draw, settle))

        return run

    settled: list[DataFrame] = []
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    while True:
        rows = rows.groupBy("source", "group").applyInPandas(rounding(widest == 1), schema)
        if widest == 1:
            break
        rows = rows.checkpoint()
        settled.append(rows.where(~is_open))
        rows = rows.where(is_open).withColumn("group", F.floor(F.col("group") / SURVIVORS_TOGETHER))
        widest = -(-widest // SURVIVORS_TOGETHER)
    for done in settled:
        rows = rows.unionByName(done)
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("part").cast("long")).alias("copies"))


def mixed_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    return take_copies(documents(spark, tables)).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
