"""Removal of lines that many documents share, such as menus and licence notes.

The distinct lines of a corpus are dealt to shards by their hash.  Each shard
has a minimal perfect hash, which gives every line a place of its own in arrays
of a fingerprint, the number of documents with the line, and the largest doc_id
among them.  Documents look their lines up in these arrays.

Documents are worked on in slices of bounded size.  A slice asks for a line
once, however often it holds it, so a very common line does not gather in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_rows, slices
from levelshift.llm.groups import map_groups
from levelshift.llm.words import hash_ranges, mix, text_bytes
from levelshift.session import stored, work_path

SHORTEST = 40
DOCUMENTS = 5
#: Lines that a shard should hold.
SHARD = 500_000
#: Places for each line that a level of the hash still has to place.
ROOM = 2

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NO_ID = np.iinfo(np.int64).min


def _places(codes: np.ndarray, level: int, room: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(codes + salt) % np.uint64(room)).astype(np.int64)


class PerfectHash:
    """Numbers 0, 1, ... for distinct 64-bit codes, in about four bits a code.

    On each level the codes are hashed to places.  A code alone at its place gets
    the place's bit; the others go on to the next level.  A code's number is the
    count of bits before its own.
    """

    def __init__(self, rooms: list[int], words: np.ndarray):
        self.rooms, self.words = rooms, words
        self.starts = np.concatenate([[0], np.cumsum(rooms)]).astype(np.int64)
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def of(cls, codes: np.ndarray) -> PerfectHash:
        rooms, taken = [], []
        while len(codes):
            room = -(-len(codes) * ROOM // 64) * 64
            place = _places(codes, len(rooms), room)
            alone = np.bincount(place, minlength=room) == 1
            rooms.append(room)
            taken.append(alone)
            codes = codes[~alone[place]]
        bits = np.concatenate(taken) if taken else np.zeros(0, bool)
        return cls(rooms, np.packbits(bits, bitorder="little").view(np.uint64))

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code, -1 for some codes that were not given; others get any number."""
        out = np.full(len(codes), -1)
        left = np.arange(len(codes))
        for level, room in enumerate(self.rooms):
            place = self.starts[level] + _places(codes[left], level, room)
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = (self.before[place >> 6] + below)[here]
            left = left[~here]
        return out


def line_codes(texts: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each line starts and each text's first line, whether a line is long enough, and its hash.

    Lines are compared without spaces at their ends and with A to Z in lower case.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    # a text begins a line, and so does the byte after each line feed
    first = np.arange(len(texts)) + np.searchsorted(breaks, offsets[:-1])
    start = np.empty(len(texts) + len(breaks), np.int64)
    begins = np.zeros(len(start), bool)
    begins[first] = True
    start[begins] = offsets[:-1]
    start[~begins] = breaks + 1
    end = np.empty_like(start)
    last = np.append(first[1:], len(start)) - 1
    ends = np.zeros(len(start), bool)
    ends[last] = True
    end[ends] = offsets[1:]
    end[~ends] = breaks
    filled = np.flatnonzero(~_IS_SPACE[data])
    low, high = np.searchsorted(filled, start), np.searchsorted(filled, end)
    filled = np.append(filled, 0)
    stripped, to = np.where(high > low, filled[low], start), np.where(high > low, filled[high - 1] + 1, start)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long_ = characters[to] - characters[stripped] >= shortest
    code = np.zeros(len(start), np.uint64)
    code[long_] = hash_ranges(_LOWER[data], stripped[long_], to[long_])
    return data, np.append(start, len(data)), np.append(first, len(start)), long_, code


def sliced(docs: DataFrame) -> DataFrame:
    """Documents in slices of bounded size, one row each: their ids and texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            yield batch.append_column("slice", pa.array(np.full(len(batch), (TaskContext.get().partitionId() << 32) + number)))

    def pack(batch: pa.RecordBatch) -> dict:
        whole = pa.array([0, len(batch)], pa.int32())
        return {"slice": batch.column("slice")[:1], "ids": pa.ListArray.from_arrays(whole, batch.column("doc_id")), "texts": pa.ListArray.from_arrays(whole, batch.column("text"))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), pack, "slice long, ids array<long>, texts array<string>", run)


def distinct_lines(held: DataFrame, shortest: int) -> DataFrame:
    """Rows slice, code, documents and last: each long enough line of a slice, in how many of its documents it is, and the largest doc_id."""

    def count(batch: pa.RecordBatch) -> dict:
        found = []
        for row in range(len(batch)):
            _, _, first, long_, code = line_codes(batch.column("texts")[row].values, shortest)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))[long_]
            ids = batch.column("ids")[row].values.fill_null(_NO_ID).to_numpy()
            order = np.lexsort((text, code[long_]))
            text, lines = text[order], code[long_][order]
            new = np.concatenate([[True], lines[1:] != lines[:-1]])[: len(lines)]
            once = new | np.concatenate([[True], text[1:] != text[:-1]])[: len(lines)]
            at = np.flatnonzero(new)
            if len(at):
                found.append((np.full(len(at), batch.column("slice")[row].as_py()), lines[at].view(np.int64), np.add.reduceat(once, at, dtype=np.int64), np.maximum.reduceat(ids[text], at)))
        return dict(zip(("slice", "code", "documents", "last"), map(np.concatenate, zip(*found, strict=True)), strict=True)) if found else None

    return map_rows(held, count, "slice long, code long, documents long, last long")


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash of its lines, and by a line's number its fingerprint, documents and largest doc_id."""
    totals = lines.groupBy("code").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def build(table: pa.Table, starts: np.ndarray) -> dict:
        made = {name: [] for name in ("shard", "rooms", "words", "prints", "counts", "lasts")}
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            shard = table.slice(low, high - low)
            codes = shard.column("code").to_numpy().view(np.uint64)
            hashed = PerfectHash.of(codes)
            order = np.argsort(hashed.numbers(codes))
            made["shard"].append(shard.column("shard")[0].as_py())
            made["rooms"].append(hashed.rooms)
            made["words"].append(hashed.words.tobytes())
            made["prints"].append((codes[order] >> np.uint64(32)).astype(np.uint32).tobytes())
            made["counts"].append(np.minimum(shard.column("documents").to_numpy()[order], 2**31 - 1).astype(np.int32).tobytes())
            made["lasts"].append(shard.column("last").to_numpy()[order].tobytes())
        return made

    return map_groups(totals.withColumn("shard", _shard(shards)), ["shard"], build, "shard long, rooms array<long>, words binary, prints binary, counts binary, lasts binary")


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("code"), F.lit(shards))


def look_up(lines: DataFrame, index: DataFrame, shards: int, least: int) -> DataFrame:
    """Of rows slice and code, those whose line is in ``least`` documents or more, with the largest doc_id."""

    def probe(table: pa.Table, starts: np.ndarray) -> dict:
        found = []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            shard = table.slice(low, high - low)
            head = shard.filter(pa.compute.is_valid(shard.column("words"))).slice(0, 1)
            asked = shard.filter(pa.compute.is_valid(shard.column("code")))
            if not len(head) or not len(asked):
                continue
            hashed = PerfectHash(head.column("rooms")[0].as_py(), np.frombuffer(head.column("words")[0].as_buffer(), np.uint64))
            prints, counts, lasts = (np.frombuffer(head.column(name)[0].as_buffer(), kind) for name, kind in (("prints", np.uint32), ("counts", np.int32), ("lasts", np.int64)))
            codes = asked.column("code").to_numpy().view(np.uint64)
            number = hashed.numbers(codes)
            often = (number >= 0) & (prints[number] == codes >> np.uint64(32)) & (counts[number] >= least)
            found.append((asked.column("slice").to_numpy()[often], codes[often].view(np.int64), lasts[number[often]]))
        return dict(zip(("slice", "code", "last"), map(np.concatenate, zip(*found, strict=True)), strict=True)) if found else None

    asked = lines.select(_shard(shards).alias("shard"), "slice", "code")
    return map_groups(index.unionByName(asked, allowMissingColumns=True), ["shard"], probe, "slice long, code long, last long")


def remove_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, least: int = DOCUMENTS) -> DataFrame:
    """Drop lines of ``shortest`` characters or more that ``least`` documents share, but for one document.

    ``docs`` has doc_id and text.  The document with the largest doc_id keeps all
    its copies of the line.  Returns doc_id, text (the other lines, joined by line
    feeds), n_lines (before) and n_dropped.

    A null or empty text is one empty line.  Each row is a document of its own,
    also where rows are repeated: they count separately, and those with the
    largest doc_id all keep the line.  A row without doc_id comes before all others.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "line-dedup", unique=True)

    held = stored(sliced(docs), f"{folder}/slices")
    lines = stored(distinct_lines(held, shortest), f"{folder}/lines")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // SHARD))
    index = stored(line_index(lines, shards), f"{folder}/index")
    common = look_up(lines, index, shards, least).groupBy("slice").agg(F.collect_list(F.struct("code", "last")).alias("common"))

    def clean(batch: pa.RecordBatch) -> dict:
        parts = []
        for row in range(len(batch)):
            ids, texts = batch.column("ids")[row].values, batch.column("texts")[row].values
            common = batch.column("common")[row].values
            parts.append((ids, *_without(ids, texts, common, shortest)))
        ids, texts, lines, dropped = zip(*parts, strict=True)
        return {"doc_id": pa.concat_arrays(ids), "text": pa.concat_arrays(texts), "n_lines": np.concatenate(lines), "n_dropped": np.concatenate(dropped)}

    return map_rows(held.join(common, "slice", "left"), clean, "doc_id long, text string, n_lines long, n_dropped long")


def _without(ids: pa.Array, texts: pa.Array, common: pa.StructArray | None, shortest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without their common lines, and how many lines each had and lost."""
    data, start, first, long_, code = line_codes(texts, shortest)
    count = np.diff(first)
    drop = np.zeros(len(code), bool)
    if common is not None and len(common):
        known, last = common.field("code").to_numpy().view(np.uint64), common.field("last").to_numpy()
        order = np.argsort(known)
        at = order[np.minimum(np.searchsorted(known, code, sorter=order), len(known) - 1)]
        drop = long_ & (known[at] == code) & (np.repeat(ids.fill_null(_NO_ID).to_numpy(), count) != last[at])
    lost = np.add.reduceat(drop, first[:-1], dtype=np.int64)
    texts = texts.fill_null("")
    changed = np.flatnonzero(lost)
    if not len(changed):
        return texts, count, lost
    kept = np.array(texts.to_pylist(), object)
    for text in changed:
        lines = kept[text].split("\n")
        kept[text] = "\n".join(line for line, gone in zip(lines, drop[first[text] : first[text + 1]], strict=True) if not gone)
    return pa.array(kept, pa.string()), count, lost


def repeated_lines_report(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that five or more share, as digests of what is left."""
    cleaned = remove_repeated_lines(documents(spark, tables))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
