"""Phrases whose words stand together more often than their parts would suggest.

Phrases are mined level by level from relations of occurrences (SETM).  A
relation holds, for each slice of the corpus and each phrase in it, the sorted
positions where the phrase stands.  A level is extended by joining its relation
with itself on neighbouring positions: two phrases of k words that start one
word apart in one piece of text make one of k + 1.  Phrases are then counted
over the corpus, and only occurrences of frequent ones stay for the next level.

A phrase has one row per slice, however often it stands there, so very frequent
phrases do not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_rows, slices
from levelshift.llm.groups import binary_rows, map_groups
from levelshift.llm.words import text_bytes
from levelshift.session import stored, work_path

LONGEST = 4
LEAST = 30
#: Best phrases of each language that are returned.
BEST = 2_000
#: Share of its occurrences, in percent, that a phrase may have inside one longer phrase.
INSIDE = 80
#: A phrase whose parts never stand apart scores half of this.
SCALE = 2_000_000
#: Bytes of text whose occurrences are kept together.
SLICE = 16 << 20

_PIECE_END = np.zeros(256, np.int32)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_BETWEEN = _PIECE_END.astype(bool)
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words_in_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-case words of all texts, the text each belongs to, and its position.

    Positions rise by one from word to word, and by two where a new piece begins.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_BETWEEN[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(data)]
    first[cut] = inside[cut]
    start = np.flatnonzero(first)
    length = np.add.reduceat(inside, start, dtype=np.int64) if len(start) else start
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)])), pa.py_buffer(data[inside])])
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.cumsum(_PIECE_END[data], dtype=np.int32)[start] + text
    position = np.arange(len(start)) + np.concatenate([[0], np.cumsum(np.diff(piece) > 0)])[: len(start)]
    return words, text, position


def _by_group(group: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each distinct group: a row that has it, how many have it, and their positions in order."""
    order = np.lexsort((position, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    count = np.diff(np.append(first, len(group)))
    ends = np.concatenate([[0], np.cumsum(count * 4)]).astype(np.int64)
    at = pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(position[order].astype(np.int32))])
    return order[first], count, at.cast(pa.binary())


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Rows slice, lang, word, n and at: how often and where each word of a language stands in each slice.

    The empty word counts all words of the language, and stands nowhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, SLICE)):
            place = np.full(len(batch), (TaskContext.get().partitionId() << 32) + number)
            yield batch.append_column("slice", pa.array(place))

    def find(batch: pa.RecordBatch) -> dict | None:
        words, text, position = words_in_pieces(batch.column("text"))
        if not len(words):
            return None
        word, lang = words.dictionary_encode(), batch.column("lang").dictionary_encode()
        spoken = lang.indices.to_numpy()[text].astype(np.int64)
        row, count, at = _by_group(spoken * len(word.dictionary) + word.indices.to_numpy(), position)
        all_words = np.bincount(spoken)
        present = np.flatnonzero(all_words)
        return {
            "slice": np.full(len(row) + len(present), batch.column("slice")[0].as_py()),
            "lang": lang.dictionary.take(pa.array(np.append(spoken[row], present))),
            "word": pa.concat_arrays([words.take(pa.array(row)).cast(pa.string()), pa.array([""] * len(present), pa.string())]),
            "n": np.append(count, all_words[present]),
            "at": pa.concat_arrays([at, pa.array([b""] * len(present), pa.binary())]),
        }

    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return map_rows(texts, find, "slice long, lang string, word string, n long, at binary", run)


def extend(occurrences: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, from rows slice, id and at of shorter ones.

    ``head`` is the phrase without its last word and ``tail`` that without its first.
    """

    def join(table: pa.Table, starts: np.ndarray) -> dict:
        numbers, ends = binary_rows(table.column("at"), np.int32)
        ids, code = np.unique(table.column("id").to_numpy(), return_inverse=True)
        slice_, found = table.column("slice").to_numpy(), []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            position = numbers[ends[low] : ends[high]]
            order = np.argsort(position)
            position, phrase = position[order], np.repeat(code[low:high], np.diff(ends[low : high + 1]))[order]
            here = np.flatnonzero(np.diff(position) == 1)
            if len(here):
                row, count, at = _by_group(phrase[here] * len(ids) + phrase[here + 1], position[here])
                found.append((np.full(len(row), slice_[low]), ids[phrase[here[row]]], ids[phrase[here[row] + 1]], count, at))
        if not found:
            return None
        *columns, at = zip(*found, strict=True)
        return dict(zip(("slice", "head", "tail", "n"), map(np.concatenate, columns), strict=True)) | {"at": pa.concat_arrays(at)}

    return map_groups(occurrences, ["slice"], join, "slice long, head long, tail long, n long, at binary")


def _frequent(occurrences: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Occurrences of the groups that the corpus holds ``least`` times or more: slice, the group's new id, and at.

    One row of each group also has ``phrase``: its keys and how often it occurs, ``a``.
    """
    group = Window.partitionBy(*keys)
    counted = occurrences.withColumn("row", F.monotonically_increasing_id()).withColumns({"a": F.sum("n").over(group), "id": F.min("row").over(group)})
    return counted.where(F.col("a") >= least).select("slice", "id", "at", F.when(F.col("row") == F.col("id"), F.struct(*keys, "a")).alias("phrase"))


def _weakest_cut(words: int) -> Column:
    """Score and parts of the cut with the lowest score, the earliest of equal ones.

    ``heads`` and ``tails`` count the first and the last 1, 2, ... words of a phrase.
    """
    cuts = []
    for k in range(1, words):
        left, right = f"heads[{k - 1}]", f"tails[{words - k - 1}]"
        score = f"cast({SCALE} as decimal(10, 0)) * a div ({left} + {right})"
        cuts.append(F.struct(F.expr(score).alias("score"), F.lit(k).alias("k"), F.expr(left).alias("l"), F.expr(right).alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, by language.

    ``docs`` has text and lang.  Words are separated by spaces and tabs; phrases
    do not reach over punctuation or line ends.  Where a phrase that occurs ``a``
    times is cut into parts that occur ``l`` and ``r`` times, the score is
    2000000 a / (l + r), rounded down, at the cut where that is lowest.  Phrases
    found fewer than ``least`` times are left out, and so are those that occur
    mostly inside one longer phrase.  Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score.

    A null text has no words, and a null lang counts as ``und``.  Repeated rows
    count each time.  Equal scores are ordered by ``a`` and then by phrase.
    """
    folder = work_path(docs.sparkSession, "collocations", unique=True)
    occurrences = stored(_frequent(word_occurrences(docs), ["lang", "word"], least), f"{folder}/occurrences-1")
    words = occurrences.where("phrase is not null").select("id", "phrase.*")
    total = words.where("word = ''").select("lang", F.col("a").alias("n"))
    level = words.where("word != ''").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("a").alias("heads"), F.array("a").alias("tails"))
    levels = []
    for size in range(2, longest + 1):
        occurrences = stored(_frequent(extend(occurrences.select("slice", "id", "at")), ["head", "tail"], least), f"{folder}/occurrences-{size}")
        head = level.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"), "heads")
        tail = level.select(F.col("id").alias("tail"), "last", "tails")
        longer = occurrences.where("phrase is not null").select("id", "phrase.*").join(head, "head").join(tail, "tail").select(
            "id", "lang", "a", "head", "tail", F.concat_ws(" ", "start", "last").alias("phrase"), "last",
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"))
        level = stored(longer, f"{folder}/phrases-{size}")
        levels.append(level)

    candidates = []
    for words, phrases in enumerate(levels, 2):
        scored = phrases.select("id", "lang", "phrase", "a", _weakest_cut(words).alias("cut"))
        if words < longest:
            longer = levels[words - 1]
            around = longer.select(F.col("head").alias("id"), F.col("a").alias("most")).union(longer.select("tail", "a")).groupBy("id").agg(F.max("most").alias("most"))
            scored = scored.join(around, "id", "left").where(F.coalesce(100 * F.col("most") < INSIDE * F.col("a"), F.lit(True)))
        candidates.append(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    rows = candidates[0]
    for other in candidates[1:]:
        rows = rows.union(other)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return rows.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of each language of all documents."""
    return collocations(documents(spark, tables))
