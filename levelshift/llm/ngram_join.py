"""Self-join of texts on the Jaccard similarity of their word n-grams.

Each run sends every set down one path of a tree: at each node it follows a
token drawn from the set by a random order that all sets share, so similar sets
tend to take the same way.  A node that few sets reach is searched pair by
pair; larger ones are split again.  Runs are repeated until a pair at the
lowest similarity stays together in one of them as often as the wanted recall
says.  Pairs found are verified on the sets themselves.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_rows, map_texts
from levelshift.llm.groups import binary_rows, connected, map_groups
from levelshift.llm.words import mix, split_words, text_bytes, windows

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
DEPTH = 3
#: A node that this many sets reach at most is not split further.
SMALL_NODE = 200
#: Larger nodes at the end of a path are compared in blocks of about this size.
BLOCK = 2_000


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of that similarity shared a full path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def ngram_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, end to end, and where each text's begin.

    A text of fewer words than an n-gram has one: all its words.
    """
    found = split_words(*text_bytes(texts))
    code = windows(found.code, words)
    count = np.diff(found.first)
    doc = found.doc
    inside = np.flatnonzero(doc[: len(code)] == doc[words - 1 :]) if len(code) else np.empty(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < words))
    whole = np.array([windows(found.code[found.first[i] : found.first[i + 1]], int(count[i]))[0] for i in short], np.uint64)
    owner, code = np.concatenate([doc[inside], short]), np.concatenate([code[inside], whole])
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def path_tokens(code: np.ndarray, first: np.ndarray, many: int) -> np.ndarray:
    """For each non-empty set, the token that each of ``many`` random orders puts first."""
    seeds = np.random.default_rng(3).integers(0, 2**63, (2, many)).astype(np.uint64)
    return np.stack([np.minimum.reduceat((code ^ a) * (b | np.uint64(1)), first) for a, b in seeds.T], 1)


def set_code(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set's content, whatever its order; 0 for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(code), dtype=np.uint64)])
    size = np.diff(first)
    return np.where(size > 0, mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64), 0)


def near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Link texts whose sets of word n-grams have at least the given Jaccard similarity.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    that it reaches by links, itself included) and n_links (other rows linked to
    it).  Rows with equal sets are linked and compared with others only once.
    Null or empty texts, and rows without a doc_id, link with nothing.
    """
    runs = runs_needed(similarity, recall)

    def tokens(batch: pa.RecordBatch) -> dict:
        code, first = ngram_sets(batch.column("text"), words)
        full = np.flatnonzero(np.diff(first))
        paths = np.full(len(batch), None, object)
        paths[full] = [row.tobytes() for row in path_tokens(code, first[full], runs * DEPTH)] if len(full) else []
        return {"doc_id": batch.column("doc_id"), "content": pa.array(set_code(code, first), mask=np.diff(first) == 0), "paths": paths}

    sets = map_texts(docs, ["doc_id", "text"], tokens, "doc_id long, content long, paths binary").checkpoint()
    linkable = sets.where("doc_id is not null and content is not null")
    distinct = linkable.groupBy("content").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("paths").alias("paths")).checkpoint()
    chosen = _to_compare(_last_nodes(distinct, runs), runs, similarity)
    found = _verified(docs, chosen, words, similarity).checkpoint()

    partners = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    about = distinct.select("content", "id", "copies").join(partners, "id", "left").join(classes, F.col("id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    is_set = F.when(F.col("doc_id").isNotNull(), F.col("content"))
    return sets.select("doc_id", is_set.alias("content")).join(about, "content", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def _last_nodes(distinct: DataFrame, runs: int) -> DataFrame:
    """Where each set ends up in every run: its ``keys`` (0 where it is alone) and the ``sizes`` of those nodes by run."""

    def walk(batch: pa.RecordBatch) -> dict:
        tokens = binary_rows(batch.column("paths"), np.uint64)[0].reshape(len(batch), runs, DEPTH)
        steps = [mix(tokens[:, :, 0] + np.arange(1, runs + 1, dtype=np.uint64))]
        for level in range(1, DEPTH):
            steps.append(mix(steps[-1] ^ tokens[:, :, level]))
        out = {f"node{level}": step.reshape(-1).view(np.int64) for level, step in enumerate(steps)}
        return out | {"id": np.repeat(batch.column("id").to_numpy(), runs), "run": np.tile(np.arange(runs), len(batch))}

    nodes = [f"node{level}" for level in range(DEPTH)]
    rows = map_rows(distinct.select("id", "paths"), walk, "id long, run int, " + ", ".join(f"{n} long" for n in nodes))
    ended = []
    for level, node in enumerate(nodes):
        sizes = rows.groupBy(node).agg(F.count("*").alias("size")).where("size > 1")
        rows = rows.join(sizes, node).checkpoint()
        last = F.lit(True) if level == DEPTH - 1 else F.col("size") <= SMALL_NODE
        ended.append(rows.where(last).select("id", "run", F.col(node).alias("node"), "size"))
        rows = rows.where(~last).drop("size")
    ends = reduce(DataFrame.union, ended).groupBy("id").agg(F.collect_list(F.struct("run", "node", "size")).alias("ends"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at(F.filter("ends", lambda e: e["run"] == r), F.lit(1))["node"], F.lit(0)))
    return distinct.join(ends.select("id", "ends", keys.alias("keys")), "id")


def _to_compare(sets: DataFrame, runs: int, similarity: float) -> DataFrame:
    """Which sets to compare at which node: those that agree with a new partner there in enough tokens.

    A node of many sets is cut into blocks, and each pair of blocks is a task of
    its own.  Returns id, content, copies, keys and the set's ``tasks``.
    """
    many = runs * DEPTH
    enough = math.floor(many * similarity - 5 * math.sqrt(many * similarity * (1 - similarity)))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = sets.select("id", "keys", "paths", F.inline("ends")).withColumn("part", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})

    def choose(table: pa.Table, starts: np.ndarray) -> dict:
        tokens = binary_rows(table.column("paths"), np.uint64)[0].reshape(len(table), many).astype(np.uint32)
        group = Group(table, runs)
        wanted = np.zeros(len(table), bool)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            pairs = group.pairs(a, b)
            if pairs.any():
                same = np.zeros(pairs.shape, np.uint8)
                for column in tokens[a:b].T:
                    same += column[:, None] == column[None]
                pairs &= same >= enough
                wanted[a:b] = pairs.any(0) | pairs.any(1)
        return {n: table.column(n).to_numpy()[wanted] for n in ("id", "run", "node", "part", "i", "j")}

    chosen = map_groups(rows, ["node", "i", "j"], choose, "id long, run int, node long, part int, i int, j int")
    tasks = chosen.groupBy("id").agg(F.collect_list(F.struct("run", "node", "part", "i", "j")).alias("tasks"))
    return tasks.join(sets.select("id", "content", "copies", "keys"), "id")


class Group:
    """The pairs that each task has to look at."""

    def __init__(self, table: pa.Table, runs: int):
        self.keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(table), runs)
        self.part, self.run, self.i, self.j = (table.column(n).to_numpy() for n in ("part", "run", "i", "j"))

    def pairs(self, a: int, b: int) -> np.ndarray:
        """Pairs of the rows a to b: each once, across the two blocks if they differ, and not met in an earlier run."""
        part = self.part[a:b]
        pairs = np.triu(np.ones((b - a, b - a), bool), 1) if self.i[a] == self.j[a] else (part[:, None] == self.i[a]) & (part[None] == self.j[a])
        for column in self.keys[a:b].T[: self.run[a]]:
            pairs &= (column[:, None] != column[None]) | (column[:, None] == 0)
        return pairs


def _verified(docs: DataFrame, chosen: DataFrame, words: int, similarity: float) -> DataFrame:
    """Similar sets by task: id, links (rows of ``docs`` linked to it there) and the least id it reaches there."""

    def load(batch: pa.RecordBatch) -> dict:
        code, first = ngram_sets(batch.column("text"), words)
        sets = [np.unique((code[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        right = set_code(code, first) == batch.column("content").to_numpy()
        at = [(i, task) for i, tasks in enumerate(batch.column("tasks").to_pylist()) if right[i] for task in tasks]
        rows = batch.take(pa.array([i for i, _ in at], pa.int64()))
        return {n: rows.column(n) for n in ("id", "copies", "keys")} | {"grams": [sets[i] for i, _ in at]} | {n: [t[n] for _, t in at] for n in ("run", "node", "part", "i", "j")}

    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id"))
    rows = map_texts(texts, ["id", "content", "copies", "keys", "tasks", "text"], load, "id long, copies long, keys array<long>, grams binary, run int, node long, part int, i int, j int")

    def compare(table: pa.Table, starts: np.ndarray) -> dict:
        codes, first = binary_rows(table.column("grams"), np.uint32)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        group = Group(table, len(table.column("keys")[0]))
        links, least = np.zeros(len(table), np.int64), ids.copy()
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            pairs = group.pairs(a, b)
            pairs[:, np.setdiff1d(np.arange(b - a), np.unique(ids[a:b], return_index=True)[1])] = False  # repeated rows
            if not pairs.any():
                continue
            shared = shared_counts(codes[first[a] : first[b]], np.diff(first[a : b + 1]))
            sizes = np.diff(first[a : b + 1])
            pairs &= shared >= similarity * (sizes[:, None] + sizes[None] - shared) - 1e-6
            pairs |= pairs.T
            links[a:b] = pairs @ copies[a:b]
            while True:
                now = np.array([min(own, least[a:b][row].min(initial=own)) for own, row in zip(least[a:b], pairs, strict=True)])
                if (now == least[a:b]).all():
                    break
                least[a:b] = now
        linked = links > 0
        return {"id": ids[linked], "links": links[linked], "least": least[linked]}

    return map_groups(rows, ["node", "i", "j"], compare, "id long, links long, least long")


def shared_counts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many codes each two sets share; the sets lie end to end in ``codes``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, often = np.unique(codes, return_inverse=True, return_counts=True)
    kept = often[column] > 1
    owner, column = owner[kept], (np.cumsum(often > 1) - 1)[column[kept]]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        now = (column >= low) & (column < low + 4096)
        held = np.zeros((len(sizes), min(4096, int(column.max()) + 1 - low)), np.float32)
        held[owner[now], column[now] - low] = 1
        shared += held @ held.T
    return shared


def near_copies_report(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy class and number of links of every document."""
    return near_copies(documents(spark, tables))
