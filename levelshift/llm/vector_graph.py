"""Near-duplicate vectors by search in a flat neighbour graph.

Vectors are dealt to overlapping clusters.  Each cluster links its members to
near ones and prunes links that a detour through a closer neighbour replaces.
A vector's links from all its clusters are united.  Every vector is then
searched for: greedily from the cluster's medoid, and from its own place,
spreading over all neighbours in range.  Pairs are verified in double
precision.

Within a cluster, vectors that the search joins into one group are then all
compared with each other, so that a link counts for both of its ends.

Near vectors are found only where they share a cluster.  How much the clusters
must overlap for that is measured before the search on made-up pairs that are
just near enough, so it does not depend on how many near vectors a table has.
After it, a sample of vectors is compared with all others; if too many of their
links were missed, the clusters overlap more and the search is repeated.  Where
the sample has no links at all, that check says nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import map_rows
from levelshift.llm.groups import binary_rows, connected, map_groups

COSINE = 0.95
RECALL = 0.98
#: Members that a cluster should have, overlaps included.
CLUSTER = 2_000
MOST_CLUSTERS = 4_096
SAMPLE = 20_000
AUDITED = 200
#: Made-up pairs by which the overlap of clusters is chosen.
PAIRS = 1_000
NEAR = 48
LINKS = 16
DETOUR = 1.2
#: Numbers in the largest array that a search of several vectors makes.
HELD = 2_000_000

LINKED = "id long, links long, least long"


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` centres nearest to each unit vector, in order of their numbers."""
    many = min(many, len(centres))
    out = np.empty((len(vectors), many), np.int64)
    step = max(1, HELD // len(centres))
    for low in range(0, len(vectors), step):
        away = -(vectors[low : low + step] @ centres.T)
        out[low : low + step] = np.argpartition(away, many - 1, 1)[:, :many]
    return np.sort(out, 1)


def spherical_centres(vectors: np.ndarray, many: int, turns: int = 8) -> np.ndarray:
    """Centres of direction clusters of unit vectors, by k-means."""
    centres = vectors[np.random.default_rng(11).permutation(len(vectors))[:many]]
    for _ in range(turns):
        nearest = nearest_centres(vectors, centres, 1)[:, 0]
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.maximum(size, 1e-12), centres)
    return centres


def barely_near(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another at exactly ``cosine``, off in a random direction in which the vectors differ."""
    rng = np.random.default_rng(13)
    away = rng.normal(size=(len(vectors), len(vectors))) @ (vectors - vectors.mean(0))
    away -= np.einsum("nd,nd->n", away, vectors)[:, None] * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * away


def overlap_needed(vectors: np.ndarray, others: np.ndarray, centres: np.ndarray, recall: float) -> int:
    """To how many nearest centres vectors must be dealt for a share ``recall`` of the pairs to meet at one."""
    first, second = (np.argsort(np.argsort(-(v @ centres.T), 1, kind="stable"), 1) for v in (vectors, others))
    meet = np.sort(np.maximum(first, second).min(1)) + 1
    return int(meet[int(np.ceil(recall * len(meet))) - 1])


def pruned_links(vectors: np.ndarray) -> np.ndarray:
    """Up to LINKS neighbours of each unit vector, -1 where there are fewer.

    Of the nearest ones, each vector keeps the closest, drops those that are
    nearer to it by the detour factor than to the vector, and goes on.
    """
    n = len(vectors)
    near = min(NEAR, n - 1)
    out = np.full((n, LINKS), -1)
    for low in range(0, n if near > 0 else 0, 256):
        rows = np.arange(low, min(low + 256, n))
        close = vectors[rows] @ vectors.T
        close[np.arange(len(rows)), rows] = -np.inf
        chosen = np.argpartition(-close, near - 1, 1)[:, :near]
        order = np.argsort(-np.take_along_axis(close, chosen, 1), 1, kind="stable")
        chosen = np.take_along_axis(chosen, order, 1)
        away = 1 - np.take_along_axis(close, chosen, 1)
        between = 1 - np.einsum("nad,nbd->nab", vectors[chosen], vectors[chosen])
        free = np.ones(chosen.shape, bool)
        for link in range(LINKS):
            left = free.any(1)
            pick = free.argmax(1)
            out[rows[left], link] = chosen[left, pick[left]]
            detour = np.take_along_axis(between, pick[:, None, None], 1)[:, 0]
            free &= DETOUR * detour > away
            free[np.arange(len(rows)), pick] = False
    return out


def in_range(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors the search finds within ``cosine`` of each query, a row number of ``vectors``."""
    mean = vectors.mean(0)
    at = np.full(len(queries), (vectors @ mean).argmax())
    wanted = vectors[queries]
    best = np.einsum("qd,qd->q", wanted, vectors[at])
    moving = np.arange(len(queries))
    while len(moving):
        around = links[at[moving]]
        close = np.where(around >= 0, np.einsum("qd,qld->ql", wanted[moving], vectors[around]), -np.inf)
        step = close.argmax(1)
        value = close[np.arange(len(moving)), step]
        better = value > best[moving] + 1e-9
        moving, step, value, around = moving[better], step[better], value[better], around[better]
        at[moving], best[moving] = around[np.arange(len(moving)), step], value
    seen = np.zeros((len(queries), len(vectors)), bool)
    found = np.zeros_like(seen)
    new = np.zeros_like(seen)
    new[np.arange(len(queries)), at] = True
    new[np.arange(len(queries)), queries] = True
    while new.any():
        seen |= new
        query, node = np.nonzero(new)
        close = np.concatenate([np.einsum("pd,pd->p", wanted[query[i : i + 65536]], vectors[node[i : i + 65536]]) for i in range(0, len(query), 65536)])
        inside = close >= cosine
        query, node = query[inside], node[inside]
        found[query, node] = True
        new[:] = False
        around = links[node]
        real = around >= 0
        new[np.repeat(query, real.sum(1)), around[real]] = True
        new &= ~seen
    return found


def unite(group: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Join the groups of each two linked rows; a row's group is the number of its first row."""
    while len(first):
        one, other = group[first], group[second]
        apart = one != other
        first, second, one, other = first[apart], second[apart], one[apart], other[apart]
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group[group] != group).any():
            group[:] = group[group]


def near_vectors(rows: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``rows`` has vec_id and embedding.  Returns vec_id, n_links (other rows
    linked to it) and component_id (the smallest vec_id that it reaches).  Equal
    vectors are searched for once.  Vectors that are null, zero, or hold null or
    non-finite numbers link with nothing, nor do rows without a vec_id.  Vectors
    of different lengths are not linked; each length is searched on its own.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    content = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64("embedding", F.lit(1)).alias("b")))
    known = rows.select("vec_id", "embedding", content.alias("content"))
    distinct = known.where("content is not null").groupBy("content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").cast("array<double>").alias("vector")).checkpoint()
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()
    found = distinct.sparkSession.createDataFrame([], LINKED)
    for length in lengths:
        found = found.union(_links(distinct.where(F.size("vector") == length["size"]), length["count"], cosine, recall))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    about = distinct.select("content", "id", "copies").join(links, "id", "left").join(classes, F.col("id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "id").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return known.select("vec_id", "content").join(about, "content", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def _links(alike: DataFrame, count: int, cosine: float, recall: float) -> DataFrame:
    """Links of different vectors of one length, searched again with more overlap until enough are found."""
    overlap = 2
    while True:
        centres, clusters, overlap = _centres(alike, count, overlap, cosine, recall)
        found = _search(alike, centres, overlap, cosine)
        if clusters <= overlap or _recall(alike, found, cosine) >= recall:
            return found
        overlap += 1


def _unit(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(distinct: DataFrame, count: int, overlap: int, cosine: float, recall: float) -> tuple[np.ndarray, int, int]:
    """Centres of the clusters, how many were asked for, and the overlap that they need, ``overlap`` at least.

    The pairs are made from vectors that the centres were not fitted to, if there are enough.
    """
    sample = distinct.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE + PAIRS).toPandas()["vector"]
    vectors = _unit(pa.array(sample.tolist()), len(sample))
    asked = vectors[-PAIRS:]
    others = barely_near(asked, cosine)
    while True:
        many = min(MOST_CLUSTERS, -(-count * overlap // CLUSTER)) or 1
        centres = spherical_centres(vectors[:SAMPLE], many)
        needed = overlap_needed(asked, others, centres, recall)
        if needed <= overlap:
            return centres, many, overlap
        overlap = needed


def _search(distinct: DataFrame, centres: np.ndarray, overlap: int, cosine: float) -> DataFrame:
    """Links of each vector by cluster: id, links and the least id it reaches there.

    A pair is counted in the first cluster that both belong to.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def deal(batch: pa.RecordBatch) -> dict:
        vectors = _unit(batch.column("vector"), len(batch))
        nearest = nearest_centres(vectors, shared.value, overlap)
        width = nearest.shape[1]
        at = np.repeat(np.arange(len(batch)), width)
        packed = [v.tobytes() for v in vectors]
        homes = [list(map(int, h)) for h in nearest]
        return {"cluster": nearest.reshape(-1), "id": batch.column("id").to_numpy()[at], "copies": batch.column("copies").to_numpy()[at], "homes": [homes[i] for i in at], "unit": [packed[i] for i in at]}

    members = map_rows(distinct.select("id", "copies", "vector"), deal, "cluster long, id long, copies long, homes array<long>, unit binary").checkpoint()

    def link(table: pa.Table, starts: np.ndarray) -> dict:
        vectors = binary_rows(table.column("unit"), np.float64)[0].reshape(len(table), -1)
        ids = table.column("id").to_numpy()
        near: list[list[int]] = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            near += [ids[a:b][row[row >= 0]].tolist() for row in pruned_links(vectors[a:b])]
        return {"id": ids, "near": near}

    graph = map_groups(members.select("cluster", "id", "unit"), ["cluster"], link, "id long, near array<long>")
    graph = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(table: pa.Table, starts: np.ndarray) -> dict:
        vectors = binary_rows(table.column("unit"), np.float64)[0].reshape(len(table), -1)
        ids, copies, cluster = (table.column(n).to_numpy() for n in ("id", "copies", "cluster"))
        homes = table.column("homes").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        near = table.column("near").combine_chunks()
        owner = np.repeat(np.arange(len(table)), near.value_lengths().to_numpy())
        target = near.flatten().to_numpy()
        links, least = np.zeros(len(table), np.int64), ids.copy()
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            graph = _local_links(ids[a:b], owner[(owner >= a) & (owner < b)] - a, target[(owner >= a) & (owner < b)])
            group = np.arange(b - a)
            step = max(1, HELD // max(b - a, graph.shape[1] * vectors.shape[1]))
            for low in range(0, b - a, step):
                rows = np.arange(low, min(low + step, b - a))
                query, node = np.nonzero(in_range(vectors[a:b], graph, rows, cosine))
                unite(group, rows[query], node)
            order = np.argsort(group, kind="stable") + a
            for some in np.split(order, np.flatnonzero(np.diff(group[order - a])) + 1):
                if len(some) > 1:
                    least[some] = ids[some].min()
                    links[some] = _counted(vectors[some], homes[some], copies[some], cluster[a], cosine)
        linked = (least < ids) | (links > 0)
        return {"id": ids[linked], "links": links[linked], "least": least[linked]}

    return map_groups(members.join(graph, "id"), ["cluster"], search, LINKED).checkpoint()


def _counted(vectors: np.ndarray, homes: np.ndarray, copies: np.ndarray, cluster: int, cosine: float) -> np.ndarray:
    """Rows that each vector of a group is linked to, leaving out those that it meets in an earlier cluster."""
    links = np.zeros(len(vectors), np.int64)
    step = max(1, HELD // len(vectors))
    for low in range(0, len(vectors), step):
        rows = np.arange(low, min(low + step, len(vectors)))
        near = vectors[rows] @ vectors.T >= cosine
        near[np.arange(len(rows)), rows] = False
        for own in homes.T:
            for other in homes.T:
                near &= (own[rows, None] != other) | (own[rows, None] >= cluster)
        links[rows] = near @ copies
    return links


def _local_links(ids: np.ndarray, owner: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Links as row numbers, both ways, for those that end inside the cluster; -1 fills the rest."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids[order], target), len(ids) - 1)]
    inside = ids[at] == target
    owner, at = owner[inside], at[inside]
    pairs = np.unique(np.concatenate([owner * len(ids) + at, at * len(ids) + owner]))
    owner, at = np.divmod(pairs, len(ids))
    counts = np.bincount(owner, minlength=len(ids))
    out = np.full((len(ids), max(1, counts.max(initial=0))), -1)
    out[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = at
    return out


def _recall(distinct: DataFrame, found: DataFrame, cosine: float) -> float:
    """Share of the links of AUDITED vectors that the search found, 1 if they have none; those are compared with every vector."""
    asked = distinct.orderBy(F.xxhash64("id", F.lit(2))).select("id", "vector").limit(AUDITED).toPandas()
    shared = distinct.sparkSession.sparkContext.broadcast((asked["id"].to_numpy(), _unit(pa.array(asked["vector"].tolist()), len(asked))))

    def count(batch: pa.RecordBatch) -> dict:
        ids, queries = shared.value
        close = (queries @ _unit(batch.column("vector"), len(batch)).T >= cosine) & (ids[:, None] != batch.column("id").to_numpy())
        return {"id": ids, "true": close @ batch.column("copies").to_numpy()}

    true = map_rows(distinct.select("id", "copies", "vector"), count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    links = found.join(F.broadcast(true.select("id")), "id").groupBy("id").agg(F.sum("links").alias("links"))
    all_, missed = true.join(links, "id", "left").agg(F.sum("true"), F.sum(F.col("true") - F.coalesce("links", F.lit(0)))).first()
    return 1 - missed / all_ if all_ else 1.0


def near_vectors_report(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest vec_id of a group is kept."""
    found = near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
