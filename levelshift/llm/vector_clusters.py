"""Exact k-means over vectors that are stored by their distinct parts.

Vectors become whole numbers and are kept in chunks.  In a chunk, every block of
neighbouring dimensions has a dictionary of the distinct subvectors that occur
there, and each vector is a row of codes into these dictionaries, which loses
nothing.  In a round, a chunk finds the distances of its distinct subvectors to
the centroids once; a vector's distance is the sum of those of its codes.  The
sums of the vectors of a cluster follow in the same way from how often each code
occurs in it.  Only the centroids and their sums leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import map_rows

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Whole numbers that the distance from 0 to 1 is cut into.
STEPS = 256
#: Largest size of a component; squared distances of larger ones could pass 64 bits.
LARGEST = float(1 << 19)
#: Neighbouring dimensions with one dictionary.
BLOCK = 2
#: Vectors with dictionaries of their own.
CHUNK = 65_536

CHUNK_SCHEMA = "ids array<long>, distinct array<int>, subvectors binary, codes binary"


def chunks(batches: Iterator[pa.RecordBatch], rows: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of ``rows``, the last one smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            whole = len(table) // rows * rows
            for low in range(0, whole, rows):
                yield from table.slice(low, rows).combine_chunks().to_batches()
            held = table.slice(whole).to_batches()
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def dictionaries(vectors: np.ndarray, block: int = BLOCK) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct subvectors of each block of dimensions, and per block the code of every vector."""
    subvectors, codes = [], []
    for low in range(0, vectors.shape[1], block):
        part = vectors[:, low : low + block]
        code = np.zeros(len(part), np.int64)
        for column in part.T:
            value = column - column.min()
            code = np.unique(code * (int(value.max()) + 1) + value, return_inverse=True)[1]
        first = np.empty(int(code.max()) + 1, np.int64)
        first[code] = np.arange(len(code))
        subvectors.append(part[first])
        codes.append(code)
    return subvectors, np.array(codes)


def nearest(subvectors: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    low = 0
    for distinct, code in zip(subvectors, codes, strict=True):
        part = np.zeros((len(distinct), len(centroids)), np.int64)
        for values, centres in zip(distinct.T, centroids.T[low:], strict=False):
            part += (values[:, None] - centres) ** 2
        total += part[code]
        low += distinct.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(subvectors: list[np.ndarray], codes: np.ndarray, cluster: np.ndarray, many: int) -> np.ndarray:
    """Sum of the vectors of each of ``many`` clusters, from how often each code occurs there."""
    sums = []
    for distinct, code in zip(subvectors, codes, strict=True):
        often = np.bincount(cluster * len(distinct) + code, minlength=many * len(distinct))
        sums.append(often.reshape(many, -1) @ distinct)
    return np.hstack(sums)


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[pa.Scalar, list[np.ndarray], np.ndarray]]:
    for row in range(len(batch)):
        counts = batch.column("distinct")[row].values.to_numpy()
        numbers = np.frombuffer(batch.column("subvectors")[row].as_buffer(), np.int32).astype(np.int64)
        codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.int32).reshape(len(counts), -1)
        subvectors, at = [], 0
        for low, count in zip(range(0, DIMENSIONS, BLOCK), counts, strict=True):
            width = min(BLOCK, DIMENSIONS - low)
            subvectors.append(numbers[at : at + count * width].reshape(count, width))
            at += count * width
        yield batch.column("ids")[row].values, subvectors, codes


def encoded(rows: DataFrame) -> DataFrame:
    """One row per chunk of the usable vectors: their ids, dictionaries and codes."""

    def encode(batch: pa.RecordBatch) -> dict:
        vectors = np.floor(STEPS * batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1)).astype(np.int64)
        subvectors, codes = dictionaries(vectors)
        return {
            "ids": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("vec_id")),
            "distinct": [[len(s) for s in subvectors]],
            "subvectors": [np.concatenate([s.reshape(-1) for s in subvectors]).astype(np.int32).tobytes()],
            "codes": [codes.astype(np.int32).tobytes()],
        }

    return map_rows(rows, encode, CHUNK_SCHEMA, chunks)


def _moved(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors; those without vectors stay."""
    shared = stored.sparkSession.sparkContext.broadcast(centroids)

    def add_up(batch: pa.RecordBatch) -> dict:
        many = len(shared.value)
        sums, counts = np.zeros((many, DIMENSIONS), np.int64), np.zeros(many, np.int64)
        for _, subvectors, codes in _unpack(batch):
            cluster, _ = nearest(subvectors, codes, shared.value)
            sums += cluster_sums(subvectors, codes, cluster, many)
            counts += np.bincount(cluster, minlength=many)
        return {"cluster": np.arange(many), "vectors": counts, "sums": sums.tolist()}

    parts = map_rows(stored.select("ids", "distinct", "subvectors", "codes"), add_up, "cluster int, vectors long, sums array<long>")
    totals = parts.select("cluster", "vectors", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension").agg(
        F.sum("vectors").alias("vectors"), F.sum("part").alias("total"))
    moved = centroids.copy()
    for r in totals.where("vectors > 0").collect():
        moved[r.cluster, r.dimension] = r.total // r.vectors
    return moved


def _if_long(number: int) -> int | None:
    return number if number < 1 << 63 else None


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Group vectors of 64 numbers by exact k-means on whole numbers.

    ``rows`` has vec_id and embedding.  A component x counts as floor(256 x).
    The first centroids are the vectors whose vec_id has the smallest hashes.
    Returns vec_id, cluster, distance (squared, to the centroid), cluster_inertia
    and inertia (distances of the cluster and of all vectors, added up; null
    where that passes 64 bits) and centroid_sha256.

    Left out are vectors that are null, have another length, or hold null,
    non-finite or huge numbers (beyond 2^19).  Repeated rows each count and are
    each returned.  A row without vec_id is grouped but cannot be a first
    centroid.  With fewer vectors than clusters there are as many clusters as
    vectors; an empty table gives an empty one.
    """
    usable = (F.size("embedding") == DIMENSIONS) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    kept = rows.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    seeds = kept.where("vec_id is not null").orderBy(order, "embedding").limit(clusters).collect()
    centroids = np.floor(STEPS * np.array([r.embedding for r in seeds]).reshape(len(seeds), DIMENSIONS)).astype(np.int64)
    result = "vec_id long, cluster int, distance long"
    if not seeds:
        return rows.sparkSession.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    stored = encoded(kept).checkpoint()
    for _ in range(rounds):
        centroids = _moved(stored, centroids)
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def assign(batch: pa.RecordBatch) -> dict:
        found = [(ids, *nearest(subvectors, codes, shared.value)) for ids, subvectors, codes in _unpack(batch)]
        ids, cluster, distance = zip(*found, strict=True)
        return {"vec_id": pa.concat_arrays(ids), "cluster": np.concatenate(cluster), "distance": np.concatenate(distance)}

    assigned = map_rows(stored, assign, result).checkpoint()
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = sum(sums.values())
    about = rows.sparkSession.createDataFrame(
        [(k, _if_long(total), _if_long(inertia), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters_report(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
