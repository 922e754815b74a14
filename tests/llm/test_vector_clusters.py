"""Exact k-means against the same rounds over whole vectors."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from levelshift.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters=40, rounds=5):
    rows = [(i, [float(x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and abs(x) <= 2**19 for x in v)]
    vectors = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    seeds = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v, n) for n, (i, v) in enumerate(rows) if i is not None)[:clusters]
    centroids = vectors[[n for *_, n in seeds]]

    def distances():
        return np.array([((vectors - c) ** 2).sum(1) for c in centroids])

    for _ in range(rounds):
        cluster = distances().argmin(0)
        for k in set(cluster.tolist()):
            centroids[k] = vectors[cluster == k].sum(0) // (cluster == k).sum()
    away = distances()
    cluster, distance = away.argmin(0), away.min(0)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((str(i), int(k), int(d), int(distance[cluster == k].sum()), int(distance.sum()), digest[k]) for (i, _), k, d in zip(rows, cluster, distance, strict=True))


def grouped(found):
    return sorted((str(r[0]), *r[1:]) for r in found.collect())


def _vectors(seed, many):
    return np.random.default_rng(seed).normal(scale=0.2, size=(many, 64)).astype(np.float32).tolist()


def test_equal_to_whole_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_clusters, "CHUNK", 70)
    some = _vectors(1, 300)
    some[20:90] = [some[20]] * 70
    odd = [None, [], [0.0] * 63, [float("nan")] * 64, [None] * 64, [float("inf")] * 64, [1e9] * 64, [0.0] * 64, [-500_000.0] * 64]
    rows = list(enumerate(some)) + [(1000 + i, v) for i, v in enumerate(odd)] + [(7, some[7]), (7, some[8]), (None, some[9])]
    made = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert grouped(vector_clusters.cluster_vectors(made)) == plain(rows)


@pytest.mark.parametrize("many", [0, 1, 5])
def test_fewer_vectors_than_clusters(spark, many):
    rows = list(enumerate(_vectors(2, many)))
    made = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert grouped(vector_clusters.cluster_vectors(made)) == (plain(rows) if many else [])


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_dictionaries_lose_nothing(block):
    vectors = np.random.default_rng(3).integers(-3, 3, (500, 64))
    subvectors, codes = vector_clusters.dictionaries(vectors, block)
    assert (np.hstack([s[c] for s, c in zip(subvectors, codes, strict=True)]) == vectors).all()
    assert all(len(np.unique(s, axis=0)) == len(s) for s in subvectors)


def test_chunks_keep_all_rows():
    batches = [pa.RecordBatch.from_pydict({"x": pa.array(range(a, b), pa.int64())}) for a, b in [(0, 3), (3, 3), (3, 20), (20, 21)]]
    made = list(vector_clusters.chunks(iter(batches), 4))
    assert [len(b) for b in made] == [4, 4, 4, 4, 4, 1] and sum((b.column("x").to_pylist() for b in made), []) == list(range(21))


def test_report_over_embeddings(spark, sf0001):
    table = pq.read_table(f"{sf0001}/embeddings.parquet")
    assert grouped(vector_clusters.vector_clusters_report(spark, sf0001)) == plain(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True))
