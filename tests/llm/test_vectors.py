"""Near-duplicate vectors against all pairs, and groups of linked rows."""

import numpy as np
import pytest

from levelshift.llm import vector_graph
from levelshift.llm.groups import connected

SCHEMA = "vec_id long, embedding array<float>, label int"


def _near_groups(rng, groups, size, width=24):
    centres = rng.normal(size=(groups, width))
    return np.repeat(centres, size, 0) + rng.normal(scale=0.12, size=(groups * size, width))


@pytest.mark.parametrize("cluster", [2000, 60])
def test_links_equal_all_pairs(spark, monkeypatch, cluster):
    monkeypatch.setattr(vector_graph, "CLUSTER", cluster)
    vectors = _near_groups(np.random.default_rng(2), 60, 6).astype(np.float32)
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    made = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], SCHEMA)
    got = {r.vec_id: r for r in vector_graph.near_vectors(made).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.98 * near.sum() > 100
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))


def test_rare_pairs_are_found(spark, monkeypatch):
    """Pairs so rare that comparing a few vectors with all others meets none of them."""
    monkeypatch.setattr(vector_graph, "CLUSTER", 40)
    monkeypatch.setattr(vector_graph, "AUDITED", 1)
    monkeypatch.setattr(vector_graph, "SAMPLE", 600)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 64))
    vectors[:200] = vectors[200:400] + rng.normal(scale=0.3, size=(200, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.flatnonzero(np.einsum("nd,nd->n", unit[:200], unit[200:400]) >= 0.951)
    made = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = {r.vec_id: r.component_id for r in vector_graph.near_vectors(made).collect()}
    assert np.mean([got[i + 200] == i for i in near.tolist()]) >= 0.98 and len(near) > 100


def test_no_vectors(spark):
    assert vector_graph.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_reaches_the_smallest_number(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 140)] + [(139, 50)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 50 for i in [50, *range(100, 140)]}}


def _plain_groups(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    while (now := np.where(near, group, len(vectors)).min(1)).tolist() != group.tolist():
        group = now
    return near.sum(1) - 1, group


@pytest.mark.parametrize("cluster", [2000, 100])
def test_groups_of_chained_vectors(spark, monkeypatch, cluster):
    """Chains of vectors, 15 degrees from one to the next, whose smallest id stands anywhere."""
    monkeypatch.setattr(vector_graph, "CLUSTER", cluster)
    rng = np.random.default_rng(4)
    angle = np.radians(15) * np.arange(6)
    planes = [np.linalg.qr(rng.normal(size=(24, 2)))[0] for _ in range(60)]
    vectors = np.concatenate([np.outer(np.cos(angle), p[:, 0]) + np.outer(np.sin(angle), p[:, 1]) for p in planes])
    vectors = vectors[rng.permutation(len(vectors))]
    links, group = _plain_groups(vectors)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")).collect()}
    right = np.mean([got[i] == (links[i], group[i]) for i in range(len(vectors))])
    assert right == 1 if cluster == 2000 else right > 0.95


def test_dense_groups_of_two_lengths(spark):
    rng = np.random.default_rng(6)
    long, short = _near_groups(rng, 30, 20, 12), _near_groups(rng, 10, 3, 5)
    ids = rng.permutation(len(long) + len(short))
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, [*long, *short], strict=True)]
    expected = {}
    for vectors, names in ((long, ids[: len(long)]), (short, ids[len(long) :])):
        order = np.argsort(names)
        links, group = _plain_groups(vectors[order])
        expected |= {int(names[order][i]): (links[i], names[order][group[i]]) for i in range(len(order))}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == expected
