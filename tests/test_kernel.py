"""The segmentation kernel on hand-worked series, against a plain search, and under streaming."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levelshift.operators.pelt import (SeriesAccumulator, accumulate, kth_pairwise_sqdist,
                                       segment_ends, segments)

from brute import search

# (values, expected interior breaks) for l2, penalty 10, grid of 5, minimum segment 2
WORKED = {
    "shortest": ([0] * 5 + [10] * 5, [5]),
    "constant": ([3] * 20, []),
    "below_penalty": ([0] * 5 + [1.9] * 5, []),
    "above_penalty": ([0] * 5 + [2.1] * 5, [5]),
    "tie": ([0] * 5 + [2] * 5, []),
    "two_breaks": ([0] * 10 + [10] * 10 + [0] * 10, [10, 20]),
    "off_grid": ([0] * 7 + [10] * 13, [5, 10]),
    "tail_of_two": ([0] * 10 + [100] * 2, [10]),
    "tail_of_one": ([0] * 10 + [100] * 1, [5]),
    "large_offset": ([1e9] * 5 + [1000000003.0] * 5, [5]),
    "pruned_tail": ([0] * 5 + [3] * 5 + [-5], [5]),
}


@pytest.mark.parametrize("name", sorted(WORKED))
def test_worked_cases(name):
    values, expected = WORKED[name]
    ends = segment_ends(accumulate(np.array(values, dtype=float)), 10.0)
    assert ends[:-1] == expected
    assert ends[-1] == len(values)


def test_pruning_can_miss_the_optimum():
    x = np.array([0] * 5 + [3] * 5 + [-5], dtype=float)
    assert segment_ends(accumulate(x), 10.0, prune=False) == [11]


def test_timestamps_of_breaks():
    x = np.array([0] * 5 + [10] * 5, dtype=float)
    ts = np.arange(10, dtype=np.int64) * 60
    g = accumulate(x, ts)
    rows = segments(g, segment_ends(g, 10.0))
    # a break at 5 is stamped at the last point of the old segment
    assert rows[0][4] == 4 * 60 and rows[1][3] == 5 * 60
    assert rows[0][5] == pytest.approx(0.0) and rows[1][5] == pytest.approx(10.0)


series = st.lists(st.sampled_from([0.0, 0.5, 1.0, 2.0, 3.0, 5.0, 8.0, -4.0, 10.0]), min_size=10, max_size=70)


@settings(max_examples=150, deadline=None)
@given(series, st.sampled_from([1, 5]), st.sampled_from([1.0, 10.0, 50.0]))
def test_matches_plain_search(values, jump, penalty):
    x = np.array(values, dtype=float)
    for prune in (True, False):
        got = segment_ends(accumulate(x, jump=jump), penalty, prune=prune)
        assert got == search(values, penalty, jump=jump, prune=prune)


@settings(max_examples=60, deadline=None)
@given(series, st.sampled_from(["l1", "normal"]))
def test_other_costs_match_plain_search(values, model):
    x = np.array(values, dtype=float)
    got = segment_ends(accumulate(x, keep_values=True), 10.0, model=model)
    assert got == search(values, 10.0, model=model)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(-50, 50), min_size=10, max_size=60), st.integers(1, 9))
def test_streamed_chunks_equal_one_shot(values, chunk):
    x = np.array(values, dtype=float)
    ts = np.arange(len(values), dtype=np.int64)
    acc = SeriesAccumulator(5)
    for i in range(0, len(values), chunk):
        acc.feed(x[i:i + chunk], ts[i:i + chunk])
    a, b = acc.finish(), accumulate(x, ts)
    assert list(a.pos) == list(b.pos) and list(a.ts_before) == list(b.ts_before)
    assert list(a.ts_at) == list(b.ts_at)
    assert segment_ends(a, 10.0) == segment_ends(b, 10.0)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(-100, 100), min_size=2, max_size=40))
def test_pairwise_order_statistic(values):
    x = np.array(values, dtype=float)
    d = sorted((a - b) ** 2 for i, a in enumerate(x) for b in x[i + 1:])
    for k in {0, len(d) // 2, len(d) - 1}:
        assert kth_pairwise_sqdist(x, k) == pytest.approx(d[k], rel=1e-12, abs=1e-12)


@settings(max_examples=80, deadline=None)
@given(series, st.sampled_from([1, 5]), st.sampled_from([1.0, 10.0, 1000.0]), st.sampled_from([2, 4, 7]))
def test_vector_mode_matches_scalar_mode(values, jump, penalty, vector_from):
    from levelshift.operators.pelt import _mean_cost_search

    g = accumulate(np.array(values, dtype=float), jump=jump)
    for prune in (True, False):
        for model in ("l2", "normal"):
            got = _mean_cost_search(g, penalty, model, 2, prune, vector_from=vector_from)
            assert got == search(values, penalty, jump=jump, prune=prune, model=model)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(-20, 20), min_size=12, max_size=60))
def test_rbf_costs_equal_sums_over_all_pairs(values):
    from levelshift.operators.pelt import make_cost

    x = np.array(values, dtype=float)
    g = accumulate(x, keep_values=True)
    cost = make_cost(g, "rbf")
    near = np.clip((x - np.median(x)) * np.sqrt(cost.gamma), -26, 26)
    kernel = np.exp(-(near[:, None] - near) ** 2)
    for k in range(1, g.pos.shape[0]):
        spans = [slice(s, g.pos[k]) for s in g.pos[:k]]
        want = [s.stop - s.start - kernel[s, s].sum() / (s.stop - s.start) for s in spans]
        assert np.allclose(cost(np.arange(k), k), want, atol=1e-3)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([1, 5]), st.sampled_from([0.5, 10.0]), st.sampled_from([2, 7]))
def test_optimum_of_longer_series(seed, jump, penalty, min_size):
    """Levels that rise and fall, so that starts lose early and often."""
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 6, 12), rng.integers(3, 20, 12))
    values = levels + rng.choice([0.0, 0.5, -0.5], levels.shape[0])
    got = segment_ends(accumulate(values, jump=jump), penalty, min_size=min_size, prune=False)
    assert got == search(values, penalty, jump=jump, min_size=min_size, prune=False)


@settings(max_examples=80, deadline=None)
@given(series, st.sampled_from([1, 5]), st.sampled_from([1.0, 10.0, 100.0]))
def test_l1_all_suffixes_at_once_match_plain_search(values, jump, penalty):
    import levelshift.operators.pelt as pelt

    got = segment_ends(accumulate(np.array(values, dtype=float), jump=jump, keep_values=True),
                       penalty, model="l1")
    assert got == search(values, penalty, jump=jump, model="l1")


@settings(max_examples=80, deadline=None)
@given(series, st.sampled_from([1.0, 10.0, 50.0]))
def test_first_alert_is_the_shortest_beginning_with_a_break(values, penalty):
    from levelshift.operators.pelt import first_alert

    found = ((t, search(values[:t], penalty)) for t in range(10, len(values) + 1))
    want = next(((t, ends[0]) for t, ends in found if len(ends) > 1), None)
    assert first_alert(accumulate(np.array(values, dtype=float), jump=1), penalty) == want


@pytest.mark.parametrize("jump, penalty", [(5, 1e3), (5, 1e6), (1, 1e4)])
def test_long_quiet_stretches_keep_few_starts(monkeypatch, jump, penalty):
    """Made-up levels with noise: few starts stay in play, and the breaks are those of the plain search."""
    from levelshift.operators import pelt

    rng = np.random.default_rng(5)
    x = np.repeat([0.0, 4.0, 1.0], [900, 500, 600]) * jump + rng.normal(size=2000)
    left, may_win = [], pelt._may_win

    def watched(*args):
        may = may_win(*args)
        left.append(int(may.sum()))
        return may

    monkeypatch.setattr(pelt, "_may_win", watched)
    got = segment_ends(accumulate(x, jump=jump), penalty)
    assert left and max(left) < 40
    monkeypatch.setattr(pelt, "_may_win", lambda pos, *_: np.ones(len(pos), bool))
    assert got == segment_ends(accumulate(x, jump=jump), penalty)
    if jump > 1:
        assert got == search(x, penalty, jump=jump)


@pytest.mark.parametrize("penalty", [10.0, 300.0])
def test_long_quiet_stretches_keep_few_l1_starts(monkeypatch, penalty):
    """Made-up levels with noise: few starts stay in play, and the breaks are those of the plain search."""
    from levelshift.operators import pelt

    rng = np.random.default_rng(7)
    x = np.repeat([0.0, 4.0, 1.0, 1.5], [900, 500, 600, 1000]) + rng.normal(size=3000)
    left, may_win = [], pelt._Levels.may_win

    def watched(*args):
        may = may_win(*args)
        left.append(int(may.sum()))
        return may

    monkeypatch.setattr(pelt._Levels, "may_win", watched)
    got = segment_ends(accumulate(x, keep_values=True), penalty, model="l1")
    assert left and max(left) < 80
    monkeypatch.setattr(pelt, "MANY", 10_000)
    assert got == segment_ends(accumulate(x, keep_values=True), penalty, model="l1")
    assert got == search(x, penalty, model="l1")


@pytest.mark.parametrize("jump", [1, 5])
def test_searches_side_by_side_equal_single_ones(jump):
    """Made-up series of many lengths, one of them long and quiet enough to be thinned out."""
    from levelshift.operators.pelt import ends_side_by_side

    rng = np.random.default_rng(3)
    lengths = [10, 11, 2500, 37, 56, 200, 10]
    grids = [accumulate(np.repeat(rng.integers(0, 9, 5), n // 5 + 1)[:n] + rng.integers(-2, 3, n) / 2, jump=jump) for n in lengths]
    penalties = [1.0, 10.0, 1000.0]
    assert ends_side_by_side(grids, penalties) == [[segment_ends(g, p) for p in penalties] for g in grids]


def test_long_series_are_not_held_twice():
    import tracemalloc

    ts = np.arange(100_000)
    acc = SeriesAccumulator(1)
    tracemalloc.start()
    for low in range(0, ts.shape[0], 5000):
        acc.feed(np.sin(ts[low:low + 5000]), ts[low:low + 5000])
    g = acc.finish()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert g.n == ts.shape[0] and peak < 70 * g.n       # five columns take 40 bytes a point
