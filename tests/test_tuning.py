"""Penalty studies and accuracy against plain re-statements over pandas."""

import re
import os

import numpy as np
import pandas as pd

from levelshift.plans import tuning
from levelshift.sources.tables import metric_points, planted_breaks

from brute import search


def _series(tables):
    pdf = pd.read_parquet(os.path.join(tables, "metric_points.parquet"))
    ok = pdf.user_id.notna() & pdf.ts.notna() & pdf.ds.notna() & np.isfinite(pdf.value.astype(float))
    pdf = pdf[ok].sort_values(["user_id", "ds", "ts", "value"], kind="mergesort")
    return {k: g.value.to_numpy(float) for k, g in pdf.groupby(["user_id", "ds"], sort=False)}


def _max_matching(det, pla, w=5):
    """Maximum bipartite matching by augmenting paths (independent of the greedy rule)."""
    match = {}

    def try_assign(p, seen):
        for j, b in enumerate(det):
            if abs(b - p) <= w and j not in seen:
                seen.add(j)
                if j not in match or try_assign(pla[match[j]], seen):
                    match[j] = pla_pos[p]
                    return True
        return False

    pla_pos = {p: i for i, p in enumerate(pla)}
    n = 0
    for p in pla:
        if try_assign(p, set()):
            n += 1
    return n


def test_detection_accuracy_matches_plain_count(spark, sf001):
    series = _series(sf001)
    planted = pd.read_parquet(os.path.join(sf001, "planted_breaks.parquet")).drop_duplicates(
        ["user_id", "ds", "planted_index"])
    want = {}
    for (user, ds), g in planted.groupby(["user_id", "ds"]):
        pla = sorted(g.planted_index.tolist())
        x = series.get((user, ds))
        det = search(list(x))[:-1] if x is not None and len(x) >= 10 else []
        p, d, m = want.get(ds, (0, 0, 0))
        want[ds] = (p + len(pla), d + len(det), m + _max_matching(det, pla))
    got = {r.ds: (r.planted, r.detected, r.matched)
           for r in tuning.detection_accuracy(metric_points(spark, sf001), planted_breaks(spark, sf001)).collect()}
    assert got == want


def test_penalty_sweep_counts(spark, sf0001):
    series = _series(sf0001)
    got = {(r.user_id, r.ds, r.penalty): r.breaks for r in tuning.penalty_sweep_report(spark, sf0001).collect()}
    want = {}
    for (user, ds), x in series.items():
        if len(x) >= 10:
            for pen in tuning.SWEEP:
                want[(user, ds, pen)] = len(search(list(x), pen)) - 1
    assert got == want


def test_budget_penalty_is_the_first_that_fits(spark, sf0001):
    series = _series(sf0001)
    for r in tuning.penalty_for_break_budget_report(spark, sf0001).collect():
        x = list(series[(r.user_id, r.ds)])
        assert r.penalty is not None and len(search(x, r.penalty)) - 1 == r.breaks <= 1
        if r.penalty > 10:
            assert len(search(x, r.penalty / 2)) - 1 > 1


def test_points_of_a_labelled_series_are_ranked_in_many_tasks(spark, sf0001, capsys):
    tuning.match_counts(metric_points(spark, sf0001), planted_breaks(spark, sf0001), [10.0]).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" not in plan and re.search(r"hashpartitioning\(user_id#\d+, ds#\d+, _piece#\d+L?", plan)


def test_breaks_of_a_series_are_not_gathered_again(spark, sf0001, capsys):
    tuning.penalty_sweep(metric_points(spark, sf0001)).explain()
    after_search = capsys.readouterr().out.split("MapInPandas")[0]
    assert "Exchange" not in after_search and "Aggregate" not in after_search
