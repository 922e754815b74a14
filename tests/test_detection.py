"""Detection queries against a plain per-series search over the same rows read by pandas."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from levelshift.operators.segmentation import segment_series
from levelshift.plans import detection, tuning
from levelshift.session import session_conf
from levelshift.sources.tables import metric_points

from brute import cost, search


def _valid_series(tables_dir, key=("user_id", "ds")):
    pdf = pd.read_parquet(os.path.join(tables_dir, "metric_points.parquet"))
    ok = (pdf.user_id.notna() & pdf.ts.notna() & pdf.ds.notna() & np.isfinite(pdf.value.astype(float)))
    pdf = pdf[ok].sort_values(list(key) + ["ts", "value"], kind="mergesort")
    return pdf.groupby(list(key), sort=False)


def _expected_breaks(tables_dir, **kw):
    out = []
    for (user, ds), g in _valid_series(tables_dir):
        if len(g) < 10:
            continue
        x = g.value.to_numpy(float)
        ts = g.ts.to_numpy()
        for no, b in enumerate(search(list(x), **kw)[:-1], 1):
            out.append((ds, user, pd.Timestamp(ts[b - 1]), b, no))
    return sorted(out)


def _rows(df):
    return sorted((r.ds, r.user_id, pd.Timestamp(r.change_point_ts), r.cp_index, r.segment_id)
                  for r in df.collect())


def test_change_points_match_plain_search(spark, sf001):
    got = _rows(detection.change_points_report(spark, sf001))
    assert got == _expected_breaks(sf001)


def test_exhaustive_matches_plain_search(spark, sf0001):
    got = _rows(detection.change_points_exhaustive_report(spark, sf0001))
    assert got == _expected_breaks(sf0001, prune=False)


def test_fine_grid_matches_plain_search(spark, sf0001):
    got = _rows(detection.change_points_fine_grid_report(spark, sf0001))
    assert got == _expected_breaks(sf0001, jump=1)


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    pts = metric_points(spark, sf0001)
    base = _rows(detection.change_points(pts))
    shuffled = pts.orderBy(F.rand(7)).repartition(13)
    assert _rows(detection.change_points(shuffled, partitions=3)) == base


def test_points_are_ranked_in_pieces_and_only_blocks_meet_by_series(spark, sf0001):
    plan = detection.change_points_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    ranked = [line for line in plan.splitlines() if " Window " in line and "row_number" in line]
    assert len(ranked) == 1 and "_piece" in ranked[0]
    to_python = plan[plan.index("MapInPandas"):]
    assert "_block" in to_python[:to_python.index("Exchange")]


def test_dirty_rows_are_dropped_before_the_guard(spark, scratch):
    # made-up rows for the test: one clean 10-point step plus rows that must not count
    t0 = datetime.datetime(2025, 3, 1)
    rows = [("u1", t0 + datetime.timedelta(minutes=i), 0.0 if i < 5 else 10.0, "2025-03-01") for i in range(10)]
    rows += [("u1", t0, float("nan"), "2025-03-01"), ("u1", t0, float("inf"), "2025-03-01"),
             ("u1", None, 1.0, "2025-03-01"), ("u1", t0, None, "2025-03-01"), (None, t0, 1.0, "2025-03-01"),
             ("u2", t0, 1.0, "2025-03-01")]
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, value double, ds string")
    got = detection.change_points(df).collect()
    assert [(r.user_id, r.cp_index, r.segment_id, r.change_point_ts) for r in got] == [
        ("u1", 5, 1, t0 + datetime.timedelta(minutes=4))]


def test_empty_input_keeps_columns(spark):
    df = spark.createDataFrame([], "user_id string, ts timestamp, value double, ds string")
    out = detection.change_points(df)
    assert out.columns == detection.OUTPUT and out.count() == 0


def test_segment_stats_and_objective(spark, sf0001):
    segs = detection.segment_stats_report(spark, sf0001).toPandas()
    obj = detection.segmentation_objective_report(spark, sf0001).toPandas()
    by_series = {}
    for (user, ds), g in _valid_series(sf0001):
        if len(g) >= 10:
            by_series[(user, ds)] = g.value.to_numpy(float)
    for r in segs.itertuples():
        x = by_series[(r.user_id, r.ds)][r.start_pos:r.end_pos]
        assert r.n == len(x)
        assert r.mean == pytest.approx(x.mean(), rel=1e-9, abs=1e-9)
        assert r.sd == pytest.approx(x.std(), rel=1e-6, abs=1e-6)
    for r in obj.itertuples():
        x = by_series[(r.user_id, r.ds)]
        ends = search(list(x))
        starts = [0] + ends[:-1]
        total = sum(cost(x, s, e) for s, e in zip(starts, ends))
        assert r.breaks == len(ends) - 1
        assert r.cost == pytest.approx(total, rel=1e-6, abs=1e-6)
        assert r.objective == pytest.approx(total + 10 * r.breaks, rel=1e-6, abs=1e-6)


def test_matching_is_one_to_one(spark):
    df = spark.createDataFrame(
        [([10, 12, 40], [11, 30, 41, 44]), ([], [5]), ([5, 6, 7], [6]), ([20], [])],
        "detected array<int>, planted array<int>")
    got = [r.m for r in df.select(tuning.matched_pairs(F.col("detected"), F.col("planted")).alias("m")).collect()]
    assert got == [2, 0, 1, 0]


def test_change_points_on_dirty_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = _rows(detection.change_points_report(spark, odd))
    assert got == _expected_breaks(odd)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_span_series_join_days(spark, data_root, tables):
    """All points of a user count, whatever their stored day, even none."""
    folder = os.path.join(data_root, tables)
    pdf = pd.read_parquet(os.path.join(folder, "metric_points.parquet"))
    pdf = pdf[pdf.user_id.notna() & pdf.ts.notna() & np.isfinite(pdf.value.astype(float))].sort_values(["user_id", "ts", "value"])
    out = []
    for user, g in pdf.groupby("user_id"):
        if len(g) < 10:
            continue
        ts = g.ts.to_numpy()
        for no, b in enumerate(search(list(g.value.to_numpy(float)))[:-1], 1):
            out.append((user, pd.Timestamp(ts[b - 1]), b, no))
    points = metric_points(spark, folder)
    for given in (points, points.withColumn("ds", F.lit(None).cast("string"))):
        got = sorted((r.user_id, pd.Timestamp(r.change_point_ts), r.cp_index, r.segment_id) for r in detection.change_points_whole_span(given).collect())
        assert got == sorted(out)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_grid_blocks_and_ordered_points_give_the_same_segments(spark, sf001, reuse):
    pts = detection.usable_points(metric_points(spark, sf001))
    with session_conf(spark, **{"spark.sql.exchange.reuse": reuse}):
        direct = segment_series(pts, in_blocks=False).toPandas()
        blocked = segment_series(pts, in_blocks=True, partitions=13).toPandas()
    key = ["user_id", "ds", "segment_no"]
    a = direct.sort_values(key).reset_index(drop=True)
    b = blocked.sort_values(key).reset_index(drop=True)
    exact = ["user_id", "ds", "n_points", "segment_no", "start_pos", "end_pos", "n", "start_ts", "end_ts"]
    pd.testing.assert_frame_equal(a[exact], b[exact])
    for c in ("mean", "sd", "cost"):
        assert np.allclose(a[c], b[c], rtol=1e-7, atol=1e-6)


def test_breaks_do_not_depend_on_the_session_time_zone(spark):
    """Series over both clock changes of New York have the breaks they have in UTC."""
    rows = [(f"u{day}", 1_000_000 * (start + 60 * i), 0.0 if i < 300 else 9.0, day)
            for day, start in (("2025-03-09", 1741478400), ("2025-11-02", 1762041600)) for i in range(600)]
    pts = spark.createDataFrame(rows, "user_id string, t long, value double, ds string")
    pts = pts.select("user_id", F.timestamp_micros("t").alias("ts"), "value", "ds")
    found = []
    for zone in ("UTC", "America/New_York"):
        with session_conf(spark, **{"spark.sql.session.timeZone": zone}):
            for model in ("l2", "l1"):
                out = detection.change_points(pts, model=model)
                found.append(sorted(map(tuple, out.select("user_id", F.unix_micros("change_point_ts"), "cp_index").collect())))
    assert found[0] == found[1] == found[2] == found[3] and len(found[0]) == 2


@pytest.fixture(scope="module")
def searched(sf0001):
    """Per series of at least 10 points: its values and the ends that the plain search finds."""
    series = {(ds, user): g.value.to_numpy(float) for (user, ds), g in _valid_series(sf0001)}
    return series, {key: search(list(x)) for key, x in series.items() if len(x) >= 10}


def test_shift_sizes_and_the_largest(spark, sf0001, searched):
    series, ends = searched
    want = {}
    for key, found in ends.items():
        for a, b, c in zip([0, *found], found, found[1:]):
            want[(*key, b)] = series[key][b:c].mean() - series[key][a:b].mean()
    got = {(r.ds, r.user_id, r.cp_index): r["shift"] for r in detection.shift_sizes_report(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(np.isclose(got[k], want[k], atol=1e-6) for k in want)
    top = detection.top_shifts_report(spark, sf0001).orderBy("rank").collect()
    sizes = sorted(map(abs, want.values()), reverse=True)[:100]
    assert [r["rank"] for r in top] == list(range(1, len(sizes) + 1))
    assert np.allclose([abs(r["shift"]) for r in top], sizes, atol=1e-6)


def test_daily_counts_of_breaks(spark, sf0001, searched):
    series, ends = searched
    days = sorted({ds for ds, _ in series})
    breaks = {ds: [len(found) - 1 for (day, _), found in ends.items() if day == ds] for ds in days}
    got = sorted(map(tuple, detection.daily_break_summary_report(spark, sf0001).collect()))
    assert got == [(ds, sum(day == ds for day, _ in series), len(k), sum(n > 0 for n in k), sum(k), max(k, default=0)) for ds, k in breaks.items()]
    histogram = {(r.ds, r.k): r.series for r in detection.breaks_per_series_histogram_report(spark, sf0001).collect()}
    assert histogram == {(ds, n): k.count(n) for ds, k in breaks.items() for n in set(k)}
    ends_found = {(r.ds, r.user_id): list(r.ends) for r in detection.series_breakpoints_report(spark, sf0001).collect()}
    assert ends_found == ends


def test_hours_in_which_users_shift_together(spark, sf0001, searched):
    series, ends = searched
    users = {}
    for (user, ds), g in _valid_series(sf0001):
        if len(g) < 10:
            continue
        hours, found = g.ts.dt.floor("h").tolist(), ends[ds, user]
        for hour in hours:
            users.setdefault(hour, {}).setdefault(user, set())
        x = series[ds, user]
        for a, b, c in zip([0, *found], found, found[1:]):
            users[hours[b - 1]][user].add("up" if x[b:c].mean() > x[a:b].mean() else "down")
    want = {hour: (len(of), sum(map(bool, of.values())), *(sum(way in ways for ways in of.values()) for way in ("up", "down")))
            for hour, of in users.items()}
    got = detection.shared_shift_hours_report(spark, sf0001).toPandas()
    assert {r.hour: (r.active, r.shifted, r.up, r.down) for r in got.itertuples()} == want
    assert np.allclose(got["share"], got.shifted / got.active)


def test_alerts_cover_all_series_with_breaks(spark, sf0001, searched):
    series, ends = searched
    alerts = {(r.ds, r.user_id): r for r in detection.first_shift_alerts_report(spark, sf0001).collect()}
    assert {key for key, found in ends.items() if len(found) > 1} <= alerts.keys() <= series.keys()
    times = {(ds, user): g.ts.tolist() for (user, ds), g in _valid_series(sf0001)}
    for key, r in alerts.items():
        x = list(series[key])
        assert search(x[:r.seen])[0] == r.cp_index < r.seen
        assert r.seen == 10 or search(x[:r.seen - 1]) == [r.seen - 1]
        assert (r.alert_ts, r.change_point_ts) == (times[key][r.seen - 1], times[key][r.cp_index - 1])


def test_series_breakpoints(spark, sf0001, searched):
    got = {(r.ds, r.user_id): (r.n_points, r.ends) for r in detection.series_breakpoints_report(spark, sf0001).collect()}
    assert got == {key: (found[-1], found) for key, found in searched[1].items()}


def test_a_long_group_is_held_once():
    import tracemalloc

    import pandas as pd

    from levelshift.operators.batches import groups

    def batches():
        for _ in range(50):
            yield pd.DataFrame({"k": 1, "a": np.arange(20_000.0), "b": np.arange(20_000.0)})

    tracemalloc.start()
    for _, group in groups(batches(), ["k"], {c: (lambda b, c=c: b[c].to_numpy().copy()) for c in "ab"}):
        held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(group["a"]) == 1_000_000 and held < 1.3 * (group["a"].nbytes + group["b"].nbytes)
