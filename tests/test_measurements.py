"""Clean measurements, gaps and spikes against pandas re-statements."""

import os

import numpy as np
import pandas as pd
import pytest

from levelshift.plans import detection, measurements, orders
from levelshift.sources.csv_lines import csv_scan_customers


@pytest.fixture(scope="module")
def clean(sf001):
    rows = pd.read_parquet(os.path.join(sf001, "metric_points.parquet"))
    rows["user_id"] = rows["user_id"].str.strip(" \t\r\n").str.lower()
    rows = rows[rows.user_id.fillna("").ne("") & rows.ts.notna() & np.isfinite(rows.value.astype(float))]
    rows["ds"] = rows.ts.dt.strftime("%Y-%m-%d")
    return rows.drop_duplicates(["user_id", "ts", "value"])[["user_id", "ts", "value", "ds"]]


def test_clean_points(spark, sf001, clean):
    got = measurements.clean_points_report(spark, sf001)
    rows = got.toPandas()
    order = ["user_id", "ts", "value"]
    pd.testing.assert_frame_equal(rows.sort_values(order, ignore_index=True), clean.sort_values(order, ignore_index=True), check_dtype=False)
    assert measurements.clean_points(got).exceptAll(got).count() == 0


def test_reporting_gaps(spark, sf001, clean):
    times = clean[["user_id", "ts"]].drop_duplicates().sort_values(["user_id", "ts"])
    times["next_ts"] = times.groupby("user_id").ts.shift(-1)
    times["seconds"] = (times.next_ts - times.ts).dt.total_seconds()
    want = times[times.seconds > 60].rename(columns={"ts": "last_ts"})
    got = measurements.reporting_gaps_report(spark, sf001).toPandas()
    order = ["user_id", "last_ts"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True), check_dtype=False)


def test_spike_points(spark, sf0001):
    points = pd.read_parquet(os.path.join(sf0001, "metric_points.parquet"))
    points = points[points.notna().all(axis=1) & np.isfinite(points.value.astype(float))].sort_values(["user_id", "ds", "ts", "value"])
    points["pos"] = points.groupby(["user_id", "ds"]).cumcount()
    segments = detection.segment_stats_report(spark, sf0001).toPandas()
    both = points.merge(segments, on=["user_id", "ds"])
    both = both[(both.pos >= both.start_pos) & (both.pos < both.end_pos) & (both.sd > 0)]
    want = both[((both.value - both["mean"]) / both.sd).abs() > 3]
    got = measurements.spike_points_report(spark, sf0001).toPandas()
    assert len(got) and sorted(zip(got.ds, got.user_id, got.pos, got.segment_no)) == sorted(zip(want.ds, want.user_id, want.pos, want.segment_no))


def test_customer_versions(spark, sf001):
    history = orders.customers_history_report(spark, sf001).toPandas()
    latest = orders.customers_latest_report(spark, sf001).toPandas()
    current = history[history.to_line.isna()][latest.columns]
    order = "customer_id"
    pd.testing.assert_frame_equal(current.sort_values(order, ignore_index=True), latest.sort_values(order, ignore_index=True), check_dtype=False)
    lines = [(1, "f", 1, "id"), *((i, "f", i, line) for i, line in enumerate(["7,A,B,x", "7,A,B,x", "7,A,B,y", "7,A,B,x", "8,,B,"], 2))]
    made = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    rows = orders.customers_history(made).orderBy("customer_id", "version").collect()
    assert [(r.customer_id, r.version, r.country, r.from_line, r.to_line) for r in rows] == [
        (7, 1, "x", 2, 4), (7, 2, "y", 4, 5), (7, 3, "x", 5, None), (8, 1, None, 6, None)]


def test_fields_of_odd_lines(spark):
    """Lines made up for the test: an unclosed quote, an empty first field and a very long quoted field."""
    long = "x," * 200_000
    lines = ['5,O"Neil,x,y', ",a,b,c", f'6,"{long}",b,c', '7,"a ""b"", c",d,e']
    made = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines, 2)], "line_id long, file_name string, line_no long, line string")
    got = [tuple(r) for r in csv_scan_customers(made).collect()]
    assert got == [(5, 'O"Neil', "x", "y"), (None, "a", "b", "c"), (6, long, "b", "c"), (7, 'a "b", c', "d", "e")]
