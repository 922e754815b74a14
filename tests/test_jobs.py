"""Batch jobs: day validation, folder replacement, partitioned backfill, upsert and resume."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.plans import detection, jobs
from levelshift.sources import fs


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_bad_day_fails_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        jobs.daily_change_point_job(spark, f"{scratch}/no-such-table", "2025/03/05", f"{scratch}/out")
    assert not fs.exists(spark, f"{scratch}/out")


def test_daily_job_replaces_folder_and_keeps_columns_when_empty(spark, sf001, scratch):
    pts = os.path.join(sf001, "metric_points.parquet")
    out = f"{scratch}/daily"
    first = _set(jobs.daily_change_point_job(spark, pts, "2025-03-05", out))
    expected = detection.change_points(jobs.read_points(spark, pts)).where(F.col("ds") == "2025-03-05")
    assert first == _set(expected)
    empty = jobs.daily_change_point_job(spark, pts, "2024-01-01", out)
    assert empty.columns == detection.OUTPUT and empty.count() == 0
    again = jobs.daily_change_point_job(spark, pts, "2025-03-05", out)
    assert _set(again) == first


def test_backfill_is_change_points_of_real_days(spark, sf001, scratch):
    pts = os.path.join(sf001, "metric_points.parquet")
    out = f"{scratch}/backfill"
    got = jobs.change_point_backfill(spark, pts, out)
    from levelshift.functions.validity import well_formed_day

    want = detection.change_points(jobs.read_points(spark, pts)).where(well_formed_day("ds"))
    assert _set(got) == _set(want)
    assert _set(jobs.change_point_backfill(spark, pts, out)) == _set(want)


def test_upsert_replaces_only_that_day_even_when_empty(spark, sf001, scratch):
    pts = os.path.join(sf001, "metric_points.parquet")
    # made-up archive rows for the test: one stale day and one untouched day
    t = datetime.datetime(2025, 3, 5, 1, 0)
    rows = [("2025-03-05", "uX", t, 5, 1, "l2", 10.0), ("2025-03-05", "uX", t, 5, 1, "l2", 10.0),
            ("2024-01-01", "uY", t, 10, 1, "l2", 5000.0), ("2025-02-01", "uZ", t, 15, 1, "l2", 10.0)]
    table = f"{scratch}/archive"
    jobs.partition_archive(spark.createDataFrame(rows, schemas.CHANGE_POINT_SCHEMA), table)
    fresh = jobs.day_change_points(jobs.read_points(spark, pts), "2025-03-05")
    once = jobs.change_point_day_upsert(spark, pts, table, "2025-03-05")
    once_rows = _set(once)
    assert _set(once.where(F.col("ds") == "2025-03-05")) == _set(fresh)
    assert once.where(F.col("ds") != "2025-03-05").count() == 2
    twice = jobs.change_point_day_upsert(spark, pts, table, "2025-03-05")
    assert _set(twice) == once_rows
    emptied = jobs.change_point_day_upsert(spark, pts, table, "2024-01-01")
    assert emptied.where(F.col("ds") == "2024-01-01").count() == 0
    assert emptied.where(F.col("ds") == "2025-02-01").count() == 1


def test_resume_after_a_stop_equals_one_run(spark, sf001, scratch, monkeypatch):
    pts = os.path.join(sf001, "metric_points.parquet")
    days = ["2025-03-02", "2025-03-05", "2025-03-07"]
    out = f"{scratch}/resume"
    real = jobs.write_day
    calls = []

    def stop_on_second_day(result, table_dir, ds):
        calls.append(ds)
        if len(calls) == 2:
            real(result.limit(3), table_dir, ds)   # a partial write, then the run stops
            raise KeyboardInterrupt
        real(result, table_dir, ds)

    monkeypatch.setattr(jobs, "write_day", stop_on_second_day)
    with pytest.raises(KeyboardInterrupt):
        jobs.change_point_resume(spark, pts, out, days)
    monkeypatch.setattr(jobs, "write_day", lambda r, t, d: (calls.append(d), real(r, t, d)))
    got = jobs.change_point_resume(spark, pts, out, days)
    assert calls == ["2025-03-02", "2025-03-05", "2025-03-05", "2025-03-07"]
    want = detection.change_points(jobs.read_points(spark, pts)).where(F.col("ds").isin(days))
    assert _set(got) == _set(want)


def test_resume_reads_the_table_once_for_all_days(spark, sf0001, scratch, monkeypatch):
    """Each day is detected from its own folder of a copy, which is gone afterwards."""
    real, read = jobs.write_day, {}

    def write(result, table_dir, ds):
        read[ds] = result.inputFiles(), result._jdf.queryExecution().executedPlan().toString()
        real(result, table_dir, ds)

    monkeypatch.setattr(jobs, "write_day", write)
    table = os.path.join(sf0001, "metric_points.parquet")
    days = ["2025-03-02", "2025-03-05", "2024-01-01"]
    assert jobs.change_point_resume(spark, table, f"{scratch}/out", days).count() > 0
    assert sorted(read) == sorted(days)
    for ds, (files, plan) in read.items():
        assert files and not any(f.endswith("metric_points.parquet") for f in files)
        assert f" = {ds})" in plan.split("PartitionFilters: ")[1].split(", PushedFilters")[0]
        assert not any(fs.exists(spark, f) for f in files)


def test_resume_over_days_without_points_gives_no_rows(spark, sf0001, scratch):
    table = os.path.join(sf0001, "metric_points.parquet")
    assert jobs.change_point_resume(spark, table, f"{scratch}/out", ["2024-01-01"]).isEmpty()
    assert jobs.change_point_resume(spark, table, f"{scratch}/none", []).isEmpty()


def test_compact_archive_in_place(spark, sf001, scratch):
    path = f"{scratch}/archive_copy"
    src = spark.read.schema(schemas.CHANGE_POINT_SCHEMA).parquet(os.path.join(sf001, "breaks_archive.parquet"))
    src.write.parquet(path)
    got = jobs.compact_archive(spark, path)
    assert _set(got) == _set(src.distinct())


def test_concurrent_days_give_the_same_rows(spark, sf001, scratch):
    pts = os.path.join(sf001, "metric_points.parquet")
    days = ["2025-03-01", "2025-03-02", "2025-03-05", "2025-03-07"]
    got = jobs.change_point_resume(spark, pts, f"{scratch}/parallel", days, concurrent_days=3)
    want = detection.change_points(jobs.read_points(spark, pts)).where(F.col("ds").isin(days))
    assert _set(got) == _set(want)


def test_archive_diff_only_on_shared_days(spark, sf001):
    from levelshift.sources.tables import breaks_archive

    got = jobs.archive_diff_report(spark, sf001)
    pts = jobs.read_points(spark, os.path.join(sf001, "metric_points.parquet"))
    arch = breaks_archive(spark, os.path.join(sf001, "breaks_archive.parquet"))
    fresh = jobs.backfill_change_points(pts).select("ds", "user_id", "cp_index").distinct()
    old = arch.select("ds", "user_id", "cp_index").distinct()
    days = fresh.select("ds").distinct().intersect(old.select("ds").distinct())
    f = fresh.join(days, "ds", "left_semi")
    o = old.join(days, "ds", "left_semi")
    f, o = ({tuple(r) for r in rows.select("ds", "user_id", "cp_index").collect()} for rows in (f, o))
    want = [(*r, "added") for r in f - o] + [(*r, "removed") for r in o - f]
    assert _set(got.select("ds", "user_id", "cp_index", "side")) == sorted(want)


def _flat_and_stepped(spark, path, stepped):
    """One made-up day whose series shifts or stays level."""
    rows = [("u1", i * 60, 50.0 if stepped and i >= 50 else 0.0, "2025-03-01") for i in range(100)]
    made = spark.createDataFrame(rows, "user_id string, t long, value double, ds string")
    made.selectExpr("user_id", "timestamp_seconds(t) AS ts", "value", "ds").write.mode("overwrite").parquet(path)


def test_backfill_clears_a_day_that_has_no_breaks_any_more(spark, scratch):
    points, out = f"{scratch}/points", f"{scratch}/out"
    _flat_and_stepped(spark, points, True)
    assert jobs.change_point_backfill(spark, points, out).count() == 1
    _flat_and_stepped(spark, points, False)
    assert jobs.change_point_backfill(spark, points, out).count() == 0
    assert jobs.read_by_day(spark, out).count() == 0


def test_resume_detects_again_under_another_penalty(spark, scratch):
    points, out = f"{scratch}/points", f"{scratch}/out"
    _flat_and_stepped(spark, points, True)
    days = ["2025-03-01"]
    assert jobs.change_point_resume(spark, points, out, days).count() == 1
    assert jobs.change_point_resume(spark, points, out, days, penalty=1e9).count() == 0
    assert jobs.change_point_resume(spark, points, out, days).count() == 1


def test_generated_shifts_of_every_setting_are_found(spark, sf0001):
    from levelshift.plans.synthetic import valid_settings
    from levelshift.sources.tables import gen_settings

    found = jobs.generate_then_detect_report(spark, sf0001)
    valid = {r.setting_id for r in valid_settings(gen_settings(spark, sf0001)).collect()}
    assert {r.setting_id for r in found.select("setting_id").distinct().collect()} == valid
