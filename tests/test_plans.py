"""Physical plans: filters and projections reach the Parquet scan, and the generator stays in the JVM."""

import os

from levelshift.plans import jobs, points, synthetic
from levelshift.sources.tables import gen_settings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf0001):
    pts = jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet"))
    plan = _plan(jobs.day_change_points(pts, "2025-03-05"))
    assert "EqualTo(ds,2025-03-05)" in plan
    plan = _plan(points.filter_day(pts, "2025-03-05"))
    assert "EqualTo(ds,2025-03-05)" in plan


def test_projection_prunes_columns(spark, sf0001):
    pts = jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet"))
    plan = _plan(points.approx_distinct_users_per_day(pts))
    assert "ReadSchema: struct<user_id:string,ds:string>" in plan


def test_generator_has_no_python_step(spark, sf0001):
    plan = _plan(synthetic.gen_events(gen_settings(spark, sf0001)))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
