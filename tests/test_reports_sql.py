"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB."""

import pytest

from levelshift.plans import points, runs, synthetic

from compare import duck, same_multiset

CASES = {
    "row_count": (points.row_count_report, points.ROW_COUNT_SQL),
    "filter_day": (points.filter_day_report, points.FILTER_DAY_SQL),
    "project_events": (points.project_events_report, points.PROJECT_EVENTS_SQL),
    "dedupe_points": (points.dedupe_points_report, points.DEDUPE_POINTS_SQL),
    "min_length_filter": (points.min_length_filter_report, points.MIN_LENGTH_FILTER_SQL),
    "late_points": (points.late_points_report, points.LATE_POINTS_SQL),
    "quarantine_bad_points": (points.quarantine_bad_points_report, points.QUARANTINE_BAD_POINTS_SQL),
    "points_quality_report": (points.points_quality_report_report, points.POINTS_QUALITY_REPORT_SQL),
    "series_length_profile": (points.series_length_profile_report, points.SERIES_LENGTH_PROFILE_SQL),
    "top_series_by_length": (points.top_series_by_length_report, points.TOP_SERIES_BY_LENGTH_SQL),
    "hot_key_share": (points.hot_key_share_report, points.HOT_KEY_SHARE_SQL),
    "value_profile": (points.value_profile_report, points.VALUE_PROFILE_SQL),
    "run_latest_state": (runs.run_latest_state_report, runs.RUN_LATEST_STATE_SQL),
    "days_to_rerun": (runs.days_to_rerun_report, runs.DAYS_TO_RERUN_SQL),
    "run_duration_stats": (runs.run_duration_stats_report, runs.RUN_DURATION_STATS_SQL),
    "detection_run_audit": (runs.detection_run_audit_report, runs.DETECTION_RUN_AUDIT_SQL),
    "validate_gen_settings": (synthetic.validate_gen_settings_report, synthetic.VALIDATE_GEN_SETTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    import os

    tables = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    result = fn(spark, tables)
    whole = {name: "Int64" for name, kind in result.dtypes if kind == "bigint"}      # keeps NULL apart from NaN
    got = result.toPandas().astype(whole)
    want = duck(tables, sql).astype(whole)
    assert list(got.columns) == list(want.columns)
    ok, why = same_multiset(got, want, rel=1e-6 if name == "value_profile" else 1e-9)
    assert ok, why
