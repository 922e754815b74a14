"""Entry points that run each streaming job over a tables folder.

Each call starts over, with its checkpoint and output in a new folder below the
session's shared one.  To resume a stream, call its job with the folders of the
earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levelshift.session import output_path, table_path
from levelshift.sources import fs
from levelshift.streaming import jobs


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as a stream, be it one file or a folder of files."""
    table = table_path(tables_dir, "metric_points")
    if fs.is_folder(spark, table):
        return jobs.point_stream(spark, table)
    return jobs.point_stream(spark, tables_dir, "metric_points.parquet")


def stream_point_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _source(spark, tables_dir)
    b = output_path(spark, "point_counts")
    return jobs.stream_point_counts(s, f"{b}/out", f"{b}/checkpoint")


def stream_dedupe_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _source(spark, tables_dir)
    b = output_path(spark, "dedupe_points")
    return jobs.stream_dedupe_points(s, f"{b}/out", f"{b}/checkpoint")


def stream_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _source(spark, tables_dir)
    b = output_path(spark, "quarantine")
    return jobs.stream_quarantine(s, f"{b}/usable", f"{b}/quarantine", f"{b}/checkpoint")


def stream_change_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _source(spark, tables_dir)
    b = output_path(spark, "change_points")
    return jobs.stream_change_points(s, f"{b}/out", f"{b}/work", f"{b}/checkpoint")


def stream_late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _source(spark, tables_dir)
    b = output_path(spark, "late_rows")
    return jobs.stream_late_rows(s, f"{b}/on_time", f"{b}/late", f"{b}/work", f"{b}/checkpoint")
