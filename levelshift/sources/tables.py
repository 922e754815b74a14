"""Readers of the stored tables, always with a fixed schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from levelshift import schemas
from levelshift.session import table_path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder or file read with the given schema.

    A stored column whose physical type does not match the schema fails the scan
    instead of being cast.
    """
    return spark.read.schema(schema).parquet(path)


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw measurements (user_id, ts, value, ds)."""
    return read_parquet(spark, table_path(tables_dir, "metric_points"), schemas.EVENTS_SCHEMA)


def planted_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "planted_breaks"), schemas.PLANTED_BREAKS_SCHEMA)


def breaks_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.CHANGE_POINT_SCHEMA)


def csv_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name), schemas.CSV_LINES_SCHEMA)


def gen_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "gen_settings"), schemas.GEN_SETTINGS_SCHEMA)


def task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "task_runs"), schemas.TASK_RUNS_SCHEMA)
