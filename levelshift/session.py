"""Session helpers: the shared work folder and temporary Arrow settings."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and default outputs below it, so they are
    visible to every executor and survive the loss of any one of them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this session")
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` adds a fresh suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{shared_dir(spark)}/{name}{suffix}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings):
    """Set session settings for the duration of a block, then restore the old values."""
    old = {}
    for key, value in settings.items():
        key = key.replace("__", ".")
        old[key] = spark.conf.get(key, None)
        spark.conf.set(key, str(value).lower() if isinstance(value, bool) else str(value))
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written as Parquet to a new folder and read again.

    What the write shuffled is removed from the executors' disks at once.
    """
    spark = rows.sparkSession
    with session_conf(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled=True):
        rows.write.parquet(path)
    return spark.read.parquet(path)


def output_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one for what a job writes when no folder is named."""
    return work_path(spark, name, unique=True)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
