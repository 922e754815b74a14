"""Small file-system checks through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def finished(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders right below ``path`` that a write has completed."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return set()
    found = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    return {f.getName() for f in found if exists(spark, f"{f}/_SUCCESS")}


def matching(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the files and folders whose path matches a pattern such as ``/table/batch=*/ds=*``."""
    p, fs = _fs(spark, pattern)
    return {status.getPath().getName() for status in fs.globStatus(p) or []}


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
