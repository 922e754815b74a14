"""Batch jobs that read metric_points and write detection results.

* the daily job: one validated day, written as one output folder;
* the backfill: every well-formed day, partitioned by ds (a rerun replaces the
  partitions it writes);
* the day upsert: one day's rows replaced inside a day-partitioned archive;
* the resumable backfill: per-day completion markers so a restarted run skips
  finished days and rewrites an unfinished one;
* archive maintenance: compaction of repeated rows and a diff against fresh output.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.functions.validity import require_day, well_formed_day
from levelshift.operators.segmentation import breaks_from_segments, segment_series
from levelshift.plans.detection import OUTPUT, change_points, usable_points
from levelshift.session import output_path, session_conf, table_path, work_path
from levelshift.sources import fs
from levelshift.sources.sinks import write_parquet_micros, write_parquet_overwrite
from levelshift.sources.tables import breaks_archive, read_parquet

DONE_MARKERS = "_days_done"
#: A task that stores points by day keeps files of so many days open; with more days it sorts the rest.
OPEN_DAYS = 32


def read_points(spark: SparkSession, points_path: str) -> DataFrame:
    return read_parquet(spark, points_path, schemas.EVENTS_SCHEMA)


def day_change_points(points: DataFrame, ds: str, penalty: float = 10.0, model: str = "l2") -> DataFrame:
    """change_points of the series filed under exactly this ds (the filter reaches the scan)."""
    return change_points(points.select("user_id", "ts", "value", "ds").where(F.col("ds") == F.lit(ds)),
                         penalty=penalty, model=model)


def daily_change_point_job(spark: SparkSession, points_path: str, ds: str, out_dir: str,
                           penalty: float = 10.0, model: str = "l2", num_files: int | None = None) -> DataFrame:
    """Detect one day and replace ``out_dir`` with its breaks; returns the written rows.

    The day is validated before anything is read; an empty day still writes a
    readable folder with all seven columns.
    """
    require_day(ds)
    result = day_change_points(read_points(spark, points_path), ds, penalty, model)
    return write_parquet_overwrite(result, out_dir, num_files)


def daily_change_point_job_report(spark: SparkSession, tables_dir: str, ds: str = "2025-03-05",
                                  out_dir: str | None = None) -> DataFrame:
    return daily_change_point_job(spark, table_path(tables_dir, "metric_points"), ds,
                                  out_dir or output_path(spark, "daily_change_points"))


def backfill_change_points(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Breaks of every series whose ds is a well-formed real date."""
    return change_points(points.where(well_formed_day("ds")), penalty=penalty)


def by_day(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows laid out for a write partitioned by ds: range partitioning on (ds, user_id)
    keeps each task to one or a few days, and splits a day too big for one writer over
    several tasks instead of sending it to one."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, "ds", "user_id")


def read_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(schemas.CHANGE_POINT_SCHEMA).option("basePath", out_dir)
            .parquet(out_dir).select(*OUTPUT))


def change_point_backfill(spark: SparkSession, points_path: str, out_dir: str,
                          penalty: float = 10.0) -> DataFrame:
    """Detect every day in one run and write the rows partitioned by ds.

    Every day of the input is replaced, also by nothing if it has no breaks any
    more; other days in the folder stay.  Returns the rows of the input's days.
    """
    # checkpoint the breaks (small next to the points) so that sampling them for the
    # range layout does not run the detection a second time
    points = read_points(spark, points_path)
    result = backfill_change_points(points, penalty).checkpoint()
    examined = {r.ds for r in distinct_days(points).collect()}   # one row per calendar day
    with session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        by_day(result).write.mode("overwrite").partitionBy("ds").parquet(out_dir)
    found = {r.ds for r in result.select("ds").distinct().collect()}
    for ds in sorted(examined - found):
        if fs.exists(spark, day_folder(out_dir, ds)):
            write_day(result.limit(0), out_dir, ds)
    return read_days(spark, out_dir, found)


def read_days(spark: SparkSession, table_dir: str, days: Iterable[str]) -> DataFrame:
    """The rows of some days of a table partitioned by ds."""
    paths = [day_folder(table_dir, ds) for ds in sorted(days)]
    if not paths:
        return spark.createDataFrame([], schemas.CHANGE_POINT_SCHEMA)
    return (spark.read.schema(schemas.CHANGE_POINT_SCHEMA).option("basePath", table_dir)
            .parquet(*paths).select(*OUTPUT))


def change_point_backfill_report(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    return change_point_backfill(spark, table_path(tables_dir, "metric_points"),
                                 out_dir or output_path(spark, "change_point_backfill"))


def day_folder(table_dir: str, ds: str) -> str:
    return f"{table_dir.rstrip('/')}/ds={ds}"


def write_day(result: DataFrame, table_dir: str, ds: str) -> None:
    """Replace one day's partition folder, leaving every other day's files untouched.

    Writing the partition folder itself (rather than dynamic overwrite) also
    clears the day when the new result is empty.
    """
    result.drop("ds").hint("rebalance").write.mode("overwrite").parquet(day_folder(table_dir, ds))


def partition_archive(archive: DataFrame, table_dir: str) -> DataFrame:
    """Store change-point rows as a table partitioned by ds."""
    by_day(archive.select(*OUTPUT)).write.mode("overwrite").partitionBy("ds").parquet(table_dir)
    return read_by_day(archive.sparkSession, table_dir)


def change_point_day_upsert(spark: SparkSession, points_path: str, table_dir: str, ds: str,
                            penalty: float = 10.0) -> DataFrame:
    """Merge one day's fresh breaks into a day-partitioned archive, replacing only that day."""
    require_day(ds)
    fresh = day_change_points(read_points(spark, points_path), ds, penalty)
    write_day(fresh, table_dir, ds)
    return read_by_day(spark, table_dir)


def marker(out_dir: str, ds: str) -> str:
    return f"{out_dir}/{DONE_MARKERS}/{ds}"


def mark_day(spark: SparkSession, out_dir: str, ds: str, penalty: float | None) -> None:
    """Note that a day's stored rows were found with ``penalty``; None while they are being replaced."""
    spark.createDataFrame([(ds, penalty)], "ds string, penalty double").write.mode("overwrite").parquet(marker(out_dir, ds))


def done_days(spark: SparkSession, out_dir: str, days: Iterable[str], penalty: float) -> list[str]:
    """Days whose stored rows are complete and were found with ``penalty``."""
    marked = [marker(out_dir, d) for d in days if fs.exists(spark, f"{marker(out_dir, d)}/_SUCCESS")]
    if not marked:
        return []
    rows = spark.read.schema("ds string, penalty double").parquet(*marked).where(F.col("penalty") == penalty)
    return sorted(r.ds for r in rows.collect())


def points_by_day(points: DataFrame, days: list[str], path: str) -> DataFrame:
    """The usable points of some days, stored in a folder for each day and read again."""
    spark = points.sparkSession
    with session_conf(spark, spark__sql__maxConcurrentOutputFileWriters=OPEN_DAYS):
        usable_points(points).where(F.col("ds").isin(days)).write.partitionBy("ds").parquet(path)
    return read_points(spark, path)


def change_point_resume(spark: SparkSession, points_path: str, out_dir: str, days: Iterable[str],
                        penalty: float = 10.0, concurrent_days: int = 1) -> DataFrame:
    """A multi-day backfill that can be stopped at any moment and started again.

    Each day is written to its own partition folder (overwriting any partial
    output of an earlier, interrupted attempt) and only then marked done; a
    restart skips days marked with the same penalty.  The result lists only marked days, so a partly
    written day is never visible.  ``concurrent_days`` > 1 submits that many
    day jobs at once from driver threads; each is still marked on its own.

    The points of the days left to do are first stored by day, so the table is
    read once and not for every day; that copy is removed at the end, and what a
    day's job shuffled when it ends.
    """
    days = sorted(set(require_day(d) for d in days))
    finished = set(done_days(spark, out_dir, days, penalty))
    pending = [d for d in days if d not in finished]
    if pending:
        staging = work_path(spark, "points_by_day", unique=True)
        try:
            points = points_by_day(read_points(spark, points_path), pending, staging)
            with session_conf(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled=True):
                detect_days(points, out_dir, pending, penalty, concurrent_days)
        finally:
            fs.delete_own(spark, staging)
    return read_days(spark, out_dir, done_days(spark, out_dir, days, penalty))


def detect_days(points: DataFrame, out_dir: str, days: list[str], penalty: float, concurrent_days: int) -> None:
    """Write and mark the breaks of each day, ``concurrent_days`` at once."""
    spark = points.sparkSession

    def run_day(ds: str) -> None:
        if fs.exists(spark, marker(out_dir, ds)):
            mark_day(spark, out_dir, ds, None)
        write_day(day_change_points(points, ds, penalty), out_dir, ds)
        mark_day(spark, out_dir, ds, penalty)

    if concurrent_days > 1 and len(days) > 1:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=concurrent_days) as pool:
            for f in [pool.submit(run_day, d) for d in days]:
                f.result()
    else:
        for ds in days:
            run_day(ds)


def distinct_days(points: DataFrame) -> DataFrame:
    return points.where(well_formed_day("ds")).select("ds").distinct()


def change_point_resume_report(spark: SparkSession, tables_dir: str, days: list[str] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Resumable backfill over the listed days (default: every well-formed day in the table)."""
    path = table_path(tables_dir, "metric_points")
    if days is None:
        days = [r.ds for r in distinct_days(read_points(spark, path)).collect()]
    return change_point_resume(spark, path, out_dir or output_path(spark, "change_point_resume"), days,
                               concurrent_days=4)


def archive_dedupe(archive: DataFrame) -> DataFrame:
    """One row per distinct archive row (all seven columns)."""
    return archive.select(*OUTPUT).distinct()


def compact_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rewrite a stored archive without its repeated rows, in place of the old files.

    The compacted rows are first written to a fresh staging folder below the
    shared folder (so the rewrite never reads the files it replaces), then copied
    over the archive; the staging folder, made by this call, is removed.
    """
    staging = work_path(spark, "archive_compaction", unique=True)
    archive_dedupe(breaks_archive(spark, archive_path)).write.parquet(staging)
    compacted = breaks_archive(spark, staging)
    compacted.write.mode("overwrite").parquet(archive_path)
    fs.delete_own(spark, staging)
    return breaks_archive(spark, archive_path)


def archive_diff(fresh: DataFrame, archive: DataFrame) -> DataFrame:
    """Breaks (ds, user_id, cp_index) present on one side only, on days both sides cover."""
    key = ["ds", "user_id", "cp_index"]
    f = fresh.select(*key).distinct().withColumn("in_fresh", F.lit(True))
    a = archive.select(*key).distinct().withColumn("in_archive", F.lit(True))
    both_days = f.select("ds").distinct().join(a.select("ds").distinct(), "ds", "left_semi")
    f = f.join(both_days, "ds", "left_semi")
    a = a.join(both_days, "ds", "left_semi")
    d = f.join(a, key, "full_outer")
    return (d.where(F.col("in_fresh").isNull() | F.col("in_archive").isNull())
            .select(*key, F.when(F.col("in_archive").isNull(), "added").otherwise("removed").alias("side")))


def archive_diff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The diff, detecting only the days the archive holds, and those once."""
    archive = breaks_archive(spark, table_path(tables_dir, "breaks_archive"))
    points = read_points(spark, table_path(tables_dir, "metric_points"))
    covered = points.join(archive.select("ds").distinct(), "ds", "left_semi")
    return archive_diff(backfill_change_points(covered).select("ds", "user_id", "cp_index").checkpoint(), archive)


def generate_then_detect(spark: SparkSession, settings: DataFrame, events_dir: str, out_dir: str,
                         setting_id: int | None = None, penalty: float = 10.0) -> DataFrame:
    """Generate days of events, store them with microsecond timestamps, then detect their breaks.

    Runs every valid setting, or the one named.  Settings may share a day and
    its user ids, so series and breaks are kept apart by setting_id.
    """
    from levelshift.plans.synthetic import gen_events, valid_settings

    chosen = valid_settings(settings)
    if setting_id is not None:
        chosen = chosen.where(F.col("setting_id") == setting_id)
    if chosen.isEmpty():
        raise ValueError("no valid generator setting to run")
    write_parquet_micros(gen_events(chosen), events_dir)
    events = spark.read.parquet(events_dir).withColumn("ts", F.col("ts").cast("timestamp"))
    keys = ["setting_id", "user_id", "ds"]
    breaks = breaks_from_segments(segment_series(events, keys, penalties=[penalty]), keys)
    return write_parquet_overwrite(breaks.select("setting_id", *OUTPUT), out_dir, num_files=None)


def generate_then_detect_report(spark: SparkSession, tables_dir: str, setting_id: int | None = None) -> DataFrame:
    from levelshift.sources.tables import gen_settings

    base = output_path(spark, "generate_then_detect")
    return generate_then_detect(spark, gen_settings(spark, tables_dir), f"{base}/events",
                                f"{base}/change_points", setting_id)
