"""Structured Streaming jobs over metric_points read as a stream of Parquet files.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any moment and started again with the same checkpoint without losing or
repeating rows:

* point counts and deduplication keep their state in the state store;
* quarantine splits rows into two exactly-once file sinks;
* change points stage each micro-batch under its batch id (a replayed batch
  overwrites its own staging folder) and (re)detect a day whenever its input
  is complete or restated, writing the day's folder whole;
* late rows are routed by comparing each row's day with the event-time
  watermark reached before its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.functions.validity import valid_point, well_formed_day
from levelshift.plans.detection import change_points
from levelshift.plans.jobs import read_days, write_day
from levelshift.plans.points import EVENT_COLUMNS, quarantine_reason
from levelshift.session import session_conf
from levelshift.sources import fs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = "user_id string, ds string, n bigint, first_ts timestamp, last_ts timestamp"


def point_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a folder as a stream of metric_points rows, with the fixed four-column schema.

    ``pattern`` restricts the stream to matching file names; files that land in
    the folder later are picked up by later micro-batches.
    """
    r = spark.readStream.schema(schemas.EVENTS_SCHEMA)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- counts

def stream_point_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running count, first and last time of valid points per (user_id, ds).

    The aggregate lives in the state store; each micro-batch rewrites the output
    folder with the complete current counts, so replays are idempotent.
    """
    spark = stream.sparkSession
    counts = (stream.where(valid_point()).groupBy("user_id", "ds")
              .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    with session_conf(spark, **{"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(publish))
    if not fs.exists(spark, out_dir):       # no file has arrived yet
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(out_dir)


# ---------------------------------------------------------------- dedupe

def stream_dedupe_points(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Each distinct row once, remembered across batches and restarts (RocksDB state)."""
    spark = stream.sparkSession
    distinct = stream.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    with session_conf(spark, **{"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        _run(distinct.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", out_dir))
    return spark.read.schema(schemas.EVENTS_SCHEMA).parquet(out_dir)


# ---------------------------------------------------------------- quarantine

def stream_quarantine(stream: DataFrame, usable_dir: str, quarantine_dir: str, checkpoint: str) -> DataFrame:
    """Usable rows to one folder, failing rows with their first reason to another."""
    spark = stream.sparkSession
    tagged = stream.select(*EVENT_COLUMNS).withColumn("reason", quarantine_reason())
    _run(tagged.where(F.col("reason").isNull()).drop("reason").writeStream.format("parquet")
         .option("checkpointLocation", f"{checkpoint}/usable").option("path", usable_dir))
    _run(tagged.where(F.col("reason").isNotNull()).writeStream.format("parquet")
         .option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_dir))
    return spark.read.schema(tagged.schema).parquet(quarantine_dir)


# ---------------------------------------------------------------- change points

def _watermark(spark: SparkSession, marks: str, before: int):
    """Latest time seen in the batches before one; marks cut off by a stop do not count."""
    complete = [f"{marks}/{name}" for name in fs.finished(spark, marks) if int(name.removeprefix("batch=")) < before]
    return spark.read.schema("max_ts timestamp").parquet(*complete).agg(F.max("max_ts")).first()[0] if complete else None


class _DayDetector:
    """foreachBatch handler: stage rows, then (re)detect days whose input is complete."""

    def __init__(self, spark: SparkSession, work_dir: str, out_dir: str, lateness_hours: int):
        self.spark = spark
        self.staging = f"{work_dir}/staging"
        self.marks = f"{work_dir}/watermarks"
        self.out_dir = out_dir
        self.lateness_hours = lateness_hours

    def staged(self) -> DataFrame:
        """All rows so far, in folders by day, so that detecting a day reads only that day."""
        return (self.spark.read.schema(schemas.EVENTS_SCHEMA)
                .option("basePath", self.staging).parquet(self.staging).select(*EVENT_COLUMNS))

    def staged_days(self, batch: str = "*") -> set[str]:
        """Days with rows in any batch, or in one, by the names of their folders."""
        return {name.removeprefix("ds=") for name in fs.matching(self.spark, f"{self.staging}/batch={batch}/ds=*")}

    def emitted_days(self) -> set[str]:
        return fs.finished(self.spark, f"{self.out_dir}/_days")

    def detect(self, days: list[str]) -> None:
        if not days:
            return
        pts = self.staged().where(F.col("ds").isin(days))
        found = Observation()
        result = change_points(pts).observe(found, F.collect_set("ds").alias("days"))
        with session_conf(self.spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            result.write.mode("overwrite").partitionBy("ds").parquet(self.out_dir)
        # a day without breaks writes no partition: replace its folder with an empty file
        written = set(found.get["days"])
        empty = self.spark.createDataFrame([], schemas.CHANGE_POINT_SCHEMA)
        for d in sorted(set(days) - written):
            write_day(empty, self.out_dir, d)
        for d in sorted(set(days) - self.emitted_days()):
            self.spark.createDataFrame([(d,)], "day string").write.mode("overwrite").parquet(f"{self.out_dir}/_days/{d}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(valid_point() & well_formed_day("ds")).select(*EVENT_COLUMNS)
        seen = Observation()
        rows.observe(seen, F.max(F.unix_micros("ts")).alias("latest")).write.mode("overwrite").partitionBy("ds").parquet(
            f"{self.staging}/batch={batch_id}")
        mark = self.spark.createDataFrame([(batch_id, seen.get["latest"])], "batch_id long, latest long")
        mark.select("batch_id", F.timestamp_micros("latest").alias("max_ts")).write.mode("overwrite").parquet(
            f"{self.marks}/batch={batch_id}")
        wm = _watermark(self.spark, self.marks, batch_id + 1)
        if wm is None:
            return
        emitted = self.emitted_days()
        touched = self.staged_days(str(batch_id))
        waiting = [(d,) for d in sorted(self.staged_days() - emitted)]
        closed = (self.spark.createDataFrame(waiting, "ds string")
                  .where(F.to_timestamp(F.date_add(F.to_date("ds"), 1))
                         + F.make_dt_interval(F.lit(0), F.lit(self.lateness_hours)) <= F.lit(wm)))
        ready = {r.ds for r in closed.collect()}
        self.detect(sorted(ready | (touched & emitted)))

    def finish(self) -> None:
        """At the end of the stream every staged day counts as complete."""
        self.detect(sorted(self.staged_days() - self.emitted_days()))


def stream_change_points(stream: DataFrame, out_dir: str, work_dir: str, checkpoint: str,
                         lateness_hours: int = 24) -> DataFrame:
    """Each day's change points, emitted once its input is complete (restated if rows arrive later)."""
    spark = stream.sparkSession
    handler = _DayDetector(spark, work_dir, out_dir, lateness_hours)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler))
    handler.finish()
    return read_days(spark, out_dir, handler.emitted_days())


# ---------------------------------------------------------------- late rows

class _LateRouter:
    """Routes rows whose day closed before their batch arrived to a late-data folder."""

    def __init__(self, spark: SparkSession, on_time_dir: str, late_dir: str, marks: str, lateness_hours: int):
        self.spark, self.on_time, self.late, self.marks = spark, on_time_dir, late_dir, marks
        self.lateness_hours = lateness_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wm = _watermark(self.spark, self.marks, batch_id)
        closes = (F.to_timestamp(F.date_add(F.try_to_date(F.col("ds"), "yyyy-MM-dd"), 1))
                  + F.make_dt_interval(F.lit(0), F.lit(self.lateness_hours)))
        late = F.coalesce(closes <= F.lit(wm), F.lit(False)) if wm is not None else F.lit(False)
        rows = batch.select(*EVENT_COLUMNS).withColumn("late", late & well_formed_day("ds"))
        rows.where(~F.col("late")).drop("late").write.mode("overwrite").parquet(f"{self.on_time}/batch={batch_id}")
        rows.where(F.col("late")).withColumn("watermark", F.lit(wm).cast("timestamp")).drop("late") \
            .write.mode("overwrite").parquet(f"{self.late}/batch={batch_id}")
        mx = batch.agg(F.max("ts")).first()[0]
        self.spark.createDataFrame([(batch_id, mx)], "batch_id long, max_ts timestamp").write.mode(
            "overwrite").parquet(f"{self.marks}/batch={batch_id}")


def stream_late_rows(stream: DataFrame, on_time_dir: str, late_dir: str, work_dir: str, checkpoint: str,
                     lateness_hours: int = 24) -> DataFrame:
    """Rows arriving after their day's window closed (event-time watermark plus lateness)."""
    spark = stream.sparkSession
    router = _LateRouter(spark, on_time_dir, late_dir, f"{work_dir}/watermarks", lateness_hours)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(router))
    schema = "user_id string, ts timestamp, value double, ds string, watermark timestamp, batch int"
    if not fs.exists(spark, late_dir):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", late_dir).parquet(late_dir)
