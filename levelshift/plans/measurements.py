"""Clean measurements, and what shift detection does not report about them: gaps and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift.functions.validity import day_of, finite
from levelshift.operators.positions import positions
from levelshift.plans.detection import detect_segments, segment_stats
from levelshift.plans.points import EVENT_COLUMNS, usable
from levelshift.session import output_path, stored, work_path
from levelshift.sources.tables import metric_points

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Seconds between two measurements of a user beyond which some are missing.
REPORT_EVERY = 60
#: Standard deviations from its segment's mean at which a measurement is a spike.
SPIKE = 3.0
POSITIONS_TOGETHER = 1_000


def clean_points(points: DataFrame) -> DataFrame:
    """One row per measurement, under the trimmed lower-case user id and the day of its own time.

    Rows without a user, a time or a finite value are dropped.  Cleaning the
    result again changes nothing.
    """
    user = F.translate(F.regexp_replace("user_id", r"^[ \t\r\n]+|[ \t\r\n]+$", ""), CAPITALS, SMALL)
    named = points.where(F.col("ts").isNotNull() & finite("value")).select(user.alias("user_id"), "ts", "value")
    return named.where(F.col("user_id") != "").distinct().withColumn("ds", day_of("ts")).select(*EVENT_COLUMNS)


def clean_points_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean table, written as Parquet and read back."""
    out_dir = out_dir or output_path(spark, "clean_points")
    clean_points(metric_points(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def reporting_gaps(clean: DataFrame, seconds: int = REPORT_EVERY) -> DataFrame:
    """Stretches of over ``seconds`` between two successive times of a user.

    Times are compared within each user and hour, and the hours' first and last
    times with each other, so a user with very many rows is shared by many tasks.
    """
    times = clean.select("user_id", "ts", F.date_trunc("hour", "ts").alias("hour"))
    inside = times.withColumn("next_ts", F.lead("ts").over(Window.partitionBy("user_id", "hour").orderBy("ts")))
    hours = times.groupBy("user_id", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("ts"))
    between = hours.withColumn("next_ts", F.lead("first").over(Window.partitionBy("user_id").orderBy("hour")))
    steps = inside.select("user_id", "ts", "next_ts").union(between.select("user_id", "ts", "next_ts"))
    length = (F.unix_micros("next_ts") - F.unix_micros("ts")) / 1e6
    return steps.where(length > seconds).select("user_id", F.col("ts").alias("last_ts"), "next_ts", length.alias("seconds"))


def reporting_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_gaps(clean_points(metric_points(spark, tables_dir)))


def spike_points(points: DataFrame, limit: float = SPIKE) -> DataFrame:
    """Valid points further than ``limit`` standard deviations from the mean of their own segment."""
    placed = positions(usable(points), ["user_id", "ds"], ["ts", "value"], "pos", F.date_trunc("hour", "ts"))
    together = F.lit(POSITIONS_TOGETHER)
    first, last = F.floor(F.col("start_pos") / together), F.floor((F.col("end_pos") - 1) / together)
    segments = segment_stats(points).where("sd > 0").select(
        "user_id", "ds", "segment_no", "start_pos", "end_pos", "mean", "sd", F.explode(F.sequence(first, last)).alias("part"))
    own = placed.withColumn("part", F.floor(F.col("pos") / together)).join(segments, ["user_id", "ds", "part"])
    score = (F.col("value") - F.col("mean")) / F.col("sd")
    return (own.where((F.col("pos") >= F.col("start_pos")) & (F.col("pos") < F.col("end_pos")) & (F.abs(score) > limit))
            .select("ds", "user_id", "pos", "ts", "value", "segment_no", score.alias("score")))


def spike_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spike_points(metric_points(spark, tables_dir))


def level_forecasts(clean: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each user's next reporting day, forecast from the level after its last shift and from the day's plain mean.

    ``actual`` is the mean of the next day with enough points, however far off;
    a user's last day is still open.  Days under 10 points neither give nor meet
    a forecast.
    """
    segments = detect_segments(clean, penalty=penalty)
    whole = F.when(F.count(F.lit(1)) == 1, F.max("mean")).otherwise(F.sum(F.col("mean") * F.col("n")) / F.sum("n"))
    days = segments.groupBy("ds", "user_id").agg(F.max_by("mean", "segment_no").alias("level_forecast"), whole.alias("mean_forecast"))
    coming = Window.partitionBy("user_id").orderBy("ds")
    met = days.withColumns({"next_ds": F.lead("ds").over(coming), "actual": F.lead("mean_forecast").over(coming)})
    return met.select("ds", "user_id", "level_forecast", "mean_forecast", "next_ds", "actual",
                      *[F.abs(F.col(f"{name}_forecast") - F.col("actual")).alias(f"{name}_error") for name in ("level", "mean")])


def level_forecasts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts from the clean table, which is stored first: detection reads it twice."""
    clean = clean_points(metric_points(spark, tables_dir))
    return level_forecasts(stored(clean, work_path(spark, "level-forecasts", unique=True)))
