"""Change-point detection over metric_points and the reports derived from it.

Every query here starts from the usable points (key, time and day present, value
finite), treats one exact (user_id, ds) as a series ordered by ts then value, and
segments it with the PELT kernel (l2 cost, penalty 10, ends on multiples of 5,
segments of at least 2 points, series under 10 points skipped) unless stated.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift.functions.validity import day_of, finite, valid_point
from levelshift.operators.segmentation import breaks_from_segments, first_alerts, segment_series
from levelshift.operators.shared_search import SPAN, shared_breaks
from levelshift.sources.tables import metric_points

SERIES = ("user_id", "ds")
OUTPUT = ["ds", "user_id", "change_point_ts", "cp_index", "segment_id", "model", "penalty"]


def usable_points(points: DataFrame) -> DataFrame:
    """Rows a series can use: non-NULL user_id, ts and ds and a finite value."""
    return points.select("user_id", "ts", "value", "ds").where(valid_point())


def detect_segments(points: DataFrame, *, penalty: float = 10.0, model: str = "l2", jump: int = 5,
                    prune: bool = True, keys: Sequence[str] = SERIES,
                    partitions: int | None = None) -> DataFrame:
    """Segments of every series of the usable points (see ``segment_series``)."""
    return segment_series(usable_points(points), keys, model=model, penalties=[penalty],
                          jump=jump, prune=prune, partitions=partitions)


def change_points(points: DataFrame, *, penalty: float = 10.0, model: str = "l2", jump: int = 5,
                  prune: bool = True, partitions: int | None = None) -> DataFrame:
    """One row per interior break of every (user_id, ds) series.

    With the ``rbf`` cost, whose search needs many numbers per block, a series is
    searched span by span; its kernel width is that of 257 of its quantiles.
    """
    if model == "rbf" and jump > 1 and prune:
        return _shared_change_points(points, penalty, model, jump)
    segs = detect_segments(points, penalty=penalty, model=model, jump=jump, prune=prune,
                           partitions=partitions)
    return breaks_from_segments(segs, SERIES).select(*OUTPUT)


def _shared_change_points(points: DataFrame, penalty: float, model: str, jump: int) -> DataFrame:
    found = shared_breaks(usable_points(points), SERIES, model=model, penalty=penalty, jump=jump)
    breaks = found.select(*SERIES, F.explode(F.arrays_zip("breaks", "times")).alias("b"))
    in_series = Window.partitionBy(*SERIES).orderBy("cp_index")
    return breaks.select(*SERIES, F.timestamp_micros("b.times").alias("change_point_ts"), F.col("b.breaks").cast("int").alias("cp_index")).select(
        "ds", "user_id", "change_point_ts", "cp_index", F.row_number().over(in_series).alias("segment_id"),
        F.lit(model).alias("model"), F.lit(float(penalty)).alias("penalty"))


def change_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks of every series, l2 cost with penalty 10."""
    return change_points(metric_points(spark, tables_dir))


def change_points_l1_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks with the absolute-deviation (median) segment cost, penalty 10."""
    return change_points(metric_points(spark, tables_dir), model="l1")


def change_points_normal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks with the Gaussian log-likelihood cost, which also reacts to variance shifts."""
    return change_points(metric_points(spark, tables_dir), model="normal")


def change_points_rbf_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks with the Gaussian-kernel cost, which reacts to changes in distribution."""
    return change_points(metric_points(spark, tables_dir), model="rbf")


def change_points_fine_grid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks allowed at every position instead of only multiples of 5."""
    return change_points(metric_points(spark, tables_dir), jump=1)


def change_points_exhaustive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks at the exact optimum on the grid: no candidate start is ever discarded."""
    return change_points(metric_points(spark, tables_dir), prune=False)


def change_points_whole_span(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Breaks per user with all of a user's points as one series, whatever their stored day, even none."""
    usable = points.select("user_id", "ts", "value").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & finite("value"))
    segs = segment_series(usable, ["user_id"], penalties=[penalty])
    return breaks_from_segments(segs, ["user_id"]).select(
        "user_id", "change_point_ts", "cp_index", "segment_id", "model", "penalty")


def change_points_whole_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points_whole_span(metric_points(spark, tables_dir))


def hot_series_detection_plan(points: DataFrame, size: int = 1440, penalty: float = 10.0, span: int = SPAN) -> DataFrame:
    """Every series in pieces of ``size`` points, each with the breaks that the unsplit search has there.

    The search over a long series is shared by several tasks, ``span`` blocks of
    five points each (see ``operators.shared_search``).  Neither number moves,
    adds or loses a break.  Series under 10 points are left out.
    """
    found = shared_breaks(usable_points(points), SERIES, penalty=penalty, span=span)
    piece = F.floor((F.col("b") - 1) / size).cast("int") + 1
    breaks = (found.select(*SERIES, F.explode("breaks").alias("b")).groupBy(*SERIES, piece.alias("piece_no"))
              .agg(F.array_sort(F.collect_list(F.col("b").cast("int"))).alias("breaks")))
    pieces = found.where(F.col("points").isNotNull()).select(
        *SERIES, F.col("points").cast("int").alias("points"), F.explode(F.sequence(F.lit(1), F.ceil(F.col("points") / size).cast("int"))).alias("piece_no"))
    return pieces.join(breaks, [*SERIES, "piece_no"], "left").select(
        "ds", "user_id", "piece_no", ((F.col("piece_no") - 1) * size).alias("start_pos"), F.least(F.col("piece_no") * size, F.col("points")).alias("end_pos"),
        F.coalesce("breaks", F.array().cast("array<int>")).alias("breaks"))


def hot_series_detection_plan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_series_detection_plan(metric_points(spark, tables_dir))


def change_points_by_event_day(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Breaks with every point filed under the calendar day of its own timestamp.

    Late rows move back to the day they belong to, so that day is restated with
    them; the stored ds (even NULL or malformed) no longer matters.
    """
    pts = (points.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
           .withColumn("ds", day_of("ts")))
    return change_points(pts, penalty=penalty)


def change_points_by_event_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points_by_event_day(metric_points(spark, tables_dir))


def series_breakpoints(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per examined series, its segment ends, the last being the series length."""
    segs = detect_segments(points, penalty=penalty)
    return (segs.groupBy("ds", "user_id")
            .agg(F.first("n_points").alias("n_points"),
                 F.sort_array(F.collect_list("end_pos")).alias("ends")))


def series_breakpoints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_breakpoints(metric_points(spark, tables_dir))


def segment_stats(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Every detected segment: span, length, first and last time, mean and spread."""
    segs = detect_segments(points, penalty=penalty)
    return segs.select("ds", "user_id", "segment_no", "start_pos", "end_pos", "n",
                       "start_ts", "end_ts", "mean", "sd")


def segment_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_stats(metric_points(spark, tables_dir))


def shift_sizes_from_segments(segs: DataFrame) -> DataFrame:
    """Mean before, mean after and the jump at every break, from segment rows."""
    w = Window.partitionBy("ds", "user_id").orderBy("segment_no")
    return (segs.withColumn("mean_after", F.lead("mean").over(w))
            .where(F.col("end_pos") < F.col("n_points"))
            .select("ds", "user_id", F.col("end_pos").alias("cp_index"),
                    F.col("end_ts").alias("change_point_ts"),
                    F.col("mean").alias("mean_before"), "mean_after",
                    (F.col("mean_after") - F.col("mean")).alias("shift")))


def shift_sizes(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    return shift_sizes_from_segments(detect_segments(points, penalty=penalty))


def shift_sizes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_sizes(metric_points(spark, tables_dir))


def top_shifts(points: DataFrame, k: int = 100, penalty: float = 10.0) -> DataFrame:
    """The k breaks with the largest absolute mean shift over all days."""
    shifts = shift_sizes(points, penalty)
    order = [F.abs("shift").desc(), F.col("ds"), F.col("user_id"), F.col("cp_index")]
    top = shifts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "ds", "user_id", "cp_index", "shift")


def top_shifts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_shifts(metric_points(spark, tables_dir))


def shared_shift_hours(points: DataFrame, penalty: float = 10.0, min_points: int = 10) -> DataFrame:
    """Per clock hour, how many of the users reporting in it shift level, and which way.

    Many users shifting in one hour point to a common cause.  A user counts once
    in each column, and in both ``up`` and ``down`` if levels moved both ways.
    Only series long enough to be examined count.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    hourly = usable_points(points).groupBy("user_id", "ds", hour).agg(F.count(F.lit(1)).alias("n"))
    length = F.sum("n").over(Window.partitionBy("user_id", "ds"))
    active = hourly.withColumn("length", length).where(F.col("length") >= min_points)
    shifts = shift_sizes(points, penalty).select(
        F.date_trunc("hour", "change_point_ts").alias("hour"), "user_id", F.lit(True).alias("shifted"),
        (F.col("shift") > 0).alias("up"), (F.col("shift") < 0).alias("down"))
    marks = ["shifted", "up", "down"]
    users = (active.select("hour", "user_id", *[F.lit(False).alias(m) for m in marks]).unionByName(shifts)
             .groupBy("hour", "user_id").agg(*[F.bool_or(m).alias(m) for m in marks]))
    counts = users.groupBy("hour").agg(F.count(F.lit(1)).alias("active"), *[F.count_if(m).alias(m) for m in marks])
    return counts.withColumn("share", F.col("shifted") / F.col("active"))


def shared_shift_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_shift_hours(metric_points(spark, tables_dir))


def first_shift_alerts(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per series, the earliest point at which detection on what had arrived by then reports a shift.

    Later points do not change an alert, so detection over the whole series may
    no longer show the break.  Series that never alert have no row.
    """
    alerts = first_alerts(usable_points(points), penalty=penalty)
    return alerts.select("ds", "user_id", "seen", "alert_ts", "cp_index", "change_point_ts")


def first_shift_alerts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_shift_alerts(metric_points(spark, tables_dir))


def per_series_breaks(segs: DataFrame) -> DataFrame:
    """Break count per examined series (segments minus one)."""
    return segs.groupBy("ds", "user_id").agg((F.count("*") - 1).cast("int").alias("k"))


def daily_break_summary(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per day: series, examined (>= 10 points), changed (>= 1 break), breaks, max_breaks."""
    usable = usable_points(points)
    series = usable.groupBy("ds").agg(F.countDistinct("user_id").alias("series"))
    k = per_series_breaks(detect_segments(points, penalty=penalty))
    per_day = k.groupBy("ds").agg(
        F.count("*").alias("examined"),
        F.count(F.when(F.col("k") > 0, 1)).alias("changed"),
        F.sum("k").cast("bigint").alias("breaks"),
        F.max("k").alias("max_breaks"))
    return (series.join(per_day, "ds", "left")
            .select("ds", "series",
                    F.coalesce("examined", F.lit(0)).cast("bigint").alias("examined"),
                    F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
                    F.coalesce("breaks", F.lit(0)).cast("bigint").alias("breaks"),
                    F.coalesce("max_breaks", F.lit(0)).cast("int").alias("max_breaks")))


def daily_break_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_break_summary(metric_points(spark, tables_dir))


def breaks_per_series_histogram(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per day and break count k, how many examined series have exactly k breaks."""
    k = per_series_breaks(detect_segments(points, penalty=penalty))
    return k.groupBy("ds", "k").agg(F.count("*").alias("series"))


def breaks_per_series_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks_per_series_histogram(metric_points(spark, tables_dir))


def segmentation_objective(points: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per examined series: total l2 segment cost and cost plus penalty per break."""
    segs = detect_segments(points, penalty=penalty)
    return (segs.groupBy("ds", "user_id")
            .agg(F.first("n_points").alias("n_points"),
                 (F.count("*") - 1).cast("int").alias("breaks"),
                 F.sum("cost").alias("cost"))
            .withColumn("objective", F.col("cost") + F.lit(float(penalty)) * F.col("breaks")))


def segmentation_objective_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation_objective(metric_points(spark, tables_dir))
