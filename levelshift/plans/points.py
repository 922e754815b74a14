"""Row-level views and profiles of metric_points: projection, day filter, validity,
repeats, late rows, series lengths, hot keys and approximate statistics.

Counts that need every stored row are computed with partial (map-side)
aggregation, so a hot user or day is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift.functions.validity import day_of, finite, valid_point, well_formed_day
from levelshift.operators.positions import positions
from levelshift.session import output_path
from levelshift.sources.tables import metric_points

EVENT_COLUMNS = ["user_id", "ts", "value", "ds"]


def project_events(points: DataFrame) -> DataFrame:
    """The four event columns, in order, every row unchanged."""
    return points.select(*EVENT_COLUMNS)


def project_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_events(metric_points(spark, tables_dir))


def parquet_scan_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """metric_points read with the fixed four-column schema (never inferred)."""
    return metric_points(spark, tables_dir)


def filter_day(points: DataFrame, ds: str) -> DataFrame:
    """Rows whose stored ds equals the given text exactly (pushed into the Parquet scan)."""
    return points.where(F.col("ds") == F.lit(ds))


def filter_day_report(spark: SparkSession, tables_dir: str, ds: str = "2025-03-05") -> DataFrame:
    return filter_day(metric_points(spark, tables_dir), ds)


def row_count(points: DataFrame) -> DataFrame:
    """One row: the number of stored rows."""
    return points.agg(F.count(F.lit(1)).alias("n"))


def row_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(metric_points(spark, tables_dir))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in no declared order (a limit the scan can stop early for)."""
    return df.limit(n)


def preview_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return preview(metric_points(spark, tables_dir), n)


def usable(points: DataFrame) -> DataFrame:
    return points.select(*EVENT_COLUMNS).where(valid_point())


def series_lengths(points: DataFrame) -> DataFrame:
    """Valid points per exact (user_id, ds) series; partial aggregation absorbs hot series."""
    return usable(points).groupBy("user_id", "ds").agg(F.count(F.lit(1)).alias("n_points"))


def min_length_filter(points: DataFrame, m: int = 10) -> DataFrame:
    """Valid points of series that have at least m of them.

    The lengths are aggregated per series (map-side combined) and joined back
    with a left semi join; adaptive execution splits the partition of a hot
    series on the large side instead of funnelling it into one task.
    """
    keep = series_lengths(points).where(F.col("n_points") >= m).select("user_id", "ds")
    return usable(points).join(keep, ["user_id", "ds"], "left_semi").select(*EVENT_COLUMNS)


def min_length_filter_report(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    return min_length_filter(metric_points(spark, tables_dir), m)


def order_series(points: DataFrame) -> DataFrame:
    """Position of every valid point within its series, ordered by ts then value.

    Positions are computed across tasks (see ``operators.positions``), so a hot
    series is numbered in pieces by several tasks rather than by one.
    """
    ranked = positions(usable(points), ["user_id", "ds"], ["ts", "value"], "pos", F.date_trunc("hour", "ts"))
    return ranked.select("user_id", "ds", "pos", "ts", "value")


def order_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_series(metric_points(spark, tables_dir))


def dedupe_points(points: DataFrame) -> DataFrame:
    """One row per distinct stored row (NULL equals NULL, NaN equals NaN, exact strings)."""
    return project_events(points).distinct()


def dedupe_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_points(metric_points(spark, tables_dir))


def late_points(points: DataFrame) -> DataFrame:
    """Rows filed under a real day other than the calendar day of their timestamp."""
    event_day = day_of("ts")
    return (points.where(F.col("ts").isNotNull() & well_formed_day("ds")
                         & (event_day != F.col("ds")))
            .select(*EVENT_COLUMNS, event_day.alias("event_day"),
                    F.date_diff(F.to_date("ds"), F.to_date(event_day)).cast("int").alias("days_late")))


def late_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_points(metric_points(spark, tables_dir))


def quarantine_reason() -> F.Column:
    """The first check a row fails, in order, or NULL for a usable row."""
    return (F.when(F.col("user_id").isNull(), "null_user")
            .when(F.col("ts").isNull(), "null_ts")
            .when(~well_formed_day("ds"), "bad_ds")
            .when(~finite("value"), "bad_value"))


def quarantine_bad_points(points: DataFrame) -> DataFrame:
    """Every row the daily detection cannot use, with the first reason it fails."""
    return (project_events(points).withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull()))


def write_quarantine(points: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantined rows with their reason to their own folder; return them read back."""
    bad = quarantine_bad_points(points)
    bad.write.mode("overwrite").parquet(out_dir)
    return points.sparkSession.read.schema(bad.schema).parquet(out_dir)


def quarantine_bad_points_report(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_path(spark, "quarantine_bad_points")
    return write_quarantine(metric_points(spark, tables_dir), out_dir)


def points_quality_report(points: DataFrame) -> DataFrame:
    """Per stored ds (NULL a group of its own): row counts by kind of problem.

    One aggregation groups identical rows (giving the repeat count), and a second
    rolls the groups up per day, each weighted by its multiplicity.
    """
    per_row = project_events(points).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")

    def count_if(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("bigint")

    late = (F.col("ts").isNotNull() & well_formed_day("ds") & (day_of("ts") != F.col("ds")))
    return per_row.groupBy("ds").agg(
        F.sum(c).cast("bigint").alias("rows"),
        count_if(F.col("user_id").isNull()).alias("null_user"),
        count_if(F.col("ts").isNull()).alias("null_ts"),
        count_if(~finite("value")).alias("bad_value"),
        count_if(~well_formed_day("ds")).alias("malformed_ds"),
        F.sum(c - 1).cast("bigint").alias("repeats"),
        count_if(late).alias("late"),
        count_if(valid_point()).alias("valid"),
    )


def points_quality_report_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_quality_report(metric_points(spark, tables_dir))


def lower_median_per_day(lengths: DataFrame) -> DataFrame:
    """Per ds, the ceil(m/2)-th smallest of its m series lengths, exactly.

    Lengths are first counted per (ds, length) - a histogram whose size is bounded
    by the number of distinct lengths, not of series - and a running count over
    it finds the median, so no task holds a day's list of series.
    """
    hist = lengths.groupBy("ds", "n_points").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("ds").orderBy("n_points").rowsBetween(Window.unboundedPreceding, 0)
    day = Window.partitionBy("ds")
    return (hist.withColumn("_cum", F.sum("_c").over(running))
            .withColumn("_m", F.sum("_c").over(day))
            .where(F.col("_cum") >= F.ceil(F.col("_m") / 2))
            .groupBy("ds").agg(F.min("n_points").cast("bigint").alias("median_len")))


def series_length_profile(points: DataFrame) -> DataFrame:
    """Per day: how many series, valid points, and how their lengths spread (skew)."""
    lengths = series_lengths(points)
    n = F.col("n_points")
    stats = lengths.groupBy("ds").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum(n).cast("bigint").alias("points"),
        F.min(n).cast("bigint").alias("min_len"),
        F.max(n).cast("bigint").alias("max_len"),
        F.count(F.when(n < 10, 1)).alias("short_series"))
    return (stats.join(lower_median_per_day(lengths), "ds")
            .select("ds", "series", "points", "min_len", "median_len", "max_len", "short_series",
                    (F.col("max_len") / F.col("points")).alias("top_share")))


def series_length_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_length_profile(metric_points(spark, tables_dir))


def top_series_by_length(points: DataFrame, k: int = 20) -> DataFrame:
    """The k longest series by valid points; ties by user_id then ds."""
    order = [F.col("n_points").desc(), F.col("user_id"), F.col("ds")]
    top = series_lengths(points).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user_id", "ds", "n_points")


def top_series_by_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_series_by_length(metric_points(spark, tables_dir))


def hot_key_share(points: DataFrame, k: int = 10) -> DataFrame:
    """The k user ids with most stored rows and their share of all rows.

    The total is a scalar subquery, so no row set is joined against it.
    """
    total = points.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col("user_id")]
    top = (points.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "rows",
                      (F.col("rows") / total).alias("share"))


def hot_key_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_key_share(metric_points(spark, tables_dir))


def value_profile(points: DataFrame) -> DataFrame:
    """Per series: count, mean, sample sd, extremes and time range of its valid values."""
    return usable(points).groupBy("user_id", "ds").agg(
        F.count(F.lit(1)).alias("n"),
        F.mean("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def value_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_profile(metric_points(spark, tables_dir))


def approx_distinct_users_per_day(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per stored day (all rows)."""
    return (points.where(F.col("ds").isNotNull()).groupBy("ds")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_distinct_users_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_day(metric_points(spark, tables_dir))


def approx_value_quantiles_per_day(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of valid values per day from a mergeable sketch."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (usable(points).groupBy("ds").agg(q.alias("q"))
            .select("ds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_value_quantiles_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_quantiles_per_day(metric_points(spark, tables_dir))


def approx_series_length_quantiles(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of series length per day, each a length that occurs."""
    q = F.percentile_approx("n_points", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (series_lengths(points).groupBy("ds").agg(q.alias("q"))
            .select("ds", *[F.col("q")[i].cast("bigint").alias(name)
                            for i, name in enumerate(["q25", "q50", "q75", "q99"])]))


def approx_series_length_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_series_length_quantiles(metric_points(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating what some of the queries above return, over
# the tables registered as views of their own names.  Tests compare against it.

_VALID = ("user_id IS NOT NULL AND ts IS NOT NULL AND ds IS NOT NULL AND value IS NOT NULL "
          "AND isfinite(value)")
_GOOD_DS = ("coalesce(regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL, false)")

ROW_COUNT_SQL = "SELECT count(*) AS n FROM metric_points"

FILTER_DAY_SQL = "SELECT user_id, ts, value, ds FROM metric_points WHERE ds = '2025-03-05'"

PROJECT_EVENTS_SQL = "SELECT user_id, ts, value, ds FROM metric_points"

DEDUPE_POINTS_SQL = "SELECT DISTINCT user_id, ts, value, ds FROM metric_points"

MIN_LENGTH_FILTER_SQL = f"""
WITH v AS (SELECT user_id, ts, value, ds FROM metric_points WHERE {_VALID})
SELECT user_id, ts, value, ds FROM v
WHERE (user_id, ds) IN (SELECT (user_id, ds) FROM v GROUP BY user_id, ds HAVING count(*) >= 10)
"""

LATE_POINTS_SQL = f"""
SELECT user_id, ts, value, ds, strftime(ts, '%Y-%m-%d') AS event_day,
       CAST(CAST(ds AS DATE) - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM metric_points
WHERE ts IS NOT NULL AND {_GOOD_DS} AND strftime(ts, '%Y-%m-%d') <> ds
"""

QUARANTINE_BAD_POINTS_SQL = f"""
SELECT * FROM (
  SELECT user_id, ts, value, ds,
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN ts IS NULL THEN 'null_ts'
              WHEN NOT {_GOOD_DS} THEN 'bad_ds'
              WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason
  FROM metric_points) WHERE reason IS NOT NULL
"""

POINTS_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT user_id, ts, value, ds, count(*) AS c FROM metric_points GROUP BY ALL)
SELECT ds, sum(c)::BIGINT AS rows,
       sum(CASE WHEN user_id IS NULL THEN c ELSE 0 END)::BIGINT AS null_user,
       sum(CASE WHEN ts IS NULL THEN c ELSE 0 END)::BIGINT AS null_ts,
       sum(CASE WHEN value IS NULL OR NOT isfinite(value) THEN c ELSE 0 END)::BIGINT AS bad_value,
       sum(CASE WHEN NOT {_GOOD_DS} THEN c ELSE 0 END)::BIGINT AS malformed_ds,
       sum(c - 1)::BIGINT AS repeats,
       sum(CASE WHEN ts IS NOT NULL AND {_GOOD_DS} AND strftime(ts, '%Y-%m-%d') <> ds THEN c ELSE 0 END)::BIGINT AS late,
       sum(CASE WHEN {_VALID} THEN c ELSE 0 END)::BIGINT AS valid
FROM g GROUP BY ds
"""

_LENGTHS = f"(SELECT user_id, ds, count(*) AS n_points FROM metric_points WHERE {_VALID} GROUP BY user_id, ds)"

SERIES_LENGTH_PROFILE_SQL = f"""
SELECT ds, count(*) AS series, sum(n_points)::BIGINT AS points, min(n_points)::BIGINT AS min_len,
       quantile_disc(n_points, 0.5)::BIGINT AS median_len, max(n_points)::BIGINT AS max_len,
       count(*) FILTER (WHERE n_points < 10) AS short_series,
       max(n_points) / sum(n_points) AS top_share
FROM {_LENGTHS} GROUP BY ds
"""

TOP_SERIES_BY_LENGTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, user_id, ds) AS INTEGER) AS rank,
       user_id, ds, n_points
FROM {_LENGTHS} ORDER BY n_points DESC, user_id, ds LIMIT 20
"""

HOT_KEY_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM metric_points) AS share
FROM (SELECT user_id, count(*) AS rows FROM metric_points WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY rows DESC, user_id LIMIT 10
"""

VALUE_PROFILE_SQL = f"""
SELECT user_id, ds, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min_value, max(value) AS max_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM metric_points WHERE {_VALID} GROUP BY user_id, ds
"""
