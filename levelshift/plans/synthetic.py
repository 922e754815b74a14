"""Reproducible, deliberately skewed synthetic event tables, built from parameter sets.

Each valid gen_settings row describes one day: `users` series named u000000,
u000001, ...; a length per user uniform on [min_points, max_points], multiplied
by skew_multiplier for a random share skew_user_prob of heavy users; 2 to 4
segments at distinct random positions at least 10 points from either end; each
segment a level, a mild trend and unit Gaussian noise; point j stamped at the
day's midnight plus (j mod 1440) minutes.

The plan is column expressions only.  User rows are spread over partitions
before points are exploded from them, so a heavy user or a large setting does
not pin the work to the task that read the settings row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.functions.random import normal, uniform
from levelshift.functions.validity import well_formed_day
from levelshift.session import output_path
from levelshift.sources.tables import gen_settings

SETTING_COLUMNS = ["setting_id", "ds", "users", "min_points", "max_points", "skew_user_prob",
                   "skew_multiplier", "seed"]
MIN_POINTS_FLOOR = 23   # three distinct breaks in [10, n - 11] need n >= 23
USER_CHUNK = 10_000     # users expanded together from one row
POINT_CHUNK = 100_000   # points of one series expanded together from one row


def setting_reason() -> F.Column:
    """The first failed check of a parameter set, or NULL when it may run."""
    c = F.col
    checks = [
        ("ds", well_formed_day("ds")),
        ("users", c("users").isNotNull() & (c("users") >= 1)),
        ("min_points", c("min_points").isNotNull() & (c("min_points") >= MIN_POINTS_FLOOR)),
        ("max_points", c("max_points").isNotNull() & (c("max_points") >= c("min_points"))),
        ("skew_user_prob", c("skew_user_prob").isNotNull() & (c("skew_user_prob") >= 0)
         & (c("skew_user_prob") <= 1)),
        ("skew_multiplier", c("skew_multiplier").isNotNull() & (c("skew_multiplier") >= 1)),
        ("seed", c("seed").isNotNull()),
    ]
    expr = None
    for name, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def validate_gen_settings(settings: DataFrame) -> DataFrame:
    """setting_id, ok, reason (first failed check) for every parameter set."""
    return (settings.withColumn("reason", setting_reason())
            .select("setting_id", F.col("reason").isNull().alias("ok"), "reason"))


def valid_settings(settings: DataFrame) -> DataFrame:
    return settings.where(setting_reason().isNull()).select(*SETTING_COLUMNS)


def gen_user_ids(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (valid setting, i): user_id 'u' + i zero-padded to at least 6 digits.

    Users are made in two steps: a setting becomes chunks of USER_CHUNK users,
    the chunks are spread over tasks, and each task expands its chunks, so no
    single row or task ever holds a large setting's whole user list.
    """
    spark = settings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_chunk = ((F.col("users") - 1) / USER_CHUNK).cast("int")
    chunks = (valid_settings(settings)
              .select(*SETTING_COLUMNS, F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk"))
              .repartition(n, "setting_id", "chunk"))
    first = F.col("chunk") * USER_CHUNK
    last = F.least(F.col("users"), first + USER_CHUNK) - 1
    users = chunks.select(*SETTING_COLUMNS, F.explode(F.sequence(first, last)).alias("i"))
    return users.withColumn("user_id", F.format_string("u%06d", F.col("i")))


def gen_skewed_lengths(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per user: a uniform base length, times skew_multiplier for heavy users."""
    u = gen_user_ids(settings, partitions)
    span = F.col("max_points") - F.col("min_points") + 1
    base = F.col("min_points") + F.floor(uniform("seed", "length", "i") * span).cast("int")
    heavy = uniform("seed", "heavy", "i") < F.col("skew_user_prob")
    return (u.withColumn("heavy", heavy)
            .withColumn("n_points", F.when(F.col("heavy"), base * F.col("skew_multiplier"))
                        .otherwise(base).cast("int")))


def _breaks(n: F.Column) -> F.Column:
    """k - 1 distinct sorted positions in [10, n - 11], drawn without replacement."""
    m = n - 20
    a = F.floor(uniform("seed", "break1", "i") * m)
    b0 = F.floor(uniform("seed", "break2", "i") * (m - 1))
    b = b0 + F.when(b0 >= a, 1).otherwise(0)
    lo, hi = F.least(a, b), F.greatest(a, b)
    c0 = F.floor(uniform("seed", "break3", "i") * (m - 2))
    c1 = c0 + F.when(c0 >= lo, 1).otherwise(0)
    c = c1 + F.when(c1 >= hi, 1).otherwise(0)
    k = F.lit(2) + F.floor(uniform("seed", "segments", "i") * 3).cast("int")
    picks = F.array((a + 10).cast("int"), (b + 10).cast("int"), (c + 10).cast("int"))
    return F.array_sort(F.slice(picks, 1, k - 1))


def user_plans(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per user: length, sorted break positions, and per-segment level and slope arrays."""
    u = gen_skewed_lengths(settings, partitions).withColumn("breaks", _breaks(F.col("n_points")))
    segs = F.sequence(F.lit(1), F.size("breaks") + 1)
    base = normal("seed", "base", "i")
    level = lambda s: (base + normal("seed", "level", "i", s, sd=2.0)
                       + s * normal("seed", "trend_step", "i", s, mean=0.2, sd=0.3))
    slope = lambda s: normal("seed", "slope", "i", s, sd=0.02)
    return (u.withColumn("levels", F.transform(segs, level))
            .withColumn("slopes", F.transform(segs, slope)))


def gen_segments(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per planted break: setting_id, user_id, segment_no, break_pos."""
    u = user_plans(settings, partitions)
    return u.select("setting_id", "user_id",
                    F.posexplode("breaks").alias("p", "break_pos")).select(
        "setting_id", "user_id", (F.col("p") + 1).cast("int").alias("segment_no"), "break_pos")


def points(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every generated point with its segment number, in-segment index and value."""
    spark = settings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    u = user_plans(settings, partitions)
    # a long series is cut into chunks of POINT_CHUNK points expanded by different tasks
    last_chunk = ((F.col("n_points") - 1) / POINT_CHUNK).cast("int")
    c = (u.select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
         .repartition(n, "setting_id", "i", "_chunk"))
    first = F.col("_chunk") * POINT_CHUNK
    last = F.least(F.col("n_points"), first + POINT_CHUNK) - 1
    p = c.select("*", F.explode(F.sequence(first, last)).alias("j_global"))
    before = F.filter("breaks", lambda b: b <= F.col("j_global"))
    seg = F.size(before) + 1
    start = F.coalesce(F.array_max(before), F.lit(0))
    j = (F.col("j_global") - start).cast("double")
    value = (F.element_at("levels", seg) + F.element_at("slopes", seg) * j
             + normal("seed", "noise", "i", "j_global"))
    return p.select("setting_id", "user_id", "i", F.col("j_global").cast("int").alias("j_global"),
                    seg.alias("segment_no"), value.alias("value"), "ds")


def gen_series_values(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    return points(settings, partitions).select("setting_id", "user_id", "j_global", "value")


def minute_stamp(ds: F.Column, j: F.Column) -> F.Column:
    """Midnight of day ds (zone-less) plus (j mod 1440) minutes."""
    midnight = F.to_timestamp_ntz(ds, F.lit("yyyy-MM-dd"))
    return F.timestamp_add("MINUTE", F.pmod(j, F.lit(1440)), midnight)


def gen_minute_timestamps(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    p = points(settings, partitions)
    return p.select("setting_id", "user_id", "j_global",
                    minute_stamp(F.col("ds"), F.col("j_global")).alias("ts"), "ds")


def gen_events(settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The (setting_id, user_id, ts, value, ds) events of every valid setting."""
    p = points(settings, partitions)
    return p.select("setting_id", "user_id",
                    minute_stamp(F.col("ds"), F.col("j_global")).alias("ts"), "value", "ds")


def validate_gen_settings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_gen_settings(gen_settings(spark, tables_dir))


def gen_user_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_user_ids(gen_settings(spark, tables_dir)).select("setting_id", "i", "user_id")


def gen_skewed_lengths_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_skewed_lengths(gen_settings(spark, tables_dir)).select(
        "setting_id", "user_id", "n_points", "heavy")


def gen_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_segments(gen_settings(spark, tables_dir))


def gen_series_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_series_values(gen_settings(spark, tables_dir))


def gen_minute_timestamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_minute_timestamps(gen_settings(spark, tables_dir))


def gen_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen_events(gen_settings(spark, tables_dir))


def write_events(events: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> None:
    """Parquet with zone-less microsecond timestamps and no index column."""
    w = events.withColumn("ts", F.col("ts").cast("timestamp_ntz")).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out_dir)


def generate_events_from_settings(settings: DataFrame, out_dir: str) -> DataFrame:
    """Generate every valid setting's day and store them as one events table."""
    write_events(gen_events(settings), out_dir, ["setting_id"])
    return settings.sparkSession.read.parquet(out_dir)


def generate_events_from_settings_report(spark: SparkSession, tables_dir: str,
                                         out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_path(spark, "generated_events")
    return generate_events_from_settings(gen_settings(spark, tables_dir), out_dir)


# Plain SQL (DuckDB dialect) stating which parameter sets may run.
VALIDATE_GEN_SETTINGS_SQL = """
SELECT setting_id, reason IS NULL AS ok, reason FROM (
  SELECT setting_id,
    CASE WHEN NOT coalesce(regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(ds, '%Y-%m-%d') IS NOT NULL, false) THEN 'ds'
         WHEN users IS NULL OR users < 1 THEN 'users'
         WHEN min_points IS NULL OR min_points < 23 THEN 'min_points'
         WHEN max_points IS NULL OR max_points < min_points THEN 'max_points'
         WHEN skew_user_prob IS NULL OR skew_user_prob < 0 OR skew_user_prob > 1 THEN 'skew_user_prob'
         WHEN skew_multiplier IS NULL OR skew_multiplier < 1 THEN 'skew_multiplier'
         WHEN seed IS NULL THEN 'seed' END AS reason
  FROM gen_settings)
"""
