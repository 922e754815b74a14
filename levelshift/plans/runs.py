"""Reports over the scheduler's task_runs records, and their check against the stored breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.session import table_path
from levelshift.sources.tables import breaks_archive, task_runs

DAILY_DAG = "change_point_daily"
DETECT_TASK = "detect_change_points"
FAILED_STATES = ("failed", "up_for_retry", "upstream_failed")


def run_latest_state(runs: DataFrame) -> DataFrame:
    """Per (dag_id, task_id, ds): run_id, try_number and state of the greatest run_id."""
    latest = runs.groupBy("dag_id", "task_id", "ds").agg(
        F.max_by(F.struct("run_id", "try_number", "state"), "run_id").alias("r"))
    return latest.select("dag_id", "task_id", "ds", "r.run_id", "r.try_number", "r.state")


def run_latest_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_latest_state(task_runs(spark, tables_dir))


def days_to_rerun(runs: DataFrame, dag_id: str = DAILY_DAG, task_id: str = DETECT_TASK) -> DataFrame:
    """Days of the daily DAG whose latest detection try did not succeed (or never ran)."""
    daily = runs.where(F.col("dag_id") == dag_id)
    last = daily.groupBy("ds").agg(
        F.max_by(F.when(F.col("task_id") == task_id, F.col("state")),
                 F.when(F.col("task_id") == task_id, F.col("run_id"))).alias("last_state"),
        F.max(F.when(F.col("task_id") == task_id, F.col("run_id"))).alias("last_run"))
    return (last.where(F.col("last_run").isNull() | (F.col("last_state") != "success"))
            .select("ds", F.when(F.col("last_run").isNotNull(), F.col("last_state")).alias("last_state")))


def days_to_rerun_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_rerun(task_runs(spark, tables_dir))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per (dag_id, task_id): tries, failures, finished tries and their duration in seconds."""
    finished = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    secs = F.when(finished, F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1e6
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(F.col("state").isin(*FAILED_STATES), 1)).alias("failures"),
        F.count(F.when(finished, 1)).alias("finished"),
        F.mean(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"))


def run_duration_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_duration_stats(task_runs(spark, tables_dir))


def run_parameters(runs: DataFrame) -> DataFrame:
    """Penalty and model from each run's JSON conf; NULL when absent, unreadable or of another type."""
    conf = F.try_parse_json("conf")

    def value(key: str, kinds: tuple[str, ...], kind: str) -> F.Column:
        found = F.try_variant_get(conf, f"$.{key}", "variant")
        name = F.regexp_extract(F.schema_of_variant(found), "^[A-Z]+", 0)
        return F.when(name.isin(*kinds), F.try_variant_get(conf, f"$.{key}", kind)).alias(key)

    return runs.select("run_id", "ds", value("penalty", ("BIGINT", "DECIMAL", "DOUBLE"), "double"),
                       value("model", ("STRING",), "string"))


def run_parameters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_parameters(task_runs(spark, tables_dir))


def detection_run_audit(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Per day, whether all stored breaks carry the settings of the day's latest successful detection run.

    ``status`` is no_run (the day has no successful run), empty (nothing
    stored), stale (some stored breaks have other settings) or ok.  Rows
    appended twice to the archive count once.
    """
    detection = runs.where((F.col("dag_id") == DAILY_DAG) & (F.col("task_id") == DETECT_TASK))
    settings = F.struct("run_id", F.coalesce("penalty", F.lit(10.0)).alias("penalty"),
                        F.coalesce("model", F.lit("l2")).alias("model"))
    latest = run_parameters(detection.where("state = 'success'")).groupBy("ds").agg(F.max(settings).alias("run"))
    kinds = archive.distinct().groupBy("ds", "penalty", "model").agg(F.count(F.lit(1)).alias("n"))
    alike = (F.col("penalty") == F.col("run.penalty")) & (F.col("model") == F.col("run.model"))
    stored = (kinds.join(latest, "ds", "left").groupBy("ds")
              .agg(F.sum("n").alias("stored"), F.sum(F.when(alike, F.col("n")).otherwise(0)).alias("matching")))
    days = detection.select("ds").union(archive.select("ds")).distinct()
    status = (F.when(F.col("run_id").isNull(), "no_run").when(F.col("stored") == 0, "empty")
              .when(F.col("matching") < F.col("stored"), "stale").otherwise("ok"))
    return (days.join(latest, "ds", "left").join(stored, "ds", "left")
            .select("ds", "run.run_id", "run.penalty", "run.model", F.coalesce("stored", F.lit(0)).alias("stored"),
                    F.coalesce("matching", F.lit(0)).alias("matching"))
            .withColumn("status", status))


def detection_run_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection_run_audit(task_runs(spark, tables_dir),
                               breaks_archive(spark, table_path(tables_dir, "breaks_archive")))


# Plain SQL (DuckDB dialect) stating what the reports above return.

RUN_LATEST_STATE_SQL = """
SELECT dag_id, task_id, ds, arg_max(run_id, run_id) AS run_id, arg_max(try_number, run_id) AS try_number,
       arg_max(state, run_id) AS state
FROM task_runs GROUP BY dag_id, task_id, ds
"""

DAYS_TO_RERUN_SQL = """
WITH d AS (SELECT DISTINCT ds FROM task_runs WHERE dag_id = 'change_point_daily'),
     l AS (SELECT ds, arg_max(state, run_id) AS last_state FROM task_runs
           WHERE dag_id = 'change_point_daily' AND task_id = 'detect_change_points' GROUP BY ds)
SELECT d.ds, l.last_state FROM d LEFT JOIN l USING (ds)
WHERE l.last_state IS NULL OR l.last_state <> 'success'
"""

RUN_DURATION_STATS_SQL = """
SELECT dag_id, task_id, count(*) AS tries,
       count(*) FILTER (WHERE state IN ('failed', 'up_for_retry', 'upstream_failed')) AS failures,
       count(*) FILTER (WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL) AS finished,
       avg(epoch(end_ts) - epoch(start_ts)) AS mean_seconds,
       max(epoch(end_ts) - epoch(start_ts)) AS max_seconds
FROM task_runs GROUP BY dag_id, task_id
"""

DETECTION_RUN_AUDIT_SQL = """
WITH d AS (SELECT * FROM task_runs WHERE dag_id = 'change_point_daily' AND task_id = 'detect_change_points'),
     r AS (SELECT ds, max(run_id) AS run_id FROM d WHERE state = 'success' GROUP BY ds),
     p AS (SELECT r.ds, r.run_id,
                  CASE WHEN json_type(conf, '$.penalty') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN CAST(conf ->> '$.penalty' AS DOUBLE) ELSE 10.0 END AS penalty,
                  CASE WHEN json_type(conf, '$.model') = 'VARCHAR' THEN conf ->> '$.model' ELSE 'l2' END AS model
           FROM r JOIN d USING (run_id)),
     a AS (SELECT DISTINCT * FROM breaks_archive),
     s AS (SELECT a.ds, count(*) AS stored, count(*) FILTER (WHERE a.penalty = p.penalty AND a.model = p.model) AS matching
           FROM a LEFT JOIN p USING (ds) GROUP BY a.ds),
     k AS (SELECT ds FROM d UNION SELECT ds FROM a)
SELECT k.ds, p.run_id, p.penalty, p.model, coalesce(stored, 0) AS stored, coalesce(matching, 0) AS matching,
       CASE WHEN p.run_id IS NULL THEN 'no_run' WHEN coalesce(stored, 0) = 0 THEN 'empty'
            WHEN matching < stored THEN 'stale' ELSE 'ok' END AS status
FROM k LEFT JOIN p USING (ds) LEFT JOIN s USING (ds)
"""
