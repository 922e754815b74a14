"""Penalty studies and recovery of planted breaks.

All penalties of a study are evaluated in one pass: each series is streamed to
the kernel once and segmented under every penalty.  Matching detected to
planted breaks uses SQL higher-order functions on the short per-series break
arrays, so it stays in the JVM.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.operators.segmentation import breaks_by_penalty, smallest_penalty_for_budget
from levelshift.plans.detection import usable_points
from levelshift.sources.tables import metric_points, planted_breaks

SWEEP = (1.0, 10.0, 100.0, 1000.0, 10000.0)
CANDIDATES = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, 200.0, 500.0, 1000.0)
LADDER = tuple(10.0 * 2 ** i for i in range(41))
MATCH_WINDOW = 5
TRAIN_UNTIL = "2025-03-07"


def breaks_per_penalty(points: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Per examined series and penalty: the sorted interior break positions."""
    found = breaks_by_penalty(usable_points(points), penalties, ["user_id", "ds"])
    return found.select("ds", "user_id", "penalty", F.col("breaks").alias("detected"))


def penalty_sweep(points: DataFrame, penalties: Sequence[float] = SWEEP) -> DataFrame:
    """Per series and penalty, the number of breaks."""
    b = breaks_per_penalty(points, penalties)
    return b.select("ds", "user_id", "penalty", F.size("detected").cast("int").alias("breaks"))


def penalty_sweep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_sweep(metric_points(spark, tables_dir))


def penalty_for_break_budget(points: DataFrame, ladder: Sequence[float] = LADDER,
                             max_breaks: int = 1) -> DataFrame:
    """Per series, the smallest ladder penalty leaving at most ``max_breaks`` breaks."""
    r = smallest_penalty_for_budget(usable_points(points), ladder, max_breaks, ["user_id", "ds"])
    return r.select("ds", "user_id", "penalty", "breaks")


def penalty_for_break_budget_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_for_break_budget(metric_points(spark, tables_dir))


def matched_pairs(detected: F.Column, planted: F.Column, window: int = MATCH_WINDOW) -> F.Column:
    """Largest one-to-one matching of sorted positions with |b - p| <= window.

    Greedy over planted positions in order, each taking the first unused
    detected position not below p - window; optimal because every planted break
    accepts an interval of the same width.
    """
    def step(acc, p):
        j = acc["j"]
        rest = F.slice(detected, j + 1, F.greatest(F.size(detected) - j, F.lit(0)))
        k = j + F.size(F.filter(rest, lambda x: x < p - window))
        hit = (k < F.size(detected)) & (F.element_at(detected, k + 1) <= p + window)
        return F.struct(F.when(hit, k + 1).otherwise(k).alias("j"),
                        F.when(hit, acc["m"] + 1).otherwise(acc["m"]).alias("m"))

    init = F.struct(F.lit(0).alias("j"), F.lit(0).alias("m"))
    return F.aggregate(planted, init, step)["m"]


def labelled_series(planted: DataFrame) -> DataFrame:
    """Per labelled (user_id, ds): the sorted distinct planted break positions."""
    return (planted.select("user_id", "ds", "planted_index").distinct()
            .groupBy("user_id", "ds").agg(F.sort_array(F.collect_list("planted_index")).alias("planted")))


def match_counts(points: DataFrame, planted: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Per labelled series and penalty: planted, detected and matched counts.

    Labels meet the breaks, not the points: a join of points by series would
    bring all points of a long series to one task, which then ranks them too.
    """
    labels = labelled_series(planted)
    det = breaks_per_penalty(points, penalties)
    grid = labels.withColumn("penalty", F.explode(F.array(*[F.lit(float(p)) for p in penalties])))
    j = grid.join(det, ["user_id", "ds", "penalty"], "left").withColumn(
        "detected", F.coalesce("detected", F.array().cast("array<int>")))
    return j.select("ds", "user_id", "penalty",
                    F.size("planted").alias("n_planted"),
                    F.size("detected").alias("n_detected"),
                    matched_pairs(F.col("detected"), F.col("planted")).alias("n_matched"))


def detection_accuracy(points: DataFrame, planted: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per day: planted, detected and matched breaks of labelled series, precision and recall."""
    m = match_counts(points, planted, [penalty])
    agg = m.groupBy("ds").agg(F.sum("n_planted").cast("bigint").alias("planted"),
                              F.sum("n_detected").cast("bigint").alias("detected"),
                              F.sum("n_matched").cast("bigint").alias("matched"))
    return agg.select("ds", "planted", "detected", "matched",
                      F.when(F.col("detected") > 0, F.col("matched") / F.col("detected")).alias("precision"),
                      F.when(F.col("planted") > 0, F.col("matched") / F.col("planted")).alias("recall"))


def detection_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection_accuracy(metric_points(spark, tables_dir), planted_breaks(spark, tables_dir))


def tune_penalty(points: DataFrame, planted: DataFrame, candidates: Sequence[float] = CANDIDATES,
                 train_until: str = TRAIN_UNTIL) -> DataFrame:
    """The candidate penalty with the best F1 on training days, and its F1 on later days."""
    m = match_counts(points, planted, candidates).withColumn(
        "split", F.when(F.col("ds") <= train_until, "train").otherwise("test"))
    s = m.groupBy("penalty").agg(*[
        (2 * F.sum(F.when(F.col("split") == sp, F.col("n_matched")))
         / F.sum(F.when(F.col("split") == sp, F.col("n_planted") + F.col("n_detected")))).alias(f"{sp}_f1")
        for sp in ("train", "test")])
    return s.orderBy(F.col("train_f1").desc_nulls_last(), F.col("penalty")).limit(1).select(
        "penalty", "train_f1", "test_f1")


def tune_penalty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_penalty(metric_points(spark, tables_dir), planted_breaks(spark, tables_dir))
