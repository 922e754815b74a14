"""The synthetic generator: validation, bounds, reproducibility and distributions."""

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.plans import synthetic as S


def _settings(spark, rows):
    return spark.createDataFrame(rows, schemas.GEN_SETTINGS_SCHEMA)


def test_validation_reasons(spark):
    rows = [(1, "2025-03-01", 10, 23, 23, 0.5, 1, 7), (2, "2025-02-30", 10, 60, 240, 0.1, 40, 1),
            (3, "2025-03-01", 10, 22, 240, 0.1, 40, 1), (4, "2025-03-01", 10, 60, 59, 0.1, 40, 1),
            (5, "2025-03-01", 10, 60, 240, 1.5, 40, 1), (6, "2025-03-01", 10, 60, 240, 0.1, 0, 1),
            (7, "2025-03-01", 10, 60, 240, 0.1, 40, None), (8, None, None, 60, 240, 0.1, 40, 1)]
    got = {r.setting_id: (r.ok, r.reason) for r in S.validate_gen_settings(_settings(spark, rows)).collect()}
    assert got == {1: (True, None), 2: (False, "ds"), 3: (False, "min_points"), 4: (False, "max_points"),
                   5: (False, "skew_user_prob"), 6: (False, "skew_multiplier"), 7: (False, "seed"),
                   8: (False, "ds")}


def test_lengths_without_and_with_skew(spark):
    rows = [(1, "2025-03-01", 300, 60, 240, 0.0, 40, 3), (2, "2025-03-01", 300, 60, 240, 1.0, 40, 3)]
    got = S.gen_skewed_lengths(_settings(spark, rows)).select("setting_id", "n_points", "heavy").collect()
    plain = [r.n_points for r in got if r.setting_id == 1]
    heavy = [r.n_points for r in got if r.setting_id == 2]
    assert all(60 <= n <= 240 for n in plain) and not any(r.heavy for r in got if r.setting_id == 1)
    assert all(n % 40 == 0 and 2400 <= n <= 9600 for n in heavy)
    mean, sd = 150.0, math.sqrt((181 ** 2 - 1) / 12)
    assert abs(np.mean(plain) - mean) < 4 * sd / math.sqrt(len(plain))


def test_same_rows_under_any_partitioning(spark):
    rows = [(1, "2025-03-01", 40, 23, 80, 0.1, 3, 11)]
    a = S.gen_events(_settings(spark, rows), partitions=3)
    b = S.gen_events(_settings(spark, rows), partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_segments_bounds_and_share(spark):
    rows = [(1, "2025-03-01", 3000, 23, 200, 0.0, 1, 5)]
    st = _settings(spark, rows)
    segs = S.gen_segments(st).toPandas()
    lengths = {r.user_id: r.n_points for r in S.gen_skewed_lengths(st).collect()}
    for user, g in segs.groupby("user_id"):
        pos = g.sort_values("segment_no").break_pos.tolist()
        assert pos == sorted(set(pos)) and 1 <= len(pos) <= 3
        assert pos[0] >= 10 and pos[-1] <= lengths[user] - 11
    k = segs.groupby("user_id").size() + 1
    for kk in (2, 3, 4):
        share = (k == kk).mean()
        assert abs(share - 1 / 3) < 4 * math.sqrt((1 / 3) * (2 / 3) / len(k))


def test_values_have_unit_noise_around_segment_lines(spark):
    rows = [(1, "2025-03-01", 200, 100, 200, 0.0, 1, 9)]
    p = S.points(_settings(spark, rows)).toPandas()
    resid = []
    for _, g in p.groupby(["user_id", "segment_no"]):
        j = np.arange(len(g), dtype=float)
        y = g.sort_values("j_global").value.to_numpy()
        if len(y) < 3:
            resid.append(np.zeros(len(y)))   # a line through one or two points fits exactly
            continue
        coef = np.polyfit(j, y, 1)
        resid.append(y - np.polyval(coef, j))
    sd = np.concatenate(resid).std()
    assert abs(sd - 1.0) < 0.05
    assert (p.groupby("user_id").size() > 0).all()


def test_minute_stamps_wrap_within_the_day(spark):
    df = spark.createDataFrame([(1439,), (1440,), (0,)], "j int")
    got = [r.ts for r in df.select(S.minute_stamp(F.lit("2025-03-01"), F.col("j")).alias("ts")).collect()]
    assert got == [datetime.datetime(2025, 3, 1, 23, 59), datetime.datetime(2025, 3, 1, 0, 0),
                   datetime.datetime(2025, 3, 1, 0, 0)]


def test_user_ids_are_padded_not_truncated(spark):
    df = spark.createDataFrame([(0,), (42,), (1234567,)], "i int")
    got = [r.u for r in df.select(F.format_string("u%06d", F.col("i")).alias("u")).collect()]
    assert got == ["u000000", "u000042", "u1234567"]


def test_user_ids_cover_every_index_once(spark):
    rows = [(1, "2025-03-01", 25003, 23, 23, 0.0, 1, 1), (2, "2025-03-01", 1, 23, 23, 0.0, 1, 1),
            (3, "2025-03-01", 10000, 23, 23, 0.0, 1, 1)]
    u = S.gen_user_ids(_settings(spark, rows), partitions=7)
    got = {r.setting_id: (r.n, r.lo, r.hi, r.d) for r in
           u.groupBy("setting_id").agg(F.count("*").alias("n"), F.min("i").alias("lo"), F.max("i").alias("hi"),
                                       F.countDistinct("user_id").alias("d")).collect()}
    assert got == {1: (25003, 0, 25002, 25003), 2: (1, 0, 0, 1), 3: (10000, 0, 9999, 10000)}


def test_chunked_expansion_gives_the_same_rows(spark, monkeypatch):
    rows = [(1, "2025-03-01", 7, 23, 90, 0.2, 3, 5)]
    whole = S.gen_events(_settings(spark, rows)).collect()
    monkeypatch.setattr(S, "POINT_CHUNK", 7)
    monkeypatch.setattr(S, "USER_CHUNK", 2)
    chunked = S.gen_events(_settings(spark, rows), partitions=5).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, chunked))
