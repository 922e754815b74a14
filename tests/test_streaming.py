"""Streaming jobs over several files and a restart, against the batch queries on the same rows."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from levelshift.plans import jobs, points
from levelshift.streaming import jobs as S
from levelshift.streaming import reports


def _split(spark, tables, folder, parts=3):
    """Write metric_points as several files; return the first ones' folder and the last file's rows."""
    table = pq.read_table(os.path.join(tables, "metric_points.parquet"))
    idx = np.arange(table.num_rows)
    chunks = [table.take(idx[i::parts]) for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks[:-1]):
        pq.write_table(c, os.path.join(folder, f"part-{i}.parquet"))
    return chunks[-1]


def _set(df):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and v != v:
            return (1, "")
        return (2, repr(v))
    return sorted((tuple(key(v) for v in r) for r in df.collect()))


@pytest.fixture()
def stream_input(spark, sf0001, tmp_path):
    folder = str(tmp_path / "incoming")
    last = _split(spark, sf0001, folder)

    def deliver_rest():
        pq.write_table(last, os.path.join(folder, "part-last.parquet"))

    return folder, deliver_rest


def test_point_counts_survive_a_restart(spark, sf0001, stream_input, scratch):
    folder, deliver_rest = stream_input
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    S.stream_point_counts(S.point_stream(spark, folder, max_files_per_trigger=1), out, ck)
    deliver_rest()
    got = S.stream_point_counts(S.point_stream(spark, folder, max_files_per_trigger=1), out, ck)
    from pyspark.sql import functions as F

    want = (points.usable(jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet")))
            .groupBy("user_id", "ds").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                                          F.max("ts").alias("last_ts")))
    assert _set(got) == _set(want)


def test_dedupe_and_quarantine_equal_batch(spark, sf0001, stream_input, scratch):
    folder, deliver_rest = stream_input
    deliver_rest()
    pts = jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet"))
    got = S.stream_dedupe_points(S.point_stream(spark, folder, max_files_per_trigger=1),
                                 f"{scratch}/dd", f"{scratch}/ddck")
    assert _set(got) == _set(points.dedupe_points(pts))
    q = S.stream_quarantine(S.point_stream(spark, folder, max_files_per_trigger=1),
                            f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/qck")
    assert _set(q) == _set(points.quarantine_bad_points(pts))
    usable = spark.read.parquet(f"{scratch}/ok")
    assert usable.count() + q.count() == pts.count()


def test_change_points_stream_equals_backfill(spark, sf0001, stream_input, scratch):
    folder, deliver_rest = stream_input
    out, work, ck = f"{scratch}/cp", f"{scratch}/work", f"{scratch}/ck"
    S.stream_change_points(S.point_stream(spark, folder, max_files_per_trigger=1), out, work, ck)
    deliver_rest()
    got = S.stream_change_points(S.point_stream(spark, folder, max_files_per_trigger=1), out, work, ck)
    want = jobs.backfill_change_points(jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet")))
    assert _set(got) == _set(want)


def test_a_batch_is_read_once(spark, sf0001, scratch):
    """The latest time and the days of a batch come from the write that stages it."""
    points = jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(len(b))
            yield b

    detector = S._DayDetector(spark, f"{scratch}/work", f"{scratch}/out", 24)
    detector(points.mapInPandas(counted, points.schema), 0)
    assert read.value == points.count()
    real = jobs.distinct_days(points.where(S.valid_point()))
    assert detector.staged_days() == {r.ds for r in real.collect()}
    latest = spark.read.parquet(f"{scratch}/work/watermarks").first().max_ts
    assert latest == max(r.ts for r in points.where(S.valid_point() & S.well_formed_day("ds")).collect())


def test_batches_without_usable_rows_or_breaks(spark, scratch):
    """Made-up rows: a batch that has none to use, then a level day, then one that shifts."""
    schema = "user_id string, t long, value double, ds string"
    rows = lambda ds, high: [("u1", i * 60, high if i >= 50 else 0.0, ds) for i in range(100)]
    batches = [[], [(None, 0, 1.0, "2025-03-01"), ("u1", 0, 1.0, "no day")], rows("2025-03-01", 0.0), rows("2025-03-02", 50.0)]
    detector = S._DayDetector(spark, f"{scratch}/work", f"{scratch}/out", 24)
    for i, batch in enumerate(batches):
        made = spark.createDataFrame(batch, schema)
        detector(made.selectExpr("user_id", "timestamp_seconds(t) AS ts", "value", "ds"), i)
        detector.finish()
    assert detector.emitted_days() == {"2025-03-01", "2025-03-02"}
    assert [(r.ds, r.cp_index) for r in jobs.read_days(spark, f"{scratch}/out", detector.emitted_days()).collect()] == [("2025-03-02", 50)]


def test_rows_after_their_day_closed_go_to_the_late_output(spark, sf001, tmp_path, scratch):
    table = pq.read_table(os.path.join(sf001, "metric_points.parquet"))
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    cut = [0, table.num_rows // 3, 2 * table.num_rows // 3, table.num_rows]
    for i in range(3):   # delivered in file order, the table's own row order
        pq.write_table(table.slice(cut[i], cut[i + 1] - cut[i]), os.path.join(folder, f"part-{i}.parquet"))
    late = S.stream_late_rows(S.point_stream(spark, folder, max_files_per_trigger=1),
                              f"{scratch}/on_time", f"{scratch}/late", f"{scratch}/work", f"{scratch}/ck")
    on_time = spark.read.parquet(f"{scratch}/on_time")
    assert late.count() + on_time.count() == table.num_rows
    rows = late.collect()
    assert rows, "the rows delivered last include rows of days that closed long before"
    import datetime

    for r in rows:
        closes = datetime.datetime.fromisoformat(r.ds) + datetime.timedelta(days=2)
        assert closes <= r.watermark


def test_marks_cut_off_by_a_stop_do_not_count(spark, sf0001, scratch):
    """Folders without files stand for writes that were stopped before they ended."""
    jvm = spark.sparkContext._jvm
    for folder in ("work/watermarks/batch=0", "late/watermarks/batch=0", "out/_days/2025-03-01"):
        path = jvm.org.apache.hadoop.fs.Path(f"{scratch}/{folder}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    stream = S.point_stream(spark, sf0001, "metric_points.parquet")
    got = S.stream_change_points(stream, f"{scratch}/out", f"{scratch}/work", f"{scratch}/checkpoint")
    want = jobs.backfill_change_points(jobs.read_points(spark, os.path.join(sf0001, "metric_points.parquet")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    late = S.stream_late_rows(stream, f"{scratch}/on-time", f"{scratch}/late-rows", f"{scratch}/late", f"{scratch}/checkpoint-late")
    assert late.count() >= 0


@pytest.mark.parametrize("report", ["stream_point_counts_report", "stream_quarantine_report", "stream_dedupe_points_report"])
def test_a_table_stored_as_a_folder_streams_like_one_file(spark, sf0001, tmp_path, report):
    _split(spark, sf0001, str(tmp_path / "metric_points.parquet"), parts=3)
    whole = tmp_path / "one"
    whole.mkdir()
    parts = sorted((tmp_path / "metric_points.parquet").iterdir())
    pq.write_table(pa.concat_tables([pq.read_table(str(p)) for p in parts]), str(whole / "metric_points.parquet"))
    got = _set(getattr(reports, report)(spark, str(tmp_path)))
    assert got and got == _set(getattr(reports, report)(spark, str(whole)))


def test_streams_without_files_give_no_rows(spark, tmp_path, scratch):
    stream = S.point_stream(spark, str(tmp_path))
    assert S.stream_point_counts(stream, f"{scratch}/out", f"{scratch}/counted").isEmpty()
    assert S.stream_quarantine(stream, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/split").isEmpty()
