"""Spark operator: segment every keyed series with the PELT kernel.

With a mean-based cost and breaks on a grid, points are ranked across tasks and
folded into blocks of consecutive points with map-side combining, so no task
sorts or holds the points of a long series; only the blocks come together for
the search.  Other costs, and breaks at every position, need the points
themselves: they are hash-partitioned by series and sorted by time, and a
partition function streams them to the kernel.  Times cross into Python as
microseconds, so the session's time zone plays no part.
"""

from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelshift.operators.batches import groups, runs
from levelshift.operators.pelt import TOGETHER, SeriesAccumulator, ends_side_by_side, first_alert, from_blocks, make_cost, needs_values, segment_ends, segments
from levelshift.operators.positions import positions

TIME = "_micros"
# Points of one series and hour are ranked together.
PIECE_MICROS = 3_600_000_000

SEGMENT_FIELDS = [
    T.StructField("model", T.StringType(), False),
    T.StructField("penalty", T.DoubleType(), False),
    T.StructField("n_points", T.IntegerType(), False),
    T.StructField("segment_no", T.IntegerType(), False),
    T.StructField("start_pos", T.IntegerType(), False),
    T.StructField("end_pos", T.IntegerType(), False),
    T.StructField("n", T.IntegerType(), False),
    T.StructField("start_ts", T.LongType(), True),
    T.StructField("end_ts", T.LongType(), True),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("sd", T.DoubleType(), True),
    T.StructField("cost", T.DoubleType(), True),
]


class _OrderGuard:
    """Fails loudly if a series does not arrive in (ts, value) order."""

    def __init__(self):
        self.last = None

    def check(self, ts: np.ndarray, val: np.ndarray) -> None:
        if ts.size == 0:
            return
        t = ts
        v = val
        if self.last is not None:
            t = np.concatenate([[self.last[0]], ts])
            v = np.concatenate([[self.last[1]], val])
        dt = np.diff(t)
        bad = (dt < 0) | ((dt == 0) & (np.diff(v) < 0))
        if bad.any():
            raise RuntimeError("series rows did not arrive in (ts, value) order")
        self.last = (ts[-1], val[-1])


def _key_values(key) -> list:
    return [k.item() if hasattr(k, "item") else k for k in key]


def _whole_series(batches, keys, value_col, jump, keep_values, min_points):
    """(key, grid) of every long enough series of a partition sorted by (key, time, value)."""
    cols = {"v": lambda b: b[value_col].to_numpy(np.float64), "t": lambda b: b[TIME].to_numpy(np.int64)}
    cur, acc, guard = None, None, None
    for key, a in runs(batches, keys, cols):
        if acc is None or key != cur:
            if acc is not None and acc.n >= min_points:
                yield cur, acc.finish()
            cur, acc, guard = key, SeriesAccumulator(jump, keep_values), _OrderGuard()
        guard.check(a["t"], a["v"])
        acc.feed(a["v"], a["t"])
    if acc is not None and acc.n >= min_points:
        yield cur, acc.finish()


def _whole_blocks(batches, keys, jump, min_points):
    """(key, grid) of every long enough series from its blocks, sorted by (key, block)."""
    kinds = {"_n": np.int64, "_mean": np.float64, "_m2": np.float64, "_first": np.int64, "_last": np.int64}
    cols = {name: (lambda b, name=name, kind=kind: b[name].to_numpy(kind)) for name, kind in kinds.items()}
    for key, a in groups(batches, keys, cols):
        g = from_blocks(*(a.pop(name) for name in kinds), jump)
        if g.n >= min_points:
            yield key, g


def _side_by_side(series, rows_of: Callable, blocks: int) -> Iterator[tuple]:
    """(key, rows) of every series, of which ``rows_of`` gets several at once."""
    held, size = [], 0
    for key, grid in series:
        held.append((key, grid))
        size += grid.pos.shape[0]
        if size >= blocks:
            yield from zip([k for k, _ in held], rows_of([g for _, g in held]))
            held, size = [], 0
    if held:
        yield from zip([k for k, _ in held], rows_of([g for _, g in held]))


def grid_blocks(points: DataFrame, keys: Sequence[str], value_col: str, jump: int) -> DataFrame:
    """Per series and block of ``jump`` consecutive points: count, mean, M2, first and last time.

    Points are ranked across tasks and the blocks aggregated with map-side
    combining, so no task ever sorts or holds a whole long series.
    """
    keys = list(keys)
    piece = F.floor(F.col(TIME) / F.lit(PIECE_MICROS))
    ranked = positions(points, keys, [TIME, value_col], "_pos", piece)
    cnt = F.count(F.lit(1))
    return ranked.groupBy(*keys, F.floor(F.col("_pos") / jump).cast("long").alias("_block")).agg(
        cnt.alias("_n"), F.avg(value_col).alias("_mean"),
        (F.var_pop(value_col) * cnt).alias("_m2"),
        F.min(TIME).alias("_first"), F.max(TIME).alias("_last"))


def map_series(points: DataFrame, keys: Sequence[str], rows_of: Callable, fields: Sequence[T.StructField], *,
               ts_col: str, value_col: str, model: str, jump: int, min_points: int,
               partitions: int | None, in_blocks: bool | None = None, together: int = 0) -> DataFrame:
    """Rows that ``rows_of(grid)`` makes of every series of at least ``min_points`` points, after its key.

    With ``together``, ``rows_of`` gets a list of grids, holding about so many
    blocks in all, and returns the rows of each.

    ``in_blocks`` says whether series arrive as grid blocks; by default they do
    wherever the cost needs no single values and breaks lie on a grid.
    """
    keys = list(keys)
    n = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([T.StructField(k, points.schema[k].dataType, True) for k in keys] + list(fields))
    columns = schema.fieldNames()
    keep = needs_values(model)
    timed = points.select(*keys, F.unix_micros(F.col(ts_col).cast("timestamp")).alias(TIME), value_col)
    if in_blocks is None:
        in_blocks = not keep and jump > 1
    if in_blocks:
        parts, order = grid_blocks(timed, keys, value_col, jump), ["_block"]
    else:
        parts, order = timed, [TIME, value_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series = (_whole_blocks(batches, keys, jump, min_points) if in_blocks
                  else _whole_series(batches, keys, value_col, jump, keep, min_points))
        buf: list[list] = []
        for key, rows in (_side_by_side(series, rows_of, together) if together else ((k, rows_of(g)) for k, g in series)):
            head = _key_values(key)
            buf.extend(head + row for row in rows)
            if len(buf) >= 4096:
                yield pd.DataFrame(buf, columns=columns)
                buf = []
        if buf:
            yield pd.DataFrame(buf, columns=columns)

    return parts.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def segment_series(points: DataFrame, keys: Sequence[str] = ("user_id", "ds"), *,
                   ts_col: str = "ts", value_col: str = "value", model: str = "l2",
                   penalties: Sequence[float] = (10.0,), jump: int = 5, min_size: int = 2,
                   min_points: int = 10, prune: bool = True, partitions: int | None = None,
                   in_blocks: bool | None = None) -> DataFrame:
    """One row per segment of every series with at least ``min_points`` points.

    ``points`` must hold only usable rows (see ``functions.validity.valid_point``).
    Each penalty in ``penalties`` gives its own segmentation of the same series;
    a series without a break yields one segment.  Columns: the key columns, then
    model, penalty, n_points, segment_no, start_pos, end_pos (exclusive), n,
    start_ts, end_ts, mean, sd (population) and cost.
    """
    pens = [float(p) for p in penalties]

    def rows_of(g) -> Iterator[list]:
        cost = make_cost(g, model)
        for pen in pens:
            ends = segment_ends(g, pen, model=model, min_size=min_size, prune=prune, cost=cost)
            for no, segment in enumerate(segments(g, ends, model, cost), 1):
                yield [model, pen, g.n, no, *segment]

    found = map_series(points, keys, rows_of, SEGMENT_FIELDS, ts_col=ts_col, value_col=value_col, model=model,
                       jump=jump, min_points=min_points, partitions=partitions, in_blocks=in_blocks)
    return found.withColumns({c: F.timestamp_micros(c) for c in ("start_ts", "end_ts")})


def breaks_by_penalty(points: DataFrame, penalties: Sequence[float], keys: Sequence[str] = ("user_id", "ds"), *,
                      ts_col: str = "ts", value_col: str = "value", model: str = "l2", jump: int = 5,
                      min_size: int = 2, min_points: int = 10, partitions: int | None = None) -> DataFrame:
    """Per series and penalty, the positions of its breaks in order, in one row."""
    pens = [float(p) for p in penalties]

    def rows_of(g) -> Iterator[list]:
        cost = make_cost(g, model)
        for p in pens:
            yield [p, segment_ends(g, p, model=model, min_size=min_size, cost=cost)[:-1]]

    def rows_of_all(grids) -> Iterator[list]:
        for found in ends_side_by_side(grids, pens, min_size):
            yield [[p, ends[:-1]] for p, ends in zip(pens, found)]

    together = TOGETHER if model == "l2" and jump > 1 else 0
    fields = [T.StructField("penalty", T.DoubleType(), False), T.StructField("breaks", T.ArrayType(T.IntegerType(), False), False)]
    return map_series(points, keys, rows_of_all if together else rows_of, fields, ts_col=ts_col, value_col=value_col,
                      model=model, jump=jump, min_points=min_points, partitions=partitions, together=together)


def breaks_from_segments(segs: DataFrame, keys: Sequence[str] = ("user_id", "ds")) -> DataFrame:
    """Interior breaks: every segment but the last, stamped at its last point."""
    return (segs.where(F.col("end_pos") < F.col("n_points"))
            .select(*keys,
                    F.col("end_ts").alias("change_point_ts"),
                    F.col("end_pos").alias("cp_index"),
                    F.col("segment_no").alias("segment_id"),
                    "model", "penalty"))


def first_alerts(points: DataFrame, keys: Sequence[str] = ("user_id", "ds"), *, ts_col: str = "ts",
                 value_col: str = "value", penalty: float = 10.0, jump: int = 5, min_size: int = 2,
                 min_points: int = 10, partitions: int | None = None) -> DataFrame:
    """Per series that ever alerts: points seen by then, time of the last one, first break and its time."""

    def rows_of(g) -> Iterator[list]:
        if found := first_alert(g, penalty, jump, min_size, min_points):
            yield [found[0], int(g.ts_before[found[0]]), found[1], int(g.ts_before[found[1]])]

    fields = [T.StructField("seen", T.IntegerType()), T.StructField("alert_ts", T.LongType()),
              T.StructField("cp_index", T.IntegerType()), T.StructField("change_point_ts", T.LongType())]
    found = map_series(points, keys, rows_of, fields, ts_col=ts_col, value_col=value_col, model="l2", jump=1,
                       min_points=min_points, partitions=partitions)
    return found.withColumns({c: F.timestamp_micros(c) for c in ("alert_ts", "change_point_ts")})


def smallest_penalty_for_budget(points: DataFrame, ladder: Sequence[float], max_breaks: int,
                                keys: Sequence[str] = ("user_id", "ds"), *, ts_col: str = "ts",
                                value_col: str = "value", model: str = "l2", jump: int = 5,
                                min_size: int = 2, min_points: int = 10,
                                partitions: int | None = None) -> DataFrame:
    """Per series, the first ladder penalty whose segmentation has at most ``max_breaks`` breaks.

    The series is reduced once; the ladder is walked in order and stops at the
    first penalty that meets the budget.  Penalty and breaks are NULL when none does.
    """
    lad = [float(p) for p in ladder]

    def rows_of(g) -> Iterator[list]:
        cost = make_cost(g, model)
        for p in lad:
            breaks = len(segment_ends(g, p, model=model, min_size=min_size, cost=cost)) - 1
            if breaks <= max_breaks:
                yield [p, breaks]
                return
        yield [None, -1]

    fields = [T.StructField("penalty", T.DoubleType(), True), T.StructField("breaks", T.IntegerType(), True)]
    found = map_series(points, keys, rows_of, fields, ts_col=ts_col, value_col=value_col, model=model, jump=jump,
                       min_points=min_points, partitions=partitions)
    return found.withColumn("breaks", F.when(F.col("breaks") >= 0, F.col("breaks")))
