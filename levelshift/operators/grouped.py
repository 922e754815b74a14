"""A generic grouped map: a caller's parameterised per-key function over each group.

The function receives the group key and either the whole group as one pandas
frame or - for groups that can be large - an iterator of frames, in which case
Spark streams the group in Arrow batches and the function never holds it all.
Parameters are bound on the driver and shipped with the function.
"""

import typing
from itertools import groupby
from typing import Any, Callable, Iterator, Sequence, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from levelshift.operators.batches import key_runs

#: Columns that pandas holds in one way, whether or not some of their values are NULL.
PLAIN = (T.StringType, T.DoubleType, T.FloatType, T.DateType, T.TimestampType, T.TimestampNTZType)
#: Rows that are returned to Spark together.
TOGETHER = 4096


def _takes_iterator(fn: Callable) -> bool:
    hints = typing.get_type_hints(fn)
    params = [h for name, h in hints.items() if name != "return"]
    return len(params) >= 2 and typing.get_origin(params[1]) in (Iterator, typing.Iterator,
                                                                 __import__("collections.abc").abc.Iterator)


def _pieces(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """(key, frame) for every run of equal keys; a group may come in several."""
    for batch in batches:
        starts, columns = key_runs(batch, keys)
        for a, e in zip(starts[:-1], starts[1:]):
            piece = batch.iloc[a:e]
            piece.index = pd.RangeIndex(e - a)
            yield tuple(c[a] for c in columns), piece


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Small frames put together, as long as their columns have the same names and types."""
    held, rows, kind = [], 0, None
    for frame in frames:
        if not len(frame):
            continue
        now = (list(frame.columns), list(frame.dtypes))
        if held and (rows >= TOGETHER or now != kind):
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
        held.append(frame)
        rows, kind = rows + len(frame), now
    if held:
        yield pd.concat(held, ignore_index=True)


def grouped_map(df: DataFrame, keys: Sequence[str], fn: Callable, schema, *,
                order_by: Sequence[str] = (), partitions: int | None = None, **params) -> DataFrame:
    """Run ``fn(key, data, **params)`` once per key; the rows it returns follow ``schema``.

    ``data`` is a pandas frame, or an iterator of frames when ``fn`` annotates its
    second argument as ``Iterator[pd.DataFrame]``.  ``order_by`` makes each
    group arrive sorted by those columns (a secondary sort after hash
    partitioning by the keys), which streaming functions can rely on.

    ``fn`` runs in Python workers: define it in an importable module shipped to
    the executors, or in the calling script or function, which Spark pickles by
    value.

    Handing over a group on its own takes Spark longer than most functions take for
    a short group.  So groups with string keys are told apart in the Python workers,
    which receive and return many of them together.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streams = _takes_iterator(fn)
    parts = df.repartition(n, *keys)
    if all(isinstance(df.schema[k].dataType, T.StringType) for k in keys) and all(isinstance(f.dataType, PLAIN) for f in df.schema):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def results() -> Iterator[pd.DataFrame]:
                for key, pieces in groupby(_pieces(batches, keys), lambda piece: piece[0]):
                    frames = (frame for _, frame in pieces)
                    if streams:
                        yield from fn(key, frames, **params)
                    else:
                        first, *others = frames
                        yield fn(key, pd.concat([first, *others], ignore_index=True) if others else first, **params)

            return _joined(results())

        return parts.sortWithinPartitions(*keys, *order_by).mapInPandas(run, schema)
    if streams:
        def bound(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return fn(key, batches, **params)
    else:
        def bound(key, pdf):
            return fn(key, pdf, **params)
    if order_by:
        parts = parts.sortWithinPartitions(*keys, *order_by)
    return parts.groupBy(*keys).applyInPandas(bound, schema)
