"""Arrow batches of texts, cut into slices of bounded size, and the maps that run over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``text`` holds at most ``most`` bytes together; a longer text comes alone."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def map_rows(rows: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str, cut: Callable = iter) -> DataFrame:
    """Run ``work`` over Arrow batches of ``rows``; it returns the new columns by name."""
    kinds = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in cut(batches):
            if len(piece) and (made := work(piece)):
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, kinds)


def map_texts(docs: DataFrame, columns: list[str], work: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """``map_rows`` over some columns of ``docs``, ``text`` among them, in slices of bounded size."""
    return map_rows(docs.select(*columns), work, schema, slices)


def documents(spark, tables: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def crc32_of(column: str) -> F.Column:
    """CRC-32 of a number written as text: a stable way to deal rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
