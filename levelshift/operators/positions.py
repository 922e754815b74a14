"""Positions of rows within their group in a sort order, computed across tasks.

A window with ``row_number`` over ``partitionBy(key)`` ranks each group in one
task, so one huge group becomes one long task.  Here each group is cut into
pieces by a value of the row itself, such as the hour of its timestamp.  Rows
are ranked within their piece, and the number of rows in the group's earlier
pieces is added.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, piece: Column) -> DataFrame:
    """df with ``name``: 0, 1, ... within each group of ``keys`` in ``order`` order.

    ``piece`` must never fall while the order columns rise, and neither it nor
    the keys may be NULL.  Rows equal in keys and order columns get consecutive
    positions in any order.
    """
    keys = list(keys)
    cut = df.withColumn("_piece", piece)
    before = Window.partitionBy(*keys).orderBy("_piece")
    earlier = cut.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_piece", (F.sum("_rows").over(before) - F.col("_rows")).alias("_earlier"))
    own = F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(*order)) - 1
    ranked = cut.withColumn("_own", own).join(earlier, [*keys, "_piece"])
    return ranked.select(*df.columns, (F.col("_own") + F.col("_earlier")).cast("int").alias(name))
