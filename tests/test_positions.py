"""Positions computed across tasks equal a per-series window ranking."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from levelshift.operators.positions import positions
from levelshift.plans import points
from levelshift.session import session_conf
from levelshift.sources.tables import metric_points


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("unit", ["hour", "year"])
def test_positions_equal_window_ranking(spark, sf001, reuse, unit):
    pts = points.usable(metric_points(spark, sf001)).withColumn("extra", F.col("value") * 2)
    w = Window.partitionBy("user_id", "ds").orderBy("ts", "value")
    with session_conf(spark, **{"spark.sql.exchange.reuse": reuse}):
        got = positions(pts, ["user_id", "ds"], ["ts", "value"], "pos", F.date_trunc(unit, "ts"))
        want = pts.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
        assert got.count() == want.count()
        assert got.exceptAll(want.select(*got.columns)).count() == 0
