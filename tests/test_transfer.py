"""Ranges, sinks, collection to pandas and the generic grouped map."""

import glob
import os

import numpy as np
import pandas as pd

from levelshift.operators.grouped import grouped_map
from levelshift.session import session_conf


def test_grouped_map_binds_parameters(spark):
    def _scaled_sum(key, pdf, factor=1.0):
        return pd.DataFrame({"k": [key[0]], "total": [float(pdf.v.sum()) * factor]})

    # made-up groups for the test
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0)], "k string, v double")
    got = {r.k: r.total for r in grouped_map(df, ["k"], _scaled_sum, "k string, total double",
                                             factor=10.0).collect()}
    assert got == {"a": 30.0, "b": 50.0}


def test_short_groups_reach_python_together(spark):
    """Whole groups, NULL keys included, though batches cut them and many share a batch."""
    def _lengths(key, pdf):
        assert pdf.index[0] == 0 and pdf.k.isna().all() == (key[0] is None)
        return pd.DataFrame({"k": [key[0]], "rows": [len(pdf)], "total": [float(pdf.v.sum())]})

    # made-up groups for the test
    rows = [(None if k == 7 else f"g{k}", float(v)) for k in range(40) for v in range(k + 1)]
    df = spark.createDataFrame(rows, "k string, v double")
    with session_conf(spark, spark__sql__execution__arrow__maxRecordsPerBatch=17):
        found = grouped_map(df, ["k"], _lengths, "k string, rows long, total double")
        got = sorted(tuple(r) for r in found.fillna("none").collect())
    assert got == sorted(("none" if k == 7 else f"g{k}", k + 1, k * (k + 1) / 2) for k in range(40))
    assert "MapInPandas" in found._jdf.queryExecution().toString().replace("FlatMapGroupsInPandas", "")
