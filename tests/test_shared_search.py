"""The search shared by several tasks against the search of whole series."""

import datetime

import numpy as np
import pytest
from levelshift.plans import detection
from levelshift.sources.tables import metric_points

from brute import search

SCHEMA = "user_id string, ts timestamp, value double, ds string"


def _series(spark, series):
    start = datetime.datetime(2025, 3, 1)
    rows = [(name, start + datetime.timedelta(seconds=i), float(x), "2025-03-01") for name, values in series.items() for i, x in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def _noisy(seed, lengths, sd):
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(rng.normal(scale=4), sd, n) for n in lengths])


@pytest.fixture(scope="module")
def made(spark):
    """Made-up series: busy, quiet for many spans, without any shift, ending just after a span, and too short."""
    return {"busy": _noisy(1, [7, 13, 40, 22, 55, 8, 61] * 3, 1.0), "quiet": _noisy(2, [400, 350], 0.7), "flat": np.zeros(300),
            "edge": _noisy(3, [60, 41], 1.0), "huge": 1e9 + _noisy(4, [70, 80, 90], 1.0), "short": np.arange(9.0), "ten": [0.0] * 5 + [9.0] * 5}


@pytest.mark.parametrize("size, span", [(1440, 1024), (100, 16), (7, 64)])
def test_pieces_hold_the_breaks_of_the_whole_search(spark, sf0001, size, span):
    points = metric_points(spark, sf0001)
    breaks = {}
    for r in detection.change_points(points).collect():
        breaks.setdefault((r.ds, r.user_id), []).append(r.cp_index)
    lengths = {(r.ds, r.user_id): r.n_points for r in detection.series_breakpoints(points).collect()}
    want = []
    for (ds, user), n in lengths.items():
        for no, low in enumerate(range(0, n, size), 1):
            high = min(low + size, n)
            want.append((ds, user, no, low, high, sorted(b for b in breaks.get((ds, user), []) if low < b <= high)))
    got = detection.hot_series_detection_plan(points, size=size, span=span)
    assert sorted(map(tuple, got.collect())) == sorted(want)
