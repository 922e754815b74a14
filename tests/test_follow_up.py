"""What follows from level shifts and first orders: drivers, retention and forecasts, against pandas."""

import numpy as np
import pandas as pd
import pytest

from levelshift.plans import measurements, orders
from levelshift.sources.tables import metric_points

from brute import search


@pytest.fixture(scope="module")
def latest(spark, sf001):
    tables = (orders.orders_latest(orders.csv_lines(spark, sf001, orders.ORDER_LINES)),
              orders.customers_latest(orders.csv_lines(spark, sf001, orders.CUSTOMER_LINES)))
    return [t.toPandas() for t in tables]


def test_drivers_of_country_shifts(spark, sf001, latest):
    placed, customers = latest
    own = placed.merge(customers[customers.country.notna()][["customer_id", "country"]], on="customer_id").astype({"amount": float})
    want = {}
    for country, rows in own.groupby("country"):
        daily = rows.groupby("order_date").amount.sum().sort_index()
        ends = search(list(daily)) if len(daily) >= 10 else []
        for a, b, c in zip([0, *ends], ends, ends[1:]):
            sums = [rows[rows.order_date.isin(daily.index[low:high])].groupby("customer_id").amount.sum() / (high - low) for low, high in ((a, b), (b, c))]
            for customer in sums[0].index.union(sums[1].index):
                want[country, b, daily.index[b - 1], customer] = [s.get(customer, 0.0) for s in sums]
    got = {(r.country, r.cp_index, r.change_date, r.customer_id): (r.before, r.after, r.contribution) for r in orders.country_shift_drivers_report(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(np.allclose(got[k], [*v, v[1] - v[0]], atol=1e-6) for k, v in want.items())


def test_retention_by_week_of_first_order(spark, sf001, latest):
    placed = latest[0]
    date = pd.to_datetime(placed.order_date)
    placed = placed.assign(week=date - pd.to_timedelta(date.dt.weekday, unit="D"))
    placed["cohort"] = placed.groupby("customer_id").week.transform("min")
    size = placed.groupby("cohort").customer_id.nunique()
    active = placed.groupby(["cohort", "week"]).customer_id.nunique()
    want = {(c.date(), (w - c).days // 7): (size[c], n, n / size[c]) for (c, w), n in active.items()}
    assert {(r.cohort, r.week_no): (r.customers, r.active, r.share) for r in orders.order_retention_report(spark, sf001).collect()} == want


def test_forecasts_of_the_next_day(spark, sf0001):
    clean = measurements.clean_points(metric_points(spark, sf0001)).toPandas().sort_values(["user_id", "ds", "ts", "value"])
    days = {}
    for (user, ds), g in clean.groupby(["user_id", "ds"]):
        x = g.value.to_numpy()
        if len(x) >= 10:
            days.setdefault(user, []).append((ds, x[[0, *search(list(x))][-2]:].mean(), x.mean()))
    want = {}
    for user, known in days.items():
        for (ds, level, mean), later in zip(known, [*known[1:], None]):
            want[ds, user] = (level, mean, *((later[0], later[2], abs(level - later[2]), abs(mean - later[2])) if later else [None] * 4))
    got = {(r.ds, r.user_id): tuple(r)[2:] for r in measurements.level_forecasts_report(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for key, expected in want.items():
        assert got[key][2] == expected[2]
        assert all(a == b if b is None else np.isclose(a, b, atol=1e-6) for a, b in zip(got[key][:2] + got[key][3:], expected[:2] + expected[3:]))


def test_forecasts_read_a_stored_clean_table(spark, sf0001):
    """Detection reads its points twice; they are cleaned only once."""
    from levelshift.plans.measurements import level_forecasts_report

    files = level_forecasts_report(spark, sf0001).inputFiles()
    assert files and all("level-forecasts" in f for f in files)
