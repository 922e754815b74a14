"""Estimates within their stated error, previews, and order summaries against pandas re-statements."""

import os

import numpy as np
import pandas as pd
import pytest

from levelshift.plans import orders, points, tuning

from brute import search


@pytest.fixture(scope="module")
def measured(sf001):
    rows = pd.read_parquet(os.path.join(sf001, "metric_points.parquet"))
    return rows, rows[rows.user_id.notna() & rows.ts.notna() & rows.ds.notna() & np.isfinite(rows.value.astype(float))]


def _between(values, got, quantile, error=1e-3):
    """Whether a value's rank among all is the wanted one, give or take the error."""
    ordered = np.sort(values)
    low, high = np.searchsorted(ordered, got, "left"), np.searchsorted(ordered, got, "right")
    return low - 1 <= (quantile + error) * len(ordered) and high + 1 >= (quantile - error) * len(ordered)


def test_estimates_per_day(spark, sf001, measured):
    rows, valid = measured
    users = points.approx_distinct_users_per_day_report(spark, sf001).toPandas().set_index("ds").users
    want = rows.dropna(subset=["ds"]).groupby("ds").user_id.nunique()
    assert set(users.index) == set(want.index) and ((users - want).abs() <= 0.05 * want + 1).all()
    values, lengths = valid.groupby("ds").value, valid.groupby(["ds", "user_id"]).size()
    got = points.approx_value_quantiles_per_day_report(spark, sf001).toPandas()
    assert set(got.ds) == set(valid.ds)
    for r in got.itertuples():
        assert all(_between(values.get_group(r.ds), v, q) for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))
    got = points.approx_series_length_quantiles_report(spark, sf001).toPandas()
    assert set(got.ds) == set(valid.ds)
    for r in got.itertuples():
        assert all(_between(lengths[r.ds], v, q) for v, q in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75), (r.q99, 0.99)))


def test_previews_show_rows_of_their_tables(spark, sf001, measured):
    shown = points.preview_report(spark, sf001).toPandas()
    assert len(shown) == 5 and len(shown.merge(measured[0].drop_duplicates(), how="inner")) == 5
    assert orders.customer_csv_preview_report(spark, sf001).count() == 2


def test_order_summaries(spark, sf001):
    placed = orders.orders_latest_report(spark, sf001).toPandas()
    placed["amount"] = placed.amount.astype(float)
    people = orders.customers_latest_report(spark, sf001).toPandas()

    daily = orders.orders_daily_amount_report(spark, sf001).toPandas().sort_values("order_date", ignore_index=True)
    want = placed.groupby("order_date", dropna=False).agg(orders=("order_id", "size"), customers=("customer_id", "nunique"), total_amount=("amount", "sum"))
    pd.testing.assert_frame_equal(daily, want.reset_index().sort_values("order_date", ignore_index=True), check_dtype=False)

    totals = orders.customer_order_totals_report(spark, sf001).toPandas().set_index("customer_id").sort_index()
    per = placed.groupby("customer_id").amount.agg(["size", "sum"]).reindex(totals.index).fillna(0)
    assert sorted(people.customer_id) == list(totals.index)
    assert (totals.orders == per["size"]).all() and np.allclose(totals.total_amount, per["sum"])

    both = placed.merge(people, on="customer_id").dropna(subset=["order_date", "country"])
    amounts = both.groupby(["country", "order_date"]).amount.sum()
    want = {(country, series.index[b - 1][1], b) for country, series in amounts.groupby("country") if len(series) >= 10
            for b in search(list(series))[:-1]}
    got = orders.country_daily_amount_change_points_report(spark, sf001).where("country is not null").collect()
    assert {(r.country, r.change_date, r.cp_index) for r in got} == want


def test_tuned_penalty_is_the_best_on_training_days(spark, sf0001):
    found = tuning.tune_penalty_report(spark, sf0001).first()
    assert found.penalty in tuning.CANDIDATES and 0 <= found.test_f1 <= 1
    for penalty in tuning.CANDIDATES[:2]:
        alone = tuning.tune_penalty(tuning.metric_points(spark, sf0001), tuning.planted_breaks(spark, sf0001), [penalty]).first()
        assert alone.train_f1 <= found.train_f1
