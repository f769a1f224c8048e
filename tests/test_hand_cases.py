"""Hand-worked cases for bins, windows, resampling, calendars and decision rules."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.functions.calendar import calendar_features
from marketlens.operators import churn, frames, initiatives, rfm
from marketlens.sources.tables import SCHEMAS


def test_bin_fixed_is_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.05, 0.1, 0.15, 0.2)], "d double")
    got = [r.bin for r in frames.bin_fixed(df, "d", [0, 0.05, 0.1, 0.2, 1], [1, 2, 3, 4]).orderBy("d").collect()]
    assert got == [None, 1, 2, 3, 3]


def test_bin_equal_width_edges(spark):
    df = spark.createDataFrame([(v,) for v in (18, 30, 31, 42, 43, 55, 56, 67, 68, 80)], "age int")
    got = [r.bin for r in frames.bin_equal_width(df, "age").orderBy("age").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_bin_quantile_is_not_ntile(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 8)], "x int")
    assert [r.bin for r in frames.bin_quantile(df, "x", 5).orderBy("x").collect()] == [1, 1, 2, 3, 4, 5, 5]


def _purchases(spark, rows):
    """Made-up sale lines for the test: (customer, amount, payment method)."""
    base = dt.datetime(2024, 1, 1)
    data = [(i, c, 1, base + dt.timedelta(days=i), 1, None, None, amt, pm, None, base) for i, (c, amt, pm) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["purchases"])


def test_value_tiers_fall_back_to_standard(spark):
    from decimal import Decimal
    rows = [(c, Decimal(v), "PayPal") for c, v in zip(range(1, 7), ("1", "1", "1", "1", "2", "3"))]
    got = rfm.value_tiers(_purchases(spark, rows)).collect()
    assert [(r.tier, r.buyers) for r in got] == [("Standard", 6)]


def test_preferred_payment_ties_go_alphabetically(spark):
    from decimal import Decimal
    rows = [(1, Decimal("5"), m) for m in ("b", "b", "a", "a", "c")]
    cust = spark.createDataFrame([(1, 1)], "customer_id long, is_churned int")
    got = churn.preferred_payment_churn(_purchases(spark, rows), cust).collect()
    assert [(r.payment_method, r.customers) for r in got] == [("a", 1)]


def test_calendar_of_a_year_end_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    r = calendar_features(df, "d").first()
    assert (r.day_of_week, r.week_of_year, r.day_name) == (0, 1, "Monday")


def test_budget_skips_and_carries_on(spark):
    rows = [(1, "o", 60, 3.0, 1), (2, "o", 50, 2.0, 1), (3, "o", 40, 1.0, 1)]
    df = spark.createDataFrame(rows, "initiative_id long, owner string, required_investment long, expected_roi double, "
                                     "implementation_time_months int")
    got = initiatives.allocate_budget(df, budget=100).orderBy("pick_order").collect()
    assert [(r.initiative_id, r.remaining_after) for r in got] == [(1, 40), (3, 0)]


def test_portfolio_totals(spark):
    costs = [150000, 25000, 100000, 50000, 200000]
    multiples = [2.5, 1.8, 3.2, 1.4, 2.1]
    df = spark.createDataFrame([("o", c, m) for c, m in zip(costs, multiples)],
                               "owner string, required_investment long, expected_roi double")
    r = initiatives.portfolio_roi(df).first()
    assert (r.total_cost, round(r.total_return, 6)) == (525000, 1230000.0)
    assert r.multiple == pytest.approx(2.342857, abs=1e-6)
