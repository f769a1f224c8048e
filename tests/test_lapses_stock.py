"""Lapses between purchases, the forecast of who lapses next, and the stock forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, data_dir
from pyspark.sql import functions as F

from marketlens.operators import lapses, stock
from marketlens.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lapses_match_sql_however_sales_are_merged(spark, scale):
    purchases = Tables(spark, data_dir(scale)).purchases
    halves = [lapses.purchase_runs(purchases.where(F.col("transaction_id") % 2 == i)) for i in (0, 1)]
    merged = lapses.merged_runs(halves[0].union(halves[1]).union(halves[0]))
    assert_same(lapses.lapses(merged), lapses.LAPSES_SQL, data_dir(scale))


def test_a_lapse_takes_91_whole_days(spark):
    start = dt.datetime(2024, 1, 1, 12)
    after = lambda days, seconds=0: start + dt.timedelta(days=days, seconds=seconds)
    sales = [(1, start), (1, after(91, -1)), (2, start), (2, after(91)), (3, start), (None, after(900)), (4, None)]
    found = lapses.lapses(lapses.purchase_runs(spark.createDataFrame(sales, "customer_id long, transaction_date timestamp_ntz")))
    assert {tuple(r) for r in found.collect()} == {(2, start, after(91), after(91), 91), (3, start, after(91), None, 91)}


def _chance(rows, value):
    """How often a lapsed customer has the higher value, ties as half."""
    gone, here = ([r[value] for r in rows if r.lapsed is side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in gone for b in here) / (len(gone) * len(here))


def test_lapses_are_foretold_from_earlier_sales_alone(spark):
    folder = data_dir("sf0.01")
    purchases = Tables(spark, folder).purchases
    found = lapses.churn_walk_forward(purchases).cache()
    assert_same(found.drop("lapse_probability"), lapses.CHURN_OUTCOMES_SQL, folder)
    rows = found.collect()
    groups = [[r for r in rows if r.cutoff == c] for c in lapses.QUARTERS]
    assert sum(_chance(g, "lapse_probability") for g in groups) > sum(_chance(g, "days_since_last") for g in groups)

    cutoff = lapses.QUARTERS[1]
    later = F.col("transaction_date") >= F.lit(cutoff).cast("timestamp_ntz")
    changed = lapses.churn_walk_forward(purchases.where(~later | (F.col("customer_id") % 3 == 0)), [cutoff]).collect()
    before = {r.customer_id: r.lapse_probability for r in groups[1]}
    assert {r.customer_id: r.lapse_probability for r in changed} == pytest.approx(before, abs=1e-9)


def test_customers_without_any_past_outcome_get_a_probability(spark):
    one = [(7, dt.datetime(2023, 12, 31, 23))]
    rows = lapses.churn_walk_forward(spark.createDataFrame(one, "customer_id long, transaction_date timestamp_ntz")).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 1), 7, 0, True, 0.5)]


def test_stock_forecast_beats_the_last_four_weeks(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    found = stock.product_stock_forecast(t.products, t.purchases).cache()
    assert_same(found.select("product_id", "actual", "naive"), stock.STOCK_HISTORY_SQL, folder)
    rows = found.collect()
    assert sum(abs(r.backtest - r.actual) for r in rows) < sum(abs(r.naive - r.actual) for r in rows)
    assert all(r.forecast >= 0 and r.stock_level == 1.25 * r.forecast for r in rows)

    recent = F.col("transaction_date") >= F.lit(dt.datetime(2024, 12, 4))
    changed = t.purchases.withColumn("quantity", F.when(recent, F.col("quantity") * 9).otherwise(F.col("quantity")))
    again = {r.product_id: r.backtest for r in stock.product_stock_forecast(t.products, changed).collect()}
    assert again == pytest.approx({r.product_id: r.backtest for r in rows})


def test_products_without_sales_have_a_forecast(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = stock.product_stock_forecast(t.products, t.purchases.limit(0)).collect()
    assert len(rows) == t.products.count() and {tuple(r)[1:] for r in rows} == {(0, 0, 0.0, 0.0, 0.0)}


def test_customer_states_meet_by_customer(spark):
    sales = spark.createDataFrame([(1, "2023-12-01 10:00:00")], "customer_id long, t string").selectExpr("customer_id", "cast(t as timestamp_ntz) transaction_date")
    states = lapses._customer_states(sales, {(lapses.QUARTERS[0], 0): lapses.QUARTERS[0]}, 90)
    assert "hashpartitioning(cutoff" not in states._jdf.queryExecution().executedPlan().toString()
