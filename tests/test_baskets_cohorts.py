"""Cross-selling, retention cohorts and campaign lift: reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, data_dir
from pyspark.sql import functions as F

from marketlens.operators import baskets, cohorts
from marketlens.plans import commerce

CASES = [
    (commerce.cross_sell_products, baskets.CROSS_SELL_PRODUCTS_SQL),
    (commerce.repeat_purchase_cohorts, cohorts.REPEAT_PURCHASE_COHORTS_SQL),
    (commerce.campaign_segment_lift, cohorts.CAMPAIGN_SEGMENT_LIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))


@pytest.mark.parametrize("large", [0, 3, 500])
def test_customers_who_bought_everything_count_in_full(spark, monkeypatch, large):
    monkeypatch.setattr(baskets, "LARGE", large)
    monkeypatch.setattr(baskets, "WHOLESALERS", 3)
    rows = [(c, p) for c in (1, 2) for p in range(40)] + [(c, p) for c in range(3, 30) for p in range(40) if (c * p + c) % 11 == 0] + [(None, 1), (3, 77)]
    bought = {}
    for c, p in rows:
        if c is not None:
            bought.setdefault(p, set()).add(c)
    expected = set()
    for p, mine in bought.items():
        found = sorted((-round(len(mine & theirs) / (len(mine) * len(theirs)) ** 0.5, 9), q, len(mine & theirs)) for q, theirs in bought.items() if q != p and mine & theirs)
        expected |= {(p, i + 1, q, n, -s) for i, (s, q, n) in enumerate(found[:5])}
    purchases = spark.createDataFrame(rows * 2, "customer_id long, product_id long")
    assert {tuple(r) for r in baskets.cross_sell_products(purchases).collect()} == expected


def test_no_row_is_made_for_each_pair_in_a_basket(spark):
    purchases = spark.range(900).selectExpr("id % 30 AS customer_id", "id DIV 30 AS product_id")
    plan = baskets.cross_sell_products(purchases)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroups" in plan and "Join Inner, (customer_id" not in plan


def test_cohort_grid_by_hand(spark):
    day = dt.datetime
    people = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 1, 1)), (3, dt.date(2024, 3, 5)), (4, None), (5, dt.date(2025, 1, 1))],
                                   "customer_id long, registration_date date")
    sales = spark.createDataFrame([(1, day(2024, 1, 31, 23)), (1, day(2024, 1, 2)), (1, day(2024, 4, 1)), (3, day(2023, 12, 9)), (3, day(2024, 4, 30)), (9, day(2024, 2, 2)), (2, None)],
                                  "customer_id long, transaction_date timestamp_ntz")
    grid = {(r.cohort_month.month, r.sale_month.month): tuple(r)[2:] for r in cohorts.repeat_purchase_cohorts(people, sales).collect()}
    assert grid == {(1, 1): (0, 2, 1, 0, 50.0), (1, 2): (1, 2, 0, 0, 0.0), (1, 3): (2, 2, 0, 0, 0.0), (1, 4): (3, 2, 1, 1, 50.0),
                    (3, 3): (0, 1, 0, 0, 0.0), (3, 4): (1, 1, 1, 1, 100.0)}


def test_revenue_in_and_out_of_a_campaign_adds_up(spark):
    found = commerce.campaign_segment_lift(spark, data_dir("odd"))
    totals = found.groupBy("target_segment").agg(F.count_distinct(F.col("revenue_inside") + F.col("revenue_outside")).alias("n")).collect()
    assert totals and {r.n for r in totals} == {1}
