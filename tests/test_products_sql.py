"""Product, quality, score and initiative reports against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import data_dir

from marketlens.operators import initiatives, products, quality


def _joins(plan):
    if plan.nodeName() == "Join":
        yield plan
    for i in range(plan.children().size()):
        yield from _joins(plan.children().apply(i))


def test_campaigns_count_each_customer_once_without_meeting_them(spark):
    sales = [(1, 7, "2024-01-01"), (2, 7, "2024-01-03"), (3, 7, "2024-01-05"), (4, 8, "2024-01-03"), (5, None, "2024-01-04")]
    purchases = spark.createDataFrame(sales, "transaction_id long, customer_id long, day string").selectExpr(
        "transaction_id", "customer_id", "1L product_id", "cast(day as timestamp_ntz) transaction_date", "1 quantity", "cast(2 as decimal(18,2)) unit_price",
        "cast(0 as decimal(4,2)) discount", "cast(2 as decimal(18,2)) total_amount", "'Card' payment_method", "cast(0 as decimal(18,2)) shipping_cost",
        "cast(day as timestamp_ntz) received_at")
    spans = [(1, "2024-01-01", "2024-01-05"), (2, "2024-01-02", "2024-01-03"), (3, "2024-01-04", "2024-01-04"), (4, "2024-01-04", "2024-01-09"), (5, "2024-01-06", "2024-01-07")]
    campaigns = spark.createDataFrame(spans, "campaign_id long, a string, b string").selectExpr(
        "campaign_id", "'x' campaign_name", "'Email' channel", "cast(a as date) start_date", "cast(b as date) end_date", "cast(10 as decimal(18,2)) budget", "'All' target_segment")
    impact = products.campaign_impact(campaigns, purchases)
    assert sorted((r.campaign_id, r.orders, r.customers) for r in impact.collect()) == [(1, 5, 2), (2, 2, 2), (3, 1, 0), (4, 2, 1)]
    for join in _joins(impact._jdf.queryExecution().optimizedPlan()):
        assert "customer_id" not in join.output().mkString(",")
