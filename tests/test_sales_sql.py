"""Sales reports against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, data_dir, duck_rows

from pyspark.sql import functions as F

from marketlens.operators import sales
from marketlens.plans import commerce

CASES = [
    (commerce.sales_kpis, sales.SALES_KPIS_SQL),
    (commerce.monthly_sales, sales.MONTHLY_SALES_SQL),
    (commerce.daily_sales, sales.DAILY_SALES_SQL),
    (commerce.recent_kpis, sales.RECENT_KPIS_SQL),
    (commerce.calendar_profile, sales.CALENDAR_PROFILE_SQL),
    (commerce.quarter_month_pivot, sales.QUARTER_MONTH_PIVOT_SQL),
    (commerce.period_growth, sales.PERIOD_GROWTH_SQL),
    (commerce.payment_method_mix, sales.PAYMENT_METHOD_MIX_SQL),
    (commerce.state_revenue, sales.STATE_REVENUE_SQL),
    (commerce.discount_sensitivity, sales.DISCOUNT_SENSITIVITY_SQL),
    (commerce.purchase_frequency, sales.PURCHASE_FREQUENCY_SQL),
    (commerce.monthly_acquisition, sales.MONTHLY_ACQUISITION_SQL),
    (commerce.cohort_periods, sales.COHORT_PERIODS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_monthly_revenue_adds_up_to_dated_sales(spark):
    folder = data_dir("odd")
    monthly = commerce.monthly_sales(spark, folder).agg(F.sum("revenue")).first()[0]
    kpis = commerce.sales_kpis(spark, folder).first().revenue
    _, undated = duck_rows(f"WITH {sales.SALES_SQL} SELECT coalesce(sum(amount), 0) FROM sales WHERE transaction_date IS NULL", folder)
    assert monthly == kpis - undated[0][0]


def test_calendar_grains_share_one_total(spark):
    totals = {r.grain: r.total for r in commerce.calendar_profile(spark, data_dir("odd")).groupBy("grain")
              .agg(F.sum("revenue").alias("total")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {"weekday", "hour", "month", "quarter"}
