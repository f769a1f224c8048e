"""Customer, churn and buyer-value reports against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same, data_dir, duck_rows

from marketlens.operators import churn, customers, rfm
from marketlens.plans import commerce

CASES = [
    (commerce.customer_lifecycle, customers.CUSTOMER_LIFECYCLE_SQL),
    (commerce.customer_support_profile, customers.CUSTOMER_SUPPORT_PROFILE_SQL),
    (commerce.customer_features, customers.CUSTOMER_FEATURES_SQL),
    (commerce.latest_scores, customers.LATEST_SCORES_SQL),
    (commerce.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    (commerce.customer_overview, customers.CUSTOMER_OVERVIEW_SQL),
    (commerce.segment_profile, customers.SEGMENT_PROFILE_SQL),
    (commerce.age_group_profile, customers.AGE_GROUP_PROFILE_SQL),
    (commerce.churn_by_dimension, churn.CHURN_BY_DIMENSION_SQL),
    (commerce.churn_driver_comparison, churn.CHURN_DRIVER_COMPARISON_SQL),
    (commerce.support_churn_impact, churn.SUPPORT_CHURN_IMPACT_SQL),
    (commerce.preferred_payment_churn, churn.PREFERRED_PAYMENT_CHURN_SQL),
    (commerce.correlation_matrix, churn.CORRELATION_MATRIX_SQL),
    (commerce.target_correlations, churn.TARGET_CORRELATIONS_SQL),
    (commerce.top_customers, rfm.TOP_CUSTOMERS_SQL),
    (commerce.pareto_curve, rfm.PARETO_CURVE_SQL),
    (commerce.rfm_metrics, rfm.RFM_METRICS_SQL),
    (commerce.rfm_scores, rfm.RFM_SCORES_SQL),
    (commerce.value_tiers, rfm.VALUE_TIERS_SQL),
    (commerce.revenue_concentration, rfm.REVENUE_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_approximate_spend_percentiles_stay_within_rank_error(spark):
    folder = data_dir("sf0.01")
    _, rows = duck_rows(f"WITH {rfm.RFM_SQL} SELECT monetary::DOUBLE FROM rfm WHERE monetary IS NOT NULL", folder)
    spends = sorted(r[0] for r in rows)
    n = len(spends)
    got = commerce.spend_quantiles_approx(spark, folder).orderBy("p").collect()
    assert [r.p for r in got] == list(range(1, 100))
    assert [float(r.spend) for r in got] == sorted(float(r.spend) for r in got)
    for r in got:
        v = float(r.spend)
        assert v in spends
        lo = sum(1 for s in spends if s < v)
        hi = sum(1 for s in spends if s <= v)
        target = r.p / 100 * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
