"""Shop reports wired to a folder of Parquet tables: one ``name(spark, data_dir)`` per report.

Each function reads the tables its report needs from ``data_dir`` with their declared
schemas and runs the operator of the same name; the operator's docstring says what the
report computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import baskets, churn, cohorts, customers, initiatives, lapses, products, quality, rfm, sales, scores, stock, trends
from marketlens.sources.tables import Tables


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.sales_kpis(t.purchases, t.customers, t.products)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(Tables(spark, data_dir).purchases)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(Tables(spark, data_dir).purchases)


def recent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.recent_kpis(Tables(spark, data_dir).purchases)


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.calendar_profile(Tables(spark, data_dir).purchases)


def quarter_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.quarter_month_pivot(Tables(spark, data_dir).purchases)


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.period_growth(Tables(spark, data_dir).purchases)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payment_method_mix(Tables(spark, data_dir).purchases)


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.state_revenue(t.purchases, t.customers)


def discount_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.discount_sensitivity(Tables(spark, data_dir).purchases)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.purchase_frequency(Tables(spark, data_dir).purchases)


def monthly_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_acquisition(Tables(spark, data_dir).customers)


def cohort_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.cohort_periods(t.customers, t.purchases)


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_lifecycle(t.customers, t.purchases)


def customer_support_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.support_profile(t.customers, t.support_tickets)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_features(t.customers, t.purchases, t.support_tickets)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.latest_scores(t.customers, t.score_snapshots)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_profile(t.customers, t.purchases, t.score_snapshots)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_overview(t.customers, t.purchases)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.segment_profile(t.customers, t.purchases)


def age_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.age_group_profile(t.customers, t.purchases)


def churn_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_dimension(Tables(spark, data_dir).customers)


def churn_driver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.churn_driver_comparison(t.customers, t.purchases)


def support_churn_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.support_churn_impact(t.customers, t.support_tickets)


def preferred_payment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.preferred_payment_churn(t.purchases, t.customers)


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.chi_square_test(Tables(spark, data_dir).customers)


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.t_test(t.customers, t.purchases)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.correlation_matrix(t.customers, t.purchases)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.target_correlations(t.customers, t.purchases)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rfm.top_customers(t.customers, t.purchases)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rfm.pareto_curve(t.customers, t.purchases)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(Tables(spark, data_dir).purchases)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(Tables(spark, data_dir).purchases)


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.value_tiers(Tables(spark, data_dir).purchases)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.revenue_concentration(Tables(spark, data_dir).purchases)


def spend_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.spend_quantiles_approx(Tables(spark, data_dir).purchases)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.product_performance(t.products, t.purchases)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.top_products(t.products, t.purchases)


def demand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.demand_scores(t.products, t.purchases)


def underperforming_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.underperforming_products(t.products, t.purchases)


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.category_sales(t.products, t.purchases)


def category_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.category_product_stats(t.products, t.purchases)


def price_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.price_band_performance(t.products, t.purchases)


def price_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.price_tier_performance(t.products, t.purchases)


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.price_correlations(t.products, t.purchases)


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.product_classes(t.products, t.purchases)


def inventory_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.inventory_actions(t.products, t.purchases)


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.price_scenarios(t.products, t.purchases)


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_demand_features(Tables(spark, data_dir).purchases)


def top_product_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.top_product_daily_demand(t.products, t.purchases)


def campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.campaign_impact(t.marketing_campaigns, t.purchases)


def group_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.group_leaders(t.customers, t.products, t.purchases)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.data_quality_profile({name: getattr(t, name) for name in quality.PROFILED_TABLES})


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.key_coverage(t.purchases, t.customers, t.products)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.outlier_report(Tables(spark, data_dir).purchases)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.describe_numeric(t.purchases, t.customers)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.value_counts(t.customers, t.products)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.histogram(t.purchases, t.customers)


def churn_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.churn_risk_summary(t.score_snapshots, t.customers, t.purchases)


def clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.clv_segments(t.score_snapshots, t.customers, t.purchases)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.risk_score(t.score_snapshots, t.customers, t.purchases, t.support_tickets)


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.risk_segments(t.score_snapshots, t.customers, t.purchases)


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.high_value_at_risk(t.score_snapshots, t.customers, t.purchases)


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    forecast = trends.growth_forecast(t.purchases)
    return scores.business_impact(t.score_snapshots, t.customers, t.purchases, forecast)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.inactive_customers(Tables(spark, data_dir).purchases)


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.retention_tiers(Tables(spark, data_dir).score_snapshots)


def retention_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.retention_scenarios(Tables(spark, data_dir).score_snapshots)


def marketing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.marketing_segments(Tables(spark, data_dir).score_snapshots)


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.campaign_plan(scores.marketing_segments(Tables(spark, data_dir).score_snapshots))


def initiative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return initiatives.initiative_scores(Tables(spark, data_dir).initiatives)


def allocate_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return initiatives.allocate_budget(Tables(spark, data_dir).initiatives)


def action_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return initiatives.action_priorities(Tables(spark, data_dir).initiatives)


def portfolio_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return initiatives.portfolio_roi(Tables(spark, data_dir).initiatives)


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_forecast(Tables(spark, data_dir).purchases)


def acquisition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.acquisition_forecast(Tables(spark, data_dir).customers)


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trends.formatted_kpis(t.purchases, t.customers, t.products)


def cross_sell_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.cross_sell_products(Tables(spark, data_dir).purchases)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.repeat_purchase_cohorts(t.customers, t.purchases)


def campaign_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.campaign_segment_lift(t.marketing_campaigns, t.customers, t.purchases)


def churn_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapses.churn_walk_forward(Tables(spark, data_dir).purchases)


def product_stock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.product_stock_forecast(t.products, t.purchases)
