"""Customer-level tables: purchase history, support load, model features and latest scores.

Facts are aggregated to one row per customer before they meet the customer table, so the
join is between two customer-sized inputs however skewed the purchases are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.amounts import MONEY, distinct_sales, round_half_up
from marketlens.functions.binning import label_table, right_closed
from marketlens.functions.calendar import days_elapsed
from marketlens.operators.sales import SALES_SQL

LIFECYCLE_COLUMNS = ["first_purchase", "last_purchase", "total_transactions", "total_spent",
                     "avg_order_value", "days_since_last_purchase"]


def known_sales(purchases: DataFrame) -> DataFrame:
    """Distinct sales that carry both a customer and a date."""
    return distinct_sales(purchases).where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def latest_sale(purchases: DataFrame) -> Column:
    """The latest transaction_date of all sales, as a scalar computed once."""
    return purchases.agg(F.max("transaction_date")).scalar()


def with_lifecycle(customers: DataFrame, purchases: DataFrame, as_of: Column | None = None) -> DataFrame:
    """All customer columns plus first and last purchase, orders, spend, mean order and recency."""
    as_of = latest_sale(purchases) if as_of is None else as_of
    per = known_sales(purchases).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(MONEY).alias("total_spent"),
        F.count("amount").alias("_n_amount"),
    )
    per = per.select(
        "customer_id", "first_purchase", "last_purchase", "total_transactions", "total_spent",
        F.try_divide(F.col("total_spent").cast("double"), F.col("_n_amount").cast("double")).alias("avg_order_value"),
        days_elapsed("last_purchase", as_of).alias("days_since_last_purchase"),
    )
    return customers.join(per, "customer_id", "left")


def customer_lifecycle(customers: DataFrame, purchases: DataFrame, as_of: Column | None = None) -> DataFrame:
    return with_lifecycle(customers, purchases, as_of).select("customer_id", *LIFECYCLE_COLUMNS)


LIFECYCLE_SQL = f"""{SALES_SQL},
  lc_a AS (SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
      count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(18,2)) AS total_spent, count(amount) AS n_amount
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1),
  lc AS (SELECT c.*, a.first_purchase, a.last_purchase, a.total_transactions, a.total_spent,
      a.total_spent::DOUBLE / nullif(a.n_amount, 0) AS avg_order_value,
      CAST(date_sub('day', a.last_purchase, (SELECT max(transaction_date) FROM purchases)) AS INT) AS days_since_last_purchase
    FROM customers c LEFT JOIN lc_a a USING (customer_id))"""

CUSTOMER_LIFECYCLE_SQL = f"""WITH {LIFECYCLE_SQL}
SELECT customer_id, first_purchase, last_purchase, total_transactions, total_spent, avg_order_value,
  days_since_last_purchase FROM lc"""


def _high_priority() -> Column:
    return F.upper(F.trim(F.col("priority"))).isin("HIGH", "CRITICAL")


def support_profile(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticket count, mean resolution hours and High or Critical tickets; zeros without tickets."""
    per = tickets.dropDuplicates().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        F.count_if(_high_priority()).alias("high_priority_tickets"),
    )
    out = customers.select("customer_id").join(per, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("ticket_count", F.lit(0).cast("long")).alias("ticket_count"),
        F.coalesce("avg_resolution_hours", F.lit(0.0)).alias("avg_resolution_hours"),
        F.coalesce("high_priority_tickets", F.lit(0).cast("long")).alias("high_priority_tickets"),
    )


SUPPORT_SQL = """sp_t AS (SELECT customer_id, count(*) AS ticket_count, avg(resolution_time_hours) AS h,
      count(*) FILTER (WHERE upper(trim(priority)) IN ('HIGH', 'CRITICAL')) AS hp
    FROM (SELECT DISTINCT * FROM support_tickets) GROUP BY 1),
  sp AS (SELECT c.customer_id, coalesce(t.ticket_count, 0) AS ticket_count,
      coalesce(t.h, 0)::DOUBLE AS avg_resolution_hours, coalesce(t.hp, 0) AS high_priority_tickets
    FROM customers c LEFT JOIN sp_t t USING (customer_id))"""

CUSTOMER_SUPPORT_PROFILE_SQL = f"WITH {SUPPORT_SQL} SELECT * FROM sp"


def customer_features(customers: DataFrame, purchases: DataFrame, tickets: DataFrame) -> DataFrame:
    """One zero-filled feature row per customer, shared by the churn and value models."""
    as_of = latest_sale(purchases)
    per = known_sales(purchases).groupBy("customer_id").agg(
        F.sum("amount").cast("double").alias("amount_sum"),
        F.avg(F.col("amount").cast("double")).alias("amount_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("amount_std"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.avg("quantity").alias("quantity_mean"),
        F.avg(F.col("discount").cast("double")).alias("discount_mean"),
        days_elapsed(F.min("transaction_date"), F.max("transaction_date")).alias("days_active"),
        days_elapsed(F.max("transaction_date"), as_of).alias("days_since_last"),
    )
    sup = support_profile(customers, tickets)
    base = customers.select("customer_id", "age", "gender", "customer_segment", "is_churned")
    j = base.join(per, "customer_id", "left").join(sup, "customer_id", "left")

    def d(c: str) -> Column:
        return F.coalesce(round_half_up(c), F.lit(0.0)).alias(c)

    def n(c: str, t: str = "long") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    freq = F.col("order_count") / (F.col("days_active") + 1)
    return j.select(
        "customer_id", F.coalesce("age", F.lit(0)).alias("age"), "gender", "customer_segment", "is_churned",
        d("amount_sum"), d("amount_mean"), d("amount_std"), n("order_count"),
        n("quantity_sum"), d("quantity_mean"), d("discount_mean"),
        n("days_active", "int"), n("days_since_last", "int"),
        F.coalesce(round_half_up(freq), F.lit(0.0)).alias("frequency"),
        n("ticket_count"), d("avg_resolution_hours"), n("high_priority_tickets"),
        F.col("order_count").isNotNull().alias("has_purchases"),
    )


def _r2(x: str) -> str:
    return f"coalesce(round(({x})::DECIMAL(38,10), 2)::DOUBLE, 0)"


FEATURES_SQL = f"""{SALES_SQL}, {SUPPORT_SQL},
  f AS (SELECT customer_id, sum(amount)::DOUBLE AS amount_sum, avg(amount::DOUBLE) AS amount_mean,
      stddev_samp(amount::DOUBLE) AS amount_std, count(*) AS order_count, sum(quantity) AS quantity_sum,
      avg(quantity) AS quantity_mean, avg(discount::DOUBLE) AS discount_mean,
      CAST(date_sub('day', min(transaction_date), max(transaction_date)) AS INT) AS days_active,
      CAST(date_sub('day', max(transaction_date), (SELECT max(transaction_date) FROM purchases)) AS INT) AS days_since_last
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1),
  cf AS (SELECT c.customer_id, coalesce(c.age, 0) AS age, c.gender, c.customer_segment, c.is_churned,
  {_r2('f.amount_sum')} AS amount_sum, {_r2('f.amount_mean')} AS amount_mean, {_r2('f.amount_std')} AS amount_std,
  coalesce(f.order_count, 0) AS order_count, CAST(coalesce(f.quantity_sum, 0) AS BIGINT) AS quantity_sum,
  {_r2('f.quantity_mean')} AS quantity_mean, {_r2('f.discount_mean')} AS discount_mean,
  coalesce(f.days_active, 0) AS days_active, coalesce(f.days_since_last, 0) AS days_since_last,
  {_r2('f.order_count / (f.days_active + 1)')} AS frequency,
  sp.ticket_count, {_r2('sp.avg_resolution_hours')} AS avg_resolution_hours, sp.high_priority_tickets,
  f.order_count IS NOT NULL AS has_purchases
FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN sp USING (customer_id))"""

CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_SQL} SELECT * FROM cf"


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each customer's latest score: greatest scored_at, ties to the greatest model_version.

    An aggregation rather than a window, so a customer with many snapshots is combined
    map-side like any other key.
    """
    order = F.struct("scored_at", "model_version")
    latest = F.max_by(F.struct("churn_probability", "predicted_clv", "model_version", "scored_at"), order)
    return snapshots.groupBy("customer_id").agg(latest.alias("s")).select("customer_id", "s.*")


LATEST_SQL = """ls AS (SELECT customer_id, churn_probability, predicted_clv, model_version, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, model_version DESC) AS rn
    FROM score_snapshots) WHERE rn = 1)"""


def latest_scores(customers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest probability and value per customer; fixed defaults only when no scores exist at all."""
    has_any = snapshots.limit(1).select((F.count(F.lit(1)) > 0).alias("a")).scalar()
    j = customers.select("customer_id").join(latest_snapshot(snapshots), "customer_id", "left")
    return j.select(
        "customer_id",
        F.when(has_any, F.col("churn_probability")).otherwise(F.lit(0.3)).alias("churn_probability"),
        F.when(has_any, F.col("predicted_clv")).otherwise(F.lit(200.0)).alias("predicted_clv"),
        "model_version", "scored_at",
    )


LATEST_SCORES_SQL = f"""WITH {LATEST_SQL}
SELECT c.customer_id, ls.churn_probability, ls.predicted_clv, ls.model_version, ls.scored_at
FROM customers c LEFT JOIN ls USING (customer_id)"""


def customer_profile(customers: DataFrame, purchases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Profile, orders, spend, first and last purchase and latest score of every customer."""
    s = distinct_sales(purchases).where(F.col("customer_id").isNotNull())
    per = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("total_spent"),
        F.count("amount").alias("_n"), F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"))
    j = (customers.select("customer_id", "first_name", "last_name", "customer_segment")
         .join(per, "customer_id", "left").join(latest_snapshot(snapshots), "customer_id", "left"))
    return j.select(
        "customer_id", "first_name", "last_name", "customer_segment",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY)).alias("total_spent"),
        F.coalesce(F.try_divide(F.col("total_spent").cast("double"), F.col("_n").cast("double")),
                   F.lit(0.0)).alias("mean_order"),
        "first_purchase", "last_purchase", "churn_probability", "predicted_clv",
    )


CUSTOMER_PROFILE_SQL = f"""WITH {SALES_SQL}, {LATEST_SQL},
  a AS (SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS total_spent, count(amount) AS n,
      min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
    FROM sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.customer_segment, coalesce(a.orders, 0) AS orders,
  coalesce(a.total_spent, 0)::DECIMAL(18,2) AS total_spent,
  coalesce(a.total_spent::DOUBLE / nullif(a.n, 0), 0)::DOUBLE AS mean_order,
  a.first_purchase, a.last_purchase, ls.churn_probability, ls.predicted_clv
FROM customers c LEFT JOIN a USING (customer_id) LEFT JOIN ls USING (customer_id)"""


def customer_overview(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Total, active, churned and unlabelled customers, churn percent, mean age and spend."""
    c = with_lifecycle(customers, purchases)
    k = c.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 0).alias("active"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
        F.count_if(F.col("is_churned").isNull()).alias("unlabelled"),
        F.avg("age").alias("mean_age"),
        F.avg(F.when(F.col("total_transactions") > 0, F.col("total_spent").cast("double"))).alias("mean_spend"),
    )
    pct = F.try_divide(100.0 * F.col("churned"), (F.col("active") + F.col("churned")).cast("double"))
    return k.select("customers", "active", "churned", "unlabelled",
                    F.when(F.col("active") + F.col("churned") > 0, pct).alias("churn_pct"),
                    "mean_age", "mean_spend")


CUSTOMER_OVERVIEW_SQL = f"""WITH {LIFECYCLE_SQL}
SELECT count(*) AS customers, count(*) FILTER (WHERE is_churned = 0) AS active,
  count(*) FILTER (WHERE is_churned = 1) AS churned, count(*) FILTER (WHERE is_churned IS NULL) AS unlabelled,
  100.0 * count(*) FILTER (WHERE is_churned = 1) / nullif(count(*) FILTER (WHERE is_churned IN (0, 1)), 0) AS churn_pct,
  avg(age) AS mean_age, avg(CASE WHEN total_transactions > 0 THEN total_spent::DOUBLE END) AS mean_spend
FROM lc"""


def segment_profile(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend, orders and order value of buyers, churn rate."""
    c = with_lifecycle(customers, purchases).where(F.col("customer_segment").isNotNull())
    buyer = F.col("total_transactions") > 0
    return c.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(buyer, F.col("total_spent").cast("double"))).alias("avg_spend"),
        F.avg(F.when(buyer, F.col("total_transactions").cast("double"))).alias("avg_orders"),
        F.avg(F.when(buyer, F.col("avg_order_value"))).alias("avg_order_value"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
    )


SEGMENT_PROFILE_SQL = f"""WITH {LIFECYCLE_SQL}
SELECT customer_segment, count(*) AS customers,
  avg(CASE WHEN total_transactions > 0 THEN total_spent::DOUBLE END) AS avg_spend,
  avg(CASE WHEN total_transactions > 0 THEN total_transactions::DOUBLE END) AS avg_orders,
  avg(CASE WHEN total_transactions > 0 THEN avg_order_value END) AS avg_order_value,
  avg(is_churned::DOUBLE) AS churn_rate
FROM lc WHERE customer_segment IS NOT NULL GROUP BY 1"""

AGE_GROUPS = [("18-25", 1), ("26-35", 2), ("36-45", 3), ("46-55", 4), ("55+", 5)]


def age_group_profile(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers, mean spend and churn rate per age group; all five groups are listed."""
    c = with_lifecycle(customers, purchases)
    grp = right_closed("age", [0, 25, 35, 45, 55, 100], [g for g, _ in AGE_GROUPS])
    per = c.select(grp.alias("age_group"), "total_transactions", "total_spent", "is_churned") \
        .where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.when(F.col("total_transactions") > 0, F.col("total_spent").cast("double"))).alias("avg_spend"),
            F.avg(F.col("is_churned").cast("double")).alias("churn_rate"))
    groups = label_table(customers.sparkSession, AGE_GROUPS, ["age_group", "group_order"])
    out = groups.join(per, "age_group", "left")
    return out.select("age_group", F.col("group_order").cast("int").alias("group_order"),
                      F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
                      "avg_spend", "churn_rate")


AGE_GROUP_PROFILE_SQL = f"""WITH {LIFECYCLE_SQL},
  g(age_group, group_order, lo, hi) AS (VALUES ('18-25', 1, 0, 25), ('26-35', 2, 25, 35), ('36-45', 3, 35, 45),
    ('46-55', 4, 45, 55), ('55+', 5, 55, 100))
SELECT g.age_group, CAST(g.group_order AS INT) AS group_order, count(lc.customer_id) AS customers,
  avg(CASE WHEN lc.total_transactions > 0 THEN lc.total_spent::DOUBLE END) AS avg_spend,
  avg(lc.is_churned::DOUBLE) AS churn_rate
FROM g LEFT JOIN lc ON lc.age > g.lo AND lc.age <= g.hi GROUP BY g.age_group, g.group_order"""
