"""Retention of customers who signed up together, and the lift of campaigns over their segment's usual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import MONEY, distinct_sales
from marketlens.functions.calendar import month_start
from marketlens.operators.sales import SALES_SQL


def repeat_purchase_cohorts(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per sign-up month and later month: customers who bought, and how many of them had bought in an earlier month.

    Purchases shrink to one list of active months per customer, which no number of repeated purchases makes longer.
    """
    sales = purchases.where(F.col("transaction_date").isNotNull())
    months = sales.select("customer_id", month_start("transaction_date").alias("month")).distinct()
    active = months.groupBy("customer_id").agg(F.array_sort(F.collect_list("month")).alias("months"))
    cohort = customers.where(F.col("registration_date").isNotNull()).select("customer_id", month_start("registration_date").alias("cohort_month"))
    bought = (cohort.join(active, "customer_id").select("cohort_month", F.posexplode("months").alias("place", "sale_month"))
              .groupBy("cohort_month", "sale_month").agg(F.count("*").alias("buyers"), F.count(F.when(F.col("place") > 0, 1)).alias("repeat_buyers")))

    span = sales.agg(month_start(F.min("transaction_date")).alias("first"), month_start(F.max("transaction_date")).alias("last"))
    span = span.select(F.struct("first", "last")).scalar()
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    begin = F.greatest("cohort_month", span["first"])
    grid = sizes.where(F.col("cohort_month") <= span["last"]).withColumn("sale_month", F.explode(F.sequence(begin, span["last"], F.expr("INTERVAL 1 MONTH"))))
    out = grid.join(bought, ["cohort_month", "sale_month"], "left")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return out.select("cohort_month", "sale_month", F.months_between("sale_month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
                      none("buyers"), none("repeat_buyers"), (F.lit(100.0) * none("buyers") / F.col("cohort_size")).alias("retention_pct"))


REPEAT_PURCHASE_COHORTS_SQL = """WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m
    FROM purchases WHERE transaction_date IS NOT NULL),
  c AS (SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month FROM customers WHERE registration_date IS NOT NULL),
  n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
  g AS (SELECT n.*, CAST(unnest(range(greatest(cohort_month, (SELECT min(m) FROM s))::TIMESTAMP, (SELECT max(m) FROM s) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS sale_month FROM n),
  f AS (SELECT customer_id, min(m) AS first FROM s GROUP BY 1),
  b AS (SELECT cohort_month, s.m AS sale_month, count(*) AS buyers, count(*) FILTER (s.m > first) AS repeat_buyers
    FROM c JOIN s USING (customer_id) JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, sale_month, CAST(date_diff('month', cohort_month, sale_month) AS INT) AS months_since, cohort_size,
  coalesce(buyers, 0) AS buyers, coalesce(repeat_buyers, 0) AS repeat_buyers, 100.0 * coalesce(buyers, 0) / cohort_size AS retention_pct
FROM g LEFT JOIN b USING (cohort_month, sale_month)"""


def campaign_segment_lift(campaigns: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily revenue of each campaign's target segment inside its dates against all other days of the sales calendar.

    Sales are summed per segment and day and then run up day by day, so a campaign of any length takes two lookups:
    the running total on its last day and the one before its first.
    """
    sales = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    per_buyer = sales.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(F.sum("amount").alias("amount"))
    segments = customers.where("customer_segment != 'All'").select("customer_id", F.col("customer_segment").alias("segment"))
    per_day = per_buyer.join(segments, "customer_id").groupBy("segment", "day").agg(F.sum("amount").alias("amount"))
    per_day = per_day.unionByName(per_buyer.groupBy(F.lit("All").alias("segment"), "day").agg(F.sum("amount").alias("amount")))

    span = sales.agg(F.to_date(F.min("transaction_date")).alias("first"), F.to_date(F.max("transaction_date")).alias("last"))
    span = span.select(F.struct("first", "last")).scalar()
    targets = campaigns.select(F.col("target_segment").alias("segment")).distinct()
    days = targets.where(span["first"].isNotNull()).select("segment", F.explode(F.sequence(span["first"], span["last"])).alias("day"))
    upto = Window.partitionBy("segment").orderBy("day")  # one row a day
    running = days.join(per_day, ["segment", "day"], "left").withColumn("upto", F.coalesce(F.sum("amount").over(upto), F.lit(0)).cast(MONEY))
    total = running.groupBy("segment").agg(F.max_by("upto", "day").alias("total"))

    c = campaigns.where(F.col("end_date").isNotNull()).select("campaign_id", "target_segment", "budget", "start_date", "end_date",
                                                               F.greatest("start_date", span["first"]).alias("from"), F.least("end_date", span["last"]).alias("to"))
    at = lambda name: running.select(F.col("segment").alias("target_segment"), F.date_add("day", 1 if name == "before" else 0).alias("from" if name == "before" else "to"),
                                     F.col("upto").alias(name))
    c = c.join(total.withColumnRenamed("segment", "target_segment"), "target_segment", "left")
    c = c.join(at("until"), ["target_segment", "to"], "left").join(at("before"), ["target_segment", "from"], "left")
    length = lambda a, b: F.greatest(F.datediff(b, a) + 1, F.lit(0))
    inside = F.coalesce(length("from", "to"), F.lit(0))
    zero = F.lit(0).cast(MONEY)
    c = c.withColumn("days_inside", inside).withColumn("days_outside", F.coalesce(F.datediff(span["last"], span["first"]) + 1, F.lit(0)) - inside)
    c = c.withColumn("revenue_inside", F.when(inside > 0, F.coalesce("until", zero) - F.coalesce("before", zero)).otherwise(zero).cast(MONEY))
    c = c.withColumn("revenue_outside", (F.coalesce("total", zero) - F.col("revenue_inside")).cast(MONEY))
    daily = lambda side: F.try_divide(F.col(f"revenue_{side}").cast("double"), F.col(f"days_{side}").cast("double"))
    lift = 100 * (F.try_divide(daily("inside"), daily("outside")) - 1)
    return c.select("campaign_id", "target_segment", "days_inside", "days_outside", "revenue_inside", "revenue_outside",
                    daily("inside").alias("daily_inside"), daily("outside").alias("daily_outside"), lift.alias("lift_pct"),
                    F.try_divide(F.col("budget").cast("double"), length("start_date", "end_date").cast("double")).alias("budget_per_day"))


CAMPAIGN_SEGMENT_LIFT_SQL = f"""WITH {SALES_SQL},
  s AS (SELECT CAST(transaction_date AS DATE) AS d, amount, customer_segment AS segment
    FROM sales LEFT JOIN customers USING (customer_id) WHERE transaction_date IS NOT NULL),
  r AS (SELECT min(d) AS a, max(d) AS b FROM s),
  c AS (SELECT m.*, greatest(0, least(end_date, b) - greatest(start_date, a) + 1) AS days_inside, b - a + 1 AS n FROM marketing_campaigns m, r WHERE end_date IS NOT NULL),
  t AS (SELECT campaign_id, c.target_segment, c.days_inside, c.n - c.days_inside AS days_outside, budget, greatest(0, end_date - start_date + 1) AS days,
      coalesce(sum(amount) FILTER (d BETWEEN start_date AND end_date), 0) AS i, coalesce(sum(amount) FILTER (NOT d BETWEEN start_date AND end_date), 0) AS o
    FROM c LEFT JOIN s ON c.target_segment = 'All' OR s.segment = c.target_segment GROUP BY ALL)
SELECT campaign_id, target_segment, CAST(days_inside AS INT) AS days_inside, CAST(days_outside AS INT) AS days_outside,
  CAST(i AS DECIMAL(18,2)) AS revenue_inside, CAST(o AS DECIMAL(18,2)) AS revenue_outside,
  i::DOUBLE / nullif(days_inside, 0) AS daily_inside, o::DOUBLE / nullif(days_outside, 0) AS daily_outside,
  100 * (i::DOUBLE / nullif(days_inside, 0) / nullif(o::DOUBLE / nullif(days_outside, 0), 0) - 1) AS lift_pct, budget::DOUBLE / nullif(days, 0) AS budget_per_day FROM t"""
