"""Short trend forecasts from aggregated sales and sign-ups, and headline figures as text.

Both forecasts read only the latest few periods of an already aggregated series: a top-k
selects them, and the remaining arithmetic runs on at most 30 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.customers import customer_overview
from marketlens.operators.sales import daily_sales, monthly_acquisition, sales_kpis


def growth_forecast(purchases: DataFrame, horizon: int = 7, window: int = 30, week: int = 7) -> DataFrame:
    """Seven-day revenue forecast from the growth between the first and last week of the last 30 selling days."""
    d = daily_sales(purchases).select("sale_date", F.col("revenue").cast("double").alias("rev"))
    last = d.orderBy(F.col("sale_date").desc()).limit(window)
    w_asc = Window.orderBy("sale_date")
    w_desc = Window.orderBy(F.col("sale_date").desc())
    r = last.select("sale_date", "rev", F.row_number().over(w_asc).alias("a"), F.row_number().over(w_desc).alias("b"))
    k = r.agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("a") <= week, F.col("rev"))).alias("first7"),
              F.avg(F.when(F.col("b") <= week, F.col("rev"))).alias("last7"), F.avg("rev").alias("mean30"),
              F.max("sale_date").alias("last_day"))
    g = F.when((F.col("n") >= week) & (F.col("first7") > 0), F.col("last7") / F.col("first7") - 1).otherwise(F.lit(0.0))
    k = k.withColumn("g", g)
    steps = k.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fc = F.col("last7") * F.pow(1 + F.col("g"), F.col("step"))
    out = steps.select(F.col("step").cast("int").alias("step"), F.date_add("last_day", F.col("step")).alias("forecast_date"),
                       fc.alias("forecast"), F.col("g").alias("growth_rate"), F.col("last7").alias("mean_last_7"),
                       F.col("mean30").alias("mean_last_30"))
    return out.withColumn("forecast_total", F.sum("forecast").over(Window.partitionBy()))


def acquisition_forecast(customers: DataFrame, horizon: int = 3, months: int = 6, base: int = 3) -> DataFrame:
    """New customers for the next months from the mean growth of the last six observed months."""
    m = monthly_acquisition(customers)
    last = m.orderBy(F.col("month_start").desc()).limit(months)
    w = Window.orderBy("month_start")
    r = last.select("month_start", F.col("new_customers").cast("double").alias("c"),
                    F.lag("new_customers").over(w).cast("double").alias("prev"),
                    F.row_number().over(Window.orderBy(F.col("month_start").desc())).alias("b"))
    k = r.agg(F.avg(F.col("c") / F.col("prev") - 1).alias("g"), F.avg(F.when(F.col("b") <= base, F.col("c"))).alias("base"),
              F.max("month_start").alias("last_month")).where(F.col("last_month").isNotNull())
    k = k.withColumn("g", F.coalesce("g", F.lit(0.0)))
    steps = k.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(F.col("step").cast("int").alias("step"), F.add_months("last_month", F.col("step")).alias("month_start"),
                        (F.col("base") * F.pow(1 + F.col("g"), F.col("step"))).cast("long").alias("forecast"),
                        F.col("g").alias("growth_rate"))


ACQUISITION_FORECAST_SQL = """WITH m AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month_start, count(*)::DOUBLE AS c
    FROM customers WHERE registration_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 6),
  r AS (SELECT *, lag(c) OVER (ORDER BY month_start) AS prev, row_number() OVER (ORDER BY month_start DESC) AS b FROM m),
  k AS (SELECT coalesce(avg(c / prev - 1), 0) AS g, avg(c) FILTER (WHERE b <= 3) AS base, max(month_start) AS last_month FROM r)
SELECT CAST(h AS INT) AS step, CAST(last_month + to_months(CAST(h AS INT)) AS DATE) AS month_start,
  CAST(trunc(base * pow(1 + g, h)) AS BIGINT) AS forecast, g AS growth_rate
FROM k, range(1, 4) t(h) WHERE last_month IS NOT NULL"""

GROWTH_SQL = """gs AS (SELECT *, coalesce(total_amount, CAST(round(unit_price * quantity * (1 - coalesce(discount, 0)), 2) AS DECIMAL(18,2))) AS amount
    FROM (SELECT DISTINCT * FROM purchases)),
  gd AS (SELECT CAST(transaction_date AS DATE) AS sale_date, CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE AS rev
    FROM gs WHERE transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 30),
  gr_ AS (SELECT *, row_number() OVER (ORDER BY sale_date) AS a, row_number() OVER (ORDER BY sale_date DESC) AS b FROM gd),
  gk AS (SELECT count(*) AS n, avg(rev) FILTER (WHERE a <= 7) AS first7, avg(rev) FILTER (WHERE b <= 7) AS last7,
      avg(rev) AS mean30, max(sale_date) AS last_day FROM gr_),
  gg AS (SELECT *, CASE WHEN n >= 7 AND first7 > 0 THEN last7 / first7 - 1 ELSE 0 END AS gr FROM gk),
  gf AS (SELECT CAST(h AS INT) AS step, CAST(last_day + CAST(h AS INT) AS DATE) AS forecast_date, last7 * pow(1 + gr, h) AS forecast,
      gr AS growth_rate, last7 AS mean_last_7, mean30 AS mean_last_30 FROM gg, range(1, 8) t(h))"""

GROWTH_FORECAST_SQL = f"WITH {GROWTH_SQL} SELECT *, sum(forecast) OVER () AS forecast_total FROM gf"


def _currency(col) -> F.Column:
    rounded = F.round(col.cast("decimal(38,10)"), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))


def formatted_kpis(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Headline figures as report text: currency, grouped counts and the churn percent."""
    k = sales_kpis(purchases, customers, products)
    churn = customer_overview(customers, purchases).select("churn_pct").scalar()
    pct = F.round(churn.cast("decimal(38,10)"), 1)
    return k.select(
        _currency(F.col("revenue")).alias("revenue_text"), _currency(F.col("avg_order")).alias("avg_order_text"),
        F.format_number(F.col("orders"), 0).alias("orders_text"), F.format_number(F.col("buyers"), 0).alias("buyers_text"),
        F.when(churn.isNotNull(), F.concat(F.format_number(pct, 1), F.lit("%"))).alias("churn_text"))


FORMATTED_KPIS_SQL = """WITH s AS (SELECT *, coalesce(total_amount, CAST(round(unit_price * quantity * (1 - coalesce(discount, 0)), 2) AS DECIMAL(18,2))) AS amount
    FROM (SELECT DISTINCT * FROM purchases)),
  k AS (SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order,
      count(*) AS orders, count(DISTINCT customer_id) AS buyers FROM s),
  c AS (SELECT 100.0 * count(*) FILTER (WHERE is_churned = 1) / nullif(count(*) FILTER (WHERE is_churned IN (0, 1)), 0) AS churn_pct FROM customers)
SELECT '$' || format('{:,.2f}', round(revenue, 2)::DOUBLE) AS revenue_text,
  '$' || format('{:,.2f}', round(avg_order::DECIMAL(38,10), 2)::DOUBLE) AS avg_order_text,
  format('{:,}', orders) AS orders_text, format('{:,}', buyers) AS buyers_text,
  format('{:,.1f}', round(churn_pct::DECIMAL(38,10), 1)::DOUBLE) || '%' AS churn_text
FROM k, c"""
