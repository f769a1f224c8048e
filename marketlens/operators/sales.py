"""Sales reports over sale lines: headline figures, calendar slices, growth and mixes.

Every operator starts from ``distinct_sales``: exact copies removed, amounts filled.
Aggregations run map-side first, so a customer or day holding a large share of rows only
adds to one partial sum per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import MONEY, distinct_sales, mean_order, money_sum
from marketlens.functions.binning import label_table, right_closed
from marketlens.functions.calendar import month_start, weekday0

# DuckDB form of the sale lines shared by the reference SQL below.
SALES_SQL = """sales AS (
  SELECT *, coalesce(total_amount,
    CAST(round(unit_price * quantity * (1 - coalesce(discount, 0)), 2) AS DECIMAL(18,2))) AS amount
  FROM (SELECT DISTINCT * FROM purchases) AS d
)"""



def sales_kpis(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of headline sales figures plus the sizes of the customer and product tables."""
    s = distinct_sales(purchases)
    k = s.agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count("amount").alias("_with_amount"),
        F.avg(F.col("discount").cast("double")).alias("_disc"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct(F.to_date("transaction_date")).alias("selling_days"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )
    rev = F.col("revenue").cast("double")
    return k.select(
        "revenue", "orders",
        F.try_divide(rev, F.col("_with_amount").cast("double")).alias("avg_order"),
        (F.col("_disc") * 100).alias("avg_discount_pct"),
        "buyers",
        F.try_divide(F.col("orders").cast("double"), F.col("buyers").cast("double")).alias("orders_per_buyer"),
        F.try_divide(rev, F.col("buyers").cast("double")).alias("revenue_per_buyer"),
        "selling_days",
        F.try_divide(rev, F.col("selling_days").cast("double")).alias("revenue_per_day"),
        "first_sale", "last_sale",
        customers.select(F.count(F.lit(1))).scalar().alias("customers"),
        products.select(F.count(F.lit(1))).scalar().alias("products"),
    )


SALES_KPIS_SQL = f"""WITH {SALES_SQL}
SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
  sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_order,
  100 * avg(discount::DOUBLE) AS avg_discount_pct,
  count(DISTINCT customer_id) AS buyers,
  count(*)::DOUBLE / nullif(count(DISTINCT customer_id), 0) AS orders_per_buyer,
  sum(amount)::DOUBLE / nullif(count(DISTINCT customer_id), 0) AS revenue_per_buyer,
  count(DISTINCT CAST(transaction_date AS DATE)) AS selling_days,
  sum(amount)::DOUBLE / nullif(count(DISTINCT CAST(transaction_date AS DATE)), 0) AS revenue_per_day,
  min(transaction_date) AS first_sale, max(transaction_date) AS last_sale,
  (SELECT count(*) FROM customers) AS customers, (SELECT count(*) FROM products) AS products
FROM sales"""


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Revenue, orders, distinct buyers and mean order per calendar month with sales."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    rev = money_sum("amount")
    return s.groupBy(month_start("transaction_date").alias("month_start")).agg(
        rev.alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        mean_order(rev).alias("avg_order"),
    )


MONTHLY_SALES_SQL = f"""WITH {SALES_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
  CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
  count(DISTINCT customer_id) AS buyers,
  CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order
FROM sales WHERE transaction_date IS NOT NULL GROUP BY 1"""


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Revenue, orders and distinct buyers per calendar date with sales."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    return s.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    )


DAILY_SALES_SQL = f"""WITH {SALES_SQL}
SELECT CAST(transaction_date AS DATE) AS sale_date, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
  count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM sales WHERE transaction_date IS NOT NULL GROUP BY 1"""


def recent_kpis(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Revenue, orders and buyers of sales at or after the last sale minus ``days`` days."""
    s = distinct_sales(purchases)
    end = s.agg(F.max("transaction_date")).scalar()
    start = end - F.make_dt_interval(F.lit(days))
    recent = s.where(F.col("transaction_date") >= start)
    k = recent.agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    return k.select(
        start.alias("window_start"), end.alias("window_end"), "revenue", "orders", "buyers",
        (F.col("revenue").cast("double") / F.lit(float(days))).alias("revenue_per_day"),
    )


RECENT_KPIS_SQL = f"""WITH {SALES_SQL},
  w AS (SELECT max(transaction_date) AS e FROM sales)
SELECT (SELECT e FROM w) - INTERVAL 30 DAY AS window_start, (SELECT e FROM w) AS window_end,
  CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
  count(DISTINCT customer_id) AS buyers, sum(amount)::DOUBLE / 30 AS revenue_per_day
FROM sales WHERE transaction_date >= (SELECT e FROM w) - INTERVAL 30 DAY"""


def calendar_profile(purchases: DataFrame) -> DataFrame:
    """Revenue, orders and mean order by weekday, hour, month of year and quarter in one pass."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    t = F.col("transaction_date")
    slots = F.array(
        F.struct(F.lit("weekday").alias("grain"), weekday0(t).alias("slot")),
        F.struct(F.lit("hour").alias("grain"), F.hour(t).alias("slot")),
        F.struct(F.lit("month").alias("grain"), F.month(t).alias("slot")),
        F.struct(F.lit("quarter").alias("grain"), F.quarter(t).alias("slot")),
    )
    long = s.select("amount", F.explode(slots).alias("g")).select("g.grain", "g.slot", "amount")
    rev = money_sum("amount")
    return long.groupBy("grain", F.col("slot").cast("int").alias("slot")).agg(
        rev.alias("revenue"), F.count(F.lit(1)).alias("orders"), mean_order(rev).alias("avg_order"))


CALENDAR_PROFILE_SQL = f"""WITH {SALES_SQL},
  l AS (
    SELECT 'weekday' AS grain, CAST(isodow(transaction_date) - 1 AS INT) AS slot, amount FROM sales WHERE transaction_date IS NOT NULL
    UNION ALL SELECT 'hour', CAST(hour(transaction_date) AS INT), amount FROM sales WHERE transaction_date IS NOT NULL
    UNION ALL SELECT 'month', CAST(month(transaction_date) AS INT), amount FROM sales WHERE transaction_date IS NOT NULL
    UNION ALL SELECT 'quarter', CAST(quarter(transaction_date) AS INT), amount FROM sales WHERE transaction_date IS NOT NULL)
SELECT grain, slot, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
  CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order
FROM l GROUP BY grain, slot"""


def quarter_month_pivot(purchases: DataFrame) -> DataFrame:
    """Revenue per month of year, placed in the column of that month's quarter."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    m = s.groupBy(F.month("transaction_date").alias("month")).agg(money_sum("amount").alias("rev"))
    quarter = F.ceil(F.col("month") / 3)
    return m.select(
        F.col("month").cast("int").alias("month"),
        *[F.when(quarter == q, F.col("rev")).cast(MONEY).alias(f"q{q}") for q in range(1, 5)],
    )


QUARTER_MONTH_PIVOT_SQL = f"""WITH {SALES_SQL},
  m AS (SELECT CAST(month(transaction_date) AS INT) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS rev
        FROM sales WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT month,
  CASE WHEN (month + 2) // 3 = 1 THEN rev END AS q1, CASE WHEN (month + 2) // 3 = 2 THEN rev END AS q2,
  CASE WHEN (month + 2) // 3 = 3 THEN rev END AS q3, CASE WHEN (month + 2) // 3 = 4 THEN rev END AS q4
FROM m"""


def period_growth(purchases: DataFrame, swing_pct: float = 20.0) -> DataFrame:
    """Percent change of revenue from the previous month and year that had sales."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    t = F.col("transaction_date")
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.trunc(t, "month").alias("period_start")),
        F.struct(F.lit("year").alias("grain"), F.trunc(t, "year").alias("period_start")),
    )
    per = (s.select("amount", F.explode(grains).alias("g"))
           .groupBy("g.grain", "g.period_start").agg(money_sum("amount").alias("revenue")))
    # One row per observed period: a few hundred rows at most, grouped by grain.
    w = Window.partitionBy("grain").orderBy("period_start")
    per = per.withColumn("prev_revenue", F.lag("revenue").over(w))
    growth = F.when(F.col("prev_revenue") != 0,
                    100 * (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double"))
    return per.select(
        "grain", "period_start", "revenue", "prev_revenue", growth.alias("growth_pct"),
        F.coalesce(F.abs(growth) > swing_pct, F.lit(False)).alias("big_swing"),
    )


PERIOD_GROWTH_SQL = f"""WITH {SALES_SQL},
  p AS (
    SELECT 'month' AS grain, CAST(date_trunc('month', transaction_date) AS DATE) AS period_start, amount FROM sales WHERE transaction_date IS NOT NULL
    UNION ALL SELECT 'year', CAST(date_trunc('year', transaction_date) AS DATE), amount FROM sales WHERE transaction_date IS NOT NULL),
  a AS (SELECT grain, period_start, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM p GROUP BY 1, 2),
  b AS (SELECT *, lag(revenue) OVER (PARTITION BY grain ORDER BY period_start) AS prev_revenue FROM a)
SELECT grain, period_start, revenue, prev_revenue,
  CASE WHEN prev_revenue <> 0 THEN 100 * (revenue - prev_revenue)::DOUBLE / prev_revenue::DOUBLE END AS growth_pct,
  coalesce(abs(CASE WHEN prev_revenue <> 0 THEN 100 * (revenue - prev_revenue)::DOUBLE / prev_revenue::DOUBLE END) > 20, false) AS big_swing
FROM b"""


def payment_method_mix(purchases: DataFrame) -> DataFrame:
    """Per normalised payment method: revenue, mean order, orders, buyers and revenue share."""
    s = distinct_sales(purchases).withColumn("payment_method", F.lower(F.trim("payment_method")))
    s = s.where(F.col("payment_method").isNotNull())
    rev = money_sum("amount")
    per = s.groupBy("payment_method").agg(
        rev.alias("revenue"), mean_order(rev).alias("avg_order"),
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"))
    # One row per method: the share needs no second pass over the sales.
    total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    return per.withColumn("revenue_pct", F.try_divide(100 * F.col("revenue").cast("double"), total))


PAYMENT_METHOD_MIX_SQL = f"""WITH {SALES_SQL},
  s AS (SELECT lower(trim(payment_method)) AS pm, * EXCLUDE (payment_method) FROM sales WHERE payment_method IS NOT NULL)
SELECT pm AS payment_method, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order,
  count(*) AS orders, count(DISTINCT customer_id) AS buyers,
  100 * CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / (SELECT sum(amount)::DOUBLE FROM s) AS revenue_pct
FROM s GROUP BY pm"""


def state_revenue(purchases: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with most revenue. Sales are summed per customer before the join."""
    s = distinct_sales(purchases).where(F.col("customer_id").isNotNull())
    per_cust = s.groupBy("customer_id").agg(
        F.sum("amount").alias("rev"), F.count("amount").alias("n_amt"))
    c = customers.select("customer_id", "state").where(F.col("state").isNotNull())
    j = per_cust.join(c, "customer_id", "inner")
    st = j.groupBy("state").agg(
        F.sum("rev").cast(MONEY).alias("revenue"), F.sum("n_amt").alias("n_amt"),
        F.count(F.lit(1)).alias("buyers"))
    top = st.orderBy(F.col("revenue").desc(), F.col("state").asc()).limit(k)
    # ``top`` has at most k rows, so numbering it needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("state").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "state", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("n_amt").cast("double")).alias("avg_order"),
        "buyers")


STATE_REVENUE_SQL = f"""WITH {SALES_SQL},
  j AS (SELECT s.amount, c.state, c.customer_id FROM sales s JOIN customers c ON s.customer_id = c.customer_id WHERE c.state IS NOT NULL),
  a AS (SELECT state, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
          CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order,
          count(DISTINCT customer_id) AS buyers FROM j GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, state) AS INT) AS rank, state, revenue, avg_order, buyers
FROM a ORDER BY revenue DESC, state LIMIT 10"""


DISCOUNT_BINS = [("none", 0), ("0-0.05", 1), ("0.05-0.1", 2), ("0.1-0.2", 3), ("0.2-1", 4)]


def discount_sensitivity(purchases: DataFrame) -> DataFrame:
    """Revenue, mean order, orders and mean quantity per discount level; no discount is its own bin."""
    s = distinct_sales(purchases)
    d = F.coalesce(F.col("discount"), F.lit(0)).cast("double")
    label = F.when(d == 0, F.lit("none")).otherwise(
        right_closed(d, [0, 0.05, 0.1, 0.2, 1], [b for b, _ in DISCOUNT_BINS[1:]]))
    rev = money_sum("amount")
    per = s.select(label.alias("bin"), "amount", "quantity").where(F.col("bin").isNotNull()).groupBy("bin").agg(
        rev.alias("revenue"), mean_order(rev).alias("avg_order"),
        F.count(F.lit(1)).alias("orders"), F.avg("quantity").alias("avg_quantity"))
    bins = label_table(purchases.sparkSession, DISCOUNT_BINS, ["bin", "bin_order"])
    out = bins.join(per, "bin", "left")
    return out.select(
        "bin", F.col("bin_order").cast("int").alias("bin_order"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"), "avg_order",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"), "avg_quantity")


DISCOUNT_SENSITIVITY_SQL = f"""WITH {SALES_SQL},
  s AS (SELECT *, coalesce(discount, 0)::DOUBLE AS d FROM sales),
  l AS (SELECT CASE WHEN d = 0 THEN 'none' WHEN d > 0 AND d <= 0.05 THEN '0-0.05'
          WHEN d > 0.05 AND d <= 0.1 THEN '0.05-0.1' WHEN d > 0.1 AND d <= 0.2 THEN '0.1-0.2'
          WHEN d > 0.2 AND d <= 1 THEN '0.2-1' END AS bin, amount, quantity FROM s),
  a AS (SELECT bin, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
          CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_order,
          count(*) AS orders, avg(quantity) AS avg_quantity FROM l WHERE bin IS NOT NULL GROUP BY bin),
  b(bin, bin_order) AS (VALUES ('none', 0), ('0-0.05', 1), ('0.05-0.1', 2), ('0.1-0.2', 3), ('0.2-1', 4))
SELECT b.bin, CAST(b.bin_order AS INT) AS bin_order, coalesce(a.revenue, 0)::DECIMAL(18,2) AS revenue,
  a.avg_order, coalesce(a.orders, 0) AS orders, a.avg_quantity
FROM b LEFT JOIN a ON a.bin = b.bin"""


def purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Mean orders, active span and orders per active day over all buyers."""
    s = distinct_sales(purchases).where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.timestamp_diff("DAY", F.min("transaction_date"), F.max("transaction_date")).alias("span"))
    per = per.withColumn("freq", F.col("orders") / (F.col("span") + 1))
    return per.agg(
        F.count(F.lit(1)).alias("buyers"), F.avg("orders").alias("mean_orders"),
        F.avg("span").alias("mean_span_days"), F.avg("freq").alias("mean_frequency"))


PURCHASE_FREQUENCY_SQL = f"""WITH {SALES_SQL},
  p AS (SELECT customer_id, count(*) AS orders,
          date_sub('day', min(transaction_date), max(transaction_date)) AS span
        FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1)
SELECT count(*) AS buyers, avg(orders) AS mean_orders, avg(span) AS mean_span_days,
  avg(orders / (span + 1)) AS mean_frequency FROM p"""


def monthly_acquisition(customers: DataFrame) -> DataFrame:
    """New customers per registration month."""
    c = customers.where(F.col("registration_date").isNotNull())
    return c.groupBy(month_start("registration_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_customers"))


MONTHLY_ACQUISITION_SQL = """SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month_start,
  count(*) AS new_customers FROM customers WHERE registration_date IS NOT NULL GROUP BY 1"""


def cohort_periods(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many registration months and order months the data covers."""
    reg = customers.agg(
        F.count_distinct(month_start("registration_date")).alias("registration_months"),
        F.min(month_start("registration_date")).alias("first_registration_month"))
    orders = purchases.agg(
        F.count_distinct(month_start("transaction_date")).alias("order_months"),
        F.min(month_start("transaction_date")).alias("first_order_month"))
    o = orders.select(F.struct("order_months", "first_order_month")).scalar()
    return reg.select(
        "registration_months", o["order_months"].alias("order_months"),
        "first_registration_month", o["first_order_month"].alias("first_order_month"))


COHORT_PERIODS_SQL = """SELECT
  (SELECT count(DISTINCT date_trunc('month', registration_date)) FROM customers) AS registration_months,
  (SELECT count(DISTINCT date_trunc('month', transaction_date)) FROM purchases) AS order_months,
  (SELECT CAST(min(date_trunc('month', registration_date)) AS DATE) FROM customers) AS first_registration_month,
  (SELECT CAST(min(date_trunc('month', transaction_date)) AS DATE) FROM purchases) AS first_order_month"""
