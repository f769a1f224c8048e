"""Buyer value: recency-frequency-monetary metrics and scores, spend tiers, concentration,
the Pareto curve and the top spenders.

Global orderings (Pareto positions, frequency ranks) and exact percentiles use the
range-bucketed helpers of ``marketlens.functions.ranking``, so no step holds every buyer in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import MONEY
from marketlens.functions.binning import edges_below
from marketlens.functions.calendar import days_elapsed
from marketlens.functions.ranking import materialize, quantile_scalar, with_position
from marketlens.operators.customers import LIFECYCLE_SQL, known_sales, latest_sale, with_lifecycle
from marketlens.operators.sales import SALES_SQL


def top_customers(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most (ties by id), with name, segment and orders."""
    c = with_lifecycle(customers, purchases).where(F.col("total_spent").isNotNull())
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = c.orderBy(*order).limit(k)
    # At most k rows remain, so the numbering window needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "first_name", "last_name", "customer_segment", "total_spent",
        "total_transactions")


TOP_CUSTOMERS_SQL = f"""WITH {LIFECYCLE_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INT) AS rank, customer_id,
  first_name, last_name, customer_segment, total_spent, total_transactions
FROM lc WHERE total_spent IS NOT NULL ORDER BY total_spent DESC, customer_id LIMIT 10"""


def pareto_curve(customers: DataFrame, purchases: DataFrame, share: float = 80.0) -> DataFrame:
    """Customers by falling spend with running revenue and the share of revenue and customers."""
    c = with_lifecycle(customers, purchases)
    n_customers = customers.select(F.count(F.lit(1))).scalar()
    spenders = c.where(F.col("total_spent").isNotNull()).select("customer_id", "total_spent")
    total = spenders.agg(F.sum("total_spent").cast("double")).scalar()
    ranked = with_position(spenders, [F.col("total_spent").desc(), F.col("customer_id").asc()],
                           running={"cumulative_revenue": "total_spent"})
    cum_pct = 100 * F.col("cumulative_revenue").cast("double") / total
    return ranked.select(
        "position", "customer_id", "total_spent",
        F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"),
        cum_pct.alias("cumulative_pct"),
        (100.0 * F.col("position") / n_customers).alias("customer_pct"),
        (cum_pct <= share).alias("within_80"))


PARETO_CURVE_SQL = f"""WITH {LIFECYCLE_SQL},
  s AS (SELECT customer_id, total_spent FROM lc WHERE total_spent IS NOT NULL),
  r AS (SELECT *, row_number() OVER (ORDER BY total_spent DESC, customer_id) AS position,
      sum(total_spent) OVER (ORDER BY total_spent DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum FROM s)
SELECT position, customer_id, total_spent, CAST(cum AS DECIMAL(18,2)) AS cumulative_revenue,
  100 * cum::DOUBLE / (SELECT sum(total_spent)::DOUBLE FROM s) AS cumulative_pct,
  100.0 * position / (SELECT count(*) FROM customers) AS customer_pct,
  100 * cum::DOUBLE / (SELECT sum(total_spent)::DOUBLE FROM s) <= 80 AS within_80
FROM r"""


def rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Per buyer: days since the last purchase (to the latest sale), orders and spend."""
    as_of = latest_sale(purchases)
    per = known_sales(purchases).groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast(MONEY).alias("monetary"))
    return per.select("customer_id", days_elapsed("_last", as_of).alias("recency_days"),
                      "frequency", "monetary")


RFM_SQL = f"""{SALES_SQL},
  rfm AS (SELECT customer_id,
      CAST(date_sub('day', max(transaction_date), (SELECT max(transaction_date) FROM purchases)) AS INT) AS recency_days,
      count(*) AS frequency, CAST(sum(amount) AS DECIMAL(18,2)) AS monetary
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1)"""

RFM_METRICS_SQL = f"WITH {RFM_SQL} SELECT * FROM rfm"

QUINTILES = {"e20": 0.2, "e40": 0.4, "e60": 0.6, "e80": 0.8}


def _quintile(x: Column, q: Column) -> Column:
    return edges_below(x, [q[k] for k in QUINTILES])


def rfm_scores(purchases: DataFrame) -> DataFrame:
    """Quintile scores 1-5 for recency (recent scores 5), frequency rank and spend, and their code."""
    m = materialize(rfm_metrics(purchases))
    q_rec = quantile_scalar(m, "recency_days", QUINTILES)
    q_mon = quantile_scalar(m, "monetary", QUINTILES)
    n = m.select(F.count(F.lit(1)).cast("double")).scalar()
    ranked = with_position(m, [F.col("frequency").asc(), F.col("customer_id").asc()])
    # Percentiles of the positions 1..n are known exactly: 1 + (n - 1) p.
    f_edges = [F.lit(1.0) + (n - 1) * F.lit(p) for p in QUINTILES.values()]
    r = (F.lit(6) - _quintile(F.col("recency_days"), q_rec)).cast("int")
    f = edges_below(F.col("position"), f_edges).cast("int")
    mo = _quintile(F.col("monetary").cast("double"), q_mon).cast("int")
    out = ranked.select("customer_id", r.alias("r_score"), f.alias("f_score"), mo.alias("m_score"))
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def _qsql(col: str, src: str, p: float) -> str:
    return f"(SELECT quantile_cont({col}::DOUBLE, {p}) FROM {src})"


def _edges_sql(x: str, col: str, src: str) -> str:
    return "1 + " + " + ".join(f"(CASE WHEN {x} > {_qsql(col, src, p)} THEN 1 ELSE 0 END)"
                               for p in QUINTILES.values())


RFM_SCORES_SQL = f"""WITH {RFM_SQL},
  pos AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS position FROM rfm)
SELECT customer_id, CAST(6 - ({_edges_sql('recency_days', 'recency_days', 'rfm')}) AS INT) AS r_score,
  CAST({_edges_sql('position', 'position', 'pos')} AS INT) AS f_score,
  CAST({_edges_sql('monetary::DOUBLE', 'monetary', 'rfm')} AS INT) AS m_score,
  CAST(6 - ({_edges_sql('recency_days', 'recency_days', 'rfm')}) AS VARCHAR)
    || CAST({_edges_sql('position', 'position', 'pos')} AS VARCHAR)
    || CAST({_edges_sql('monetary::DOUBLE', 'monetary', 'rfm')} AS VARCHAR) AS rfm
FROM pos"""

TIERS = ["Bronze", "Silver", "Gold", "Platinum"]


def value_tiers(purchases: DataFrame) -> DataFrame:
    """Buyers per spend quartile tier, or one Standard tier when quartile edges coincide."""
    m = materialize(rfm_metrics(purchases).where(F.col("monetary").isNotNull()))
    q = quantile_scalar(m, "monetary", {"e0": 0.0, "e25": 0.25, "e50": 0.5, "e75": 0.75, "e100": 1.0})
    edges = [q["e0"], q["e25"], q["e50"], q["e75"], q["e100"]]
    distinct = F.size(F.array_distinct(F.array(*edges)))
    x = F.col("monetary").cast("double")
    tier = F.element_at(F.array(*[F.lit(t) for t in TIERS]), edges_below(x, edges[1:4]))
    label = F.when(distinct < 5, F.lit("Standard")).otherwise(tier)
    return m.withColumn("tier", label).groupBy("tier").agg(
        F.count(F.lit(1)).alias("buyers"), F.min("monetary").alias("min_spend"),
        F.max("monetary").alias("max_spend"), F.sum("monetary").cast(MONEY).alias("total_spend"))


VALUE_TIERS_SQL = f"""WITH {RFM_SQL},
  m AS (SELECT * FROM rfm WHERE monetary IS NOT NULL),
  e AS (SELECT quantile_cont(monetary::DOUBLE, 0) AS e0, quantile_cont(monetary::DOUBLE, 0.25) AS e25,
      quantile_cont(monetary::DOUBLE, 0.5) AS e50, quantile_cont(monetary::DOUBLE, 0.75) AS e75,
      quantile_cont(monetary::DOUBLE, 1) AS e100 FROM m),
  t AS (SELECT m.*, CASE WHEN e0 = e25 OR e25 = e50 OR e50 = e75 OR e75 = e100 OR e0 = e50 OR e0 = e75 OR e0 = e100
        OR e25 = e75 OR e25 = e100 OR e50 = e100 THEN 'Standard'
      ELSE ['Bronze', 'Silver', 'Gold', 'Platinum'][1 + (CASE WHEN monetary::DOUBLE > e25 THEN 1 ELSE 0 END)
        + (CASE WHEN monetary::DOUBLE > e50 THEN 1 ELSE 0 END) + (CASE WHEN monetary::DOUBLE > e75 THEN 1 ELSE 0 END)] END AS tier
    FROM m, e)
SELECT tier, count(*) AS buyers, min(monetary) AS min_spend, max(monetary) AS max_spend,
  CAST(sum(monetary) AS DECIMAL(18,2)) AS total_spend FROM t GROUP BY tier"""


def revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Buyers at or above the 80th spend percentile and at or below the 20th, with revenue shares."""
    m = materialize(rfm_metrics(purchases).where(F.col("monetary").isNotNull()))
    q = quantile_scalar(m, "monetary", {"p80": 0.8, "p20": 0.2})
    x = F.col("monetary").cast("double")
    k = m.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(x >= q["p80"]).alias("top_buyers"),
        F.sum(F.when(x >= q["p80"], x)).alias("_top"),
        F.count_if(x <= q["p20"]).alias("bottom_buyers"),
        F.sum(F.when(x <= q["p20"], x)).alias("_bottom"),
        F.sum(x).alias("_all"))
    return k.select(
        "buyers", q["p80"].alias("p80_spend"), "top_buyers",
        F.try_divide(100 * F.coalesce("_top", F.lit(0.0)), F.col("_all")).alias("top_revenue_pct"),
        q["p20"].alias("p20_spend"), "bottom_buyers",
        F.try_divide(100 * F.coalesce("_bottom", F.lit(0.0)), F.col("_all")).alias("bottom_revenue_pct"))


REVENUE_CONCENTRATION_SQL = f"""WITH {RFM_SQL},
  m AS (SELECT monetary::DOUBLE AS x FROM rfm WHERE monetary IS NOT NULL),
  e AS (SELECT quantile_cont(x, 0.8) AS p80, quantile_cont(x, 0.2) AS p20 FROM m)
SELECT count(*) AS buyers, any_value(p80) AS p80_spend, count(*) FILTER (WHERE x >= p80) AS top_buyers,
  100 * coalesce(sum(x) FILTER (WHERE x >= p80), 0) / sum(x) AS top_revenue_pct,
  any_value(p20) AS p20_spend, count(*) FILTER (WHERE x <= p20) AS bottom_buyers,
  100 * coalesce(sum(x) FILTER (WHERE x <= p20), 0) / sum(x) AS bottom_revenue_pct
FROM m, e"""


def spend_quantiles_approx(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st-99th percentiles of buyer spend, each a spend that occurs among buyers.

    ``percentile_approx`` keeps a mergeable sketch per task, so the cost does not grow with
    the number of buyers; a rank error of at most n / ``accuracy``.
    """
    m = rfm_metrics(purchases).where(F.col("monetary").isNotNull())
    probs = F.array(*[F.lit(p / 100) for p in range(1, 100)])
    q = m.agg(F.percentile_approx("monetary", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "spend")).select(
        (F.col("i") + 1).cast("int").alias("p"), F.col("spend").cast(MONEY).alias("spend"))
