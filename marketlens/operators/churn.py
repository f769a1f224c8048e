"""Churn diagnostics: rates by dimension, driver comparisons, support and payment effects,
independence and two-sample tests, and correlations of customer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import distinct_sales
from marketlens.functions.binning import right_closed
from marketlens.functions.stats import chi2_upper_tail, pearson, t_two_sided
from marketlens.operators.customers import (
    LIFECYCLE_SQL, SUPPORT_SQL, support_profile, with_lifecycle,
)
from marketlens.operators.sales import SALES_SQL

DRIVER_METRICS = ["total_spent", "total_transactions", "avg_order_value", "age",
                  "days_since_last_purchase"]


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_churned").isNotNull())


def _rate_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
    ]


def churn_by_dimension(customers: DataFrame, min_count: int = 10, top: int = 10) -> DataFrame:
    """Churn by segment, by five equal-width age bins and by state (the ``top`` highest rates)."""
    c = _labelled(customers)
    seg = (c.where(F.col("customer_segment").isNotNull())
           .groupBy(F.col("customer_segment").alias("value")).agg(*_rate_aggs())
           .select(F.lit("segment").alias("dimension"), "*"))

    aged = c.where(F.col("age").isNotNull())
    lim = aged.agg(F.min("age").cast("double").alias("lo"), F.max("age").cast("double").alias("hi"))
    bounds = lim.select(F.struct("lo", "hi")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    a = F.col("age").cast("double")
    bin_no = F.lit(1)
    for i in range(1, 5):
        bin_no = bin_no + F.when(a > lo + (hi - lo) * F.lit(i) / F.lit(5), 1).otherwise(0)
    age = (aged.groupBy(bin_no.cast("string").alias("value")).agg(*_rate_aggs())
           .select(F.lit("age_bin").alias("dimension"), "*"))

    st = (c.where(F.col("state").isNotNull()).groupBy(F.col("state").alias("value"))
          .agg(*_rate_aggs()).where(F.col("customers") >= min_count)
          .orderBy(F.col("churn_rate").desc(), F.col("value").asc()).limit(top)
          .select(F.lit("state").alias("dimension"), "*"))
    return seg.unionByName(age).unionByName(st)


CHURN_BY_DIMENSION_SQL = """WITH c AS (SELECT * FROM customers WHERE is_churned IS NOT NULL),
  lim AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM c WHERE age IS NOT NULL),
  ab AS (SELECT c.*, 1 + (CASE WHEN age > lo + (hi - lo) * 1 / 5 THEN 1 ELSE 0 END)
      + (CASE WHEN age > lo + (hi - lo) * 2 / 5 THEN 1 ELSE 0 END)
      + (CASE WHEN age > lo + (hi - lo) * 3 / 5 THEN 1 ELSE 0 END)
      + (CASE WHEN age > lo + (hi - lo) * 4 / 5 THEN 1 ELSE 0 END) AS b FROM c, lim WHERE age IS NOT NULL),
  st AS (SELECT state AS value, count(*) AS customers, count(*) FILTER (WHERE is_churned = 1) AS churned,
      avg(is_churned::DOUBLE) AS churn_rate FROM c WHERE state IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
      ORDER BY churn_rate DESC, value LIMIT 10)
SELECT 'segment' AS dimension, customer_segment AS value, count(*) AS customers,
  count(*) FILTER (WHERE is_churned = 1) AS churned, avg(is_churned::DOUBLE) AS churn_rate
FROM c WHERE customer_segment IS NOT NULL GROUP BY 2
UNION ALL SELECT 'age_bin', CAST(b AS VARCHAR), count(*), count(*) FILTER (WHERE is_churned = 1), avg(is_churned::DOUBLE) FROM ab GROUP BY 2
UNION ALL SELECT 'state', value, customers, churned, churn_rate FROM st"""


def churn_driver_comparison(customers: DataFrame, purchases: DataFrame,
                            metrics: Sequence[str] = tuple(DRIVER_METRICS)) -> DataFrame:
    """Means of each metric for active and churned customers, their difference and percent."""
    c = _labelled(with_lifecycle(customers, purchases))
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double")
        aggs += [F.avg(F.when(F.col("is_churned") == 0, v)).alias(f"a_{m}"),
                 F.avg(F.when(F.col("is_churned") == 1, v)).alias(f"c_{m}")]
    wide = c.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"a_{m}").alias("active_mean"),
                              F.col(f"c_{m}").alias("churned_mean")) for m in metrics])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    diff = F.col("churned_mean") - F.col("active_mean")
    pct = F.when(F.col("active_mean") != 0, 100 * (F.col("churned_mean") / F.col("active_mean") - 1))
    return long.select("metric", "active_mean", "churned_mean", diff.alias("difference"),
                       pct.alias("pct_difference"))


CHURN_DRIVER_COMPARISON_SQL = f"""WITH {LIFECYCLE_SQL},
  l AS (SELECT is_churned, m.metric, m.v FROM lc, LATERAL (VALUES
      ('total_spent', total_spent::DOUBLE), ('total_transactions', total_transactions::DOUBLE),
      ('avg_order_value', avg_order_value), ('age', age::DOUBLE),
      ('days_since_last_purchase', days_since_last_purchase::DOUBLE)) AS m(metric, v)
    WHERE is_churned IS NOT NULL),
  a AS (SELECT metric, avg(v) FILTER (WHERE is_churned = 0) AS active_mean,
      avg(v) FILTER (WHERE is_churned = 1) AS churned_mean FROM l GROUP BY 1)
SELECT metric, active_mean, churned_mean, churned_mean - active_mean AS difference,
  CASE WHEN active_mean <> 0 THEN 100 * (churned_mean / active_mean - 1) END AS pct_difference FROM a"""

RESOLUTION_BANDS = ["0-24", "24-48", "48-72", "72+"]


def support_churn_impact(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Churn rate by ticket count, resolution band and for ticket holders and slow resolutions."""
    sp = support_profile(customers, tickets)
    c = _labelled(customers.select("customer_id", "is_churned")).join(sp, "customer_id", "inner")
    band = right_closed("avg_resolution_hours", [0, 24, 48, 72, float("inf")], RESOLUTION_BANDS)
    slots = F.array(
        F.struct(F.lit("ticket_count").alias("dimension"), F.col("ticket_count").cast("string").alias("value")),
        F.struct(F.lit("resolution_band").alias("dimension"), band.alias("value")),
        F.struct(F.lit("group").alias("dimension"), F.lit("everyone").alias("value")),
        F.struct(F.lit("group").alias("dimension"),
                 F.when(F.col("ticket_count") > 0, F.lit("any_ticket")).alias("value")),
        F.struct(F.lit("group").alias("dimension"),
                 F.when(F.col("avg_resolution_hours") > 48, F.lit("over_48h")).alias("value")),
    )
    long = c.select("is_churned", "ticket_count", "avg_resolution_hours", F.explode(slots).alias("s"))
    long = long.where(F.col("s.value").isNotNull())
    return long.groupBy("s.dimension", "s.value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
        F.avg(F.col("ticket_count").cast("double")).alias("mean_tickets"),
        F.avg("avg_resolution_hours").alias("mean_hours"),
    )


SUPPORT_CHURN_IMPACT_SQL = f"""WITH {SUPPORT_SQL},
  c AS (SELECT customers.customer_id, is_churned, ticket_count, avg_resolution_hours FROM customers JOIN sp USING (customer_id)
        WHERE is_churned IS NOT NULL),
  l AS (
    SELECT 'ticket_count' AS dimension, CAST(ticket_count AS VARCHAR) AS value, * FROM c
    UNION ALL SELECT 'resolution_band', CASE WHEN avg_resolution_hours > 0 AND avg_resolution_hours <= 24 THEN '0-24'
      WHEN avg_resolution_hours > 24 AND avg_resolution_hours <= 48 THEN '24-48'
      WHEN avg_resolution_hours > 48 AND avg_resolution_hours <= 72 THEN '48-72'
      WHEN avg_resolution_hours > 72 THEN '72+' END, * FROM c
    UNION ALL SELECT 'group', 'everyone', * FROM c
    UNION ALL SELECT 'group', 'any_ticket', * FROM c WHERE ticket_count > 0
    UNION ALL SELECT 'group', 'over_48h', * FROM c WHERE avg_resolution_hours > 48)
SELECT dimension, value, count(*) AS customers, avg(is_churned::DOUBLE) AS churn_rate,
  avg(ticket_count::DOUBLE) AS mean_tickets, avg(avg_resolution_hours) AS mean_hours
FROM l WHERE value IS NOT NULL GROUP BY 1, 2"""


def preferred_payment_churn(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Each buyer's most used payment method (ties to the alphabetically first), then churn per method."""
    s = distinct_sales(purchases).select(
        "customer_id", F.lower(F.trim("payment_method")).alias("method"))
    s = s.where(F.col("customer_id").isNotNull() & F.col("method").isNotNull())
    per = s.groupBy("customer_id", "method").agg(F.count(F.lit(1)).alias("n"))
    pref = per.groupBy("customer_id").agg(
        F.min_by("method", F.struct(-F.col("n"), F.col("method"))).alias("payment_method"))
    c = _labelled(customers.select("customer_id", "is_churned"))
    j = pref.join(c, "customer_id", "inner")
    return j.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"))


PREFERRED_PAYMENT_CHURN_SQL = f"""WITH {SALES_SQL},
  s AS (SELECT customer_id, lower(trim(payment_method)) AS method FROM sales
        WHERE customer_id IS NOT NULL AND payment_method IS NOT NULL),
  n AS (SELECT customer_id, method, count(*) AS n FROM s GROUP BY 1, 2),
  p AS (SELECT customer_id, method FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, method) AS rn FROM n) WHERE rn = 1)
SELECT p.method AS payment_method, count(*) AS customers, avg(c.is_churned::DOUBLE) AS churn_rate
FROM p JOIN customers c USING (customer_id) WHERE c.is_churned IS NOT NULL GROUP BY 1"""


def chi_square(df: DataFrame, variable: str, label: str = "is_churned") -> DataFrame:
    """Pearson chi-square test of independence of two columns, with Yates' correction at one dof.

    The contingency table is aggregated, then gathered into one row whose size is bounded by
    the number of distinct value pairs; cells never seen count 0.
    """
    d = df.where(F.col(variable).isNotNull() & F.col(label).isNotNull()).select(
        F.col(variable).cast("string").alias("a"), F.col(label).cast("string").alias("b"))
    cells = d.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))
    one = cells.agg(F.collect_list(F.struct("a", "b", "n")).alias("cells"))
    rows = F.array_sort(F.array_distinct(F.transform("cells", lambda c: c["a"])))
    cols = F.array_sort(F.array_distinct(F.transform("cells", lambda c: c["b"])))

    def total(pred):
        return F.aggregate(F.filter("cells", pred), F.lit(0.0), lambda acc, c: acc + c["n"])

    n = total(lambda c: F.lit(True))
    dof = (F.size(rows) - 1) * (F.size(cols) - 1)

    def term(r, c):
        e = total(lambda x: x["a"] == r) * total(lambda x: x["b"] == c) / n
        diff = F.abs(total(lambda x: (x["a"] == r) & (x["b"] == c)) - e)
        diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return diff * diff / e

    terms = F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: term(r, c))))
    stat = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    out = one.where(F.size("cells") > 0).select(F.lit(variable).alias("variable"), stat.alias("statistic"),
                                                 dof.cast("int").alias("dof"))
    out = out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("dof")))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def chi_square_test(customers: DataFrame, variables: Sequence[str] = ("customer_segment", "gender")) -> DataFrame:
    out = None
    for v in variables:
        t = chi_square(customers, v)
        out = t if out is None else out.unionByName(t)
    return out


def t_test(customers: DataFrame, purchases: DataFrame,
           metrics: Sequence[str] = tuple(DRIVER_METRICS)) -> DataFrame:
    """Pooled-variance two-sample t-test of churned against retained customers, per metric."""
    c = _labelled(with_lifecycle(customers, purchases))
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double")
        for g in (1, 0):
            x = F.when(F.col("is_churned") == g, v)
            aggs += [F.count(x).alias(f"n{g}_{m}"), F.avg(x).alias(f"m{g}_{m}"),
                     F.var_samp(x).alias(f"v{g}_{m}")]
    wide = c.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(m).alias("metric"), F.col(f"n1_{m}").alias("n1"), F.col(f"n0_{m}").alias("n0"),
        F.col(f"m1_{m}").alias("m1"), F.col(f"m0_{m}").alias("m0"),
        F.col(f"v1_{m}").alias("v1"), F.col(f"v0_{m}").alias("v0")) for m in metrics])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    dof = F.col("n1") + F.col("n0") - 2
    s2 = ((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0")) / dof
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (s2 > 0)
    t = F.when(ok, (F.col("m1") - F.col("m0")) / F.sqrt(s2 * (1 / F.col("n1") + 1 / F.col("n0"))))
    out = long.select(
        "metric", F.col("n1").alias("n_churned"), F.col("n0").alias("n_active"),
        F.col("m1").alias("mean_churned"), F.col("m0").alias("mean_active"),
        t.alias("t_stat"), dof.cast("long").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(),
                                            t_two_sided(F.col("t_stat"), F.col("dof"))))


CORRELATION_COLUMNS = ["age", "total_transactions", "total_spent", "avg_order_value",
                       "days_since_last_purchase", "is_churned"]


def correlation_matrix(customers: DataFrame, purchases: DataFrame,
                       columns: Sequence[str] = tuple(CORRELATION_COLUMNS)) -> DataFrame:
    """Pearson r of every ordered pair of columns, each over rows where both are present."""
    c = with_lifecycle(customers, purchases).select(*[F.col(x).cast("double").alias(x) for x in columns])
    aggs, rows = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            aggs += [F.regr_count(F.col(a), F.col(b)).alias(f"n_{i}_{j}"),
                     pearson(F.col(a), F.col(b)).alias(f"r_{i}_{j}")]
    wide = c.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"n_{lo}_{hi}").alias("pairs"), F.col(f"r_{lo}_{hi}").alias("correlation")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


CORRELATION_MATRIX_SQL = f"""WITH {LIFECYCLE_SQL},
  d AS (SELECT {', '.join(f'{x}::DOUBLE AS {x}' for x in CORRELATION_COLUMNS)} FROM lc)
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS pairs, {_corr_sql(a, b)} AS correlation FROM d"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

TARGET_COLUMNS = ["customer_id", "age", "total_transactions", "total_spent", "avg_order_value",
                  "days_since_last_purchase", "is_churned"]


def target_correlations(customers: DataFrame, purchases: DataFrame, target: str = "is_churned",
                        k: int = 10, columns: Sequence[str] = tuple(TARGET_COLUMNS)) -> DataFrame:
    """Columns ranked by the size of their Pearson r with the target; null r ranks last."""
    c = with_lifecycle(customers, purchases)
    y = F.col(target).cast("double")
    wide = c.agg(*[pearson(y, F.col(x).cast("double")).alias(f"r_{i}") for i, x in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(x).alias("column_name"), F.col(f"r_{i}").alias("correlation"))
                     for i, x in enumerate(columns)])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    # One row per column: a handful of rows, so an unpartitioned window is fine.
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("column_name"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "column_name", "correlation")


TARGET_CORRELATIONS_SQL = f"""WITH {LIFECYCLE_SQL},
  d AS (SELECT {', '.join(f'{x}::DOUBLE AS {x}' for x in TARGET_COLUMNS)} FROM lc),
  r AS (""" + "\n    UNION ALL ".join(
    f"SELECT '{x}' AS column_name, {_corr_sql('is_churned', x)} AS correlation FROM d" for x in TARGET_COLUMNS) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_name) AS INT) AS rank,
  column_name, correlation FROM r QUALIFY rank <= 10"""
