"""Input checks before analysis: null and copy profiles, key coverage, outliers, summary
statistics, value frequencies and histograms.

Multi-column statistics are computed on a long (column, value) table in one pass. Small
per-column tables (fences, ranges) are broadcast: their size is the number of profiled
columns, fixed by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.amounts import distinct_sales
from marketlens.functions.ranking import materialize, quantiles_wide, with_position
from marketlens.sources.tables import SCHEMAS


def data_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: nulls and their share, with row count and repeated rows."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        distinct_rows = df.dropDuplicates().select(F.count(F.lit(1))).scalar()
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                  F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
        t = counts.select(F.lit(name).alias("table_name"), "_rows", (F.col("_rows") - distinct_rows).alias("_dup"),
                          F.explode(rows).alias("r"))
        t = t.select("table_name", "r.column_name", "r.data_type", "r.null_count",
                     F.coalesce(F.try_divide(100.0 * F.col("r.null_count"), F.col("_rows").cast("double")),
                                F.lit(0.0)).alias("null_pct"),
                     F.col("_rows").alias("row_count"), F.col("_dup").alias("duplicate_rows"))
        out = t if out is None else out.unionByName(t)
    return out


def _profile_sql(tables: Sequence[str]) -> str:
    parts = []
    for t in tables:
        for f in SCHEMAS[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, "
                f"coalesce(100.0 * count(*) FILTER (WHERE \"{f.name}\" IS NULL) / nullif(count(*), 0), 0)::DOUBLE AS null_pct, "
                f"count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}")
    return "\nUNION ALL ".join(parts)


PROFILED_TABLES = ["customers", "products", "purchases", "support_tickets"]
DATA_QUALITY_PROFILE_SQL = _profile_sql(PROFILED_TABLES)


def key_coverage(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sales keys beside dimension keys, unmatched sales keys and null-key rows."""
    out = None
    for key, dim in (("customer_id", customers), ("product_id", products)):
        fact = purchases.select(key).where(F.col(key).isNotNull()).distinct()
        dim_keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        unmatched = fact.join(dim_keys, key, "left_anti").select(F.count(F.lit(1))).scalar()
        dk = dim_keys.select(F.count(F.lit(1))).scalar()
        nulls = purchases.select(F.count_if(F.col(key).isNull())).scalar()
        t = fact.agg(F.count(F.lit(1)).alias("fact_keys")).select(
            F.lit(key).alias("key_name"), "fact_keys", dk.alias("dim_keys"), unmatched.alias("unmatched_keys"),
            nulls.alias("null_fact_rows"))
        out = t if out is None else out.unionByName(t)
    return out


KEY_COVERAGE_SQL = """SELECT 'customer_id' AS key_name, (SELECT count(DISTINCT customer_id) FROM purchases) AS fact_keys,
  (SELECT count(DISTINCT customer_id) FROM customers) AS dim_keys,
  (SELECT count(DISTINCT customer_id) FROM purchases WHERE customer_id IS NOT NULL
     AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS unmatched_keys,
  (SELECT count(*) FROM purchases WHERE customer_id IS NULL) AS null_fact_rows
UNION ALL SELECT 'product_id', (SELECT count(DISTINCT product_id) FROM purchases),
  (SELECT count(DISTINCT product_id) FROM products),
  (SELECT count(DISTINCT product_id) FROM purchases WHERE product_id IS NOT NULL
     AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
  (SELECT count(*) FROM purchases WHERE product_id IS NULL)"""


def _long(df: DataFrame, columns: Sequence[str], table: str | None = None) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(F.explode(cells).alias("c")).select("c.column_name", "c.v")
    if table is not None:
        long = long.select(F.lit(table).alias("table_name"), "*")
    return long


OUTLIER_COLUMNS = ["total_amount", "quantity", "unit_price"]


def outlier_report(purchases: DataFrame, columns: Sequence[str] = tuple(OUTLIER_COLUMNS), k: float = 1.5) -> DataFrame:
    """Values strictly outside the k x IQR fences per column, with their share and range."""
    long = materialize(_long(distinct_sales(purchases), columns).where(F.col("v").isNotNull()))
    q = quantiles_wide(long, "v", {"q1": 0.25, "q3": 0.75}, by=["column_name"])
    fences = q.select("column_name", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    # One row per profiled column.
    j = long.join(F.broadcast(fences), "column_name")
    out_v = F.when((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence")), F.col("v"))
    agg = j.groupBy("column_name", "lower_fence", "upper_fence").agg(
        F.count(out_v).alias("outliers"), F.count(F.lit(1)).alias("_n"),
        F.min(out_v).alias("min_outlier"), F.max(out_v).alias("max_outlier"))
    return agg.select("column_name", "lower_fence", "upper_fence", "outliers",
                      (100.0 * F.col("outliers") / F.col("_n")).alias("outlier_pct"), "min_outlier", "max_outlier")


def _outlier_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, lf AS lower_fence, uf AS upper_fence,
  count(*) FILTER (WHERE v < lf OR v > uf) AS outliers, 100.0 * count(*) FILTER (WHERE v < lf OR v > uf) / count(*) AS outlier_pct,
  min(v) FILTER (WHERE v < lf OR v > uf) AS min_outlier, max(v) FILTER (WHERE v < lf OR v > uf) AS max_outlier
FROM (SELECT {col}::DOUBLE AS v FROM d WHERE {col} IS NOT NULL) x,
  (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM
    (SELECT quantile_cont({col}::DOUBLE, 0.25) AS q1, quantile_cont({col}::DOUBLE, 0.75) AS q3 FROM d)) f
GROUP BY lf, uf"""


OUTLIER_REPORT_SQL = "WITH d AS (SELECT DISTINCT * FROM purchases)\n" + "\nUNION ALL ".join(
    _outlier_sql(c) for c in OUTLIER_COLUMNS)

DESCRIBED = {"purchases": ["quantity", "unit_price", "discount", "total_amount", "shipping_cost"], "customers": ["age"]}


def describe_numeric(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and coefficient of variation per numeric column."""
    long = _long(purchases.dropDuplicates(), DESCRIBED["purchases"], "purchases").unionByName(
        _long(customers, DESCRIBED["customers"], "customers")).where(F.col("v").isNotNull())
    long = materialize(long)
    by = ["table_name", "column_name"]
    q = quantiles_wide(long, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=by)
    stats = long.groupBy(*by).agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
                                  F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    j = stats.join(q, by, "left")
    return j.select(*by, "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                    F.when(F.col("mean") != 0, F.col("std") / F.col("mean")).alias("cv"))


def _describe_sql(table: str, col: str) -> str:
    v = f"{col}::DOUBLE"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max, "
            f"CASE WHEN avg({v}) <> 0 THEN stddev_samp({v}) / avg({v}) END AS cv "
            f"FROM {'d' if table == 'purchases' else table} WHERE {col} IS NOT NULL")


DESCRIBE_NUMERIC_SQL = "WITH d AS (SELECT DISTINCT * FROM purchases)\n" + "\nUNION ALL ".join(
    _describe_sql(t, c) for t, cols in DESCRIBED.items() for c in cols)

COUNTED = [("customers", "city"), ("customers", "state"), ("customers", "customer_segment"), ("products", "category")]


def value_counts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Frequency of every non-null value of the counted columns, ranked most frequent first."""
    src = {"customers": customers, "products": products}
    freq = None
    for t, c in COUNTED:
        f = (src[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
             .agg(F.count(F.lit(1)).alias("frequency")).select(F.lit(c).alias("column_name"), "value", "frequency"))
        freq = f if freq is None else freq.unionByName(f)
    ranked = with_position(freq, [F.col("frequency").desc(), F.col("value").asc()], by=["column_name"], pos="rank")
    return ranked.select("column_name", "value", "frequency", F.col("rank").cast("int").alias("rank"))


VALUE_COUNTS_SQL = "WITH f AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS frequency FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in COUNTED) + """)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS INT) AS rank FROM f"""


def histogram_of(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] of one column; every bin listed, the last closed on the right."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    rng = mm.select(F.struct("lo", "hi")).scalar()
    lo, hi = rng["lo"], rng["hi"]
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = vals.withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = mm.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select("bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                       (F.col("lo") + F.col("bin") * w).alias("upper"))
    out = grid.join(counts, "bin", "left")
    return out.select(F.lit(column).alias("column_name"), F.col("bin").cast("int").alias("bin"), "lower", "upper",
                      F.coalesce("count", F.lit(0).cast("long")).alias("count"))


def histogram(purchases: DataFrame, customers: DataFrame, bins: int = 20) -> DataFrame:
    return histogram_of(purchases.dropDuplicates(), "total_amount", bins).unionByName(
        histogram_of(customers, "age", bins))


def _hist_sql(src: str, col: str) -> str:
    return f"""(WITH v AS (SELECT {col}::DOUBLE AS v FROM {src} WHERE {col} IS NOT NULL),
  m AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
  c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20.0)) AS INT) + 1, 20) END AS bin,
      count(*) AS n FROM v, m GROUP BY 1),
  g AS (SELECT CAST(b AS INT) AS bin, lo + (b - 1) * ((hi - lo) / 20.0) AS lower, lo + b * ((hi - lo) / 20.0) AS upper
    FROM m, range(1, 21) t(b) WHERE lo IS NOT NULL)
SELECT '{col}' AS column_name, g.bin, g.lower, g.upper, coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (bin))"""


HISTOGRAM_SQL = ("SELECT * FROM " + _hist_sql("(SELECT DISTINCT * FROM purchases)", "total_amount")
                 + "\nUNION ALL SELECT * FROM " + _hist_sql("customers", "age"))
