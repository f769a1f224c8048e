"""Product and category reports: performance, rankings, price bands and tiers, classes,
stock actions, price scenarios and demand features.

Sale lines are first summed per product (a map-side combine), and only those per-product
rows meet the catalog, so a best-selling product never concentrates the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.amounts import MONEY, distinct_sales
from marketlens.functions.binning import edges_below, label_table, right_closed
from marketlens.functions.ranking import materialize, quantile_scalar
from marketlens.functions.stats import pearson
from marketlens.operators.sales import SALES_SQL


def per_product(purchases: DataFrame) -> DataFrame:
    """Sums per product_id over distinct sale lines, enough to rebuild line-level means and stds."""
    s = distinct_sales(purchases)
    q = F.col("quantity").cast("double")
    return s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("n_amount"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("n_quantity"),
        F.sum(q * q).alias("sq_quantity"),
        F.sum("discount").alias("sum_discount"),
        F.count("discount").alias("n_discount"),
    )


def _sample_std(n, s, ss):
    var = (ss - s * s / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def product_performance(products: DataFrame, purchases: DataFrame, cost_ratio: float = 0.6) -> DataFrame:
    """Per catalog product, zero-filled: units, revenue, orders, discount, variability, margin."""
    pp = per_product(purchases)
    j = products.select("product_id", "category", "price").join(pp, "product_id", "left")
    n_q = F.col("n_quantity").cast("double")
    mean_units = F.try_divide(F.col("units").cast("double"), n_q)
    std_units = _sample_std(n_q, F.col("units").cast("double"), F.col("sq_quantity"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    out = j.select(
        "product_id", "category", "price", units.alias("units"),
        F.coalesce(mean_units, F.lit(0.0)).alias("mean_units"), std_units.alias("std_units"),
        revenue.alias("revenue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.try_divide(F.col("sum_discount").cast("double"), F.col("n_discount").cast("double")),
                   F.lit(0.0)).alias("mean_discount"),
        F.coalesce(F.try_divide(revenue.cast("double"), units.cast("double")), F.lit(0.0)).alias("revenue_per_unit"),
        F.when(F.coalesce(mean_units, F.lit(0.0)) == 0, 1.0).otherwise(std_units / mean_units).alias("variability"),
        (F.col("price").cast("double") * (1 - cost_ratio)).alias("margin"),
    )
    return out


PERF_SQL = f"""{SALES_SQL},
  pa AS (SELECT product_id, count(*) AS orders, sum(amount) AS revenue, sum(quantity) AS units,
      avg(quantity) AS mean_units, stddev_samp(quantity) AS std_units, avg(discount::DOUBLE) AS mean_discount
    FROM sales GROUP BY 1),
  perf AS (SELECT p.product_id, p.category, p.price, CAST(coalesce(pa.units, 0) AS BIGINT) AS units,
      coalesce(pa.mean_units, 0)::DOUBLE AS mean_units, pa.std_units,
      coalesce(pa.revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(pa.orders, 0) AS orders,
      coalesce(pa.mean_discount, 0)::DOUBLE AS mean_discount,
      coalesce(coalesce(pa.revenue, 0)::DOUBLE / nullif(coalesce(pa.units, 0), 0), 0)::DOUBLE AS revenue_per_unit,
      CASE WHEN coalesce(pa.mean_units, 0) = 0 THEN 1 ELSE pa.std_units / pa.mean_units END::DOUBLE AS variability,
      p.price::DOUBLE * (1 - 0.6) AS margin
    FROM products p LEFT JOIN pa USING (product_id))"""

PRODUCT_PERFORMANCE_SQL = f"WITH {PERF_SQL} SELECT * FROM perf"


def _sold(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog rows of products with at least one sale, with their per-product sums."""
    return products.join(per_product(purchases), "product_id", "inner")


def top_products(products: DataFrame, purchases: DataFrame, k_revenue: int = 10, k_units: int = 20) -> DataFrame:
    """The top products by revenue and by units, keyed by id so repeated names stay apart."""
    sold = _sold(products, purchases).select(
        "product_id", "product_name", "category", F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("units").cast("long").alias("units"))
    lists = []
    for measure, k in (("revenue", k_revenue), ("units", k_units)):
        order = [F.col(measure).desc_nulls_last(), F.col("product_id").asc()]
        top = sold.orderBy(*order).limit(k)
        # k rows at most: the numbering window needs no partitioning.
        lists.append(top.select(F.lit(measure).alias("measure"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "product_id", "product_name", "category", "revenue", "units"))
    return lists[0].unionByName(lists[1])


TOP_PRODUCTS_SQL = f"""WITH {SALES_SQL},
  a AS (SELECT p.product_id, p.product_name, p.category, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue,
      CAST(sum(s.quantity) AS BIGINT) AS units FROM sales s JOIN products p USING (product_id)
    GROUP BY p.product_id, p.product_name, p.category),
  r AS (SELECT 'revenue' AS measure, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS rank, * FROM a
    UNION ALL SELECT 'units', CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_id) AS INT), * FROM a)
SELECT * FROM r WHERE (measure = 'revenue' AND rank <= 10) OR (measure = 'units' AND rank <= 20)"""


def demand_scores(products: DataFrame, purchases: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by units, each scored against the largest units among them."""
    sold = _sold(products, purchases).select(
        "product_id", "category", F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"))
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = sold.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    best = F.first("units").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "category", "units",
        F.coalesce(F.try_divide(F.col("units").cast("double"), best.cast("double")), F.lit(0.0)).alias("demand_score"))


DEMAND_SCORES_SQL = f"""WITH {SALES_SQL},
  a AS (SELECT p.product_id, p.category, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units
    FROM sales s JOIN products p USING (product_id) GROUP BY 1, 2),
  r AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INT) AS rank, * FROM a)
SELECT rank, product_id, category, units,
  coalesce(units::DOUBLE / nullif((SELECT units FROM r WHERE rank = 1), 0), 0) AS demand_score
FROM r WHERE rank <= 20"""


def underperforming_products(products: DataFrame, purchases: DataFrame, q: float = 0.25,
                             max_orders: int = 5) -> DataFrame:
    """Sold products with revenue below the q-quantile and fewer than ``max_orders`` orders."""
    sold = materialize(_sold(products, purchases).select(
        "product_id", "product_name", "category", "price",
        F.col("revenue").cast(MONEY).alias("revenue"), F.col("lines").alias("orders")))
    t = quantile_scalar(sold, "revenue", {"t": q})
    return sold.where((F.col("revenue").cast("double") < t["t"]) & (F.col("orders") < max_orders))


UNDERPERFORMING_PRODUCTS_SQL = f"""WITH {SALES_SQL},
  a AS (SELECT p.product_id, p.product_name, p.category, p.price, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue,
      count(*) AS orders FROM sales s JOIN products p USING (product_id) GROUP BY 1, 2, 3, 4)
SELECT * FROM a WHERE revenue::DOUBLE < (SELECT quantile_cont(revenue::DOUBLE, 0.25) FROM a) AND orders < 5"""


def category_sales(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category over sale lines: revenue, mean order, orders, units, unit std, discount, price."""
    sold = _sold(products, purchases)
    lines = F.sum("lines").cast("double")
    n_q = F.sum("n_quantity").cast("double")
    out = sold.groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.try_divide(F.sum("revenue").cast(MONEY).cast("double"), F.sum("n_amount").cast("double")).alias("avg_order"),
        F.sum("lines").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        _sample_std(n_q, F.sum("units").cast("double"), F.sum("sq_quantity")).alias("units_std"),
        F.try_divide(F.sum("sum_discount").cast("double"), F.sum("n_discount").cast("double")).alias("avg_discount"),
        F.try_divide(F.sum(F.col("price") * F.col("lines")).cast("double"),
                     F.sum(F.when(F.col("price").isNotNull(), F.col("lines"))).cast("double")).alias("avg_price"),
    )
    return out.select("category", "revenue", "avg_order", "orders", "units", "units_std", "avg_discount",
                      F.col("avg_price"))


CATEGORY_SALES_SQL = f"""WITH {SALES_SQL}
SELECT p.category, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(s.amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(s.amount), 0) AS avg_order, count(*) AS orders,
  CAST(sum(s.quantity) AS BIGINT) AS units, stddev_samp(s.quantity) AS units_std,
  avg(s.discount::DOUBLE) AS avg_discount, avg(p.price::DOUBLE) AS avg_price
FROM sales s JOIN products p USING (product_id) GROUP BY p.category"""


def category_product_stats(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category over its sold products: revenue sum, mean and std, units sum and mean, mean price."""
    sold = _sold(products, purchases).select(
        "category", "price", F.col("revenue").cast(MONEY).alias("revenue"),
        F.coalesce("units", F.lit(0)).alias("units"))
    return sold.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("revenue").cast(MONEY).alias("revenue_sum"),
        F.avg(F.col("revenue").cast("double")).alias("revenue_mean"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("revenue_std"),
        F.sum("units").cast("long").alias("units_sum"),
        F.avg(F.col("units").cast("double")).alias("units_mean"),
        F.avg(F.col("price").cast("double")).alias("price_mean"))


CATEGORY_PRODUCT_STATS_SQL = f"""WITH {SALES_SQL},
  a AS (SELECT p.product_id, p.category, p.price, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue,
      coalesce(sum(s.quantity), 0) AS units FROM sales s JOIN products p USING (product_id) GROUP BY 1, 2, 3)
SELECT category, count(*) AS products, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue_sum,
  avg(revenue::DOUBLE) AS revenue_mean, stddev_samp(revenue::DOUBLE) AS revenue_std,
  CAST(sum(units) AS BIGINT) AS units_sum, avg(units::DOUBLE) AS units_mean, avg(price::DOUBLE) AS price_mean
FROM a GROUP BY category"""

PRICE_BANDS = [("0-25", 1), ("25-50", 2), ("50-100", 3), ("100+", 4)]


def price_band_performance(products: DataFrame, purchases: DataFrame,
                           edges: Sequence[float] = (0, 25, 50, 100, float("inf"))) -> DataFrame:
    """Sale lines by right-closed catalog price band; all bands listed, empty ones with zeros."""
    labels = [f"{_num(lo)}-{_num(hi)}" if hi != float("inf") else f"{_num(lo)}+" for lo, hi in zip(edges[:-1], edges[1:])]
    sold = _sold(products, purchases).withColumn("band", right_closed(F.col("price").cast("double"), list(edges), labels))
    per = sold.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.try_divide(F.sum("revenue").cast(MONEY).cast("double"), F.sum("n_amount").cast("double")).alias("avg_order"),
        F.sum("lines").alias("orders"), F.sum("units").cast("long").alias("units"),
        F.try_divide(F.sum("sum_discount").cast("double"), F.sum("n_discount").cast("double")).alias("avg_discount"))
    bands = label_table(products.sparkSession, [(b, i + 1) for i, b in enumerate(labels)], ["band", "band_order"])
    out = bands.join(per, "band", "left")
    return out.select("band", F.col("band_order").cast("int").alias("band_order"),
                      F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"), "avg_order",
                      F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                      F.coalesce("units", F.lit(0).cast("long")).alias("units"), "avg_discount")


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


PRICE_BAND_PERFORMANCE_SQL = f"""WITH {SALES_SQL},
  b(band, band_order, lo, hi) AS (VALUES ('0-25', 1, 0, 25), ('25-50', 2, 25, 50), ('50-100', 3, 50, 100), ('100+', 4, 100, 1e308)),
  j AS (SELECT s.*, p.price FROM sales s JOIN products p USING (product_id)),
  a AS (SELECT b.band, CAST(sum(j.amount) AS DECIMAL(18,2)) AS revenue,
      CAST(sum(j.amount) AS DECIMAL(18,2))::DOUBLE / nullif(count(j.amount), 0) AS avg_order, count(*) AS orders,
      CAST(sum(j.quantity) AS BIGINT) AS units, avg(j.discount::DOUBLE) AS avg_discount
    FROM j JOIN b ON j.price > b.lo AND j.price <= b.hi GROUP BY b.band)
SELECT b.band, CAST(b.band_order AS INT) AS band_order, coalesce(a.revenue, 0)::DECIMAL(18,2) AS revenue, a.avg_order,
  coalesce(a.orders, 0) AS orders, coalesce(a.units, 0) AS units, a.avg_discount
FROM b LEFT JOIN a USING (band)"""

PRICE_TIERS = ["Low", "Medium", "High", "Premium"]


def price_tier_performance(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sold products in price quartile tiers, or one tier 'All' when the edges coincide."""
    sold = materialize(_sold(products, purchases).where(F.col("price").isNotNull()).select(
        "product_id", "price", F.col("revenue").cast(MONEY).alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"), F.col("lines").alias("orders")))
    q = quantile_scalar(sold, "price", {"e0": 0.0, "e25": 0.25, "e50": 0.5, "e75": 0.75, "e100": 1.0})
    edges = [q["e0"], q["e25"], q["e50"], q["e75"], q["e100"]]
    distinct = F.size(F.array_distinct(F.array(*edges)))
    tier = F.element_at(F.array(*[F.lit(t) for t in PRICE_TIERS]),
                        edges_below(F.col("price").cast("double"), edges[1:4]))
    sold = sold.withColumn("tier", F.when(distinct < 5, F.lit("All")).otherwise(tier))
    return sold.groupBy("tier").agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").cast(MONEY).alias("revenue_sum"),
        F.avg(F.col("revenue").cast("double")).alias("revenue_mean"),
        F.sum("units").cast("long").alias("units_sum"), F.avg(F.col("units").cast("double")).alias("units_mean"),
        F.sum("orders").cast("long").alias("orders_sum"), F.avg(F.col("orders").cast("double")).alias("orders_mean"))


PRICE_TIER_PERFORMANCE_SQL = f"""WITH {SALES_SQL},
  a AS (SELECT p.product_id, p.price, CAST(sum(s.amount) AS DECIMAL(18,2)) AS revenue,
      CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units, count(*) AS orders
    FROM sales s JOIN products p USING (product_id) WHERE p.price IS NOT NULL GROUP BY 1, 2),
  e AS (SELECT quantile_cont(price::DOUBLE, 0) AS e0, quantile_cont(price::DOUBLE, 0.25) AS e25,
      quantile_cont(price::DOUBLE, 0.5) AS e50, quantile_cont(price::DOUBLE, 0.75) AS e75,
      quantile_cont(price::DOUBLE, 1) AS e100 FROM a),
  t AS (SELECT a.*, CASE WHEN length(list_distinct([e0, e25, e50, e75, e100])) < 5 THEN 'All'
      ELSE ['Low', 'Medium', 'High', 'Premium'][1 + (CASE WHEN price::DOUBLE > e25 THEN 1 ELSE 0 END)
        + (CASE WHEN price::DOUBLE > e50 THEN 1 ELSE 0 END) + (CASE WHEN price::DOUBLE > e75 THEN 1 ELSE 0 END)] END AS tier
    FROM a, e)
SELECT tier, count(*) AS products, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue_sum, avg(revenue::DOUBLE) AS revenue_mean,
  CAST(sum(units) AS BIGINT) AS units_sum, avg(units::DOUBLE) AS units_mean, CAST(sum(orders) AS BIGINT) AS orders_sum,
  avg(orders::DOUBLE) AS orders_mean FROM t GROUP BY tier"""


def price_correlations(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Price against units across sold products, and mean line price against revenue across categories."""
    sold = _sold(products, purchases)
    by_product = sold.agg(
        F.regr_count(F.col("units").cast("double"), F.col("price").cast("double")).alias("pairs"),
        pearson(F.col("units").cast("double"), F.col("price").cast("double")).alias("correlation"))
    cat = category_sales(products, purchases).select(
        F.col("avg_price"), F.col("revenue").cast("double").alias("rev"))
    by_category = cat.agg(
        F.regr_count(F.col("rev"), F.col("avg_price")).alias("pairs"),
        pearson(F.col("rev"), F.col("avg_price")).alias("correlation"))
    return (by_product.select(F.lit("price_vs_units").alias("measure"), "pairs", "correlation")
            .unionByName(by_category.select(F.lit("price_vs_revenue").alias("measure"), "pairs", "correlation")))


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


PRICE_CORRELATIONS_SQL = f"""WITH {SALES_SQL},
  j AS (SELECT s.*, p.price, p.category FROM sales s JOIN products p USING (product_id)),
  pr AS (SELECT product_id, any_value(price)::DOUBLE AS price, sum(quantity)::DOUBLE AS units FROM j GROUP BY 1),
  ca AS (SELECT category, avg(price::DOUBLE) AS avg_price, CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE AS rev FROM j GROUP BY 1)
SELECT 'price_vs_units' AS measure, regr_count(units, price) AS pairs, {_corr_sql('units', 'price')} AS correlation FROM pr
UNION ALL SELECT 'price_vs_revenue', regr_count(rev, avg_price), {_corr_sql('rev', 'avg_price')} FROM ca"""

STRATEGIES = {
    "Star Products": "Premium Pricing",
    "Cash Cows": "Competitive Pricing",
    "High Margin": "Value-Based Pricing",
    "Low Performers": "Clearance Pricing",
}


def product_classes(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Star, Cash Cow, High Margin, Low Performer or Standard for each sold product, first match wins."""
    perf = materialize(product_performance(products, purchases).where(F.col("orders") > 0))
    qu = quantile_scalar(perf, "units", {"v80": 0.8, "v20": 0.2})
    qm = quantile_scalar(perf, "margin", {"m80": 0.8})
    u = F.col("units").cast("double")
    m = F.col("margin")
    cls = (F.when((u >= qu["v80"]) & (m >= qm["m80"]), "Star Products")
           .when(u >= qu["v80"], "Cash Cows")
           .when(m >= qm["m80"], "High Margin")
           .when(u < qu["v20"], "Low Performers")
           .otherwise("Standard"))
    strategy = F.try_element_at(F.create_map(*[F.lit(x) for kv in STRATEGIES.items() for x in kv]), F.col("product_class"))
    out = perf.withColumn("product_class", cls)
    return out.select("product_id", "product_class", F.when(F.col("product_class") != "Standard", strategy).alias("strategy"),
                      "units", "margin", "revenue")


PRODUCT_CLASSES_SQL = f"""WITH {PERF_SQL},
  s AS (SELECT * FROM perf WHERE orders > 0),
  e AS (SELECT quantile_cont(units::DOUBLE, 0.8) AS v80, quantile_cont(units::DOUBLE, 0.2) AS v20,
      quantile_cont(margin, 0.8) AS m80 FROM s),
  c AS (SELECT s.*, CASE WHEN units >= v80 AND margin >= m80 THEN 'Star Products' WHEN units >= v80 THEN 'Cash Cows'
      WHEN margin >= m80 THEN 'High Margin' WHEN units < v20 THEN 'Low Performers' ELSE 'Standard' END AS product_class FROM s, e)
SELECT product_id, product_class, CASE product_class WHEN 'Star Products' THEN 'Premium Pricing'
    WHEN 'Cash Cows' THEN 'Competitive Pricing' WHEN 'High Margin' THEN 'Value-Based Pricing'
    WHEN 'Low Performers' THEN 'Clearance Pricing' END AS strategy, units, margin, revenue FROM c"""


def inventory_actions(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stock action per catalog product from units sold against the 80th and 20th percentiles."""
    s = distinct_sales(purchases)
    dem = s.groupBy("product_id").agg(F.sum("quantity").alias("d"))
    allp = materialize(products.select("product_id").join(dem, "product_id", "left").select(
        "product_id", F.coalesce("d", F.lit(0)).cast("long").alias("demand")))
    q = quantile_scalar(allp, "demand", {"d80": 0.8, "d20": 0.2})
    d = F.col("demand").cast("double")
    action = (F.when(d >= q["d80"], F.lit("Increase inventory by 25-40%"))
              .when(d < q["d20"], F.lit("Reduce inventory by 30-50%"))
              .otherwise(F.lit("Maintain current levels")))
    priority = F.when(d >= q["d80"], "High").when(d < q["d20"], "Medium").otherwise("Low")
    return allp.select("product_id", "demand", action.alias("action"), priority.alias("priority"))


INVENTORY_ACTIONS_SQL = f"""WITH {SALES_SQL},
  d AS (SELECT p.product_id, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS demand
    FROM products p LEFT JOIN sales s USING (product_id) GROUP BY 1),
  e AS (SELECT quantile_cont(demand::DOUBLE, 0.8) AS d80, quantile_cont(demand::DOUBLE, 0.2) AS d20 FROM d)
SELECT product_id, demand,
  CASE WHEN demand >= d80 THEN 'Increase inventory by 25-40%' WHEN demand < d20 THEN 'Reduce inventory by 30-50%'
    ELSE 'Maintain current levels' END AS action,
  CASE WHEN demand >= d80 THEN 'High' WHEN demand < d20 THEN 'Medium' ELSE 'Low' END AS priority
FROM d, e"""

# Price change and assumed elasticity of each scenario, as documented for the pricing report.
PRICE_SCENARIOS = [(-0.10, -1.5), (-0.05, -1.2), (0.05, 1.2), (0.10, 1.5), (0.15, 2.0)]


def price_scenarios(products: DataFrame, purchases: DataFrame,
                    scenarios: Sequence[tuple[float, float]] = tuple(PRICE_SCENARIOS)) -> DataFrame:
    """Revenue of every product under each (price change, elasticity) scenario."""
    perf = product_performance(products, purchases)
    sc = F.array(*[F.struct(F.lit(c).alias("price_change"), F.lit(e).alias("elasticity")) for c, e in scenarios])
    x = perf.select("product_id", "price", "units", "revenue", F.explode(sc).alias("s")).select(
        "product_id", "price", "units", "revenue", "s.price_change", "s.elasticity")
    new_price = F.col("price").cast("double") * (1 + F.col("price_change"))
    new_units = F.col("units").cast("double") * (1 + F.col("elasticity") * F.col("price_change"))
    rev = F.col("revenue").cast("double")
    return x.select(
        "product_id", "price_change", "elasticity", new_price.alias("new_price"), new_units.alias("new_units"),
        (new_price * new_units).alias("new_revenue"), "revenue",
        F.when(rev != 0, 100 * (new_price * new_units - rev) / rev).alias("revenue_change_pct"))


PRICE_SCENARIOS_SQL = f"""WITH {PERF_SQL},
  sc(price_change, elasticity) AS (VALUES (-0.10::DOUBLE, -1.5::DOUBLE), (-0.05, -1.2), (0.05, 1.2), (0.10, 1.5), (0.15, 2.0))
SELECT product_id, price_change, elasticity, price::DOUBLE * (1 + price_change) AS new_price,
  units::DOUBLE * (1 + elasticity * price_change) AS new_units,
  price::DOUBLE * (1 + price_change) * (units::DOUBLE * (1 + elasticity * price_change)) AS new_revenue, revenue,
  CASE WHEN revenue <> 0 THEN 100 * (price::DOUBLE * (1 + price_change) * (units::DOUBLE * (1 + elasticity * price_change))
    - revenue::DOUBLE) / revenue::DOUBLE END AS revenue_change_pct
FROM perf, sc"""


def daily_units(purchases: DataFrame) -> DataFrame:
    """Units per product and selling day over distinct, dated sales with a quantity."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull())
    return s.groupBy("product_id", F.to_date("transaction_date").alias("sale_date")).agg(
        F.sum("quantity").cast("long").alias("units"))


def product_demand_features(purchases: DataFrame) -> DataFrame:
    """Per product and selling day: units with lags of 1 and 7 rows and trailing 7- and 30-row means.

    Windows are partitioned by product over its selling days, a bounded series per key.
    """
    d = daily_units(purchases)
    w = Window.partitionBy("product_id").orderBy("sale_date")

    def trailing(n: int):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count("units").over(frame) == n, F.avg("units").over(frame))

    return d.select("product_id", "sale_date", "units", F.lag("units", 1).over(w).alias("lag_1"),
                    F.lag("units", 7).over(w).alias("lag_7"), trailing(7).alias("mean_7"),
                    trailing(30).alias("mean_30"))


PRODUCT_DEMAND_FEATURES_SQL = f"""WITH {SALES_SQL},
  d AS (SELECT product_id, CAST(transaction_date AS DATE) AS sale_date, CAST(sum(quantity) AS BIGINT) AS units
    FROM sales WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2)
SELECT product_id, sale_date, units, lag(units, 1) OVER w AS lag_1, lag(units, 7) OVER w AS lag_7,
  CASE WHEN count(units) OVER (w ROWS 6 PRECEDING) = 7 THEN avg(units) OVER (w ROWS 6 PRECEDING) END AS mean_7,
  CASE WHEN count(units) OVER (w ROWS 29 PRECEDING) = 30 THEN avg(units) OVER (w ROWS 29 PRECEDING) END AS mean_30
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)"""


def top_product_daily_demand(products: DataFrame, purchases: DataFrame, k: int = 20, min_days: int = 30) -> DataFrame:
    """For the top ``k`` products by units with more than ``min_days`` selling days, daily unit stats by category."""
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    daily = s.groupBy("product_id", F.to_date("transaction_date").alias("d")).agg(F.sum("quantity").alias("u"))
    days = daily.join(products.select("product_id", "category"), "product_id", "inner")
    top = (days.groupBy("product_id").agg(F.sum("u").alias("tot"))
           .orderBy(F.col("tot").desc_nulls_last(), F.col("product_id")).limit(k).select("product_id"))
    days = days.join(F.broadcast(top), "product_id", "left_semi")  # ``k`` rows
    per = days.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("u").alias("m"), F.stddev_samp("u").alias("sd"),
        F.sum("u").alias("tot")).where(F.col("n_days") > min_days)
    return per.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.avg("m").alias("mean_daily_units"),
        F.avg("sd").alias("std_daily_units"), F.sum("tot").cast("long").alias("total_units"))


TOP_PRODUCT_DAILY_DEMAND_SQL = f"""WITH {SALES_SQL},
  j AS (SELECT s.*, p.category FROM sales s JOIN products p USING (product_id) WHERE s.transaction_date IS NOT NULL),
  t AS (SELECT product_id FROM j GROUP BY 1 ORDER BY sum(quantity) DESC NULLS LAST, product_id LIMIT 20),
  d AS (SELECT product_id, category, CAST(transaction_date AS DATE) AS d, sum(quantity) AS u FROM j
    WHERE product_id IN (SELECT product_id FROM t) GROUP BY 1, 2, 3),
  p AS (SELECT product_id, category, count(*) AS n_days, avg(u) AS m, stddev_samp(u) AS sd, sum(u) AS tot
    FROM d GROUP BY 1, 2 HAVING count(*) > 30)
SELECT category, count(*) AS products, avg(m) AS mean_daily_units, avg(sd) AS std_daily_units,
  CAST(sum(tot) AS BIGINT) AS total_units FROM p GROUP BY category"""


def campaign_impact(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue, orders and customers of sales inside each campaign's dates.

    A customer counts once for a campaign: on the first day of sales to them since its start, which is the day whose
    previous sale to them came before the start. So sales are summed by day and day of the previous sale, and campaigns
    meet these sums, whose number is bounded by the calendar, and never the customers themselves.
    """
    s = distinct_sales(purchases).where(F.col("transaction_date").isNotNull())
    per_day = s.groupBy(F.to_date("transaction_date").alias("day"), "customer_id").agg(
        F.sum("amount").alias("rev"), F.count(F.lit(1)).alias("n"))
    earlier = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    sums = per_day.withColumn("since", F.date_add(earlier, 1)).groupBy("day", "since").agg(
        F.sum("rev").alias("rev"), F.sum("n").alias("n"), F.count("customer_id").alias("new"))
    c = campaigns.where(F.col("end_date").isNotNull() & F.col("start_date").isNotNull()
                        & (F.col("end_date") >= F.col("start_date")))
    days = c.select("campaign_id", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("day"))

    # One row per start and day: the day's totals, and its customers without a sale between the start and that day.
    starts = days.select("day", "start_date").distinct()
    both = sums.withColumn("start_date", F.lit(None).cast("date")).unionByName(
        starts.withColumn("since", F.col("start_date")), allowMissingColumns=True)
    whole = Window.partitionBy("day")
    upto = whole.orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.select("day", "start_date", F.sum("rev").over(whole).alias("rev"), F.sum("n").over(whole).alias("n"),
                         F.sum("new").over(upto).alias("new")).where(F.col("start_date").isNotNull() & F.col("n").isNotNull())
    agg = days.join(totals, ["start_date", "day"]).groupBy("campaign_id").agg(
        F.sum("rev").cast(MONEY).alias("revenue"), F.sum("n").alias("orders"),
        F.coalesce(F.sum("new"), F.lit(0)).alias("customers"))
    out = c.select("campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget").join(agg, "campaign_id")
    span = F.datediff("end_date", "start_date")
    rev = F.col("revenue").cast("double")
    return out.select(
        "campaign_id", "campaign_name", "channel", "revenue", "orders", "customers",
        span.cast("int").alias("days"), F.when(span != 0, rev / span).alias("revenue_per_day"),
        F.when(F.col("budget") != 0, 100 * rev / F.col("budget").cast("double")).alias("roi_pct"))


CAMPAIGN_IMPACT_SQL = f"""WITH {SALES_SQL},
  j AS (SELECT c.campaign_id, c.campaign_name, c.channel, c.start_date, c.end_date, c.budget, s.amount, s.customer_id
    FROM marketing_campaigns c JOIN sales s ON CAST(s.transaction_date AS DATE) >= c.start_date
      AND CAST(s.transaction_date AS DATE) <= c.end_date WHERE c.end_date IS NOT NULL)
SELECT campaign_id, campaign_name, channel, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(end_date - start_date AS INT) AS days,
  CASE WHEN end_date - start_date <> 0 THEN CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / (end_date - start_date) END AS revenue_per_day,
  CASE WHEN budget <> 0 THEN 100 * CAST(sum(amount) AS DECIMAL(18,2))::DOUBLE / budget::DOUBLE END AS roi_pct
FROM j GROUP BY campaign_id, campaign_name, channel, start_date, end_date, budget"""


def group_leaders(customers: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """The leading label per headline question; ties to the alphabetically first, null metrics never lead."""
    from marketlens.operators.customers import segment_profile

    seg = segment_profile(customers, purchases).select(
        F.lit("highest_churn_segment").alias("question"), F.col("customer_segment").alias("leader"),
        F.col("churn_rate").alias("value"))
    cat = category_sales(products, purchases).where(F.col("category").isNotNull())
    rev = cat.select(F.lit("top_revenue_category").alias("question"), F.col("category").alias("leader"),
                     F.col("revenue").cast("double").alias("value"))
    price = cat.select(F.lit("highest_avg_price_category").alias("question"), F.col("category").alias("leader"),
                       F.col("avg_price").alias("value"))
    allq = seg.unionByName(rev).unionByName(price).where(F.col("value").isNotNull() & F.col("leader").isNotNull())
    best = F.min_by(F.struct("leader", "value"), F.struct(-F.col("value"), F.col("leader")))
    return allq.groupBy("question").agg(best.alias("b")).select("question", "b.leader", "b.value")


GROUP_LEADERS_SQL = f"""WITH {SALES_SQL},
  seg AS (SELECT customer_segment AS leader, avg(is_churned::DOUBLE) AS value FROM customers
    WHERE customer_segment IS NOT NULL GROUP BY 1),
  cat AS (SELECT p.category, CAST(sum(s.amount) AS DECIMAL(18,2))::DOUBLE AS rev, avg(p.price::DOUBLE) AS price
    FROM sales s JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1),
  q AS (SELECT 'highest_churn_segment' AS question, leader, value FROM seg
    UNION ALL SELECT 'top_revenue_category', category, rev FROM cat
    UNION ALL SELECT 'highest_avg_price_category', category, price FROM cat)
SELECT question, leader, value FROM (SELECT *, row_number() OVER (PARTITION BY question ORDER BY value DESC, leader) AS rn
  FROM q WHERE value IS NOT NULL AND leader IS NOT NULL) WHERE rn = 1"""
