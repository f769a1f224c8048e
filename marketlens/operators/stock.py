"""Unit demand of the coming weeks and the stock to hold for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize

YEAR = 364  # whole weeks, so that weekdays match
TREND = 84  # days that are compared with those a year earlier


def product_stock_forecast(products: DataFrame, purchases: DataFrame, days: int = 28, half_life: float = 180.0,
                           trust: float = 28.0, reserve: float = 1.25) -> DataFrame:
    """Units that each catalog product will sell in the ``days`` after the last sale, and ``reserve`` times that as stock.

    A product's daily rate is its mean over all days since it was first on sale, where a day counts half as much for every
    ``half_life`` days that it lies back; ``trust`` days at the mean rate of all products are added, so one with little
    history is expected to sell like the others. All rates are then scaled so that together they give what the whole catalog
    sold in the same weeks a year earlier, times the growth of its last ``TREND`` days over a year. Without sales that
    far back, they are not scaled.

    The same rule, given only the sales before the last ``days`` days, makes ``backtest``, to be held against ``actual``;
    ``naive`` repeats the units of the ``days`` days before those. Sales are reduced to sums per product where their rows
    lie, so no product is too large for one task.
    """
    sales = purchases.dropDuplicates().where(F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull())
    daily = sales.groupBy("product_id", F.to_date("transaction_date").alias("day")).agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    daily = materialize(daily)
    span = daily.agg(F.max("day").alias("last"), F.min("day").alias("first")).select(F.struct("last", "first")).scalar()
    last, decay = span["last"], 0.5 ** (1.0 / half_life)
    age = F.date_diff(last, "day")  # 0 on the last day

    def units(start: int, length: int) -> Column:
        return F.coalesce(F.sum(F.when((age >= start) & (age < start + length), F.col("units"))), F.lit(0).cast("long"))

    def sums(name: str, skip: int) -> list[Column]:
        """What a forecast needs that knows nothing of the last ``skip`` days."""
        weighted = F.sum(F.when(age >= skip, F.col("units") * F.pow(F.lit(decay), age - skip)))
        return [F.coalesce(weighted, F.lit(0.0)).alias(f"{name}_units"), units(skip + YEAR - days, days).alias(f"{name}_season"),
                units(skip, TREND).alias(f"{name}_trend"), units(skip + YEAR, TREND).alias(f"{name}_before")]

    sold = daily.groupBy("product_id").agg(units(0, days).alias("actual"), units(days, days).alias("naive"), F.min("day").alias("first_sale"),
                                           *sums("forecast", 0), *sums("backtest", days))
    shelf = products.select("product_id", "launch_date").join(sold, "product_id", "left")
    on_sale = F.coalesce(F.date_diff(last, F.greatest(span["first"], F.least("launch_date", "first_sale"))) + 1, F.lit(0))
    weight = lambda skip: (1 - F.pow(F.lit(decay), F.greatest(on_sale - skip, F.lit(0)))) / (1 - decay)  # of all days on sale together
    shelf = materialize(shelf.select("*", weight(0).alias("forecast_days"), weight(days).alias("backtest_days")).drop("launch_date", "first_sale").na.fill(0))

    out = shelf
    for name in ("forecast", "backtest"):
        col = lambda part: F.col(f"{name}_{part}")
        mean = shelf.agg(F.coalesce(F.try_divide(F.sum(col("units")), F.sum(col("days"))), F.lit(0.0))).scalar()
        expected = F.greatest(days * (col("units") + trust * mean) / (col("days") + trust), F.lit(0.0))
        season = F.sum(col("season")) * F.try_divide(F.sum(col("trend")).cast("double"), F.sum(col("before")).cast("double"))
        total = shelf.withColumn("expected", expected).agg(F.try_divide(season, F.sum("expected"))).scalar()
        out = out.withColumn(name, expected * F.when(total > 0, total).otherwise(1.0))
    return out.select("product_id", "actual", "naive", "backtest", "forecast", (reserve * F.col("forecast")).alias("stock_level"))


STOCK_HISTORY_SQL = """WITH s AS (SELECT DISTINCT * FROM purchases WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL),
  a AS (SELECT product_id, quantity, date_diff('day', CAST(transaction_date AS DATE), (SELECT CAST(max(transaction_date) AS DATE) FROM s)) AS age FROM s)
SELECT product_id, CAST(coalesce(sum(quantity) FILTER (age < 28), 0) AS BIGINT) AS actual,
  CAST(coalesce(sum(quantity) FILTER (age BETWEEN 28 AND 55), 0) AS BIGINT) AS naive FROM products LEFT JOIN a USING (product_id) GROUP BY 1"""
