"""Sale lines and their amounts.

A sale is a distinct purchases row: rows sent twice as exact copies count once, while rows
that merely share a transaction_id stay apart. Its amount is the stored total_amount, or
unit_price x quantity x (1 - discount) rounded half up to cents when that is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def derived_amount(unit_price: str = "unit_price", quantity: str = "quantity",
                   discount: str = "discount") -> Column:
    """unit_price x quantity x (1 - discount, 0 when null), rounded half up to cents."""
    factor = F.lit(1).cast("decimal(3,2)") - F.coalesce(F.col(discount), F.lit(0).cast("decimal(4,2)"))
    return F.round(F.col(unit_price) * F.col(quantity) * factor, 2).cast(MONEY)


def sale_amount() -> Column:
    """total_amount, else the derived amount; null if neither can be formed."""
    return F.coalesce(F.col("total_amount"), derived_amount()).cast(MONEY)


def distinct_sales(purchases: DataFrame) -> DataFrame:
    """Distinct purchases rows with an ``amount`` column.

    Deduplication hashes whole rows, so even a customer holding a large share of the rows
    spreads evenly over the shuffle.
    """
    return purchases.dropDuplicates().withColumn("amount", sale_amount())


def money_sum(col: str | Column) -> Column:
    """Sum of a money column, kept as decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY)


def mean_order(revenue: Column, amount: str = "amount") -> Column:
    """Revenue over the sales that have an amount, as double."""
    return F.try_divide(revenue.cast("double"), F.count(amount).cast("double"))


def round_half_up(col: str | Column, places: int = 2) -> Column:
    """Round a double half up on its decimal value (10.335 gives 10.34), as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,10)"), places).cast("double")
