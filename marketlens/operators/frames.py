"""Generic table operators used across the reports: amounts, joins, missing values, bins,
fences, leaders, label codes and report text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.amounts import derived_amount
from marketlens.functions.binning import edges_below, right_closed
from marketlens.functions.ranking import quantile_scalar, quantiles_wide


def derive_total_amount(tx: DataFrame) -> DataFrame:
    """Fill or add ``total_amount`` as unit_price x quantity x (1 - discount), rounded half up to cents."""
    if "discount" not in tx.columns:
        tx = tx.withColumn("discount", F.lit(0).cast("decimal(4,2)"))
    if "total_amount" in tx.columns:
        return tx.withColumn("total_amount", F.coalesce(F.col("total_amount"), derived_amount()))
    return tx.withColumn("total_amount", derived_amount())


def enrich_sales(tx: DataFrame, products: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Inner equi-join of sale lines to products, and optionally to customers."""
    out = tx.join(products, "product_id", "inner")
    return out.join(customers, "customer_id", "inner") if customers is not None else out


def handle_missing(df: DataFrame, cols: Sequence[str], fill: object | None = None) -> DataFrame:
    """Replace nulls in ``cols`` with a constant, or drop rows with any null there."""
    return df.na.fill(fill, subset=list(cols)) if fill is not None else df.na.drop(subset=list(cols))


def bin_fixed(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[object], out: str = "bin") -> DataFrame:
    """Right-closed bins (lo, hi]; values outside every bin get null."""
    return df.withColumn(out, right_closed(col, edges, labels))


def bin_equal_width(df: DataFrame, col: str, n: int = 5, out: str = "bin") -> DataFrame:
    """``n`` equal right-closed bins from min to max, the minimum in bin 1."""
    mm = df.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    b = mm.select(F.struct("lo", "hi")).scalar()
    width = (b["hi"] - b["lo"]) / F.lit(float(n))
    edges = [b["lo"] + width * F.lit(i) for i in range(1, n)]
    return df.withColumn(out, F.when(F.col(col).isNotNull(), edges_below(F.col(col).cast("double"), edges)))


def bin_quantile(df: DataFrame, col: str, n: int, out: str = "bin") -> DataFrame:
    """Bins at interpolated quantiles: 1 + the number of inner edges strictly below the value."""
    named = {f"e{i}": i / n for i in range(1, n)}
    q = quantiles_wide(df, col, named)
    edges = q.select(F.struct(*named.keys())).scalar()
    return df.withColumn(out, F.when(F.col(col).isNotNull(),
                                     edges_below(F.col(col).cast("double"), [edges[k] for k in named])))


def iqr_filter(s: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Keep values within [Q1 - k IQR, Q3 + k IQR] of their group."""
    if not by:
        q = quantile_scalar(s, value, {"q1": 0.25, "q3": 0.75})
        iqr = q["q3"] - q["q1"]
        return s.where(F.col(value).between(q["q1"] - k * iqr, q["q3"] + k * iqr))
    q = quantiles_wide(s, value, {"_q1": 0.25, "_q3": 0.75}, by=by)
    iqr = F.col("_q3") - F.col("_q1")
    j = s.join(q, list(by))
    return j.where(F.col(value).between(F.col("_q1") - k * iqr, F.col("_q3") + k * iqr)).drop("_q1", "_q3")


def group_leaders(df: DataFrame, question: str, label: str, metric: str) -> DataFrame:
    """The label with the largest metric (ties to the alphabetically first; nulls never lead)."""
    c = df.where(F.col(label).isNotNull() & F.col(metric).isNotNull())
    best = F.min_by(F.struct(F.col(label).alias("leader"), F.col(metric).cast("double").alias("value")),
                    F.struct(-F.col(metric).cast("double"), F.col(label)))
    return c.agg(best.alias("b")).where(F.col("b").isNotNull()).select(F.lit(question).alias("question"), "b.*")


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``<col>_code``: codes from 0 in sorted order of the distinct values; null gets the next code."""
    from pyspark.ml.feature import StringIndexer

    out = df
    for c in cols:
        out = StringIndexer(inputCol=c, outputCol=f"{c}_code", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(out).transform(out)
    return out


def currency_text(col: str | Column) -> Column:
    """'$' and the value rounded half up to cents with grouped digits ('$2,277,263.58')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(38,10)"), 2), 2))


def format_columns(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Report text per column: 'currency', 'count', 'percent' (signed, one decimal) or 'name:<n>' (truncated)."""
    out = df
    for col, kind in formats.items():
        c = F.col(col)
        if kind == "currency":
            expr = currency_text(c)
        elif kind == "count":
            expr = F.format_number(c, 0)
        elif kind == "percent":
            r = F.round(c.cast("decimal(38,10)"), 1)
            expr = F.concat(F.when(r > 0, F.lit("+")).otherwise(F.lit("")), F.format_number(r, 1), F.lit("%"))
        elif kind.startswith("name:"):
            expr = F.substring(c, 1, int(kind.split(":", 1)[1]))
        else:
            raise ValueError(kind)
        out = out.withColumn(f"{col}_text", F.when(c.isNotNull(), expr))
    return out
