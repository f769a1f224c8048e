"""Binning expressions.

Fixed bins are right-closed (lo, hi], so a value equal to the lowest edge falls in no bin.
Quantile bins count how many edges lie strictly below a value, so equal values share a bin
and coinciding edges merge bins instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def right_closed(col: str | Column, edges: Sequence[float], labels: Sequence[object]) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding the value; null outside all bins."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of edges")
    c = _c(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = c > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def edges_below(col: str | Column, edges: Sequence[Column]) -> Column:
    """1 + the number of edges strictly below the value: the quantile bin of the value."""
    c = _c(col)
    total = F.lit(1)
    for e in edges:
        total = total + F.when(c > e, 1).otherwise(0)
    return total


def label_table(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small literal table of parameters, such as bin labels and their order."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("r")).select("r.*")
