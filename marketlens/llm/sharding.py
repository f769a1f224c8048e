"""Contiguous shards of near-equal bytes, cut from a global prefix sum of sizes.

The rows are put in one global order, range by range. Each range's total gives the offset of
the next, so every row knows the bytes before it, and a shard is the stretch between two equal
cuts of the total. Only ids, sizes and order keys are moved; texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import with_position


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, order: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Assign each row to one of ``shards`` contiguous stretches of ``order``.

    Returns the ``order`` and ``keep`` columns, then ``size`` (long), ``shard`` (from 0) and
    ``slot`` (the row's place in its shard, gapless from 0). A row belongs to the shard in
    which its middle byte falls, so no shard's size is further from the mean than one row.

    A null size counts as 0. Rows alike in every ``order`` column may swap places but each
    gets its own slot. Other columns are ignored, whatever their names. An empty table gives no rows.
    """
    names = list(dict.fromkeys([*order, *keep]))
    slim = rows.select(
        F.struct(*[F.col(c) for c in names]).alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("tie"))
    placed = with_position(slim, [*[F.col(f"row.`{c}`") for c in order], F.col("tie")], running={"through": "size"})
    total = slim.agg(F.greatest(F.sum("size"), F.lit(1)).alias("t")).scalar()
    # Doubled, so that the middle of an odd size stays an integer; decimals keep petabytes exact.
    middle = (F.col("through") * 2 - F.col("size")).cast("decimal(38,0)")
    cut = F.floor(middle * shards / (total * 2)).cast("int")
    placed = placed.withColumn("shard", F.least(cut, F.lit(shards - 1)))
    starts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    out = placed.join(F.broadcast(starts), "shard")  # one row per shard
    return out.select(*[F.col(f"row.`{c}`").alias(c) for c in names], "size", "shard",
                      (F.col("position") - F.col("first")).alias("slot"))
