"""Global positions, running sums and exact quantiles without a single-task window.

An unpartitioned window or a global percentile buffer pulls a whole table into one task.
For positions, rows are range-partitioned on the sort key (Spark samples the key to pick
balanced boundaries), each range is numbered on its own, and the counts of the earlier
ranges are added as offsets; the sort key ends in a unique column, so a value shared by
many rows is still split across ranges. Quantiles order the distinct values in the same
way, with running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_range_bucket"
_PLACE = "_place"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate table feeds several passes (percentile checks, cut points,
    the final join): the upstream plan runs once, and a lost executor does not force it to
    run again.
    """
    from marketlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _key_names(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (),
                  pos: str = "position", running: dict[str, str] | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Add ``pos`` = 1, 2, ... in ``order`` within each ``by`` group.

    ``order`` must be a total order (end it in a unique column). ``running`` maps an output
    name to a numeric column whose running sum, up to and including the row, is added too.

    Each row's place is fixed once: the range-partitioned, sorted rows get an increasing id
    and are written to the checkpoint folder. Offsets and positions both come from that
    copy, so they always speak of the same ranges. ``order`` may mix directions.
    """
    running = running or {}
    keys = [*[F.col(b) for b in by], *_key_names(order)]
    placed = (df.repartitionByRange(_buckets(df, buckets), *keys).sortWithinPartitions(*keys)
              .withColumn(_PLACE, F.monotonically_increasing_id()))
    # The id holds the range number above bit 33. A struct key matches null groups too.
    bucket = F.shiftright(_PLACE, 33)
    placed = materialize(placed).withColumn(_BUCKET, F.struct(*by, bucket.alias("_range")))

    sums = [F.sum(src).alias(f"_tot_{name}") for name, src in running.items()]
    counts = placed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_cnt"), *sums)
    before = (Window.partitionBy(*[F.col(f"{_BUCKET}.`{b}`") for b in by]).orderBy(f"{_BUCKET}._range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in running],
    )
    inside = Window.partitionBy(_BUCKET).orderBy(_PLACE)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    out = placed.join(offsets, _BUCKET, "inner")
    out = out.withColumn(pos, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
    for name, src in running.items():
        out = out.withColumn(name, F.col(f"_off_{name}") + F.coalesce(F.sum(src).over(upto), F.lit(0)))
    return out.drop(_BUCKET, _PLACE, "_offset", *[f"_off_{name}" for name in running])


def quantiles_long(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                   buckets: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per ``by`` group.

    Returns one row per group and probability: ``by..., p, q`` (double). Nulls are ignored;
    a group without values gives no rows. For n values at positions 1..n the quantile p
    lies at h = 1 + (n - 1) p, between the values at floor(h) and floor(h) + 1.

    Values are collapsed to distinct ones with counts, which are put in order range by range.
    The running count tells which value stands at a wanted position, so neither a hot value
    nor a huge group lands in one task.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_count"))
    ranked = with_position(counted, ["_v"], by=by, running={"_upto": "_count"}, buckets=buckets)
    ranked = ranked.select(F.struct(*by, F.lit(0).alias("_all")).alias("_group"), "_v", "_upto")  # matches null groups too
    sizes = ranked.groupBy("_group").agg(F.max("_upto").alias("_n"))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col("_v")))

    found = []
    for p in map(float, probs):
        h = (F.col("_n") - 1) * p
        below = at(F.floor(h) + 1)
        above = at(F.least(F.floor(h) + 2, F.col("_n")))
        found.append(F.struct(F.lit(p).alias("p"), (below + (above - below) * F.max(h - F.floor(h))).alias("q")))
    rows = ranked.join(sizes, "_group").groupBy("_group").agg(F.array(*found).alias("_found"))
    return rows.select(*[F.col(f"_group.`{b}`").alias(b) for b in by], F.explode("_found").alias("_q")).select(*by, "_q.p", "_q.q")


def quantiles_wide(df: DataFrame, value: str, named: dict[str, float], by: Sequence[str] = (),
                   buckets: int | None = None) -> DataFrame:
    """Exact quantiles as one row per group with a column per name in ``named``."""
    long = quantiles_long(df, value, sorted(set(named.values())), by, buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
            for name, p in named.items()]
    return long.groupBy(*by).agg(*aggs)


def quantile_scalar(df: DataFrame, value: str, named: dict[str, float],
                    buckets: int | None = None) -> Column:
    """Exact quantiles over the whole table as one scalar struct, computed once per query.

    Use ``q = quantile_scalar(...)`` and then ``q["p80"]``; every use of ``q`` refers to the
    same subquery, which Spark runs once.
    """
    wide = quantiles_wide(df, value, named, (), buckets)
    empty = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(k) for k in named])
    one = wide.unionByName(empty).agg(*[F.max(k).alias(k) for k in named])
    return one.select(F.struct(*named.keys()).alias("q")).scalar()
