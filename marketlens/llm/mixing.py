"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order. A document's virtual finish time
is the words its source has sent so far divided by the source's target, so all sources reach
their targets at time 1. The queues are merged by a global range sort on that time and cut where
the running total reaches the budget. A source that must send more than it holds starts its
queue again, up to ``max_repeats`` times.

What the merge takes from a source is always a prefix of its queue. The result is therefore
stated as one cut per source, which every document is compared with in place: texts are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize, with_position
from marketlens.llm.common import broadcast_if_small


def source_targets(sizes: DataFrame, budget: Column, max_repeats: int) -> DataFrame:
    """Share ``budget`` by weight; what exceeds a source's cap is shared again among the rest.

    ``sizes``: source, weight, source_size. The caps are ``max_repeats`` times the sizes. In
    order of cap per weight, the capped sources come first; the first source whose share of what is left
    stays under its cap fixes the share per weight for itself and all after it.
    """
    cap = F.col("source_size") * max_repeats
    every = Window.orderBy("per_weight", "source")  # one row per source
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    after = every.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sizes.withColumn("cap", cap).withColumn("per_weight", F.col("cap") / F.col("weight"))
              .withColumn("left", budget - F.coalesce(F.sum("cap").over(before), F.lit(0)))
              .withColumn("share", F.col("left") / F.sum("weight").over(after))
              .withColumn("capped", F.col("share") >= F.col("per_weight")))
    level = F.min(F.when(~F.col("capped"), F.struct("per_weight", "share"))).over(Window.partitionBy())["share"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight"))
    return ranked.select("source", "weight", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, key: Column, source: str = "source",
                budget_share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Add ``mix``, a struct of size, source_size, target and copies, to every row of ``docs``.

    ``weights`` has one row per source: source, weight (above 0). ``size`` counts a document's
    words; ``key`` identifies it and fixes its place in the shuffled order, so reruns agree.
    The budget is ``budget_share`` of all words. ``copies`` is how often the mix takes the
    document, from 0 to ``max_repeats``.

    A null source is a source like any other; a source without a weight is not taken. A null
    size counts as 0. Rows with equal keys are taken alike. A column of ``docs`` called ``mix``
    is replaced; other columns pass through. An empty table gives no rows.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    place = F.xxhash64(key, F.lit("mix"))
    slim = materialize(docs.select(F.col(source).alias("source"), size.alias("size"), place.alias("place")))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    sizes = sizes.join(named, sizes.source.eqNullSafe(named.name)).drop("name")
    budget = materialize(slim.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words"))
                         .select((F.col("words") * budget_share).alias("words")))
    targets = broadcast_if_small(source_targets(sizes, budget.scalar(), max_repeats))

    t = targets.select(F.col("source").alias("name"), "target", "source_size")
    queue = with_position(slim, ["place"], by=["source"], running={"sent": "size"})
    queue = queue.join(t, queue.source.eqNullSafe(t.name))
    rounds = F.least(F.lit(max_repeats), F.greatest(F.lit(1), F.ceil(F.try_divide("target", "source_size"))))
    turns = queue.select("source", "place", "size", "sent", "source_size", "target", F.explode(
        F.sequence(F.lit(0), F.coalesce(rounds, F.lit(1)).cast("int") - 1)).alias("turn"))
    finish = F.try_divide(F.col("turn") * F.col("source_size") + F.col("sent"), F.col("target"))
    turns = turns.select("source", "place", "turn", "size", F.coalesce(finish, F.lit(0.0)).alias("finish"))
    merged = with_position(turns, ["finish", "turn", "place"], running={"total": "size"})
    cuts = merged.where(F.col("total") <= budget.scalar()).groupBy("source").agg(
        F.max(F.struct("turn", "place")).alias("last"))
    c = cuts.select(F.col("source").alias("cut_source"), "last")
    result = broadcast_if_small(t.join(c, t.name.eqNullSafe(c.cut_source), "left").select(
        F.struct("name", "target", "source_size", "last").alias("_cut")))

    out = docs.drop("mix").join(result, F.col(source).eqNullSafe(F.col("_cut.name")), "left")
    last = F.col("_cut.last")
    copies = F.coalesce(last["turn"] + (place <= last["place"]).cast("int"), F.lit(0))
    return out.withColumn("mix", F.struct(
        size.alias("size"), F.col("_cut.source_size").alias("source_size"),
        F.col("_cut.target").alias("target"), copies.alias("copies"))).drop("_cut")
