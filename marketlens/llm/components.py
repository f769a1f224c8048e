"""Connected components of a graph given as links, by alternating stars.

Each round links every node's larger neighbours to its smallest one, then its smaller neighbours
likewise. The graph shrinks to one star per component in about log(diameter) rounds. Only a
minimum per node is aggregated, so a hub of millions of links costs no task more than its share:
adaptive execution splits the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One half round over links (a > b): new links to the smallest neighbour."""
    both = links.select("a", "b")
    if large:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    moved = both.join(least, both.a == least.node)
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of longs); root is the component's smallest node.

    Links from a node to itself and repeated links are allowed; links with a null end are
    ignored. Nodes without links have no row. Every round is written to the checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    for _ in range(max_rounds):
        links = materialize(_star(_star(links, large=True), large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
    raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
