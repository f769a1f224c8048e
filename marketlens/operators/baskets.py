"""What is bought together: the products to offer to a product's buyers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize, with_position

BLOCKS = 64  # groups of products, each compared with the whole catalog in a task of its own
LARGE = 500  # a basket with more products goes to every block
WHOLESALERS = 8  # no more is counted in one step than the baskets of so many customers who bought the whole catalog


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of arrays, and where each array begins and the last one ends."""
    lists = column.combine_chunks()
    bounds = lists.offsets.to_numpy().astype("int64")
    return lists.flatten().to_numpy(), bounds - bounds[0]


def _shared(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, catalog: int) -> tuple[np.ndarray, np.ndarray]:
    """The products in some baskets, and how many of the baskets hold each."""
    upto = np.cumsum(ends - starts)
    if upto[-1] < catalog // 8:
        return np.unique(np.concatenate([items[a:b] for a, b in zip(starts, ends)]), return_counts=True)
    counts = np.zeros(catalog, dtype="int64")
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(upto // (WHOLESALERS * catalog))) + 1):
        counts += np.bincount(np.concatenate([items[starts[i]:ends[i]] for i in part]), minlength=catalog)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _most_similar(k: int) -> Callable[[pa.Table], pa.Table]:
    """For each product of a block, the ``k`` others with the highest similarity, from all baskets that hold one of the block."""
    def of(rows: pa.Table) -> pa.Table:
        block, sizes = rows["block"][0].as_py(), pc.is_valid(rows["buyers"])
        known = rows.filter(sizes)
        places = _lists(known["basket"])[0]
        buyers = np.zeros(len(places), dtype="int64")
        buyers[places] = _lists(known["buyers"])[0]
        items, bounds = _lists(rows.filter(pc.invert(sizes))["basket"])
        own = np.flatnonzero(items % BLOCKS == block)
        own = own[np.argsort(items[own], kind="stable")]
        basket = np.searchsorted(bounds, own, side="right") - 1
        products, first = np.unique(items[own], return_index=True)
        out = [np.empty((3, 0), dtype="int64")]
        for product, held in zip(products, np.split(basket, first[1:])):
            others, shared = _shared(items, bounds[held], bounds[held + 1], len(buyers))
            others, shared = others[others != product], shared[others != product]
            similarity = np.floor(shared / np.sqrt(buyers[product] * buyers[others]) * 1e9 + 0.5)
            if len(others) > k:
                best = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
                best = best[np.lexsort((others[best], -similarity[best]))[:k]]
                others, shared = others[best], shared[best]
            out.append(np.stack([np.full(len(others), product), others, shared]))
        return pa.table(dict(zip(["place", "other_place", "shared"], np.concatenate(out, axis=1))))

    return of


def cross_sell_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others most bought by the same customers: shared buyers and cosine similarity.

    A customer with b products adds b x b pairs, far too many to make a row of each. Instead, products are dealt into blocks and
    every basket goes once to each block that it has a product of. There, a product's partners are counted over its buyers'
    baskets, one product at a time, and only the best ``k`` leave the task. Baskets hold the products' places in the catalog.
    """
    bought = materialize(purchases.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct())
    products = with_position(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), ["product_id"], pos="place")
    products = materialize(products.withColumn("place", (F.col("place") - 1).cast("int")))

    baskets = bought.join(products, "product_id").groupBy("customer_id").agg(F.collect_list("place").alias("basket")).where(F.size("basket") > 1)
    every = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    blocks = F.when(F.size("basket") > LARGE, every).otherwise(F.array_distinct(F.transform("basket", lambda place: place % BLOCKS)))
    sent = baskets.select(F.explode(blocks).alias("block"), "basket", F.lit(None).cast("array<long>").alias("buyers"))
    part = products.groupBy(F.floor(F.col("place") / 10_000)).agg(F.collect_list(F.struct("place", "buyers")).alias("part"))
    sizes = part.select(F.explode(every).alias("block"), F.col("part.place").alias("basket"), F.col("part.buyers").alias("buyers"))
    found = sent.unionByName(sizes).groupBy("block").applyInArrow(_most_similar(k), "place long, other_place long, shared long")

    other = products.select(F.col("place").alias("other_place"), F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    found = found.join(products, "place").join(other, "other_place")
    found = found.withColumn("similarity", F.round(F.col("shared") / F.sqrt(F.col("buyers") * F.col("other_buyers")), 9))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return found.select("product_id", F.row_number().over(best).alias("rank"), "other_product_id", "shared", "similarity")


CROSS_SELL_PRODUCTS_SQL = """WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE customer_id IS NOT NULL),
  n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
  s AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
  r AS (SELECT s.*, round(shared / sqrt(a.n * o.n), 9) AS similarity
    FROM s JOIN n a ON a.product_id = s.product_id JOIN n o ON o.product_id = other_product_id)
SELECT product_id, CAST(rank AS INT) AS rank, other_product_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM r) WHERE rank <= 5"""
