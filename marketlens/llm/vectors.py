"""Vector search over tables: which rows take part, and how queries meet rows in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize

QUERY_BLOCK = 2048
SLICE = 16_384
RESULT = "query_id long, vec_id long, score double"


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v`` (doubles) of the rows whose vector is whole.

    A vector is left out if it is null or empty, if a component is null, infinite or not a number, if
    its id is null, or if its length is not the most frequent one.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # false for NaN, which sorts above infinity
    rows = rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & (F.size("v") > 0) & sound)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0))


def sample_matrix(rows: DataFrame, size: int) -> np.ndarray:
    """About ``size`` vectors, chosen by the hash of their ids, as a matrix on the driver."""
    from marketlens.llm.common import training_sample

    found = training_sample(rows, F.col("id"), size).select("v").toArrow().column(0).combine_chunks()
    return matrix(found)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def query_blocks(queries: DataFrame, last_slice: Column) -> DataFrame:
    """Queries with their ``last_slice`` and a ``block`` of about ``QUERY_BLOCK`` queries that reach about equally far.

    Reaches are told apart by their power of two, so a block's furthest query asks for at most twice the slices of its nearest.
    """
    queries = queries.withColumn("last_slice", last_slice.cast("int")).where(F.col("last_slice") >= F.col("first_slice"))
    queries = queries.withColumn("band", F.length(F.bin("last_slice")))
    first, blocks = 0, F.lit(0)
    for r in queries.groupBy("band").count().orderBy("band").collect():  # at most 32 bands
        parts = -(-r["count"] // QUERY_BLOCK)
        blocks = F.when(F.col("band") == r.band, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int") + first).otherwise(blocks)
        first += parts
    return queries.withColumn("block", blocks).drop("band")


def offered_rows(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """A copy of each row for every block of queries that reaches its slice; slices out of reach are not copied."""
    reach = queries.groupBy("block").agg(F.min("first_slice").alias("first"), F.max("last_slice").alias("last"))
    wanted = reach.select("block", F.explode(F.sequence("first", "last")).alias("slice")).groupBy("slice").agg(F.collect_list("block").alias("blocks"))
    own = [F.col(c).alias(c) for c in rows.columns]  # queries may be some of the same rows
    return rows.join(wanted, "slice").select(*own, F.explode("blocks").alias("block"))


def search_blocks(queries: DataFrame, rows: DataFrame, last_slice: Column, search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Run ``search`` on every block of queries with every slice of rows it needs.

    ``rows`` have a column ``slice``; a query needs the slices from its ``first_slice`` to ``last_slice``. One call
    holds at most about ``QUERY_BLOCK`` queries and one slice, whatever the tables' sizes.
    """
    queries = query_blocks(queries, last_slice)
    asked = queries.select("*", F.explode(F.sequence("first_slice", "last_slice")).alias("slice"))
    return asked.groupBy("block", "slice").cogroup(offered_rows(queries, rows).groupBy("block", "slice")).applyInArrow(search, RESULT)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def keep_best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties to the smaller id; grouped by query, best first."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def hits(query_ids: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"query_id": query_ids.astype(np.int64), "vec_id": ids.astype(np.int64), "score": score.astype(np.float64)})


def written(df: DataFrame) -> DataFrame:
    return materialize(df)
