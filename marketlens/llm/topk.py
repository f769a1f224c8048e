"""Exact top-k search by inner product over rows in order of length.

The longest vectors come first. Every query is first compared with the longest slice of rows,
which gives it a score to beat; it then visits only slices long enough to beat it, because an
inner product is at most the product of the two lengths (Cauchy-Schwarz). Within a slice, vectors are
rotated so that the first coordinates carry most of their length (the singular vectors of a sample).
The product of those first coordinates plus the product of the remaining lengths bounds the score
from above; the full product is computed only where the bound reaches the score to beat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import with_position
from marketlens.llm.vectors import SLICE, best_of, hits, keep_best, matrix, sample_matrix, search_blocks, written

STEP = 1024  # rows between two looks at the scores to beat


def rotation(sample: np.ndarray, tail: float = 0.2) -> tuple[np.ndarray, int]:
    """The sample's right singular vectors, and how many carry all but ``tail`` of its squared length."""
    _, s, vt = np.linalg.svd(sample, full_matrices=True)
    share = np.cumsum(s ** 2) / max((s ** 2).sum(), 1e-300)
    return vt.T, min(int(np.searchsorted(share, 1 - tail)) + 1, vt.shape[0])


def search_slice(q: np.ndarray, q_ids: np.ndarray, beat: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int,
                 turn: np.ndarray, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best of the rows ``c`` (longest first) that reach ``beat``: query places, ids, scores."""
    turned = q @ turn
    q_long, q_rest = np.linalg.norm(q, axis=1), np.linalg.norm(turned[:, head:], axis=1)
    beat = beat.copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for at in range(0, len(c), STEP):
        part, part_ids = c[at:at + STEP], c_ids[at:at + STEP]
        slack = 1e-9 * q_long * np.linalg.norm(part[0])  # rounding never prunes
        live = np.flatnonzero(q_long * np.linalg.norm(part[0]) + slack >= beat)
        if not len(live):
            break
        there = part @ turn
        bound = turned[live, :head] @ there[:, :head].T + np.outer(q_rest[live], np.linalg.norm(there[:, head:], axis=1))
        i, j = np.nonzero(bound + slack[live, None] >= beat[live, None])
        i = live[i]
        other = q_ids[i] != part_ids[j]
        i, j = i[other], j[other]
        score = np.concatenate([np.einsum("ij,ij->i", q[i[a:a + 65536]], part[j[a:a + 65536]]) for a in range(0, len(i), 65536)] or [np.empty(0)])
        every = [np.concatenate(x) for x in zip(best, (i, part_ids[j], score))]
        top = keep_best(*every, k)
        best = tuple(x[top] for x in every)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(q)) >= k)
        last = np.searchsorted(best[0], full, side="right") - 1
        beat[full] = np.maximum(beat[full], best[2][last])
    return best


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int, sample: int = 4096) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: query_id, rank, vec_id, score (double).

    Both tables have ``id`` and ``v`` (see ``usable_vectors``). Rows with the query's own id are no
    candidates. Ties go to the smaller id; with fewer than ``k`` candidates all are returned. Products of
    integers below 2^53 are exact. Without queries or rows there is no result.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = with_position(rows.withColumn("length", length), [F.desc("length"), "id"])
    rows = written(rows.withColumn("slice", F.floor((F.col("position") - 1) / SLICE).cast("int")).drop("position"))
    longest = [r.m for r in rows.groupBy("slice").agg(F.max("length").alias("m")).orderBy("slice").collect()]  # one number for each slice
    if not longest:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    turn, head = rotation(sample_matrix(rows, sample))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asked) or not len(offered):
            return hits(*[np.empty(0)] * 3)
        q, q_ids = matrix(asked["v"]), asked["id"].to_numpy()
        c, c_ids, order = matrix(offered["v"]), offered["id"].to_numpy(), np.argsort(-offered["length"].to_numpy(), kind="stable")
        i, ids, score = search_slice(q, q_ids, asked["beat"].to_numpy(), c[order], c_ids[order], k, turn, head)
        return hits(q_ids[i], ids, score)

    queries = queries.withColumn("length", length)
    first = queries.select("*", F.lit(float("-inf")).alias("beat"), F.lit(0).alias("first_slice"))
    found = written(best_of(search_blocks(first, rows, F.lit(0), search), k).select("query_id", "vec_id", "score"))
    if len(longest) > 1:
        beat = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        rest = queries.join(beat, queries.id == beat.query_id, "left").select(
            "id", "v", "length", F.coalesce("least", F.lit(float("-inf"))).alias("beat"), F.lit(1).alias("first_slice"))
        reach = F.size(F.filter(F.lit(longest), lambda m: m * F.col("length") * (1 + 1e-9) >= F.col("beat"))) - 1
        found = found.union(search_blocks(rest, rows, reach, search))
    return best_of(found, k).select("query_id", "rank", "vec_id", "score")
