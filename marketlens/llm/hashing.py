"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are turned by learned rotations (iterative quantisation on a sample) and each coordinate
keeps its sign. A code is cut into bytes, and every byte has its own index. If two codes differ in at
most r bits, some byte differs in at most r divided by the number of bytes; looking up all near
values of every byte therefore finds every code within r. The full distance is then checked, and
the vectors of what remains are ranked by their true inner product.

The radius is learned with the rotations: it covers nearly all true neighbours within the sample.
In the whole table neighbours are nearer than in a sample, so it covers them too. A query with fewer than
k rows inside the radius looks again without one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import SLICE, best_of, hits, keep_best, matrix, sample_matrix, search_blocks, written

TOGETHER = 128  # queries whose candidates are checked at once


@dataclass(frozen=True)
class BinaryCodes:
    """``turn`` maps a vector (and one coordinate that evens out lengths) to the values whose signs are its code."""

    turn: np.ndarray
    longest: float
    radius: int

    def codes(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of bytes for each vector. Rows get a coordinate that brings all to one length, queries a zero."""
        square = np.einsum("ij,ij->i", v, v)
        extra = np.sqrt(np.maximum(self.longest ** 2 - square, 0)) * (not query)
        return np.packbits(np.hstack([v, extra[:, None]]) @ self.turn > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, k: int, bits: int = 256, cover: float = 0.97, rounds: int = 15,
                seed: int = 3) -> BinaryCodes:
    """Learn rotations that bring the sample's vectors close to the corners of a cube, and the radius."""
    rng = np.random.default_rng(seed)
    plain = BinaryCodes(np.empty(0), longest, 0)
    extra = np.sqrt(np.maximum(longest ** 2 - (sample ** 2).sum(1), 0))
    full = np.hstack([sample, extra[:, None]])
    dim, turns = full.shape[1], []
    while sum(t.shape[1] for t in turns) < bits:
        turn = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(full.T @ np.where(full @ turn > 0, 1.0, -1.0))
            turn = u @ vt
        turns.append(turn)
    codes = BinaryCodes(np.hstack(turns)[:, :bits], plain.longest, bits)
    asked = rng.permutation(len(sample))[:512]
    score = sample[asked] @ sample.T
    score[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-score, axis=1)[:, :min(k, len(sample) - 1)]
    apart = np.bitwise_count(codes.codes(sample[asked], query=True)[:, None] ^ codes.codes(sample)[near]).sum(2)
    return BinaryCodes(codes.turn, longest, int(np.quantile(apart, cover)) if apart.size else bits)


def probe(q: np.ndarray, c: np.ndarray, radius: int) -> np.ndarray:
    """A bit for each query and row (packed by rows): set for every pair of codes within ``radius``, and some others."""
    near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= radius // c.shape[1]
    found = np.zeros((len(q), -(-len(c) // 8)), np.uint8)
    for byte in range(c.shape[1]):
        index = np.packbits(near[:, c[:, byte]], axis=1)  # for each value, the rows with a near one
        found |= index[q[:, byte]]
    return found


def nearest(queries: DataFrame, rows: DataFrame, k: int, sample: int = 8192, bits: int = 256) -> DataFrame:
    """About the ``k`` rows of highest inner product for each query: query_id, rank, vec_id, score (double).

    Both tables have ``id`` and ``v`` (see ``usable_vectors``). Vectors of length 0 take no part, nor do rows with the query's own
    id. Scores are exact; ties go to the smaller id; with fewer than ``k`` candidates all are
    returned. The codes are learned from about ``sample`` rows; every row is indexed.
    """
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    rows, queries = (x.withColumn("square", square).where(F.col("square") > 0) for x in (rows, queries))
    total = rows.agg(F.count("*").alias("n"), F.max("square").alias("m")).first()
    if not total.n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    slices = -(-total.n // SLICE)
    rows = rows.select("id", "v", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)).cast("int").alias("slice"))
    learned = learn_codes(sample_matrix(rows, sample), total.m ** 0.5, k, bits)

    def search(radius: int) -> DataFrame:
        def block(asked: pa.Table, offered: pa.Table) -> pa.Table:
            if not len(asked) or not len(offered):
                return hits(*[np.empty(0)] * 3)
            q, c, q_ids, ids = matrix(asked["v"]), matrix(offered["v"]), asked["id"].to_numpy(), offered["id"].to_numpy()
            q_codes, codes, out = learned.codes(q, query=True), learned.codes(c), []
            found = probe(q_codes, codes, radius)
            wide, q_wide = codes.view(np.uint64), q_codes.view(np.uint64)
            for at in range(0, len(q), TOGETHER):
                i, j = np.nonzero(np.unpackbits(found[at:at + TOGETHER], axis=1, count=len(c)))
                i += at
                apart = sum(np.bitwise_count(q_wide[i, w] ^ wide[j, w]).astype(np.int16) for w in range(wide.shape[1]))
                fit = (apart <= radius) & (q_ids[i] != ids[j])
                i, j = i[fit], j[fit]
                score = np.concatenate([np.einsum("ij,ij->i", q[i[a:a + 65536]], c[j[a:a + 65536]]) for a in range(0, len(i), 65536)] or [np.empty(0)])
                top = keep_best(i, ids[j], score, k)
                out.append((q_ids[i[top]], ids[j[top]], score[top]))
            return hits(*map(np.concatenate, zip(*out)))

        return block

    asked = queries.select("id", "v", F.lit(0).alias("first_slice"))
    run = lambda q, radius: best_of(search_blocks(q, rows, F.lit(slices - 1), search(radius)), k)
    found = written(run(asked, learned.radius))
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("done"))
    short = written(asked.join(enough, asked.id == enough.done, "left_anti"))
    if not short.isEmpty():
        found = found.join(enough, found.query_id == enough.done, "left_semi").unionByName(run(short, bits))
    return found.select("query_id", "rank", "vec_id", "score")
