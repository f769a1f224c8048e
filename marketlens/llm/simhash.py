"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint has 64 bits. If two of them differ in at most t bits, then on the ring of their four
16-bit segments there is a place to start from which every chain of 1, 2, 3 and 4 segments has at
most its proportional share of t differences. Fingerprints are therefore grouped by one equal segment
(the share of a single segment is below 1 for t = 3), and within a group each pair must keep to
the budgets of longer and longer chains before the full distance is computed.

Equal fingerprints are one node. Groups are compared in blocks, large groups in many tasks, and a
block returns only the links that join something new: never all pairs of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize
from marketlens.llm.common import broadcast_if_small
from marketlens.llm.components import connected_components

SEGMENTS, WIDTH = 4, 16
BLOCK = 2048  # rows of a group that are compared within one task
SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of ``text`` as a signed integer.

    Words end at ASCII blanks; A-Z become a-z. Each run of ``shingle`` words is hashed with
    XXH64; a shorter text is one run. A bit is set if more than half of the hashes have it.
    A text without words, or a null one, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, n = np.concatenate([[0], ends[:-1]]).tolist(), max(1, len(words) - shingle + 1)
    ends = (ends - 1).tolist()[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:min(n, at + (1 << 16))], ends[at:at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column) -> Column:
    """The SimHash of each text, computed in Arrow batches."""
    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t) for t in texts], dtype="int64")

    return each(text)


def _ring(key: Column) -> Column:
    """The fingerprint turned so that each segment in turn is the lowest; one row for each."""
    turns = [F.struct(F.lit(i).cast("byte").alias("turn"), F.shiftrightunsigned(key, WIDTH * i).bitwiseOR(
        F.shiftleft(key, 64 - WIDTH * i)).alias("ring") if i else key.alias("ring")) for i in range(SEGMENTS)]
    return F.explode(F.array(*turns))


def near_links(group: np.ndarray, ring: np.ndarray, most: int) -> np.ndarray:
    """Index pairs within ``most`` bits, enough to connect what is connected, for rows sorted by ``group``."""
    n = len(ring)
    budget = [most * (i + 1) // SEGMENTS for i in range(SEGMENTS)]
    parent, links = np.arange(n), []
    rows = np.arange(n - 1) if n else np.empty(0, np.int64)
    step = 0
    while len(rows):
        step += 1
        rows = rows[rows + step < n]
        rows = rows[group[rows] == group[rows + step]]
        left = rows[parent[rows] != parent[rows + step]]
        apart = ring[left] ^ ring[left + step]
        for chain in range(1, SEGMENTS):  # the lowest segment is equal; prune by ever longer chains
            mask = np.uint64((1 << WIDTH * (chain + 1)) - 1)
            fit = np.bitwise_count(apart & mask) <= budget[chain]
            left, apart = left[fit], apart[fit]
        if len(left):
            for i, j in zip(left.tolist(), (left + step).tolist()):
                a, b = i, j
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((i, j))
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent = up
    return np.array(links, np.int64).reshape(-1, 2)


def link_fingerprints(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``most`` (up to 3) bits of another."""
    if not 0 <= most < SEGMENTS:
        raise ValueError(f"the distance must be below {SEGMENTS}, or no segment need be equal")
    ring = prints.select(_ring(F.col("fp"))).select("col.turn", "col.ring")
    key = F.shiftleft(F.col("turn").cast("int"), WIDTH) + F.col("ring").bitwiseAND(0xFFFF).cast("int")
    ring = ring.withColumn("key", key)
    large = broadcast_if_small(ring.groupBy("key").count().where(F.col("count") > BLOCK).select(
        F.col("key").alias("large_key"), F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    ring = ring.join(large, F.col("key") == F.col("large_key"), "left")
    # Part p of a large group meets part q in the task of (p, q); every row of p goes to all of them.
    part = F.pmod(F.xxhash64("ring"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    ring = ring.select("key", "turn", "ring", part.alias("part"), other.alias("other"))
    group = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    ring = ring.select(group.alias("group"), "turn", "ring").repartition("group").sortWithinPartitions("group", "turn", "ring")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def links() -> pa.RecordBatch:
            group, turn, ring = (np.concatenate(x) for x in zip(*held))
            found = near_links(group, ring, most)
            back = (turn.astype(np.uint64) * np.uint64(WIDTH))[:, None]
            ends = [ring[found[:, i]] for i in (0, 1)]
            shift = back[found[:, 0], 0]
            ends = [np.where(shift > 0, x << shift | x >> (np.uint64(64) - shift) % np.uint64(64), x).view(np.int64) for x in ends]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows[2] = rows[2].astype(np.int64).view(np.uint64)
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            if last and sum(len(h[0]) for h in held) + last >= 1 << 16:  # whole groups only
                held.append([x[:last] for x in rows])
                yield links()
                held, rows = [], [x[last:] for x in rows]
            held.append(rows)
        if held:
            yield links()

    return ring.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fp`` (long) and ``component``, the smallest key reachable by links.

    Documents link if their fingerprints differ in at most ``most`` bits. Null and empty texts
    share fingerprint 0 and link like any others. Repeated rows are kept; a null key is
    never a component's name unless all its keys are null. Other columns are ignored.
    """
    prints = materialize(docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("fp")))
    nodes = materialize(prints.groupBy("fp").agg(F.min("key").alias("first")))
    roots = connected_components(link_fingerprints(nodes, most))
    named = nodes.join(roots, nodes.fp == roots.node, "left").select(
        F.col("fp").alias("node_fp"), "first", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy(F.col("root").alias("r")).agg(F.min("first").alias("component"))
    named = named.join(least, named.root == least.r).select("node_fp", "component")
    return prints.join(named, prints.fp == named.node_fp).select(F.col("key").alias(key), "fp", "component")
