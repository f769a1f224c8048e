"""Repeated passages: cut what an earlier document already says, word for word.

The search is anchored. Every document is indexed by its blocks of 7 words that do not overlap, a
seventh of all places. Every rolling run of 7 words then asks the index; wherever two documents share 13
words in a row, one of the earlier document's blocks lies whole within them, so one run must hit it.
A hit is extended to both sides: all windows of 13 words around it are compared in full, and windows that
follow each other in the same earlier document join into one maximal passage.

Blocks and windows are grouped by hash, and each group gives only its earliest document. A passage that
stands in a third of all documents therefore costs as many rows as it has places, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize
from marketlens.llm.common import shuffles_freed, text_pieces

WINDOW = 13
BLOCK = (WINDOW + 1) // 2  # the longest block that lies whole within any window, wherever its document's blocks begin
MARKS = (1 << 24) - 1
MULTIPLIERS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def run_hashes(words: np.ndarray, row: np.ndarray, length: int, multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words within one ``row``, and the place of its first word."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(multiplier) + words[i:i + n]
    start = np.flatnonzero(row[:n] == row[length - 1:][:n])
    return (out ^ out >> np.uint64(31))[start], start


def _anchors(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, start = run_hashes(words, row, BLOCK, MULTIPLIERS[0])
    return found >> np.uint64(16), start  # 48 bits; what they let through is compared in full


def _over_words(docs: DataFrame, find: Callable[..., list[np.ndarray]], schema: str) -> DataFrame:
    """The rows that ``find`` makes of the documents' word hashes, a few million bytes of ``text`` at a time.

    ``find`` is given the documents, the hash of every word, and each word's row and place in that row.
    """
    kinds = {name: {"long": np.int64, "int": np.int32}[kind] for name, kind in (x.split() for x in schema.split(", "))}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = [text.split() if text else [] for text in batch["text"].to_pylist()]
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, counts.sum())
            row = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(words)) - np.repeat(counts.cumsum() - counts, counts)
            found = find(batch, words, row, place)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(kind, copy=False)) for x, kind in zip(found, kinds.values())], list(kinds))

    return docs.mapInArrow(each, schema)


def _anchor_hits(docs: DataFrame) -> DataFrame:
    """The runs of each document that hit an earlier one's block, and its ``blocks`` that later ones hit: ``at``, two lists."""
    def runs(docs, words, row, place):
        found, start = _anchors(words, row)
        return [found, docs["at"].to_numpy()[row[start]]]

    def blocks(docs, words, row, place):
        found, start = _anchors(words, row)
        whole = place[start] % BLOCK == 0
        return [found[whole], docs["at"].to_numpy()[row[start[whole]]]]

    texts = docs.select("at", F.col("text").cast("binary"))
    index = _over_words(texts, blocks, "anchor long, at long").groupBy("anchor").agg(F.min("at").alias("first"))
    hits = _over_words(texts, runs, "anchor long, at long").join(index.hint("shuffle_hash"), "anchor").where("first < at")
    sides = hits.select("anchor", F.explode(F.array(F.struct("at", F.lit(True).alias("hit")), F.struct(F.col("first").alias("at"), F.lit(False).alias("hit")))).alias("side"))
    anchor = lambda side: F.collect_set(F.when(side, F.col("anchor").bitwiseAND(MARKS).cast("int")))
    return materialize(sides.groupBy("side.at").agg(anchor(F.col("side.hit")).alias("hits"), anchor(~F.col("side.hit")).alias("blocks")))


def _repeated_windows(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """For each ``at`` the ``windows`` that an earlier document holds too: the ``first`` such one, and ``place``.

    ``place`` has the hash of the window's text in its upper half, as texts may share a key, and its first word in the lower.
    """
    def mark(anchors, row):
        return (anchors.astype(np.uint64) + row.astype(np.uint64) * np.uint64(MULTIPLIERS[1]) & np.uint64(MARKS)).astype(np.int64)

    def around(docs, words, row, place):
        marked = np.zeros(MARKS + 1, bool)  # by 24 bits: a few windows too many are compared, none is missed
        lists = docs["anchors"]
        marked[mark(lists.flatten().to_numpy(), np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy()))] = True
        anchors, start = _anchors(words, row)
        hits = np.zeros(len(words) + 1, np.int64)
        hits[start + 1] = marked[mark(anchors, row[start])]
        hits = hits.cumsum()
        (a, start), (b, _) = (run_hashes(words, row, WINDOW, m) for m in MULTIPLIERS)
        near = hits[start + WINDOW - BLOCK + 1] > hits[start]  # one of the runs within the window hits
        start = start[near]
        text = docs["doc"].to_numpy()[row[start]].astype(np.int64)
        return [a[near], b[near], docs["at"].to_numpy()[row[start]], text << 32 | place[start]]  # one number shuffles smaller than two

    near = docs.join(hits, "at").withColumn("text", F.col("text").cast("binary"))
    columns = [*docs.columns]  # all of them, though ``around`` reads three: so Spark shuffles the texts once for this join and the last
    windows = [_over_words(near.select(*columns, anchors.alias("anchors")), around, "a long, b int, at long, place long")
               for anchors in (F.concat("hits", "blocks"), F.col("hits"))]
    first = windows[0].groupBy("a", "b").agg(F.min("at").alias("first"))
    again = windows[1].join(first.hint("shuffle_hash"), ["a", "b"]).where("first < at")
    return again.groupBy("at").agg(F.collect_set(F.struct("place", "first")).alias("windows"))


CUT = "text string, n_words long, n_removed long, passages array<struct<start: int, words: int, first_in: long>>"


def _cut(text: pd.Series, starts: pd.Series, firsts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, first in zip(text, starts, firsts):
        words = text.split() if text else []
        gone, passages = np.zeros(len(words), bool), []
        if start is not None and len(start):
            start = start & 0xFFFFFFFF
            order = np.argsort(start)
            start, first = start[order], first[order]
            heads = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(first, prepend=first[0]) != 0))
            tails = np.append(heads[1:], len(start)) - 1
            for a, b, i in zip(start[heads].tolist(), start[tails].tolist(), first[heads].tolist()):
                gone[a:b + WINDOW] = True
                passages.append({"start": a, "words": b + WINDOW - a, "first_in": i})
        kept = [w for w, x in zip(words, gone.tolist()) if not x] if passages else words
        rows.append((None if text is None else b" ".join(kept).decode(), len(words), len(words) - len(kept), passages))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "passages"])


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``cut``: the text without repeated passages, ``n_words``, ``n_removed`` and ``passages``.

    Words are what blanks part, compared as they are. A word goes if any 13 words in a row around it also
    stand in a document of smaller ``key`` (a whole number); what was cut elsewhere makes no difference. The words left
    are joined by one blank. ``passages`` has the first word, the number of words and the earliest document of each
    passage; passages may overlap.

    Null texts stay null and have 0 words; texts under 13 words stay whole. Documents with equal keys take nothing
    from each other. Documents without a key come last, in the order of a hash of their texts. A column called ``cut``
    is replaced; other columns pass through.
    """
    late = F.lit((1 << 63) - 1) - F.xxhash64(text).bitwiseAND(F.lit((1 << 40) - 1))
    rest = [c for c in docs.columns if c not in ("cut", text)]
    docs = docs.select(F.coalesce(F.col(key).cast("long"), late).alias("at"), F.hash(text).alias("doc"),
                       F.col(text).alias("text"), F.struct(*rest).alias("row"))
    with shuffles_freed(docs.sparkSession):  # the first pass shuffles most; the second needs only its hits
        hits = _anchor_hits(docs)
    windows = _repeated_windows(docs, hits)
    own = F.filter("windows", lambda w: F.shiftright(w["place"], 32) == F.col("doc"))
    out = docs.join(windows, "at", "left").withColumn("cut", F.pandas_udf(_cut, CUT)(F.col("text").cast("binary"), own["place"], own["first"]))
    return out.select("row.*", F.col("text").alias(text), "cut")
