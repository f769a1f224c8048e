"""Ranked lexical search over an index in strata of equal document length.

A document's score depends on its length only through a whole number m. Documents of equal m form a
stratum, in which a term's weight depends on nothing but how often the document has it: postings are
kept by term and frequency, and each frequency's impact is computed once. The highest frequency of each term bounds
what any document of the stratum can score. A query first visits the strata of the highest bounds; what it
finds there is the score to beat, and of all others it visits only those whose bound reaches it.

Large strata are cut into blocks of bounded size, so no task holds more than one block and one set of queries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.functions.ranking import materialize
from marketlens.llm.common import broadcast_if_small, text_pieces

BLOCK = 4096  # documents of a stratum that are indexed together
QUERY_BYTES = 4_000_000  # text of the items that are searched for at a time
NAMELESS = (1 << 63) - 1  # stands for a null id while searching: last among equals

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of the index: numbers, and lists as arrays."""
    for row in zip(*batch.columns):
        yield {name: x.values.to_numpy() if isinstance(x, pa.ListScalar) else x.as_py() for name, x in zip(batch.schema.names, row)}


def _impact(tf: np.ndarray, m: int) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class Queries:
    """A set of queries as arrays: the terms of all, one after the other, with the number of repeats."""

    def __init__(self, texts: list[bytes | None]):
        counts = [Counter(terms(text)) for text in texts]
        self.vocabulary = {t: i for i, t in enumerate(dict.fromkeys(chain.from_iterable(counts)))}
        self.term = np.array([self.vocabulary[t] for c in counts for t in c], np.int64)
        self.weight = np.array([n for c in counts for n in c.values()], np.int64)
        self.ends = np.cumsum([len(c) for c in counts], dtype=np.int64)
        self.beat = np.ones(len(texts), np.int64)  # the least score that is of use

    def bounds(self, top: np.ndarray) -> np.ndarray:
        """The highest score each query can reach if no document has a term with more impact than ``top``."""
        sums = np.concatenate([[0], np.cumsum(self.weight * top[self.term])])
        return np.diff(sums[self.ends], prepend=0)


class Block:
    """Postings of documents of equal ``m``: for each term, the documents that hold it and its impact there."""

    def __init__(self, row: dict, queries: Queries):
        size = len(queries.vocabulary)
        term, self.docs, self.members = row["term"], row["docs"], row["members"]
        levels, level = np.unique(row["tf"], return_inverse=True)
        impact = _impact(levels.astype(np.int64), row["m"])[level]  # once for each frequency
        count = row["count"]
        self.impact = np.repeat(impact, count)
        self.top, self.ends = np.zeros(size, np.int64), np.zeros(size + 1, np.int64)
        np.maximum.at(self.top, term, impact)
        np.add.at(self.ends, term + 1, count)
        self.ends = self.ends.cumsum()

    def best(self, queries: Queries, i: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Query ``i``'s ``k`` best documents that reach the score to beat, with their scores."""
        score = np.zeros(len(self.docs), np.int64)
        span = slice(queries.ends[i - 1] if i else 0, queries.ends[i])
        for term, weight in zip(queries.term[span].tolist(), queries.weight[span].tolist()):
            a, b = self.ends[term], self.ends[term + 1]
            score[self.members[a:b]] += weight * self.impact[a:b]
        least = max(queries.beat[i], np.partition(score, -k)[-k] if len(score) > k else 1)
        found = np.flatnonzero(score >= least)
        found = found[np.lexsort((self.docs[found], -score[found]))[:k]]
        return self.docs[found], score[found]


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, the number ``n`` of terms, and the ``term`` numbers of the vocabulary held, with their frequency ``tf``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = [terms(text) for text in batch["text"].to_pylist()]
            n = np.fromiter(map(len, texts), np.int64, len(texts))
            found = np.fromiter(map(vocabulary.get, chain.from_iterable(texts), repeat(-1)), np.int64, n.sum())
            known = np.flatnonzero(found >= 0)
            keys, tf = np.unique(np.repeat(np.arange(len(texts)), n)[known] * len(vocabulary) + found[known], return_counts=True)
            row, term = np.divmod(keys, max(len(vocabulary), 1))
            ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n), *lists], ["id", "n", "term", "tf"])

    return docs.mapInArrow(count, "id long, n long, term array<int>, tf array<int>").where("n > 0")


def _stratified(counts: DataFrame, documents: int, length: int) -> DataFrame:
    """The index: one row for each block of documents of equal ``m``."""
    def build(key: tuple, docs: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        term, tf = (docs[c].combine_chunks().flatten().to_numpy() for c in ("term", "tf"))
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), docs["term"].combine_chunks().value_lengths().to_numpy())
        order = np.lexsort((doc, tf, term))
        term, tf, doc = term[order], tf[order], doc[order]
        start = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(tf, prepend=-1) != 0))
        count = np.diff(start, append=len(term)).astype(np.int32)
        row = {"m": key[0].as_py(), "part": key[1].as_py(), "docs": docs["id"].to_numpy(), "term": term[start], "tf": tf[start], "count": count, "members": doc}
        return pa.table({k: pa.array([v]) for k, v in row.items()})

    counts = counts.withColumn("m", F.expr(f"75 + (25 * n * {documents}L) div {length}L"))
    large = broadcast_if_small(counts.groupBy(F.col("m").alias("stratum")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1"))
    counts = counts.join(large, F.col("m") == F.col("stratum"), "left")
    part = F.coalesce(F.pmod(F.xxhash64("id", "term", "tf"), F.col("parts")), F.lit(0)).cast("int")
    blocks = counts.select("m", part.alias("part"), "id", "term", "tf").groupBy("m", "part")
    return materialize(blocks.applyInArrow(build, "m long, part long, docs array<long>, term array<int>, tf array<int>, count array<int>, members array<int>"))


def _first_visits(index: DataFrame, queries: Queries, enough: int) -> dict[tuple[int, int], list[int]]:
    """For each query the blocks of the highest bounds that hold ``enough`` documents: block -> queries."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [Block(row, queries) for row in _rows(batch)]
            bounds, size = np.array([queries.bounds(b.top) for b in blocks]), np.array([len(b.docs) for b in blocks])
            order = np.argsort(-bounds, axis=0, kind="stable")
            before = size[order].cumsum(axis=0) - size[order]
            place, query = np.nonzero((before < enough) & (np.take_along_axis(bounds, order, 0) > 0))
            block = order[place, query]
            columns = {"query": query, "m": batch["m"].to_numpy()[block], "part": batch["part"].to_numpy()[block], "bound": bounds[block, query], "size": size[block]}
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns.values()], list(columns))

    order = Window.partitionBy("query").orderBy(F.desc("bound"), "m", "part")
    found = index.mapInArrow(rate, "query long, m long, part long, bound long, size long")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen: dict[tuple[int, int], list[int]] = {}
    for r in found.withColumn("before", before).where(F.col("before") < enough).select("query", "m", "part").collect():  # at most ``enough`` for each query
        chosen.setdefault((r.m, r.part), []).append(r.query)
    return chosen


def _visit(index: DataFrame, queries: Queries, k: int, chosen: dict[tuple[int, int], list[int]] | None = None) -> DataFrame:
    """Each query's best documents of the ``chosen`` blocks, or of all whose bound reaches the score to beat."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                asked = chosen.get((row["m"], row["part"]), []) if chosen is not None else range(len(queries.ends))
                if not asked:
                    continue
                block = Block(row, queries)
                bounds = queries.bounds(block.top)
                for i in asked:
                    if bounds[i] >= queries.beat[i]:
                        ids, score = block.best(queries, i, k)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(score)], ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = index.mapInArrow(search, "query long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ranks of one set of queries, each named by its place: ``query``, ``rank``, ``id``, ``score``."""
    counts = materialize(_term_counts(docs, queries.vocabulary))
    documents, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = dict(counts.select(F.explode("term").alias("term")).groupBy("term").count().collect())  # one number for each term of the queries
    rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(queries.vocabulary))]
    queries.weight *= np.array(rarity, np.int64)[queries.term]
    index = _stratified(counts.where(F.size("term") > 0), documents, length)

    best = _visit(index, queries, k, _first_visits(index, queries, 10 * k)).where(F.col("rank") == k)
    for r in best.select("query", "score").collect():  # one number for each query
        queries.beat[r.query] = r.score
    return _visit(index, queries, k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``k`` documents that score highest for each item: the item's key, ``rank`` from 1, the document's key, ``score``.

    For N documents with terms, L terms in all and n in this document, m = 75 + 25 n N / L. A term that is in df documents
    and tf times in this one adds floor(1000 ln((2N + 2) / (2df + 1))) x (10^9 tf / (1000 tf + 12 m)), in whole numbers, each
    time the item has it. Equal scores are ranked by key. Documents that score 0 are left out, so an item can have
    fewer than ``k``. Null and empty texts have no terms. Rows of ``docs`` with equal keys are ranked each; a document
    without a key comes last among equals. Equal rows of ``items`` count once, and texts with the same key are one item.

    Items are searched for in sets of about ``QUERY_BYTES`` of text, or one item, each set against all documents.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NAMELESS)).alias("id"), F.col(text).cast("binary").alias("text"))
    items = materialize(items.groupBy(F.col(item).alias("item")).agg(F.array_join(F.sort_array(F.collect_set(text)), " ").alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets, found = size // QUERY_BYTES + 1, []
    for i in range(sets):
        asked = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == i).orderBy("item").collect()
        names = items.sparkSession.createDataFrame(list(enumerate(r.item for r in asked)), StructType([StructField("place", LongType()), items.schema["item"]]))
        ranks = _search(docs, Queries([r.text.encode() for r in asked]), k)
        found.append(ranks.join(F.broadcast(names), F.col("query") == F.col("place")))
    return reduce(DataFrame.union, found).select(F.col("item").alias(item), "rank", F.expr(f"nullif(id, {NAMELESS}L)").alias(key), "score")
