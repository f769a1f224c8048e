"""Line deduplication across documents: exact copies and lines within a few edits.

Near-equal lines are found by a partition-based edit join. A line is cut into one segment more than
the edits allowed, so two lines within that distance share a segment whole. Each line files its
own segments under its length, and looks up those substrings of itself that could match a segment
of an equally long or shorter line, given how far edits on either side can shift it. Lines that meet
under a key are verified by edit distance: a banded bit-parallel pass over what remains between
their common start and end.

Keys are first counted without any text; only lines under a shared key are compared. Large groups
are compared in blocks by many tasks, which return links that join something new, never all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize
from marketlens.llm.common import broadcast_if_small, long_texts
from marketlens.llm.components import connected_components

BLOCK = 1024  # lines of a group that are compared within one task


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` insertions, deletions and substitutions."""
    if len(a) < len(b):
        a, b = b, a
    extra = len(a) - len(b)
    if extra > most:
        return False
    start, step = 0, len(b)
    while step:  # the common start, by halving steps
        while start + step <= len(b) and a[start:start + step] == b[start:start + step]:
            start += step
        step //= 2
    a, b = a[start:], b[start:]
    end, step = 0, len(b)
    while step:
        while end + step <= len(b) and a[len(a) - end - step:len(a) - end] == b[len(b) - end - step:len(b) - end]:
            end += step
        step //= 2
    a, b = a[:len(a) - end], b[:len(b) - end]

    # Bit i of a vector is the cell i - most rows below the diagonal; all else is too far to matter.
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(a):
        places[c] |= 1 << i + most
    band = (1 << 2 * most + 1) - 1
    up, down = (band >> most) << most, 0  # cells one more, or one less, than the cell above
    distance = extra
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & band
        level = ((same & up) + up ^ up | same | down) & band  # cells equal to the one diagonally before
        distance += not level >> most + extra & 1
        if distance > most:
            return False
        right = (down | ~(level | up)) & band
        left = level & up
        up, down = (left | ~(level >> 1 | right)) & band, level >> 1 & right
    return distance <= most


def _segment_keys(line: Column, edits: int) -> Column:
    """The keys of a line: structs of ``key`` and ``own``, which marks its own segments."""
    length, keys = F.char_length(line), []
    for shorter in range(edits + 1):
        size = length - shorter
        for i in range(edits + 1):
            begin, end = (F.floor(size * k / (edits + 1)).cast("int") for k in (i, i + 1))
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(F.lit(i), size, F.substring(line, begin + shift + 1, end - begin))
                keys.append(F.struct(key.alias("key"), F.lit(shorter == shift == 0).alias("own")))
    return F.array(*keys)


def line_links(ids: list[int], lines: list[str], edits: int) -> list[tuple[int, int]]:
    """Pairs of ``ids`` whose lines are within ``edits``, enough to connect what is connected."""
    bags = np.zeros((len(lines), 64), np.int16)  # an edit changes at most two counts of characters
    for i, line in enumerate(lines):
        bags[i] = np.bincount(np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32) & 63, minlength=64).clip(max=9999)
    group, links = np.arange(len(lines)), []
    for i in range(len(lines) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        close = rest[np.abs(bags[rest] - bags[i]).sum(1) <= 2 * edits]
        for j in close.tolist():
            if group[i] != group[j] and within_edits(lines[i], lines[j], edits):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) that connect all lines within ``edits`` of each other; ``lines``: id, line, repeats allowed."""
    met = lines.select("id", F.explode(_segment_keys(F.col("line"), edits)).alias("k")).select("id", "k.*")
    shared = (met.groupBy(F.col("key").alias("shared")).agg(F.min("id").alias("a"), F.max("id").alias("b"), F.max("own").alias("own"))
              .where(F.col("own") & (F.col("a") != F.col("b"))).select("shared"))
    shared = broadcast_if_small(shared, 1_000_000)
    met = materialize(met.join(shared, F.col("key") == F.col("shared")).select("key", "id").distinct())
    wanted = broadcast_if_small(met.select(F.col("id").alias("wanted")).distinct(), 1_000_000)
    texts = (lines.join(wanted, F.col("id") == F.col("wanted")).groupBy(F.col("wanted"))
             .agg(F.any_value("line").alias("line")))

    large = broadcast_if_small(met.groupBy(F.col("key").alias("large_key")).count().where(F.col("count") > BLOCK)
                               .select("large_key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    met = met.join(large, F.col("key") == F.col("large_key"), "left").select(
        "key", "id", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    group = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    rows = (met.join(texts, F.col("id") == F.col("wanted")).select(group.alias("group"), "id", "line")
            .repartition("group").sortWithinPartitions("group", "id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, ids, texts = None, [], []
        for batch in batches:
            found = []
            for group, i, line in zip(batch["group"].tolist(), batch["id"].tolist(), batch["line"]):
                if group != now:
                    found += line_links(ids, texts, edits) if len(ids) > 1 else []
                    now, ids, texts = group, [], []
                ids.append(i)
                texts.append(line)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(line_links(ids, texts, edits) if len(ids) > 1 else [], columns=["a", "b"], dtype="int64")

    return rows.mapInPandas(compare, "a long, b long")


def _beside_long(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """For each short line of ``text``: its place, that of a long line next to it, and a hash of what leads there.

    Short lines in a row count as next to the long line before and the one after them. The hash covers the
    side and all lines from the long one to this one; blank lines are passed over.
    """
    lines = [(place, line.strip(" ")) for place, line in enumerate(text.split("\n"))]
    for side, way in ((b"after", lines), (b"before", reversed(lines))):
        beside, run = None, side
        for place, line in way:
            if len(line) >= min_chars:
                beside, run = place, side
            elif line and beside is not None:
                run = blake2b(run + line.encode("utf-8", "replace"), digest_size=8).digest()
                yield place, beside, int.from_bytes(run, "big", signed=True)


def _classes(firsts: DataFrame, links: DataFrame) -> DataFrame:
    """The ids that occur more than once or are linked: ``member``, ``class``, and ``kept``, the class's first place.

    ``firsts`` has each id's ``first`` and ``last`` place.
    """
    roots = connected_components(links).select("node", "root")
    found = firsts.join(roots, firsts.id == roots.node, "left").withColumn("root", F.coalesce("root", "id"))
    found = materialize(found.where((F.col("first") != F.col("last")) | F.col("node").isNotNull()).select("id", "root", "first"))
    kept = found.groupBy(F.col("root").alias("class")).agg(F.min("first").alias("kept"))
    return found.join(kept, F.col("root") == F.col("class")).select(F.col("id").alias("member"), "class", "kept")


def _short_repeats(docs: DataFrame, text: str, min_chars: int, repeats: DataFrame) -> DataFrame:
    """The short lines that stand more than once beside the same class of ``repeats``, in its form: at, class, kept."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *x) for doc, text in zip(batch["doc"].tolist(), batch["text"]) for x in _beside_long(text, min_chars)]
            yield pd.DataFrame(rows, columns=["doc", "place", "beside", "run"]).astype("int64")

    short = long_texts(docs).select("doc", F.col(text).alias("text")).mapInPandas(find, "doc long, place int, beside int, run long")
    short = short.join(repeats, (F.col("doc") == F.col("at.doc")) & (F.col("beside") == F.col("at.place")))
    short = materialize(short.select(F.xxhash64("class", "run").alias("id"), F.struct("at.key", "doc", "place").alias("at")))
    firsts = short.groupBy("id").agg(F.min("at").alias("first"), F.max("at").alias("last")).where(F.col("first") != F.col("last"))

    # A line can repeat on both sides. Where it is the first on one, the two sides are one class.
    sides = short.join(firsts.select(F.col("id").alias("again"), "first"), F.col("id") == F.col("again"))
    side = F.struct("first", "id")
    sides = materialize(sides.groupBy("at").agg(F.min(side).alias("a"), F.max(side).alias("b")))
    links = sides.where(F.col("b.first") == F.col("at")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    return sides.join(_classes(firsts, links), F.col("a.id") == F.col("member")).select("at", "class", "kept")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Which lines of each document are repeated: ``doc``, ``dropped`` and ``repeats``.

    ``dropped`` has the places, from 0 and ascending, of lines that repeat an earlier one. ``repeats`` also
    has the lines that stay and are repeated later: ``place``, ``class``, which is the same number for all
    lines that repeat each other, and ``kept_in``, the key of the document where the first of them stays.

    ``doc`` is the ``_document`` hash of key and text. Lines are what line feeds part, without
    blanks at either end. Lines of at least ``min_chars`` characters repeat each other if they
    are within ``edits`` edits, directly or through others. A shorter line repeats where it, and all
    between, stood on the same side of such a repeated line before: a copied passage goes whole, and
    a document's own short lines stay. Of each class the first line in order of key and place stays.
    Documents without repeated lines have no row; rows alike in key and text count as one document.
    """
    docs = docs.where(F.col(text).isNotNull()).withColumn("doc", _document(key, text))
    lines = (docs.select(F.col(key).alias("key"), "doc", F.posexplode(F.split(text, "\n")).alias("place", "line"))
             .withColumn("line", F.trim("line")).where(F.char_length("line") >= min_chars)
             .withColumn("id", F.xxhash64("line")))
    links = near_lines(lines.select("id", "line"), edits)

    at = F.struct("key", "doc", "place")
    classes = _classes(lines.groupBy("id").agg(F.min(at).alias("first"), F.max(at).alias("last")), links)
    repeats = materialize(lines.select("id", at.alias("at")).join(classes, F.col("id") == F.col("member")).select("at", "class", "kept"))
    found = repeats.union(_short_repeats(docs, text, min_chars, repeats))
    again = F.when(~F.col("at").eqNullSafe(F.col("kept")), F.col("at.place"))
    line = F.struct("at.place", "class", F.col("kept.key").alias("kept_in"))
    return found.groupBy(F.col("at.doc").alias("doc")).agg(
        F.array_sort(F.collect_set(again)).alias("dropped"), F.array_sort(F.collect_set(line)).alias("repeats"))


def _document(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, plus ``dropped`` and ``repeats`` (see ``repeated_lines``).

    Both are empty if there are no such lines. Null texts stay null. Columns called ``dropped`` or
    ``repeats`` are replaced; other columns pass through.
    """
    found = repeated_lines(docs, key, text, edits, min_chars).select(F.struct("doc", "dropped", "repeats").alias("_found"))
    out = docs.drop("dropped", "repeats").withColumn("_doc", _document(key, text))
    out = out.join(found, F.col("_doc") == F.col("_found.doc"), "left")
    for name in ("dropped", "repeats"):
        kind = found.select(f"_found.{name}").schema[0].dataType
        out = out.withColumn(name, F.coalesce(f"_found.{name}", F.array().cast(kind)))
    out = out.drop("_found", "_doc")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return out.withColumn(text, F.when(F.size("dropped") > 0, F.array_join(left, "\n")).otherwise(F.col(text)))
