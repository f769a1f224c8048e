"""Small helpers the corpus operators share: table access, bounded broadcasts, training samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize

# Words are runs of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def long_texts(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand Python workers few rows at a time: any text may be very long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Tables built and written within remove their shuffle files right after, not when the Spark driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def text_pieces(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, or one row if its text is longer."""
    for batch in batches:
        ends = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().cumsum(dtype=np.int64) // size
        cuts = [*np.flatnonzero(np.diff(ends, prepend=-1)).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def word_count(text: Column) -> Column:
    """The number of words in each text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0))


def broadcast_if_small(df: DataFrame, rows: int = 20_000) -> DataFrame:
    """``df``, written once, with a broadcast hint if it has at most ``rows`` rows.

    A larger table is joined by a shuffle; the result is the same either way.
    """
    df = materialize(df)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def training_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` of ``rows``, chosen by the hash of ``key``; all rows if there are fewer."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * size / total))


def sample_each(rows: DataFrame, group: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows of each ``group``, chosen by the hash of ``key``; all rows of a group that has fewer."""
    large = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > size)
    found = rows.join(broadcast_if_small(large), F.col(group) == F.col("_group"), "left")
    share = F.coalesce(F.lit(size) / F.col("_rows"), F.lit(1.0))
    return found.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)).select(rows.columns)
