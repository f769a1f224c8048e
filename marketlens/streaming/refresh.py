"""Streaming jobs over files that arrive in a folder.

Both jobs keep their progress in a checkpoint folder, so a stop and restart resumes
without losing or repeating output:

* ``stream_document_chunks`` heads and chunks each new upload and appends the chunks to a
  file sink, whose commit log gives exactly-once output. It keeps no state.
* ``stream_sales_refresh`` keeps daily revenue, orders and mean order current, however late a
  sale arrives. Every micro-batch stores its rows by month of sale and adds those that are new to their
  days. Copies of a sale are equal in their time of arrival too, so only what was stored for the same
  times is looked at. Parquet files are not skipped by a time without a zone, so the day of arrival is
  stored beside it. A batch that is repeated after a stop works out the days it touches anew
  from the stored rows, which count once however often they are stored. Whenever ``MERGED`` stored
  batches are complete they are written as one, and so are as many of those, so a month's sales stay in
  a few files however many batches there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.amounts import sale_amount
from marketlens.operators.text import document_chunks
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.snapshots import read_latest, remove_folder, write_next, written_folders

STORED = T.StructType([*SCHEMAS["purchases"].fields, T.StructField("received_on", T.DateType()), T.StructField("batches", T.StringType()),
                       T.StructField("sale_month", T.DateType())])
DAYS = "sale_date date, revenue decimal(18,2), orders bigint, amounts bigint"
MERGED = 8


def stream_document_chunks(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Chunk uploads as their Parquet files arrive in ``source_dir``; chunks append to ``sink_dir``."""
    uploads = (spark.readStream.schema(SCHEMAS["uploads"]).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir))
    writer = (document_chunks(uploads).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals(sales: DataFrame) -> DataFrame:
    """Revenue, orders and the number of known amounts per ``sale_date``; exact copies count once."""
    return sales.distinct().withColumn("amount", sale_amount()).groupBy("sale_date").agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.count("amount").alias("amounts"))


def arrival_ends() -> list[Column]:
    """The first and last time of arrival, as text."""
    return [F.min("received_at").cast("string").alias("first"), F.max("received_at").cast("string").alias("last")]


def unseen_sales(sales: DataFrame, stored: DataFrame, ends: Sequence[str | None] | None = None) -> DataFrame:
    """The different rows of ``sales`` that are not in ``stored``, of which only those with the same times of arrival are read.

    ``ends`` are the ``arrival_ends`` of ``sales``; they take a pass over the sales when not given.
    """
    at = F.col("received_at")
    first, last = (F.lit(x).cast(sales.schema["received_at"].dataType) for x in ends or sales.agg(*arrival_ends()).first())
    return sales.distinct().subtract(stored.where(at.isNull() | at.between(first, last)).select(*sales.columns))


def stored_batches(spark: SparkSession, sales_dir: str) -> list[tuple[int, int]]:
    """The complete stored stretches of batches, first and last, that together hold each batch once."""
    stretches = [tuple(map(int, name.split("-"))) for name, done in written_folders(spark, sales_dir, "batches=").items() if done]
    chosen: list[tuple[int, int]] = []
    for first, last in sorted(stretches, key=lambda s: (s[0], -s[1])):
        if not chosen or first > chosen[-1][1]:
            chosen.append((first, last))
    return chosen


def stored_sales(spark: SparkSession, sales_dir: str, stretches: list[tuple[int, int]], ends: Sequence[str | None] | None = None) -> DataFrame:
    """The sales of these stretches of batches; with ``ends``, only those whose day of arrival lies between them or is not known."""
    names = [f"{first}-{last}" for first, last in stretches]
    stored = spark.read.schema(STORED).parquet(sales_dir).where(F.col("batches").isin(names))
    if ends:
        on = F.col("received_on")
        stored = stored.where(on.isNull() | on.between(*[F.lit(x).cast("date") for x in ends]))
    return stored.drop("batches", "received_on")


def stream_sales_refresh(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the daily sales in ``table_dir`` current as purchase files arrive in ``source_dir``.

    Read the result with ``read_daily_table``. Sales without a date are left out.
    """
    purchases = (spark.readStream.schema(SCHEMAS["purchases"]).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))
    sales_dir = f"{table_dir}/sales"
    stored: list[tuple[int, int]] = []
    snapshots: list[str] = []

    def store(sales: DataFrame, first: int, last: int) -> None:
        (sales.withColumn("received_on", F.to_date("received_at")).hint("rebalance", "sale_month").write.mode("append").partitionBy("sale_month")
         .parquet(f"{sales_dir}/batches={first}-{last}"))
        for old in [s for s in stored if first <= s[0] and s[1] <= last and s != (first, last)]:
            remove_folder(sales.sparkSession, f"{sales_dir}/batches={old[0]}-{old[1]}")
            stored.remove(old)
        stored.append((first, last))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sales = batch.where(F.col("transaction_date").isNotNull()).withColumn("sale_month", F.to_date(F.date_trunc("month", "transaction_date")))
        day = F.to_date("transaction_date").alias("sale_date")
        before = stored_batches(session, sales_dir)
        days = read_latest(session, table_dir, "days", DAYS)
        if any(first <= batch_id <= last for first, last in before):  # its sales may be in the table already
            touched = F.broadcast(sales.select("sale_month", day).distinct())  # one row per day
            known = stored_sales(session, sales_dir, before).select("*", day)
            totals = daily_totals(known.join(touched, ["sale_month", "sale_date"], "left_semi"))
            days = days.join(touched, "sale_date", "left_anti").unionByName(totals)
        else:
            arrived = Observation()
            store(sales.observe(arrived, *arrival_ends()), batch_id, batch_id)
            ends = arrived.get["first"], arrived.get["last"]
            totals = daily_totals(unseen_sales(sales, stored_sales(session, sales_dir, before, ends), ends).select("*", day))
            days = days.unionByName(totals).groupBy("sale_date").agg(
                F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.sum("orders").alias("orders"), F.sum("amounts").alias("amounts"))
        write_next(days.coalesce(1), table_dir, "days", snapshots)
        width = MERGED
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            recent = [s for s in stored_batches(session, sales_dir) if s[0] >= first]
            store(stored_sales(session, sales_dir, recent).distinct(), first, batch_id)
            width *= MERGED

    writer = purchases.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest totals of every sale day: sale_date, revenue, orders and avg_order."""
    return read_latest(spark, table_dir, "days", DAYS).select("sale_date", "revenue", "orders", F.try_divide(
        F.col("revenue").cast("double"), F.col("amounts").cast("double")).alias("avg_order"))


def read_chunks(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).select("upload_id", "name", "chunk_index", "start", "end", "chunk")
