"""Alerts on customers who stopped buying, kept current while purchase files arrive.

The job keeps each customer's runs of purchases (see ``marketlens.operators.lapses``). Every micro-batch is reduced to runs of
its own and merged with those known; the outcome is written as a new snapshot in a folder of its own. Merging the same
sales twice changes nothing, so a batch repeated after a failure is harmless, and a sale may be late by any time.

A snapshot holds a few short rows for each customer, however many sales there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.lapses import lapses, merged_runs, purchase_runs
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.snapshots import read_latest, write_next

RUNS = "customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz"


def stream_churn_alerts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts in ``table_dir`` current as purchase files arrive in ``source_dir``; read them with ``read_churn_alerts``."""
    purchases = spark.readStream.schema(SCHEMAS["purchases"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        known = read_latest(batch.sparkSession, table_dir, "runs", RUNS)
        write_next(merged_runs(known.unionByName(purchase_runs(batch))), table_dir, "runs", written)

    writer = purchases.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_churn_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """A row per lapse up to the latest sale: customer_id, last_purchase, alert_at, returned_at (null while it lasts), days_away."""
    return lapses(read_latest(spark, table_dir, "runs", RUNS))
