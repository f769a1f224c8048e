"""Declared schemas of the input tables and readers that apply them.

Money is decimal(18,2) (discount decimal(4,2)), times are zone-free timestamps, ids bigint.
Reading with a declared schema keeps types stable and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(4, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", T.LongType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("email", T.StringType()), ("age", T.IntegerType()),
        ("gender", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
        ("registration_date", T.DateType()), ("customer_segment", T.StringType()),
        ("is_churned", T.IntegerType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("cost", MONEY),
        ("supplier", T.StringType()), ("launch_date", T.DateType()),
    ),
    "purchases": _schema(
        ("transaction_id", T.LongType()), ("customer_id", T.LongType()),
        ("product_id", T.LongType()), ("transaction_date", TS), ("quantity", T.IntegerType()),
        ("unit_price", MONEY), ("discount", RATE), ("total_amount", MONEY),
        ("payment_method", T.StringType()), ("shipping_cost", MONEY), ("received_at", TS),
    ),
    "marketing_campaigns": _schema(
        ("campaign_id", T.LongType()), ("campaign_name", T.StringType()),
        ("channel", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("budget", MONEY), ("target_segment", T.StringType()),
    ),
    "support_tickets": _schema(
        ("ticket_id", T.LongType()), ("customer_id", T.LongType()),
        ("created_date", T.DateType()), ("ticket_type", T.StringType()),
        ("priority", T.StringType()), ("status", T.StringType()),
        ("resolution_time_hours", T.DoubleType()),
    ),
    "score_snapshots": _schema(
        ("customer_id", T.LongType()), ("churn_probability", T.DoubleType()),
        ("predicted_clv", T.DoubleType()), ("model_version", T.StringType()),
        ("scored_at", TS),
    ),
    "initiatives": _schema(
        ("initiative_id", T.LongType()), ("owner", T.StringType()),
        ("initiative", T.StringType()), ("required_investment", T.LongType()),
        ("expected_roi", T.DoubleType()), ("implementation_time_months", T.IntegerType()),
        ("risk_level", T.StringType()), ("impact", T.StringType()), ("effort", T.StringType()),
        ("urgency", T.StringType()), ("priority_score", T.DoubleType()),
    ),
    "price_quotes": _schema(
        ("quote_date", T.StringType()), ("market", T.StringType()), ("item", T.StringType()),
        ("variety", T.StringType()), ("unit", T.StringType()), ("grade", T.StringType()),
        ("avg_price", T.StringType()), ("prev_day", T.StringType()),
        ("prev_year", T.StringType()),
    ),
    "quote_dumps": _schema(
        ("dump_id", T.LongType()), ("table_index", T.IntegerType()),
        ("headers", T.ArrayType(T.StringType())),
        ("data", T.ArrayType(T.ArrayType(T.StringType()))), ("fetched_at", TS),
    ),
    "quote_pages": _schema(
        ("page_id", T.LongType()), ("url", T.StringType()), ("fetched_at", TS),
        ("html", T.StringType()),
    ),
    "load_readings": _schema(
        ("zone", T.StringType()), ("reading_ts", TS), ("load_mw", T.DoubleType()),
    ),
    "uploads": _schema(
        ("upload_id", T.LongType()), ("filename", T.StringType()), ("data", T.StringType()),
        ("uploaded_at", TS),
    ),
    "documents": _schema(
        ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()),
        ("source", T.StringType()), ("n_chars", T.LongType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
