"""Loading the shop's delivered files into typed tables for every later stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.amounts import derived_amount
from marketlens.functions.ranking import materialize
from marketlens.sources.files import read_csv, read_documents, write_parquet
from marketlens.sources.tables import SCHEMAS

SHOP_TABLES = {"customers": True, "products": True, "purchases": True, "marketing_campaigns": False,
               "support_tickets": False}


def typed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table read with its declared schema; missing amounts filled, copies dropped."""
    raw = read_csv(spark, f"{source_dir.rstrip('/')}/{name}", SCHEMAS[name], required=SHOP_TABLES[name])
    if name == "purchases":
        raw = raw.withColumn("total_amount", F.coalesce(F.col("total_amount"), derived_amount()))
    return raw


def commerce_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write the five shop tables as typed Parquet under ``out_dir``; one count row per table.

    Required tables (customers, products, purchases) must exist; a missing campaign or
    ticket file gives an empty table of the declared schema. Exact copies are written once;
    rows that merely share an id are kept. Each file is parsed once, into the shared work folder.
    """
    rows = []
    for name in SHOP_TABLES:
        table = materialize(typed_table(spark, source_dir, name))
        rows_read = table.count()
        target = f"{out_dir.rstrip('/')}/{name}"
        write_parquet(table.dropDuplicates(), target)
        rows.append((name, rows_read, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def document_folder_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write a folder of text files as a documents table under ``out_dir`` and return it: file_name, text, bytes."""
    return spark.read.parquet(write_parquet(read_documents(spark, source_dir), out_dir))
