"""File sources and sinks: headed CSV, JSON lines, folders of text documents, and writers.

Readers always take a declared schema, so nothing is inferred by scanning the data and
values that do not parse become null instead of failing the job. CSV follows RFC 4180: a quote
inside a quoted field is doubled, and such a field may hold commas and line breaks.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CSV = {"header": True, "quote": '"', "escape": '"'}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, required: bool = True) -> DataFrame:
    """Headed CSV with a declared schema; a missing optional file gives an empty typed table.

    Fields may hold line breaks, so one task reads each file whole: deliver large tables as many files.
    """
    if not _exists(spark, path):
        if required:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV, multiLine=True, mode="PERMISSIVE").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, limit: int | None = None,
                    order_by: str | None = None) -> DataFrame:
    """One JSON object per line, read with a declared schema.

    ``limit`` keeps the first rows by ``order_by`` (required with a limit, so the sample is
    the same on every run), as when only a leading sample of a corpus is analysed.
    """
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    if limit is None:
        return df
    if order_by is None:
        raise ValueError("a limited read needs an ordering column")
    return df.orderBy(F.col(order_by)).limit(limit)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a folder: its name, its whole content as text, and its size in bytes.

    Files are read as bytes and taken for UTF-8 unchanged, so a byte order mark, CR LF and blanks at either end stay.
    Spark packs small files into tasks; a file of any length is one row, up to its limit of 2 GB. It passes over
    empty files, so those are added from the list of files that it keeps of the folder.
    """
    place = F.regexp_replace("path", r"^[a-zA-Z0-9+.-]+:(//[^/]*)?", "")
    files = spark.read.format("binaryFile").load(path)
    found = files.select(place.alias("path"), F.col("content").cast("string").alias("text"), F.col("length").alias("bytes"))
    listed = spark.createDataFrame([(unquote(urlparse(name).path),) for name in files.inputFiles()], "path string")
    empty = listed.join(files.select(place.alias("path")), "path", "left_anti").select("path", F.lit("").alias("text"), F.lit(0).cast("long").alias("bytes"))
    return found.union(empty).select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "text", "bytes")


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> str:
    """A headed CSV folder without an index column, in files of at most ``rows_per_file`` rows, as one task reads each whole."""
    (df.write.mode("errorifexists").options(**CSV).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("maxRecordsPerFile", rows_per_file).csv(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    """UTF-8 JSON lines."""
    df.write.mode("errorifexists").json(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path
