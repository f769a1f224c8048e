"""Tables that a stream keeps current, as numbered snapshots that readers never find half written.

A job writes each new state in a folder of its own and readers take the newest complete one, so nothing is overwritten.
The job removes folders that it wrote itself since its start, once they are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEPT = 3  # snapshots that stay, for readers still at work on an older one


def _files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def written_folders(spark: SparkSession, parent: str, prefix: str) -> dict[str, bool]:
    """What follows ``prefix`` in the names of the folders in ``parent``, and whether each was written to its end."""
    files, folder = _files(spark, parent)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return {n[len(prefix):]: files.exists(_files(spark, f"{parent}/{n}/_SUCCESS")[1]) for n in names if n.startswith(prefix)}


def remove_folder(spark: SparkSession, path: str) -> None:
    files, folder = _files(spark, path)
    files.delete(folder, True)


def read_latest(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    """The newest complete snapshot; an empty table before the first."""
    complete = [int(number) for number, done in written_folders(spark, table_dir, f"{name}-").items() if done]
    return spark.read.schema(schema).parquet(f"{table_dir}/{name}-{max(complete)}") if complete else spark.createDataFrame([], schema)


def write_next(df: DataFrame, table_dir: str, name: str, written: list[str]) -> None:
    """Write the next snapshot; of those in ``written``, the job's own so far, only the last ``KEPT`` stay."""
    spark = df.sparkSession
    path = f"{table_dir}/{name}-{max(map(int, written_folders(spark, table_dir, f'{name}-')), default=-1) + 1}"
    df.write.mode("errorifexists").parquet(path)
    written.append(path)
    while len(written) > KEPT:
        remove_folder(spark, written.pop(0))
