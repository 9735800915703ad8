"""Parquet sinks partitioned by day.

Writes use dynamic partition overwrite: a job replaces exactly the day
partitions it writes and leaves every other day as it was, so reruns are
idempotent per day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Stores arrays as plain repeated values, which halves the time to write padded sequences.
PLAIN_ARRAYS = {"spark.sql.parquet.writeLegacyFormat": "true"}


def write_by_day(
    df: DataFrame,
    path: str,
    partition_col: str = "dt",
    max_rows_per_file: int | None = None,
    balance: bool = True,
) -> None:
    """Write ``df`` below ``path`` as ``partition_col=<day>`` folders, replacing those days.

    ``balance`` (on by default) rebalances the rows by day before the write:
    without it every task writes a file for every day it holds, tasks times
    days small files; with it adaptive execution packs small days together
    and splits large ones into tasks of the advisory size, so each day gets a
    few evenly sized files. Without it, a task keeps a file open for each of up to
    32 days, and sorts its rows only if it has more. ``max_rows_per_file`` also caps
    every file. A file never mixes two days.
    """
    if balance:
        df = df.hint("rebalance", partition_col)
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
    )
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    with _settings(df.sparkSession, {} if balance else {OPEN_FILES: "32"}):
        writer.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one write."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def write_training_rows(
    rows: DataFrame, path: str, *partition_cols: str, max_rows_per_file: int | None = None
) -> None:
    """Write rows with padded sequences by day (``dt``), replacing the partitions that they hold.

    The rows come dealt to tasks by day and are written where they are made. A shuffle or a sort
    would move K elements for each. A task keeps a file open for each of its days instead of
    sorting, and arrays are stored as plain repeated values, which halves the time to write them.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    with _settings(rows.sparkSession, {OPEN_FILES: "32", **PLAIN_ARRAYS}):
        writer.partitionBy(*(partition_cols or ("dt",))).parquet(path)


def day_folder(path: str, day: str, partition_col: str = "dt") -> str:
    return f"{path.rstrip('/')}/{partition_col}={day}"


def replace_day(df: DataFrame, path: str, day: str, partition_col: str = "dt") -> None:
    """Replace one day partition with the rows of ``df`` for that day, even when there are none.

    The day's rows are written straight into its ``partition_col=<day>`` folder
    with overwrite, so an empty day ends up as an empty partition rather than
    keeping older files.
    """
    rows = df.filter(F.col(partition_col) == F.lit(day)).drop(partition_col)
    rows.write.mode("overwrite").parquet(day_folder(path, day, partition_col))


def replace_training_day(rows: DataFrame, path: str, day: str) -> None:
    """``replace_day`` for rows with padded sequences, stored as ``write_training_rows`` does."""
    with _settings(rows.sparkSession, PLAIN_ARRAYS):
        replace_day(rows, path, day)


def read_by_day(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "dt"
) -> DataFrame:
    """Read a day-partitioned folder back with the day column typed as given (string)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
