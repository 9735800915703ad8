"""Raw tables stored as one folder a day, the layout in which daily feeds land.

A table is partitioned by the text of its day column, so a job over a range of days opens
only the folders of those days. Folder names can't hold every text: an empty one would be
read back as null. Such texts get a mark in front that is taken off again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actseq import schemas as S

MARK = "~"
#: Texts that folder names can't hold as they are: the empty one, that which stands for null, and marked ones.
_UNFIT = f"^({MARK}.*|__HIVE_DEFAULT_PARTITION__)?\\z"


def folder_name(day: Column) -> Column:
    return F.when(day.rlike("(?s)" + _UNFIT), F.concat(F.lit(MARK), day)).otherwise(day)


def day_text(name: Column) -> Column:
    """The day text that ``folder_name`` turned into ``name``."""
    return F.when(name.startswith(MARK), F.substring(name, 2, 1 << 30)).otherwise(name)


def store_by_day(df: DataFrame, path: str, table: str) -> None:
    """Write all rows and columns of a raw table to a new folder, partitioned by its day column.

    Nothing is cleaned, and repeated rows stay. The day must be text, null included.
    """
    day = S.PARTITION_DAY[table]
    named = df.withColumn(day, folder_name(F.col(day)))
    # Small days are packed into one task each and large days are split.
    named.hint("rebalance", day).write.partitionBy(day).parquet(path)


def is_stored_by_day(spark: SparkSession, path: str, table: str) -> bool:
    """Whether ``path`` is a folder written by ``store_by_day`` or by a feed of the same layout."""
    folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{S.PARTITION_DAY[table]}=*")
    found = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders)
    return bool(found)


def read_by_raw_day(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The stored rows with the columns, types and values of the source.

    The day column follows from the folder's name alone, so filters on it prune folders.
    Declared columns come first, in their declared order.
    """
    day = S.PARTITION_DAY[table]
    found = spark.read.parquet(path).schema
    schema = T.StructType([f for f in found if f.name != day] + [T.StructField(day, T.StringType())])
    declared = [n for n in S.DECLARED[table].fieldNames() if n in found.names]
    names = declared + [n for n in found.names if n not in declared]
    rows = spark.read.schema(schema).parquet(path)
    return rows.withColumn(day, day_text(F.col(day))).select(*names)


def stored_day_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table and day text."""
    parts = [
        df.groupBy(F.col(S.PARTITION_DAY[table]).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "day", "rows")
        for table, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
