"""Reading input tables and cutting long plans with written tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from actseq.session import new_run_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, so that no other column can clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def id_field(df: DataFrame, name: str = "doc_id") -> StructField:
    """The id as a nullable field of a Python stage's output."""
    return StructField(name, df.schema[name].dataType, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Expensive Python stages run once however often the result is used, and a lost
    executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_ranks(ids: pa.Array, others: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Place of each id among the distinct ``ids`` in ascending order, null last, and that of ``others``, -1 if absent."""
    distinct = ids.unique()
    distinct = distinct.take(pc.sort_indices(distinct))
    found = [pc.index_in(a, distinct).fill_null(-1).to_numpy(zero_copy_only=False) for a in (ids, ids[:0] if others is None else others)]
    return found[0], found[1]


def first_of_each(groups: np.ndarray, count: int) -> np.ndarray:
    """Which rows are among the first ``count`` of their group; equal groups stand together."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.array([], int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < count
