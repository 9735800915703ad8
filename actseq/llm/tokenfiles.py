"""Token ids in ORC files that can be read stripe by stripe.

Files hold documents in ascending order of their ids. ORC writes the integer column of
token ids in run-length encoded stripes, keeps minimum and maximum of every column per
stripe and row group, and has a Bloom filter on the document id, so that a reader skips
whatever its filter rules out.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from actseq.llm.segments import word_encoder
from actseq.llm.tables import id_field, keyed_texts

OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write doc_id, part, position, n_tokens and ids for every row of ``docs`` to a new folder.

    ``part`` numbers the files' ranges of ids in ascending order, and ``position`` counts
    the token ids before the document in its part. ``tokenizer`` is the path of a
    tokenizers file that every executor can read. Null and empty texts consist of the
    end id. Documents without an id come first; rows that share an id are ordered by a
    hash of their text.
    """
    docs = keyed_texts(docs, id_col, text_col).withColumn("tie", F.xxhash64("text"))
    fields = [id_field(docs), StructField("position", LongType()), StructField("n_tokens", LongType())]
    fields += [StructField("ids", ArrayType(IntegerType(), False))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, position = word_encoder(tokenizer).text_ids, array("I", [end_id]).tobytes(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [encode(text.as_py() or "") + end for text in part.column("text")]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                columns = [
                    part.column("doc_id"),
                    pa.array(position + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])
                position += int(ends[-1])

    (
        docs.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(run, StructType(fields))
        .withColumn("part", F.spark_partition_id())
        .write.options(**OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``, the number of token ids of all documents before."""
    files = spark.read.orc(path)
    parts = files.groupBy("part").agg(F.max(F.col("position") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("earlier") + F.col("position")).alias("start"), "n_tokens", "ids"
    )


def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    from zlib import crc32

    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    raw = memoryview(values.tobytes())
    return pa.array([crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())
