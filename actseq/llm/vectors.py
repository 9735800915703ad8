"""Near-duplicate embeddings by cross-polytope hashing.

A few random sign flips, each followed by a fast Hadamard transform, turn a vector at
random in n log n steps. Its hash is the coordinate axis it then lies nearest to, with
the sign. ``rotations`` such hashes together name a bucket, and each vector also goes to
the buckets that it nearly fell into. Vectors that share a bucket are candidates, and
their cosine is computed in double precision. A pair is counted only in the first bucket
that it shares.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from actseq.llm.components import connected_components, lowest_reachable
from actseq.llm.tables import id_field, written

TABLES = 4
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 2048
_NEAREST = 4


def _turned(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], vectors.shape[1])
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            vectors = vectors.reshape(len(vectors), -1)
            half *= 2
    return vectors


def buckets(unit: np.ndarray, rotations: int) -> np.ndarray:
    """One row per unit vector with its buckets in all tables, most likely first in each table."""
    width = max(4, 1 << (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), width))
    padded[:, : unit.shape[1]] = unit
    probes = 8 << max(rotations - 2, 0)
    choices = np.array(list(itertools.product(range(_NEAREST), repeat=rotations)))
    found = []
    for table in range(TABLES):
        axes, loss = [], np.zeros((len(unit), len(choices)))
        for rotation in range(rotations):
            turned = _turned(padded, np.random.default_rng([table, rotation]))
            turned /= np.linalg.norm(turned, axis=1, keepdims=True)
            nearest = np.argsort(-np.abs(turned), 1, kind="stable")[:, :_NEAREST]
            values = np.take_along_axis(turned, nearest, 1)
            axes.append(2 * nearest + (values < 0))
            loss += np.square(np.abs(values[:, :1]) - np.abs(values))[:, choices[:, rotation]]
        best = np.argsort(loss, 1, kind="stable")[:, :probes]
        key = np.full(best.shape, unit.shape[1] * TABLES + table)
        for rotation in range(rotations):
            key = key * 2 * width + np.take_along_axis(axes[rotation], choices[best, rotation], 1)
        found.append(key)
    return np.concatenate(found, 1)


def _unit(rows: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(rows)).reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # the squares of extreme values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids with their vector as raw doubles; null for vectors that can't be compared."""
    for batch in batches:
        found = []
        for row in batch.column(1):
            values = np.array(row.as_py() or [], float)  # null components become NaN
            found.append((values + 0.0).tobytes() if values.any() and np.isfinite(values).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["vec_id", "vector"])


def _first_shared(codes: np.ndarray, one: np.ndarray, other: np.ndarray, bucket: int) -> np.ndarray:
    """Whether ``bucket`` is the lowest that each pair of rows shares."""
    first = np.empty(len(one), bool)
    for at in range(0, len(one), 4096):
        a, b = codes[one[at : at + 4096]], codes[other[at : at + 4096]]
        shared = np.where((a[:, :, None] == b[:, None, :]).any(2), a, np.iinfo(np.int64).max)
        first[at : at + 4096] = shared.min(1) == bucket
    return first


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Vectors link at a cosine of ``threshold`` or more. Equal vectors are compared with the
    others once and counted as often as they occur. Vectors that are null, zero or hold a
    null or non-finite component link with nothing, as do vectors of different lengths.
    Rows without an id count as links but can't name a component.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = written(rows.mapInArrow(_usable, StructType([id_field(rows, "vec_id"), StructField("vector", BinaryType())])), "vectors")
    distinct = (
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = written(distinct, "distinct-vectors")  # fixes the nodes' numbers
    size = distinct.agg(F.count("*"), F.max(F.length("vector"))).first()
    axes = 2 * max(4, 1 << ((size[1] or 8) // 8 - 1).bit_length())
    # As many buckets as vectors, roughly, so that a bucket's size doesn't grow with the table.
    rotations = min(max(2, round(math.log(max(size[0], 1), axes))), 6)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v.as_py()) for v in batch.column("vector")])
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                for at in range(0, part.num_rows, 1000):
                    piece = part.slice(at, 1000)
                    codes = buckets(_unit(piece.column("vector").to_pylist()), rotations)
                    repeated = piece.take(pa.array(np.repeat(np.arange(len(codes)), codes.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(codes.ravel()), *repeated.columns], ["bucket", *names])

    names = ["node", "copies", "vector"]
    keyed = distinct.select(*names).mapInArrow(hashed, "bucket long, node long, copies long, vector binary")
    crowded = keyed.groupBy("bucket").count().where(F.col("count") > BLOCK)
    crowded = crowded.select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # Every two blocks of a crowded bucket meet in one task of their own.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        keyed.join(crowded, "bucket", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", *names)
    )

    def compare(cell: pa.Table) -> pa.Table:
        unit = _unit(cell.column("vector").to_pylist())
        close = unit @ unit.T >= threshold
        np.fill_diagonal(close, False)
        if cell.column("low")[0] != cell.column("high")[0]:
            block = cell.column("own").to_numpy()
            close &= block[:, None] != block
        one, other = np.nonzero(close)
        if len(one):
            linked = np.unique(one)
            codes = np.zeros((len(unit), 0), np.int64)
            codes = buckets(unit[linked], rotations)
            one, other = np.searchsorted(linked, one), np.searchsorted(linked, other)
            first = _first_shared(codes, one, other, cell.column("bucket")[0].as_py())
            close = np.zeros((len(linked), len(linked)), bool)
            close[one[first], other[first]] = True
            node, copies = (cell.column(c).to_numpy()[linked] for c in ("node", "copies"))
            columns = [node, close @ copies, node[lowest_reachable(close)]]
        else:
            columns = [np.array([], np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["node", "links", "root"])

    found = written(
        cells.groupBy("bucket", "low", "high").applyInArrow(compare, "node long, links long, root long").where("links > 0"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = found.where("node != root").select(F.greatest("node", "root").alias("high"), F.least("node", "root").alias("low"))
    roots = connected_components(edges).withColumnRenamed("node", "member")
    grouped = (
        distinct.join(links, "node", "left")
        .join(roots, F.col("node") == F.col("member"), "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = grouped.join(lowest, "root").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = F.col("vector").isNull()
    return rows.join(result, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(True)).otherwise(F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))).alias("kept"),
    )
