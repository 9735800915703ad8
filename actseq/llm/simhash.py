"""SimHash fingerprints and exact grouping of those that differ in few bits.

A fingerprint has 64 bits; a bit is set when more than half of the document's word
shingles have it set in their XXH64. Candidate pairs come from covering hashing: every
bit position gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector v
makes one mask of the positions whose vector has an odd overlap with v. For any
``radius`` positions there is a mask that misses them all (fewer equations than
unknowns), so two fingerprints within the radius always agree under some mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from actseq.llm.components import connected_components, lowest_reachable
from actseq.llm.tables import id_field, keyed_texts, written

#: Shingles hashed at a time, to bound memory on very long texts.
BLOCK = 1 << 16
#: Members up to which a bucket is compared pair by pair.
PAIRWISE = 4096


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split() if text else []  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(words_per_shingle, len(words))
    total = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, BLOCK):
        to = min(at + BLOCK, total)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(
    docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, bits) per row of ``docs``; ``bits`` holds the fingerprint as a signed bigint."""
    docs = keyed_texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(t.as_py(), words_per_shingle) for t in texts]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return docs.mapInArrow(run, StructType([id_field(docs), StructField("bits", LongType())]))


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits such that any ``radius`` positions are all outside one of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << p for p in range(64) if (v & (p % vectors + 1)).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _local_links(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each member to the lowest one it reaches within this bucket."""
    close = np.empty((len(members), len(members)), bool)
    unsigned = members.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    for at in range(0, len(members), 256):
        close[at : at + 256] = np.bitwise_count(unsigned[at : at + 256, None] ^ unsigned) <= radius
    root = lowest_reachable(close)
    linked = np.flatnonzero(root != np.arange(len(members)))
    return members[linked], members[root[linked]]


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside buckets that arrive in order; members of oversized buckets are passed on."""
    key, parts, size, large = None, [], 0, False

    def out(high: np.ndarray, low: np.ndarray, open_: bool) -> pa.RecordBatch:
        flags = pa.array(np.full(len(high), open_))
        return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), flags], ["high", "low", "open"])

    def close() -> Iterator[pa.RecordBatch]:
        members = np.concatenate(parts) if parts else np.array([], np.int64)
        if large:
            yield out(members, members, True)
        elif len(members) > 1:
            yield out(*_local_links(members, radius), False)

    for batch in batches:
        keys, values = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        # Buckets of one member, the great majority, need no work.
        runs = np.flatnonzero((np.diff(cuts) > 1) | np.isin(np.arange(len(cuts) - 1), (0, len(cuts) - 2)))
        for r in runs:
            a, b = cuts[r], cuts[r + 1]
            if keys[a] != key:
                yield from close()
                key, parts, size, large = keys[a], [], 0, False
            parts.append(values[a:b])
            size += b - a
            if size > PAIRWISE:
                large = True
                yield from close()
                parts, size = [], 0
    yield from close()


def _ball_links(members: DataFrame, radius: int) -> DataFrame:
    """Links among many close fingerprints without comparing all pairs.

    If two fingerprints are within the radius, some value lies within half of it (rounded
    down) of one and within the rest of it of the other. So each fingerprint names the
    values around it, and all that name a value link to the lowest one of its inner half.
    """
    inner_reach, reach = radius // 2, radius - radius // 2
    rings = [[0]]
    for n in range(1, reach + 1):
        grown = {flips | 1 << p for flips in rings[-1] for p in range(64)}
        rings.append(sorted(f for f in grown if f.bit_count() == n))
    flips = np.array([f for ring in rings for f in ring], np.uint64).view(np.int64)
    inner = np.bitwise_count(flips.view(np.uint64)) <= inner_reach

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 256):
                v = values[at : at + 256]
                cols = [(v[:, None] ^ flips).ravel(), np.repeat(v, len(flips)), np.tile(inner, len(v))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, cols)), ["centre", "bits", "inner"])

    fields = [StructField("centre", LongType()), StructField("bits", LongType()), StructField("inner", BooleanType())]
    lowest = F.min(F.when(F.col("inner"), F.col("bits"))).over(Window.partitionBy("centre"))
    return (
        members.mapInArrow(spread, StructType(fields))
        .select("bits", lowest.alias("other"))
        .where("bits != other")
        .select(F.greatest("bits", "other").alias("high"), F.least("bits", "other").alias("low"))
    )


def linked_fingerprints(bits: DataFrame, radius: int = 4) -> DataFrame:
    """(node, root) for the distinct values of ``bits`` linked to a lower one.

    ``bits`` has one bigint column of that name. Values link when they differ in at most
    ``radius`` bits; links chain. Buckets of more than ``PAIRWISE`` values are linked by
    the values around their members, in time proportional to their size.
    """
    masks = covering_masks(radius)
    keyed = bits.select(
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
        ).alias("bucket"),
        "bits",
    )
    fields = [StructField("high", LongType()), StructField("low", LongType()), StructField("open", BooleanType())]
    found = written(
        keyed.repartition("bucket")
        .sortWithinPartitions("bucket", "bits")
        .mapInArrow(lambda batches: _bucket_links(batches, radius), StructType(fields)),
        "simhash-buckets",
    )
    close = found.where("not open").select("high", "low")
    crowded = found.where("open").select(F.col("high").alias("bits")).distinct()
    return connected_components(close.union(_ball_links(crowded, radius)))


def near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at
    most ``radius`` bits. Null and empty texts have the fingerprint zero and link like
    any other. Rows without an id get the component of their fingerprint but cannot
    name one; it is null if no member has an id. Repeated rows give repeated results.
    """
    marked = written(fingerprints(docs, words_per_shingle, id_col, text_col), "simhash-bits")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    first = written(first, "simhash-distinct")
    roots = linked_fingerprints(first.select("bits"), radius)
    grouped = first.join(roots, first.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
