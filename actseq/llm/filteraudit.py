"""How the filters of a corpus act together, in every order.

Each document gets a mask with a bit per filter that it fails, and only counts of equal
masks are needed to say what any order of the filters removes at each step.

One filter fails repeated texts. To find them without shuffling all texts, a counting
Bloom filter is filled first: the tasks' counters are added up, and a text with a counter
that was hit only once is unique for sure. Only the other texts are shuffled, to find the
smallest id of each by comparing whole texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actseq.llm.tables import written

#: Counters per text, hits of each text, and counters at most: a bit of each is broadcast, so
#: 64 MB. In larger tables more unique texts look repeated and are shuffled too.
COUNTERS, HITS, MOST = 8, 3, 1 << 29
#: Counters that are added up at once, and hits that a task gathers before it passes them on.
SLICE, GATHERED = 1 << 20, 1 << 22


def _hits(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The counters of each hash, one row per hit; ``counters`` is a power of two."""
    step = (hashes >> 32) | 1
    return np.stack([(hashes + i * step) & (counters - 1) for i in range(HITS)])


def crowded_counters(hashes: DataFrame, texts: int) -> np.ndarray:
    """A bit per counter, set where it was hit twice or more by the one column of 64-bit hashes."""
    counters = min(MOST, 1 << max(3, math.ceil(math.log2(max(texts, 1) * COUNTERS))))
    size = min(SLICE, counters)

    def passed_on(hit: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        place, count = np.unique(np.concatenate(hit), return_counts=True)
        packed = (place % size << 1 | (count > 1)).astype(np.uint32)
        numbers, starts = np.unique(place // size, return_index=True)
        parts = [p.tobytes() for p in np.split(packed, starts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(parts, pa.binary())], ["slice", "hits"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit, held = [], 0
        for batch in batches:
            hit.append(_hits(batch.column(0).to_numpy(), counters).ravel())
            held += len(hit[-1])
            if held >= GATHERED:
                yield from passed_on(hit)
                hit, held = [], 0
        if held:
            yield from passed_on(hit)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for number, parts in itertools.groupby(rows, key=lambda row: row[0]):
            once, often = np.zeros(size, bool), np.zeros(size, bool)
            for _, part in parts:
                packed = np.frombuffer(part, np.uint32)
                place = packed >> 1
                often[place] |= once[place] | (packed & 1).astype(bool)
                once[place] = True
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.packbits(often).tobytes()])], ["slice", "bits"])

    parts = hashes.mapInArrow(count, "slice long, hits binary").repartition("slice").sortWithinPartitions("slice")
    bits = np.zeros((counters // size, size // 8), np.uint8)
    for row in parts.mapInArrow(add_up, "slice long, bits binary").toLocalIterator():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def perhaps_repeated(docs: DataFrame, text: Column) -> Column:
    """False only for rows whose text no other row has."""
    bits = crowded_counters(docs.select(F.xxhash64(text)), docs.count())
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def test(hashes: pa.Array) -> pa.Array:
        hit = _hits(hashes.to_numpy(), 8 * len(held.value))
        return pa.array((held.value[hit >> 3] >> (7 - (hit & 7)) & 1).astype(bool).all(0))

    return F.arrow_udf(test, "boolean")(F.xxhash64(text))


def failure_masks(docs: DataFrame, failures: dict[str, Column], repeats: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of every row, and ``mask`` with a bit per filter that it fails.

    ``failures`` maps the filters' names to conditions on ``docs``, whose ``text`` is never
    null. ``repeats`` names one filter more, that fails a text which a row with a smaller
    ``doc_id`` has too.
    """
    mask = F.lit(0)
    for bit, condition in enumerate(failures.values()):
        mask = mask + F.when(condition, 1 << bit).otherwise(0)
    suspect = perhaps_repeated(docs, F.col("text"))
    rows = docs.select("doc_id", *kept, mask.alias("mask"), F.when(suspect, F.col("text")).alias("text"))
    rows = written(rows.withColumn("digest", F.unhex(F.sha2("text", 256))), "failed-filters")
    suspects = rows.where("text is not null")
    first = suspects.groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    first = first.select(F.unhex(F.sha2("text", 256)).alias("digest"), "first")
    repeated = F.when(F.col("doc_id") > F.col("first"), 1 << len(failures)).otherwise(0)
    columns = ["doc_id", *kept]
    found = suspects.join(first, "digest", "left").select(*columns, (F.col("mask") + repeated).alias("mask"))
    return rows.where("text is null").select(*columns, "mask").union(found)


def filter_interactions(
    docs: DataFrame,
    failures: dict[str, Column],
    repeats: str,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part of the corpus.

    ``failures`` maps the filters' names to conditions on the column ``text``; ``repeats``
    names the filter of repeated texts. One row per part, filter_order (the joined names) and
    step, with counts of documents of the part: kept after the step, removed in it, redundant
    (failing its filter but removed before), unique_fails (failing its filter only), good_lost
    and toxic_lost (removed in it and labelled so), and shapley, the documents that its filter
    removes over all orders. A null text counts as empty and a null part as the empty string.
    A row without an id is never a repeat and makes none; rows that share an id don't repeat
    each other. Repeated labels of a document count once. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), part.alias("part"))
    masks = failure_masks(docs, failures, repeats, ["part"])
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = masks.join(labels, "doc_id", "left").groupBy("part", "mask")
    counts = counts.agg(F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    names = [*failures, repeats]
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def steps(masks: pd.DataFrame) -> pd.DataFrame:
        """All orders of the filters for the few masks of one part."""
        mask, rows, good, toxic = (masks[c].to_numpy() for c in ("mask", "rows", "good", "toxic"))
        shares = math.factorial(len(names)) // np.maximum(np.bitwise_count(mask), 1)  # orders in which a failed filter comes first
        found = []
        for order in itertools.permutations(range(len(names))):
            gone = np.zeros(len(mask), bool)
            for step, bit in enumerate(order, 1):
                fails = mask >> bit & 1 > 0
                removed = fails & ~gone
                counted = rows[removed].sum(), rows[fails & gone].sum(), rows[mask == 1 << bit].sum()
                gone = gone | fails
                lost = good[removed].sum(), toxic[removed].sum(), (rows * shares)[fails].sum()
                found.append((masks.part.iloc[0], "".join(names[i] for i in order), step, rows[~gone].sum(), *counted, *lost))
        return pd.DataFrame(found, columns=["part", "filter_order", "step", *numbers])

    return counts.groupBy("part").applyInPandas(steps, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in numbers))
