"""Shards that all hold the mixture of sources of the whole corpus.

The documents of each source are shuffled by a seeded hash and ranked. A document's
fractional rank, its place over the number of documents of its source, spreads every
source evenly between 0 and 1. Sorted by it, any stretch of documents holds the sources
in their proportions, so cutting the order into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq.llm.tables import written

#: Rows that are ranked together, on average.
CELL = 20_000


def _ranked(df: DataFrame, group: list[str], unit: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the row number from 0 within ``group`` by ``unit`` and ``order``.

    ``unit`` holds evenly spread numbers from 0 to 1. They are cut into cells, which are
    counted and ranked apart, so that a group of any size is shared by many tasks.
    """
    cells = max(1, df.count() // CELL)
    df = df.withColumn("cell", F.least(F.floor(F.col(unit) * cells), F.lit(cells - 1)))
    cell = [*group, "cell"]
    earlier = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*cell).count()
    counts = counts.select(*cell, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy(unit, *order)) - 1
    return df.withColumn("within", place).join(counts, cell).withColumn(name, F.col("before") + F.col("within")).drop(
        "cell", "before", "within"
    )


def interleaved_shards(
    docs: DataFrame,
    shards: int = 40,
    seed: int = 11,
    id_col: str = "doc_id",
    source_col: str = "source",
    columns: dict[str, Column] | None = None,
) -> DataFrame:
    """doc_id, source, shard and slot per row, with ``columns`` computed from the row.

    Shard sizes differ by at most one row. Slots number a shard's rows from 0. Rows
    without a source form a source of their own. Rows are shuffled by their id; equal ids
    are ordered by the other columns, and full repeats take neighbouring places.
    """
    extra = columns or {}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 50)) / F.lit(float(1 << 50))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        draw.alias("draw"),
        *[c.alias(name) for name, c in extra.items()],
    )
    rows = written(rows, "shard-rows")  # without the texts, which are read once
    total = rows.count()
    ties = ["doc_id", *extra]
    sizes = rows.groupBy("source").agg(F.count("*").alias("of_source"))
    ranked = _ranked(rows, ["source"], "draw", ties, "rank").join(sizes, "source")
    ranked = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("of_source"))
    mixed = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], "fraction", ["draw", "source", *ties], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        mixed.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select("doc_id", F.expr("nullif(substring(source, 2), '')").alias("source"), F.col("shard").cast("int"), "slot", *extra)
    )
