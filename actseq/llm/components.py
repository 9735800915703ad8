"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actseq.llm.tables import written


def lowest_reachable(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it reaches."""
    root = np.arange(len(close))
    left = np.ones(len(close), bool)
    for i in range(len(close)):
        if left[i]:
            reached = np.zeros(len(close), bool)
            reached[i] = True
            edge = np.array([i])
            while len(edge):
                new = close[edge].any(0) & ~reached
                reached |= new
                edge = np.flatnonzero(new)
            root[reached] = i
            left &= ~reached
    return root


def _lowest_neighbour(near: DataFrame) -> DataFrame:
    return near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest one."""
    near = links.select(
        F.explode(
            F.array(
                F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
                F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        near.join(_lowest_neighbour(near), "node")
        .where("other > node")
        .select(F.col("other").alias("high"), "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    low = _lowest_neighbour(near)
    moved = near.join(low, "node").where("other != low").select(F.col("other").alias("high"), "low")
    return moved.union(low.select(F.col("node").alias("high"), "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` that is not its component's lowest.

    ``links`` has two bigint columns, ``high`` and ``low``, with high > low. Rounds of
    large-star and small-star steps turn each component into a star around its lowest
    node; their number grows with the logarithm of the longest path. A node with very
    many links only meets an aggregate with map-side combine and a join that adaptive
    execution can split, and each round is written to the shared folder.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(
            df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        )

    links = written(links.distinct(), "links")
    before = state(links)
    while before[0]:
        links = written(_small_star(_large_star(links)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
