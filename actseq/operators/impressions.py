"""Impression carousels: schema enforcement, empty-ranking filter, flattening, anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.sources.raw import enforce_schema


def enforce_impression_schema(impressions: DataFrame) -> DataFrame:
    """Rankings cast to ``dt, ranking_id, customer_id, impressions`` with fields by name."""
    return enforce_schema(impressions, S.IMPRESSIONS)


def drop_empty_impressions(impressions: DataFrame) -> DataFrame:
    """Keep rankings whose shown-item list is non-null and has at least one element."""
    return impressions.filter(F.size(F.col("impressions")) > 0)


def flatten_impressions(impressions: DataFrame) -> DataFrame:
    """One row per shown item: ``dt, ranking_id, customer_id, item_id, is_order``.

    Null and empty lists give no rows (``explode`` skips them); repeated rankings
    and repeated elements each give their own row. Display position is not kept.
    """
    return drop_empty_impressions(impressions).select(
        "dt",
        "ranking_id",
        "customer_id",
        F.explode("impressions").alias("shown"),
    ).select(
        "dt",
        "ranking_id",
        "customer_id",
        F.col("shown.item_id").alias("item_id"),
        F.col("shown.is_order").alias("is_order"),
    )


def anchor_rows(impressions: DataFrame) -> DataFrame:
    """Rankings that need a history: non-null customer and a non-empty list."""
    return drop_empty_impressions(impressions).filter(F.col("customer_id").isNotNull())


def impression_anchors(impressions: DataFrame) -> DataFrame:
    """Distinct (customer_id, dt) needing a history, with ranking and shown-item counts.

    The aggregation is partial on the map side, so a customer shown many
    carousels on one day is pre-counted before the shuffle.
    """
    return (
        anchor_rows(impressions)
        .groupBy("customer_id", "dt")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rankings"),
            F.sum(F.size("impressions")).cast("bigint").alias("shown_items"),
        )
    )


def anchor_keys(impressions: DataFrame) -> DataFrame:
    """Distinct (customer_id, dt) anchors only."""
    return anchor_rows(impressions).select("customer_id", "dt").distinct()
