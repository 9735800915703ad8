"""Attaching histories to shown items and shaping the training rows.

A training row holds two arrays of K elements, most of them zeros, and a ranking shows many
items. So unpadded histories are joined to whole rankings, these are dealt to tasks, and only
then is each history padded and copied into a row per shown item. Nothing shuffles padded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq.functions.sequences import padded_sequences, real_length, sequence_length
from actseq.operators.impressions import drop_empty_impressions
from actseq.schemas import DEFAULT_MAX_ACTIONS

#: Shown items that a task turns into rows on average.
ITEMS_IN_TASK = 50_000


def encode_label(is_order: Column) -> Column:
    """1 when the shown item was bought, else 0 (null counts as not bought)."""
    return F.when(is_order, F.lit(1)).otherwise(F.lit(0)).cast("int")


def attach_history(items: DataFrame, history: DataFrame, on: list[str]) -> DataFrame:
    """Left-join histories to shown items; items without a match keep a null history.

    Always a shuffle sort-merge join. A history row carries arrays of up to K
    entries, while the planner's size estimate counts an
    array as a few bytes, so an estimate-based broadcast could ship hundreds
    of megabytes per executor; the hint rules that out. Adaptive execution
    still splits skewed item partitions.
    """
    return items.join(history.hint("shuffle_merge"), on=on, how="left")


def rankings_with_history(impressions: DataFrame, history: DataFrame, on: list[str]) -> DataFrame:
    """Rankings that show something, each with its unpadded history, dealt to tasks by day.

    Rankings are small until their items become rows, so their bytes say little about the
    work that follows. The number of tasks follows from the number of shown items instead.
    Each day goes to a few tasks only, so that its rows can be written without another shuffle.
    """
    shown = drop_empty_impressions(impressions)
    items, days = shown.agg(F.sum(F.size("impressions")), F.approx_count_distinct("dt")).first()
    tasks = (items or 0) // ITEMS_IN_TASK + 1
    part = F.pmod(F.xxhash64("ranking_id", "customer_id"), F.lit(2 * tasks // (days or 1) + 1))
    return attach_history(shown, history, on).repartition(tasks, "dt", part)


def shown_items(rankings: DataFrame, *columns: str) -> DataFrame:
    """One row per shown item, with ``columns`` of its ranking copied."""
    rows = rankings.select("dt", "customer_id", "ranking_id", *columns, F.explode("impressions").alias("shown"))
    return rows.select("*", F.col("shown.item_id").alias("item_id"), F.col("shown.is_order").alias("is_order"))


def training_rows(
    rankings: DataFrame,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    cold_start: str = "zeros",
    label_type: str = "int",
) -> DataFrame:
    """Turn ``rankings_with_history`` into the training rows, one per shown item.

    ``cold_start="zeros"`` gives items without a history K zeros; ``"null"`` gives them null
    arrays. ``label_type="int"`` encodes the label 1/0; ``"boolean"`` keeps it.
    """
    if cold_start not in ("zeros", "null"):
        raise ValueError(f"cold_start must be 'zeros' or 'null', got {cold_start!r}")
    if label_type not in ("int", "boolean"):
        raise ValueError(f"label_type must be 'int' or 'boolean', got {label_type!r}")
    items, types = padded_sequences(F.col("recent_actions"), max_actions)
    if cold_start == "null":
        known = F.col("recent_actions").isNotNull()
        items, types = F.when(known, items), F.when(known, types)
    padded = rankings.withColumns({"action_items": items, "action_types": types})
    label = F.col("is_order")
    return shown_items(padded, "action_items", "action_types").select(
        "dt",
        "customer_id",
        "ranking_id",
        F.col("item_id").alias("impression_item"),
        (encode_label(label) if label_type == "int" else label).alias("is_order"),
        "action_items",
        "action_types",
    )


def items_with_history(rankings: DataFrame) -> DataFrame:
    """Turn ``rankings_with_history`` into shown items with unpadded histories."""
    return shown_items(rankings, "recent_actions").select(
        "dt", "ranking_id", "customer_id", "item_id", "is_order", "recent_actions"
    )


def to_compact(training: DataFrame) -> DataFrame:
    """Sparse storage: drop the zero padding and keep the real length.

    Only type 0 marks padding, so an item 0 with a non-zero type stays.
    """
    n = real_length(F.col("action_types"))
    return training.select(
        "dt",
        "customer_id",
        "ranking_id",
        "impression_item",
        "is_order",
        F.slice("action_items", 1, n).alias("action_items"),
        F.slice("action_types", 1, n).alias("action_types"),
        n.alias("history_len"),
    )


def compact_rows(rankings: DataFrame) -> DataFrame:
    """Turn ``rankings_with_history`` into the rows of ``to_compact``.

    No padding is built. Each history is split into its two arrays once per ranking, not
    once per shown item.
    """
    history = F.col("recent_actions")
    sequences = {
        "action_items": F.coalesce(history["item_id"], F.array().cast("array<bigint>")),
        "action_types": F.coalesce(history["action_type"], F.array().cast("array<int>")),
        "history_len": sequence_length(history),
    }
    return shown_items(rankings.withColumns(sequences), *sequences).select(
        "dt",
        "customer_id",
        "ranking_id",
        F.col("item_id").alias("impression_item"),
        encode_label(F.col("is_order")).alias("is_order"),
        *sequences,
    )


def from_compact(compact: DataFrame, max_actions: int = DEFAULT_MAX_ACTIONS) -> DataFrame:
    """Expand compact rows back to fixed-length zero-padded arrays."""
    n = F.coalesce(F.col("history_len"), F.size("action_types"))
    zero_item = F.lit(0).cast("bigint")
    zero_type = F.lit(0).cast("int")
    return compact.select(
        "dt",
        "customer_id",
        "ranking_id",
        "impression_item",
        "is_order",
        F.concat("action_items", F.array_repeat(zero_item, F.lit(max_actions) - n)).alias(
            "action_items"
        ),
        F.concat("action_types", F.array_repeat(zero_type, F.lit(max_actions) - n)).alias(
            "action_types"
        ),
    )


def delta_encode(anchors: DataFrame, histories: DataFrame) -> DataFrame:
    """Per anchor, only the history entries dated on or after the customer's previous anchor day.

    ``histories`` carries ``recent_actions`` with ``timestamp``. The previous
    anchor day comes from a window over each customer's anchor days, which
    are bounded by the calendar. Anchors without history get empty deltas.
    """
    prev = F.lag("dt").over(Window.partitionBy("customer_id").orderBy("dt"))
    with_prev = anchors.select("customer_id", "dt").withColumn("prev_dt", prev)
    joined = with_prev.join(histories.hint("shuffle_merge"), ["customer_id", "dt"], "left")
    since = F.col("prev_dt").cast("date").cast("timestamp_ntz")
    entries = F.filter(
        F.coalesce(
            F.col("recent_actions"), F.array().cast(histories.schema["recent_actions"].dataType)
        ),
        lambda e: since.isNull() | (e["timestamp"] >= since),
    )
    return joined.select(
        "customer_id",
        "dt",
        "prev_dt",
        entries["timestamp"].alias("delta_times"),
        entries["item_id"].alias("delta_items"),
        entries["action_type"].alias("delta_types"),
    )


def delta_entries(deltas: DataFrame) -> DataFrame:
    """Explode delta-encoded histories back into action rows (customer, time, type, item)."""
    entry = F.arrays_zip("delta_times", "delta_items", "delta_types")
    return deltas.select("customer_id", F.explode(entry).alias("e")).select(
        "customer_id",
        F.col("e.delta_times").alias("timestamp"),
        F.col("e.delta_types").alias("action_type"),
        F.col("e.delta_items").alias("item_id"),
    )
