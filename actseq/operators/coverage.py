"""Checks of the training set against other tables: the product catalogue and the order log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.functions.time import parse_datetime_text, strict_date
from actseq.operators.history import anchor_bounds, day_limited
from actseq.operators.impressions import anchor_keys, flatten_impressions


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def unknown_prefix_counts(
    actions: DataFrame, known_items: DataFrame, max_actions: int, salts: int
) -> tuple[DataFrame, DataFrame]:
    """The calendar of each customer, and how many of its first ``pos`` actions are of unknown items.

    Actions are numbered from the oldest, with at most ``max_actions`` of a day. The counts
    run over a day's actions and over days, never over all actions of a customer.
    """
    known = known_items.distinct().withColumn("known", F.lit(True))
    marked = actions.join(known, "item_id", "left").withColumn("unknown", F.col("known").isNull().cast("int"))
    kept = day_limited(marked.drop("known", "dt"), max_actions, salts)
    older = Window.partitionBy("customer_id", "day").orderBy(F.col("r").desc())
    kept = kept.withColumn("so_far", F.sum("unknown").over(older.rowsBetween(Window.unboundedPreceding, 0)))
    daily = kept.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("unknown").alias("unknown_n"))
    days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    calendar = daily.select(
        "customer_id", "day", F.sum("n").over(days).alias("cum"), (F.sum("unknown_n").over(days) - F.col("unknown_n")).alias("before")
    )
    prefix = kept.join(calendar, ["customer_id", "day"]).select(
        "customer_id", (F.col("cum") - F.col("r") + 1).alias("pos"), (F.col("before") + F.col("so_far")).alias("unknown")
    )
    return calendar.select("customer_id", "day", "cum"), prefix


def item_coverage(
    actions: DataFrame,
    impressions: DataFrame,
    catalogue: DataFrame,
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
    salts: int = 1,
) -> DataFrame:
    """Per impression day: shown items and history items, and those that the catalogue lacks.

    A history is the actions numbered ``start + 1`` to ``hi`` of its customer, so its unknown
    items are the difference of two prefix counts, found by one equi-join. No history is
    built. Each customer's history counts once a day; a null item is unknown.
    """
    items = catalogue.select(F.col("config_id").alias("item_id")).where("item_id is not null")
    calendar, prefix = unknown_prefix_counts(actions, items, max_actions, salts)
    bounds = anchor_bounds(anchor_keys(impressions), calendar, lookback_days)
    start = F.greatest("lo", F.col("hi") - max_actions)
    ends = F.array(F.struct(F.col("hi").alias("pos"), F.lit(1).alias("sign")), F.struct(start.alias("pos"), F.lit(-1).alias("sign")))
    ends = bounds.select("customer_id", "dt", F.inline(ends))
    histories = ends.join(prefix.hint("shuffle_merge"), ["customer_id", "pos"], "left").groupBy("dt").agg(
        _total(F.col("sign") * F.col("pos")).alias("history_items"),
        _total(F.col("sign") * F.col("unknown")).alias("unknown_history_items"),
    )
    known = items.distinct().withColumn("known", F.lit(True))
    shown = flatten_impressions(impressions).groupBy("dt", "item_id").agg(F.count(F.lit(1)).alias("n")).join(known, "item_id", "left")
    shown = shown.groupBy("dt").agg(
        _total("n").alias("shown_items"), _total(F.when(F.col("known").isNull(), F.col("n"))).alias("unknown_shown_items")
    )
    zero = F.lit(0).cast("bigint")
    return shown.join(histories, "dt", "left").select(
        "dt",
        "shown_items",
        "unknown_shown_items",
        F.coalesce("history_items", zero).alias("history_items"),
        F.coalesce("unknown_history_items", zero).alias("unknown_history_items"),
    )


def label_order_audit(impressions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per impression day: shown items, labelled ones, labels that an order confirms, and orders without a label.

    A shown item counts as bought if the customer ordered it at or after midnight of the day.
    Whether there is such an order follows from the latest one, so an equi-join suffices.
    Both sides are counted up before they meet.
    """
    ordered = orders.select("customer_id", F.col("config_id").alias("item_id"), parse_datetime_text("occurred_at").alias("time"))
    latest = ordered.groupBy("customer_id", "item_id").agg(F.max("time").alias("latest"))
    labelled = F.count_if(F.coalesce("is_order", F.lit(False)))
    shown = flatten_impressions(impressions).groupBy("dt", "customer_id", "item_id").agg(F.count(F.lit(1)).alias("n"), labelled.alias("labelled"))
    bought = F.coalesce(F.col("latest") >= strict_date("dt").cast("timestamp_ntz"), F.lit(False))
    return (
        shown.join(latest, ["customer_id", "item_id"], "left")
        .groupBy("dt")
        .agg(
            _total("n").alias("shown_items"),
            _total("labelled").alias("labelled"),
            _total(F.when(bought, F.col("labelled"))).alias("confirmed"),
            _total(F.when(bought, F.col("n") - F.col("labelled"))).alias("missed"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named as the raw tables.

LABEL_ORDERS_SQL = r"""
WITH shown AS (
  SELECT dt, customer_id, e.item_id AS item_id, coalesce(e.is_order, false) AS labelled
  FROM (SELECT dt, customer_id, unnest(impressions) AS e FROM impression_rankings)
), orders AS (
  SELECT customer_id, config_id, CASE
    WHEN regexp_full_match(occurred_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    THEN try_cast(replace(occurred_at, 'T', ' ') AS TIMESTAMP) END AS at
  FROM order_items
), judged AS (
  SELECT dt, labelled, EXISTS (
    SELECT 1 FROM orders o WHERE o.customer_id = s.customer_id AND o.config_id = s.item_id
    AND o.at >= CAST(try_cast(s.dt AS DATE) AS TIMESTAMP)) AS bought
  FROM shown s
)
SELECT dt, count(*) AS shown_items, count_if(labelled)::BIGINT AS labelled,
       count_if(labelled AND bought)::BIGINT AS confirmed, count_if(bought AND NOT labelled)::BIGINT AS missed
FROM judged GROUP BY dt
"""
