"""How well the shown carousels sell: which rankings led to orders, and how high bought items stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.functions.time import parse_datetime_text, strict_date
from actseq.operators.history import window_counts
from actseq.operators.impressions import flatten_impressions


def order_attribution(impressions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each ordered line with the rankings that last showed its product to the customer.

    One row per line with a customer, a product and a valid time. ``shown_dt`` is the latest
    day up to the order's on which the customer was shown the product, and ``ranking_ids``
    lists the rankings that did so then. The day is found by one ordered pass over the
    distinct days of each customer and product, so no order meets every showing.
    """
    key = ["customer_id", "item_id"]
    lines = orders.select("customer_id", F.col("config_id").alias("item_id"), parse_datetime_text("occurred_at").alias("order_time"))
    lines = lines.where("customer_id is not null and item_id is not null and order_time is not null")
    lines = lines.withColumn("day", F.to_date("order_time"))
    shown = flatten_impressions(impressions).withColumn("shown_day", strict_date("dt"))
    shown = shown.where("customer_id is not null and item_id is not null and shown_day is not null")
    shown = shown.groupBy(*key, "shown_day").agg(F.array_sort(F.collect_set("ranking_id")).alias("ranking_ids"))
    days = shown.select(*key, F.col("shown_day").alias("day"), "shown_day")
    asked = lines.select(*key, "day").distinct().withColumn("shown_day", F.lit(None).cast("date"))
    so_far = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = days.withColumn("asked", F.lit(False)).union(asked.withColumn("asked", F.lit(True)))
    found = found.withColumn("shown_day", F.max("shown_day").over(so_far)).where("asked").select(*key, "day", "shown_day")
    credited = found.join(shown, [*key, "shown_day"], "left")
    return lines.join(credited, [*key, "day"], "left").select(
        *key,
        "order_time",
        F.col("shown_day").cast("string").alias("shown_dt"),
        F.coalesce("ranking_ids", F.array().cast("array<string>")).alias("ranking_ids"),
        F.datediff("day", "shown_day").alias("days_to_order"),
    )


def _gain(place: Column) -> Column:
    return 1 / F.log2(place + 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def carousel_order_quality(
    actions: DataFrame, impressions: DataFrame, lookback_days: int = S.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Per impression day, how near the top bought items stood, and would stand by popularity.

    The quality of an order is its discounted gain, the sum of 1 / log2(place + 1) over bought
    items, as a share of the best possible. An item's popularity is the number of actions on
    it in the ``lookback_days`` before the day, from running sums of daily counts per item.
    """
    bought = F.filter("impressions", lambda shown: shown["is_order"])
    rankings = impressions.where(F.size(bought) > 0).withColumn("ranking", F.monotonically_increasing_id())
    shown = rankings.select("dt", "ranking", F.size(bought).alias("n"), F.posexplode("impressions").alias("place", "shown"))
    shown = shown.select("dt", "ranking", "n", "place", F.col("shown.item_id").alias("item_id"), F.coalesce("shown.is_order", F.lit(False)).alias("bought"))
    # The counts per window are made for customers; here, items take their place.
    asked = shown.where(F.col("item_id").isNotNull() & strict_date("dt").isNotNull()).select(F.col("item_id").alias("customer_id"), "dt").distinct()
    counts = window_counts(actions.select(F.col("item_id").alias("customer_id"), "timestamp"), asked, lookback_days)
    counts = counts.select(F.col("customer_id").alias("item_id"), "dt", F.col("in_window").alias("popularity"))
    placed = shown.join(counts, ["item_id", "dt"], "left").withColumn("behind", -F.coalesce("popularity", F.lit(0)))
    popular = F.sort_array(F.collect_list(F.struct("behind", "place", "bought")))
    gain = F.sum(F.when(F.col("bought"), _gain(F.col("place") + 1)))
    quality = placed.groupBy("dt", "ranking", "n").agg(gain.alias("gain"), popular.alias("popular"))
    popular_gain = _total(F.transform("popular", lambda x, i: F.when(x["bought"], _gain(i + 1)).otherwise(0.0)))
    best = _total(F.transform(F.sequence(F.lit(1), F.col("n")), _gain))
    return quality.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rankings"),
        F.avg(F.col("gain") / best).alias("shown_quality"),
        F.avg(popular_gain / best).alias("popular_quality"),
    )
