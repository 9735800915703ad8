"""Customer histories: the latest K valid actions before a day.

Two shapes are built here.

*Snapshot* histories use one cutoff day D for every customer. They are a
window filter, a per-customer top-K and an ordered collect.

*Point-in-time* histories use a different cutoff per anchor, an anchor being a
(customer, impression day) pair. A range join of anchors to actions would pair
every anchor of a customer with every one of its actions, which explodes for
very active accounts. Instead:

1. Keep the K newest actions per (customer, calendar day). Window bounds fall on
   midnights, so nothing any window needs is lost.
2. Number the kept actions of each customer from the oldest (``pos``) with a
   running sum over daily counts, a per-customer table bounded by the calendar
   rather than by activity.
3. Pack the actions into overlapping blocks of 2K positions keyed by
   ``(customer, block)``; block b holds positions ``(b-1)K+1 .. (b+1)K``.
4. Locate each anchor in that numbering: ``hi`` is the count of kept actions
   before its day and ``lo`` the count before its lookback bound, found by an
   as-of pass over the same calendar table. Its history is positions
   ``max(lo, hi-K)+1 .. hi``, which always lie inside block ``(hi-1) div K``.

Every shuffle is keyed by (customer, day), (customer, block) or (customer,
anchor day), so no task ever receives all of one customer's actions, and each
anchor joins exactly one block of at most 2K entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq.functions.sequences import recency_order, to_history_pairs
from actseq.functions.time import literal_day_start
from actseq.schemas import DEFAULT_LOOKBACK_DAYS, DEFAULT_MAX_ACTIONS

ACTION_KEYS = ["customer_id", "timestamp", "action_type", "item_id"]


# ---------------------------------------------------------------------------
# Window filters


def lookback_filter(actions: DataFrame, day: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS):
    """Actions at or after midnight of ``day`` minus ``lookback_days``; no upper bound."""
    return actions.filter(F.col("timestamp") >= literal_day_start(day, lookback_days))


def strict_cutoff(actions: DataFrame, day: str) -> DataFrame:
    """Leak guard: actions strictly before midnight of ``day``."""
    return actions.filter(F.col("timestamp") < literal_day_start(day))


def history_window(
    actions: DataFrame,
    day: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    strict: bool = True,
) -> DataFrame:
    """Actions in ``[day - L, day)``, or ``[day - L, +inf)`` when ``strict`` is false."""
    out = lookback_filter(actions, day, lookback_days)
    return strict_cutoff(out, day) if strict else out


# ---------------------------------------------------------------------------
# Per-customer ranking


def salt_column(salts: int) -> Column:
    """A task-retry-safe salt in ``[0, salts)`` derived from the row's content."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in ACTION_KEYS]), F.lit(salts))


def day_limited(actions: DataFrame, max_actions: int, salts: int) -> DataFrame:
    """Per (customer, day) the ``max_actions`` newest rows, with ``r`` = rank in the day.

    With ``salts > 1`` a first top-K runs per (customer, day, salt), so even one
    customer-day holding a large share of all rows is spread over many tasks
    before the final per-day ranking sees at most ``salts * K`` rows.
    """
    # Stated explicitly so that every consumer of these rows plans the same
    # subtree and the shuffle below is computed once and reused.
    a = actions.withColumn("day", F.to_date("timestamp")).filter(F.col("day").isNotNull())
    if salts > 1:
        w_salt = Window.partitionBy("customer_id", "day", salt_column(salts)).orderBy(
            *recency_order()
        )
        a = (
            a.withColumn("_r", F.row_number().over(w_salt))
            .filter(F.col("_r") <= max_actions)
            .drop("_r")
        )
    w_day = Window.partitionBy("customer_id", "day").orderBy(*recency_order())
    return a.withColumn("r", F.row_number().over(w_day)).filter(F.col("r") <= max_actions)


def recency_rank(actions: DataFrame) -> DataFrame:
    """Number each customer's actions 1, 2, ... newest first.

    The rank is the number of the customer's actions in later hours plus the rank within
    the hour, so the sort runs per (customer, hour) and the running sum per customer runs
    over hourly counts only.
    """
    hour = ["customer_id", "day", "hour"]
    a = actions.withColumn("day", F.to_date("timestamp")).withColumn("hour", F.hour("timestamp"))
    ranked = a.withColumn("r", F.row_number().over(Window.partitionBy(*hour).orderBy(*recency_order())))
    hourly = a.groupBy(*hour).agg(F.count(F.lit(1)).alias("n"))
    w_later = Window.partitionBy("customer_id").orderBy(F.col("day").desc(), F.col("hour").desc())
    later = F.sum("n").over(w_later.rowsBetween(Window.unboundedPreceding, -1))
    hourly = hourly.select(*hour, F.coalesce(later, F.lit(0)).alias("later"))
    return ranked.join(hourly, hour).select(
        "customer_id",
        "timestamp",
        "item_id",
        "action_type",
        (F.col("later") + F.col("r")).cast("int").alias("rank"),
    )


def newest_actions(actions: DataFrame, max_actions: int = DEFAULT_MAX_ACTIONS) -> DataFrame:
    """Each customer's ``max_actions`` newest actions with their rank, by one window per customer.

    For tables in which no customer holds more actions than a task can sort.
    """
    newest = Window.partitionBy("customer_id").orderBy(*recency_order())
    ranked = actions.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= max_actions)
    return ranked.select("customer_id", "timestamp", "item_id", "action_type", "rank")


def busy_customers(actions: DataFrame, share: float = 0.01) -> list[int]:
    """Every customer with ``share`` of all actions or more, and perhaps a few just below it.

    One pass with a frequent-items sketch, whose counts are off by far less than the share.
    At most ``1 / share`` customers can be that busy, so the list is bounded.
    """
    most = int(1.1 / share) + 1
    found, total = actions.agg(F.expr(f"approx_top_k(customer_id, {most}, {100 * most})"), F.count(F.lit(1))).first()
    return sorted(row["item"] for row in found or [] if row["count"] >= share * total)


def top_k_actions(actions: DataFrame, max_actions: int = DEFAULT_MAX_ACTIONS, salts: int = 16) -> DataFrame:
    """Each customer's ``max_actions`` newest actions with their rank.

    Only busy customers, found beforehand, take the longer way that shares one customer's
    actions among many tasks; the others are ranked by one window after one shuffle.
    """
    busy = busy_customers(actions)
    if not busy:
        return newest_actions(actions, max_actions)
    is_busy = F.col("customer_id").isin(busy)
    others = newest_actions(actions.where(~is_busy), max_actions)
    return others.union(top_k_actions_salted(actions.where(is_busy), max_actions, salts))


def top_k_actions_salted(
    actions: DataFrame, max_actions: int = DEFAULT_MAX_ACTIONS, salts: int = 16
) -> DataFrame:
    """The newest actions per customer, with no task holding all of one customer's actions.

    Rows are first cut to the K newest per (customer, day[, salt]); the rank is then
    the count of kept actions on later days plus the rank within the day, and
    days whose later count already reaches K are dropped.
    """
    if salts < 1:
        raise ValueError("salts must be >= 1")
    kept = day_limited(actions, max_actions, salts)
    daily = kept.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    w_later = Window.partitionBy("customer_id").orderBy(F.col("day").desc())
    daily = (
        daily.withColumn(
            "later", F.sum("n").over(w_later.rowsBetween(Window.unboundedPreceding, -1))
        )
        .select("customer_id", "day", F.coalesce("later", F.lit(0)).alias("later"))
        .filter(F.col("later") < max_actions)
    )
    return (
        kept.join(daily, ["customer_id", "day"])
        .select(
            "customer_id",
            "timestamp",
            "item_id",
            "action_type",
            (F.col("later") + F.col("r")).cast("int").alias("rank"),
        )
        .filter(F.col("rank") <= max_actions)
    )


def collect_history(ranked: DataFrame) -> DataFrame:
    """One ordered list of ``(item_id, action_type)`` per customer, by rank ascending.

    Groups hold at most K rows, so the collected arrays are bounded.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "item_id", "action_type"))
    )
    return ranked.groupBy("customer_id").agg(
        to_history_pairs(entries).alias("recent_actions")
    )


def recent_history(
    actions: DataFrame,
    day: str,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    strict: bool = True,
    salts: int = 16,
) -> DataFrame:
    """Snapshot: per customer, the K newest actions of ``[day - L, day)``, unpadded.

    ``strict=False`` drops the upper bound (the legacy leak). ``salts`` spreads a busy
    customer's actions of one day over that many tasks.
    """
    window = history_window(actions, day, lookback_days, strict)
    return collect_history(top_k_actions(window, max_actions, salts))


# ---------------------------------------------------------------------------
# Point-in-time histories


def _calendar_cum(daily: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Add ``cum``, the running count of actions up to and including each day.

    With ``customers``, only those customers are kept. The filter refers to
    ``cum`` so that the optimizer keeps it above the running sum, where each
    customer has one row per day; pushed further down it would meet the action
    rows and, without a broadcast, shuffle them by customer alone.
    """
    w_cum = Window.partitionBy("customer_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    calendar = daily.withColumn("cum", F.sum("n").over(w_cum))
    if customers is None:
        return calendar
    keep = customers.select(F.col("customer_id").alias("_c"))
    return calendar.join(
        keep, (calendar["customer_id"] == keep["_c"]) & (calendar["cum"] > 0), "left_semi"
    )


def history_index(
    actions: DataFrame,
    customers: DataFrame | None,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    salts: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """The action side of point-in-time lookups, independent of any anchor day.

    Returns ``(calendar, blocks)``. ``calendar`` has one row per (customer, day)
    with ``cum``, the kept actions up to and including that day. ``blocks`` has
    one row per (customer, block) with ``entries``, the kept actions numbered
    ``(block-1)K+1 .. (block+1)K`` sorted by ``pos``. Only customers in
    ``customers`` are indexed, all of them when it is ``None``. Both tables can
    be written once and reused by many anchor batches.
    """
    K = max_actions
    kept = day_limited(
        actions.select("customer_id", "timestamp", "action_type", "item_id"), K, salts
    )
    daily = kept.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    calendar = _calendar_cum(daily, customers)
    numbered = kept.join(
        calendar.select("customer_id", "day", "cum"), ["customer_id", "day"]
    ).withColumn("pos", F.col("cum") - F.col("r") + 1)
    block = F.floor((F.col("pos") - 1) / K)
    entry = F.struct("pos", "timestamp", "action_type", "item_id").alias("e")
    blocks = (
        numbered.select("customer_id", F.explode(F.array(block, block + 1)).alias("block"), entry)
        .groupBy("customer_id", "block")
        .agg(F.sort_array(F.collect_list("e")).alias("entries"))
    )
    return calendar.select("customer_id", "day", "cum"), blocks


def anchor_bounds(
    anchors: DataFrame, calendar: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Per anchor: ``hi`` actions before its day, ``lo`` before its lookback bound, ``total``.

    An as-of lookup done as one ordered pass per customer over the union of the
    calendar and two probe rows per anchor; probes sort before calendar rows of
    the same day, so they see only earlier days. The pass per customer covers
    calendar days and anchor days only, never individual actions.
    """
    a_day = F.col("dt").try_cast("date")

    def probe_cols(key: Column, side: str) -> list[Column]:
        return [
            F.col("customer_id"),
            key.alias("key"),
            F.lit(0).alias("kind"),
            F.lit(None).cast("bigint").alias("cum"),
            F.col("dt"),
            F.lit(side).alias("side"),
        ]

    hi = anchors.select(*probe_cols(a_day, "hi"))
    lo = anchors.select(*probe_cols(F.date_sub(a_day, lookback_days), "lo"))
    cal = calendar.select(
        "customer_id",
        F.col("day").alias("key"),
        F.lit(1).alias("kind"),
        F.col("cum").cast("bigint"),
        F.lit(None).cast("string").alias("dt"),
        F.lit(None).cast("string").alias("side"),
    )
    w = Window.partitionBy("customer_id").orderBy("key", "kind")
    probed = (
        hi.unionByName(lo)
        .unionByName(cal)
        .withColumn(
            "prior",
            F.last("cum", ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn(
            "total",
            F.max("cum").over(Window.partitionBy("customer_id")),
        )
        .filter(F.col("kind") == 0)
    )
    zero = F.lit(0).cast("bigint")
    return probed.groupBy("customer_id", "dt").agg(
        F.coalesce(F.max(F.when(F.col("side") == "hi", F.col("prior"))), zero).alias("hi"),
        F.coalesce(F.max(F.when(F.col("side") == "lo", F.col("prior"))), zero).alias("lo"),
        F.coalesce(F.max("total"), zero).alias("total"),
    )


def histories_from_index(
    anchors: DataFrame,
    calendar: DataFrame,
    blocks: DataFrame,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    with_times: bool = False,
) -> DataFrame:
    """Look anchors up in a ``history_index``; one row per anchor with history."""
    K = max_actions
    bounds = (
        anchor_bounds(anchors.select("customer_id", "dt"), calendar, lookback_days)
        .filter(F.col("hi") > F.col("lo"))
        .withColumn("start", F.greatest(F.col("lo"), F.col("hi") - K))
        .withColumn("block", F.floor((F.col("hi") - 1) / K))
    )
    # Blocks carry arrays of up to 2K entries that size estimates do not see,
    # so the join is never planned as a broadcast of the blocks.
    joined = bounds.join(blocks.hint("shuffle_merge"), ["customer_id", "block"])
    first = F.element_at("entries", 1)["pos"]
    picked = F.reverse(
        F.slice(
            "entries",
            (F.col("start") - first + 2).cast("int"),
            (F.col("hi") - F.col("start")).cast("int"),
        )
    )
    return joined.select(
        "customer_id", "dt", to_history_pairs(picked, with_time=with_times).alias("recent_actions")
    )


def point_in_time_history(
    actions: DataFrame,
    anchors: DataFrame,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    salts: int = 1,
    with_times: bool = False,
) -> DataFrame:
    """Per anchor, the K newest actions in ``[midnight(dt) - L days, midnight(dt))``.

    ``actions`` needs ``customer_id, item_id, timestamp, action_type``; ``anchors``
    needs distinct ``customer_id, dt``. Returns ``customer_id, dt, recent_actions``
    (newest first, unpadded) for anchors with at least one action in their
    window; ``with_times`` adds each entry's ``timestamp``.
    """
    anchors = anchors.select("customer_id", "dt")
    customers = anchors.select("customer_id").distinct()
    calendar, blocks = history_index(actions, customers, max_actions, salts)
    return histories_from_index(
        anchors, calendar, blocks, max_actions, lookback_days, with_times
    )


def window_counts(
    actions: DataFrame, anchors: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Exact action counts per anchor, without pairing anchors with actions.

    Returns ``customer_id, dt`` with ``in_window`` (actions in
    ``[midnight(dt) - L, midnight(dt))``), ``at_or_after`` (actions at or after
    midnight of dt) and ``total``. Counts come from daily totals and the same
    as-of pass as the histories.
    """
    daily = (
        actions.withColumn("day", F.to_date("timestamp"))
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    calendar = _calendar_cum(daily, anchors.select("customer_id").distinct())
    bounds = anchor_bounds(anchors.select("customer_id", "dt"), calendar, lookback_days)
    return bounds.select(
        "customer_id",
        "dt",
        (F.col("hi") - F.col("lo")).alias("in_window"),
        (F.col("total") - F.col("hi")).alias("at_or_after"),
        "total",
    )
