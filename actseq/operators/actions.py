"""The unified action log: clicks, cart adds and ordered lines as one typed table.

Inputs are raw tables already typed by ``actseq.sources.raw.enforce_schema``.
Every step is a projection, a filter or a ``UNION ALL``, so the whole log is one
pipelined scan per source with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.functions.time import parse_datetime_text, parse_day

def _normalized(
    customer: Column, item: Column, ts: Column, day: Column, raw_time: Column, raw_day: Column, keep_raw: bool
) -> list[Column]:
    cols = [
        customer.cast("bigint").alias("customer_id"),
        item.cast("bigint").alias("item_id"),
        ts.alias("timestamp"),
        day.cast("string").alias("dt"),
    ]
    if keep_raw:
        cols.append(raw_time.isNotNull().alias("raw_time_present"))
        cols.append(raw_day.cast("string").alias("raw_day"))
    return cols


def normalize_clicks(clicks: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Clicks as action columns; every row kept. ``timestamp`` is ``click_time``."""
    return clicks.select(
        *_normalized(
            F.col("customer_id"),
            F.col("item_id"),
            F.col("click_time").cast("timestamp_ntz"),
            F.col("dt"),
            F.col("click_time"),
            F.col("dt"),
            keep_raw,
        )
    )


def normalize_carts(carts: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Cart adds as action columns; ``config_id`` is the item, ``simple_id`` is dropped."""
    return carts.select(
        *_normalized(
            F.col("customer_id"),
            F.col("config_id"),
            F.col("occurred_at").cast("timestamp_ntz"),
            F.col("dt"),
            F.col("occurred_at"),
            F.col("dt"),
            keep_raw,
        )
    )


def normalize_orders(orders: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Ordered lines as action columns.

    ``occurred_at`` text is parsed strictly (``YYYY-MM-DD HH:MM:SS``, ``T`` allowed,
    optional fraction); ``order_date`` is parsed as a day and printed back, null
    when it is not a date.
    """
    return orders.select(
        *_normalized(
            F.col("customer_id"),
            F.col("config_id"),
            parse_datetime_text(F.col("occurred_at")),
            parse_day(F.col("order_date")),
            F.col("occurred_at"),
            F.col("order_date"),
            keep_raw,
        )
    )


def tag_action_types(
    clicks: DataFrame, carts: DataFrame, orders: DataFrame, keep_raw: bool = False
) -> DataFrame:
    """All normalized raw action rows, tagged 1 click, 2 cart add, 3 order; nothing dropped."""
    parts = [
        normalize_clicks(clicks, keep_raw).withColumn("action_type", F.lit(S.CLICK)),
        normalize_carts(carts, keep_raw).withColumn("action_type", F.lit(S.CART_ADD)),
        normalize_orders(orders, keep_raw).withColumn("action_type", F.lit(S.ORDER)),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cols = [*S.ACTION_COLUMNS] + (["raw_time_present", "raw_day"] if keep_raw else [])
    return out.select(*cols)


def is_valid_action() -> Column:
    """A usable action has a customer, an item (0 included) and a time."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def invalid_reason() -> Column:
    """First reason that applies to a tagged row carrying ``raw_time_present``; null if valid."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("item_id").isNull(), F.lit("null_item"))
        .when(~F.col("raw_time_present"), F.lit("null_time"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
    )


def dropped_counts() -> list[Column]:
    """Aggregates over tagged actions: the invalid rows of each source."""

    def dropped(code: int) -> Column:
        return F.sum(F.when(~is_valid_action() & (F.col("action_type") == code), 1).otherwise(0))

    return [
        dropped(S.CLICK).alias("dropped_clicks"),
        dropped(S.CART_ADD).alias("dropped_cart_adds"),
        dropped(S.ORDER).alias("dropped_orders"),
    ]


def unify_actions(
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    observation: Observation | None = None,
) -> DataFrame:
    """The valid action log: one row per valid raw row, repeats kept.

    With an ``Observation``, the rows dropped per source are counted during the
    same pass that produces the log (``dropped_clicks``, ``dropped_cart_adds``,
    ``dropped_orders``), available once the caller's action has run. Observing
    keeps later filters above the metrics node, so pass day ranges to the scans
    instead of filtering the observed log.
    """
    tagged = tag_action_types(clicks, carts, orders)
    if observation is not None:
        tagged = tagged.observe(observation, *dropped_counts())
    return tagged.filter(is_valid_action())


SOURCE_NAMES = {S.CLICK: S.CLICKS, S.CART_ADD: S.CARTS, S.ORDER: S.ORDERS}


def source_name(action_type: Column) -> Column:
    """Raw table name of an action type code."""
    out = None
    for code, name in SOURCE_NAMES.items():
        out = (F.when if out is None else out.when)(action_type == code, F.lit(name))
    return out


def invalid_action_report(clicks: DataFrame, carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Invalid raw action rows per source table and first failing reason.

    One aggregation over the three scans (a few dozen groups), so it costs one
    scan of each table and a tiny shuffle.
    """
    tagged = tag_action_types(clicks, carts, orders, keep_raw=True)
    return (
        tagged.select(F.col("action_type"), invalid_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("action_type", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(source_name(F.col("action_type")).alias("source"), "reason", "rows")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named as the raw tables. Tests run
# it next to the Spark operators as an independent statement of the result.

# Order time text accepted by the strict parser, as a DuckDB expression.
ORDER_TIME_SQL = (
    r"CASE WHEN regexp_full_match(occurred_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')"
    r" THEN try_cast(replace(occurred_at, 'T', ' ') AS TIMESTAMP) END"
)
ORDER_DAY_SQL = (
    r"CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')"
    r" THEN strftime(try_cast(order_date AS DATE), '%Y-%m-%d') END"
)

TAGGED_ACTIONS_SQL = f"""
SELECT customer_id, item_id, click_time AS timestamp, dt, 1 AS action_type FROM click_events
UNION ALL
SELECT customer_id, config_id, occurred_at, dt, 2 FROM cart_adds
UNION ALL
SELECT customer_id, config_id, {ORDER_TIME_SQL}, {ORDER_DAY_SQL}, 3 FROM order_items
"""

ACTION_LOG_SQL = f"""
SELECT * FROM ({TAGGED_ACTIONS_SQL})
WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND timestamp IS NOT NULL
"""

NORMALIZED_CLICKS_SQL = (
    "SELECT customer_id, item_id, click_time AS timestamp, dt FROM click_events"
)
NORMALIZED_CARTS_SQL = (
    "SELECT customer_id, config_id AS item_id, occurred_at AS timestamp, dt FROM cart_adds"
)
NORMALIZED_ORDERS_SQL = (
    f"SELECT customer_id, config_id AS item_id, {ORDER_TIME_SQL} AS timestamp,"
    f" {ORDER_DAY_SQL} AS dt FROM order_items"
)

INVALID_ACTIONS_SQL = f"""
WITH t AS (
  SELECT 'click_events' AS source, customer_id, item_id, click_time IS NOT NULL AS raw_time,
         click_time AS ts FROM click_events
  UNION ALL
  SELECT 'cart_adds', customer_id, config_id, occurred_at IS NOT NULL, occurred_at FROM cart_adds
  UNION ALL
  SELECT 'order_items', customer_id, config_id, occurred_at IS NOT NULL, {ORDER_TIME_SQL}
  FROM order_items
), r AS (
  SELECT source, CASE WHEN customer_id IS NULL THEN 'null_customer'
                      WHEN item_id IS NULL THEN 'null_item'
                      WHEN NOT raw_time THEN 'null_time'
                      WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM t
)
SELECT source, reason, count(*)::BIGINT AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""
