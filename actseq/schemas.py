"""Declared schemas, column names and constants shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Action type codes written into the sequences; 0 marks padding only.
PAD = 0
CLICK = 1
CART_ADD = 2
ORDER = 3
ACTION_TYPES = {"click": CLICK, "cart_add": CART_ADD, "order": ORDER}

DEFAULT_MAX_ACTIONS = 1000  # K: history length, also the padded array length
DEFAULT_LOOKBACK_DAYS = 365  # L: days before the impression day that count
DEFAULT_SLACK_DAYS = 3  # S: how many days late an action may land in its partition

# Raw table names, as the tables are called on disk.
IMPRESSIONS = "impression_rankings"
CLICKS = "click_events"
CARTS = "cart_adds"
ORDERS = "order_items"
ACTION_TABLES = (CLICKS, CARTS, ORDERS)
RAW_TABLES = (IMPRESSIONS, CLICKS, CARTS, ORDERS)
CATALOGUE = "product_catalogue"

IMPRESSION_ELEMENT = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("is_order", T.BooleanType()),
    ]
)

# Declared input schemas. order_items.occurred_at stays text here: it is a
# date-time string that the normalizer parses strictly.
DECLARED = {
    IMPRESSIONS: T.StructType(
        [
            T.StructField("dt", T.StringType()),
            T.StructField("ranking_id", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("impressions", T.ArrayType(IMPRESSION_ELEMENT)),
        ]
    ),
    CLICKS: T.StructType(
        [
            T.StructField("dt", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("click_time", T.TimestampNTZType()),
        ]
    ),
    CARTS: T.StructType(
        [
            T.StructField("dt", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("config_id", T.LongType()),
            T.StructField("simple_id", T.LongType()),
            T.StructField("occurred_at", T.TimestampNTZType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_date", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("config_id", T.LongType()),
            T.StructField("simple_id", T.LongType()),
            T.StructField("occurred_at", T.StringType()),
        ]
    ),
}

# The column holding each raw table's partition day.
PARTITION_DAY = {IMPRESSIONS: "dt", CLICKS: "dt", CARTS: "dt", ORDERS: "order_date"}

ACTION_COLUMNS = ["customer_id", "item_id", "timestamp", "dt", "action_type"]

HISTORY_ENTRY = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

TRAINING_COLUMNS = [
    "dt",
    "customer_id",
    "ranking_id",
    "impression_item",
    "is_order",
    "action_items",
    "action_types",
]

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ranking_id", T.StringType()),
        T.StructField("impression_item", T.LongType()),
        T.StructField("is_order", T.IntegerType()),
        T.StructField("action_items", T.ArrayType(T.LongType())),
        T.StructField("action_types", T.ArrayType(T.IntegerType())),
    ]
)

ACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("dt", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)
