"""End-to-end training-set plans.

``build_training_set`` is the main job: one row per shown item with the
customer's point-in-time history. The snapshot and legacy variants share the
same steps with a single cutoff day for every customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from actseq.functions.time import literal_day_start
from actseq.operators.actions import ACTION_LOG_SQL, unify_actions
from actseq.operators.assemble import compact_rows, rankings_with_history, training_rows
from actseq.operators.history import point_in_time_history, recent_history
from actseq.operators.impressions import anchor_keys
from actseq.schemas import DEFAULT_LOOKBACK_DAYS, DEFAULT_MAX_ACTIONS
from actseq.sources.raw import RawTables


def needed_actions(actions: DataFrame, impressions: DataFrame, lookback_days: int) -> DataFrame:
    """Only the actions that a history of some impression day can hold.

    The bounds are constants from one small aggregate, so that they reach the scans, or
    stand before the first shuffle where dropped rows are counted.
    """
    day = F.col("dt").try_cast("date")
    first, last = impressions.agg(F.min(day), F.max(day)).first()
    if first is None:
        return actions.where(F.lit(False))
    low, high = literal_day_start(str(first), lookback_days), literal_day_start(str(last))
    return actions.where((F.col("timestamp") >= low) & (F.col("timestamp") < high))


def anchor_histories(
    raw: RawTables,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    salts: int = 1,
    with_times: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """The reusable history table: one row per (customer_id, dt) anchor with history."""
    actions = unify_actions(*raw.actions(), observation=observation)
    actions = needed_actions(actions, raw.impressions, lookback_days)
    return point_in_time_history(
        actions, anchor_keys(raw.impressions), max_actions, lookback_days, salts, with_times
    )


def build_training_set(
    raw: RawTables,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    salts: int = 1,
    observation: Observation | None = None,
) -> DataFrame:
    """Training rows with each customer's K latest actions strictly before the impression day.

    ``salts > 1`` additionally spreads single hot (customer, day) groups over
    that many tasks; the rows are the same for every value.
    """
    history = anchor_histories(raw, max_actions, lookback_days, salts, observation=observation)
    return training_rows(rankings_with_history(raw.impressions, history, ["customer_id", "dt"]), max_actions)


def build_compact_training_set(
    raw: RawTables,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The training set without zero padding, each row with the length of its history."""
    history = anchor_histories(raw, max_actions, lookback_days)
    return compact_rows(rankings_with_history(raw.impressions, history, ["customer_id", "dt"]))


def build_snapshot_training_set(
    raw: RawTables,
    day: str,
    max_actions: int = DEFAULT_MAX_ACTIONS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    strict: bool = True,
    cold_start: str = "zeros",
    label_type: str = "int",
    salts: int = 16,
) -> DataFrame:
    """Training rows sharing one history per customer as of ``day``, whatever their dt."""
    actions = unify_actions(*raw.actions())
    history = recent_history(actions, day, max_actions, lookback_days, strict, salts)
    return training_rows(
        rankings_with_history(raw.impressions, history, ["customer_id"]),
        max_actions,
        cold_start=cold_start,
        label_type=label_type,
    )


def build_legacy_training_set(
    raw: RawTables, run_day: str, max_actions: int = DEFAULT_MAX_ACTIONS
) -> DataFrame:
    """The original single-date behaviour, kept for comparison with older outputs.

    One history per customer as of ``run_day`` with only the 365-day lower bound
    (later actions leak in), null arrays when there is no history, and the label
    left boolean.
    """
    return build_snapshot_training_set(
        raw,
        run_day,
        max_actions,
        DEFAULT_LOOKBACK_DAYS,
        strict=False,
        cold_start="null",
        label_type="boolean",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for K=1000, L=365 over views named as the raw
# tables: a plain range join, fine for test-sized tables.

SHOWN_ITEMS_SQL = """
SELECT dt, ranking_id, customer_id, e.item_id AS item_id, e.is_order AS is_order
FROM (SELECT dt, ranking_id, customer_id, unnest(impressions) AS e
      FROM impression_rankings WHERE len(impressions) > 0)
"""

ANCHOR_HISTORY_ENTRIES_SQL = f"""
WITH actions AS ({ACTION_LOG_SQL}),
anchors AS (
  SELECT DISTINCT customer_id, dt FROM impression_rankings
  WHERE customer_id IS NOT NULL AND len(impressions) > 0
),
ranked AS (
  SELECT a.customer_id, a.dt, x.item_id, x.action_type, x.timestamp,
         row_number() OVER (PARTITION BY a.customer_id, a.dt
                            ORDER BY x.timestamp DESC, x.action_type DESC, x.item_id DESC) AS rn
  FROM anchors a JOIN actions x
    ON x.customer_id = a.customer_id
   AND x.timestamp >= CAST(CAST(a.dt AS DATE) - 365 AS TIMESTAMP)
   AND x.timestamp < CAST(CAST(a.dt AS DATE) AS TIMESTAMP)
)
SELECT * FROM ranked WHERE rn <= 1000
"""

POINT_IN_TIME_HISTORY_SQL = f"""
SELECT customer_id, dt,
       list({{'item_id': item_id, 'action_type': action_type}} ORDER BY rn) AS recent_actions
FROM ({ANCHOR_HISTORY_ENTRIES_SQL}) GROUP BY customer_id, dt
"""

TRAINING_SET_SQL = f"""
WITH hist AS (
  SELECT customer_id, dt, list(item_id ORDER BY rn) AS items, list(action_type ORDER BY rn) AS types
  FROM ({ANCHOR_HISTORY_ENTRIES_SQL}) GROUP BY customer_id, dt
)
SELECT i.dt, i.customer_id, i.ranking_id, i.item_id AS impression_item,
       CASE WHEN i.is_order THEN 1 ELSE 0 END AS is_order,
       list_resize(coalesce(h.items, []::BIGINT[]), 1000, 0::BIGINT) AS action_items,
       list_resize(coalesce(h.types, []::INTEGER[]), 1000, 0::INTEGER) AS action_types
FROM ({SHOWN_ITEMS_SQL}) i LEFT JOIN hist h ON h.customer_id = i.customer_id AND h.dt = i.dt
"""
