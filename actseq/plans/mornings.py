"""Building each impression day in its morning from a stored history state.

The state holds every customer's latest K actions. A morning run merges the raw partition
that landed the day before and then looks up the customers who are shown something, instead
of reading a year of actions again. Actions that land later are brought in by
``actseq.plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.operators.assemble import rankings_with_history, training_rows
from actseq.operators.impressions import anchor_rows
from actseq.sources.raw import RawTables, shift_day
from actseq.sources.sinks import read_by_day, replace_training_day
from actseq.streaming.rolling import merged_days, roll_history_state, start_state, state_histories


def run_mornings(
    spark: SparkSession,
    raw: RawTables,
    state_path: str,
    path: str,
    days: list[str],
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Build the consecutive impression ``days`` below ``path``, each from what had landed before it.

    Without a state below ``state_path``, one is made in a single pass first. Each day
    replaces its partition, empty ones included. After a stop, running it again continues:
    days whose state has been passed already keep their rows.
    """
    if not merged_days(spark, state_path):
        start_state(spark, raw, state_path, shift_day(days[0], -1), max_actions, lookback_days)
    for day in days:
        before = shift_day(day, -1)
        if merged_days(spark, state_path)[-1] > before:
            continue
        roll_history_state(spark, raw, state_path, [before], max_actions, lookback_days)
        shown = raw.impressions.filter(F.col("dt") == day)
        history = state_histories(spark, state_path, before, anchor_rows(shown).select("customer_id"), max_actions, lookback_days)
        rows = training_rows(rankings_with_history(shown, history, ["customer_id"]), max_actions)
        replace_training_day(rows, path, day)
    return read_by_day(spark, path, S.TRAINING_SCHEMA)
