"""actseq: sequential-recommendation training data from raw shop logs, on Spark.

The library turns impression carousels and three action logs (clicks, cart adds,
ordered lines) into one training row per shown item: its purchase label plus the
customer's most recent actions before the impression day, as fixed-length,
zero-padded item and type arrays.

Every operator only builds a lazy DataFrame plan; the caller's write or collect
is the single action. See README.md for the module map.
"""

from actseq.schemas import ACTION_TYPES, DEFAULT_LOOKBACK_DAYS, DEFAULT_MAX_ACTIONS

__all__ = ["ACTION_TYPES", "DEFAULT_LOOKBACK_DAYS", "DEFAULT_MAX_ACTIONS"]
