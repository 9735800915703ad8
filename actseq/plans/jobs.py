"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Every job reads the four raw tables (or the ones it needs) below ``root`` and
returns a DataFrame; jobs that write put their output in a fresh folder below
the shared folder named by ``spark.checkpoint.dir`` and return it read back.
Defaults are the production settings: K = 1000 actions, L = 365 days, S = 3
days of partition slack.

Where a job needs a cutoff day D and none is given, it uses the earliest
impression day: a snapshot taken when the impression period begins, so no
shown item can see an action from its own day or later. Day-range jobs
default to the whole span of impression days, and the daily run to the
latest impression day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.functions.sequences import padded_sequences
from actseq.operators import actions as A
from actseq.operators import assemble as M
from actseq.operators import audit as Q
from actseq.operators import carousels as B
from actseq.operators import coverage as C
from actseq.operators import history as H
from actseq.operators import impressions as I
from actseq.operators import partners as P
from actseq.plans import mornings, purchases, storage
from actseq.plans.training import (
    anchor_histories,
    build_compact_training_set,
    build_legacy_training_set,
    build_snapshot_training_set,
    build_training_set,
    needed_actions,
)
from actseq.session import new_run_folder
from actseq.sources import daily
from actseq.sources.raw import RawTables, load_table, shift_day, table_path, typed_source_report
from actseq.streaming import ingest, rolling
from actseq.streaming import training as streamed

K = S.DEFAULT_MAX_ACTIONS
L = S.DEFAULT_LOOKBACK_DAYS
SALTS = 16
ROWS_PER_FILE = 100_000


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.load(spark, root)


def _actions(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    return A.unify_actions(*_raw(spark, root).actions(), observation=observation)


def impression_day_span(spark: SparkSession, root: str) -> tuple[str, str]:
    """First and last impression day (one tiny aggregate)."""
    row = (
        load_table(spark, root, S.IMPRESSIONS)
        .agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
        .collect()[0]
    )
    return str(row["first"]), str(row["last"])


def snapshot_day(spark: SparkSession, root: str) -> str:
    """Default cutoff day D: the earliest impression day."""
    return impression_day_span(spark, root)[0]


# ---------------------------------------------------------------------------
# Sources and the action log


def typed_sources(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: load_table(spark, root, t) for t in S.RAW_TABLES}
    return typed_source_report(tables)


def normalize_clicks(spark: SparkSession, root: str) -> DataFrame:
    return A.normalize_clicks(_raw(spark, root).clicks)


def normalize_carts(spark: SparkSession, root: str) -> DataFrame:
    return A.normalize_carts(_raw(spark, root).carts)


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    return A.normalize_orders(_raw(spark, root).orders)


def tag_action_type(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_action_types(*_raw(spark, root).actions())


def action_log(spark: SparkSession, root: str) -> DataFrame:
    """The valid action log; rows dropped per source are observed while it runs."""
    return _actions(spark, root, Observation("dropped_actions"))


def action_log_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    return storage.write_action_log(spark, _raw(spark, root), new_run_folder(spark, "action-log"))


def action_log_daily_append(spark: SparkSession, root: str) -> DataFrame:
    days = storage.raw_action_days(spark, root)
    out = new_run_folder(spark, "action-log-daily")
    return storage.append_action_log_days(spark, root, out, days)


def partition_pruned_scan(spark: SparkSession, root: str) -> DataFrame:
    first, last = impression_day_span(spark, root)
    return storage.partition_pruned_actions(spark, root, first, last)


def invalid_action_report(spark: SparkSession, root: str) -> DataFrame:
    return A.invalid_action_report(*_raw(spark, root).actions())


def late_action_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_action_report(_actions(spark, root))


def action_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return Q.action_volume_by_day(_actions(spark, root))


def hot_customer_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.hot_customer_report(_actions(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_row_report({t: load_table(spark, root, t) for t in S.RAW_TABLES})


def raw_logs_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Store the four raw tables by day, for jobs over day ranges, and count what was stored."""
    folder, stored = new_run_folder(spark, "raw-by-day"), {}
    for table in S.RAW_TABLES:
        path = table_path(folder, table)
        daily.store_by_day(load_table(spark, root, table), path, table)
        stored[table] = daily.read_by_raw_day(spark, path, table)
    return daily.stored_day_counts(stored)


# ---------------------------------------------------------------------------
# Impressions


def enforce_impression_schema(spark: SparkSession, root: str) -> DataFrame:
    return I.enforce_impression_schema(load_table(spark, root, S.IMPRESSIONS))


def drop_empty_impressions(spark: SparkSession, root: str) -> DataFrame:
    return I.drop_empty_impressions(_raw(spark, root).impressions)


def impression_items(spark: SparkSession, root: str) -> DataFrame:
    return I.flatten_impressions(_raw(spark, root).impressions)


def impression_anchors(spark: SparkSession, root: str) -> DataFrame:
    return I.impression_anchors(_raw(spark, root).impressions)


# ---------------------------------------------------------------------------
# Snapshot histories as of day D


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    return H.lookback_filter(_actions(spark, root), snapshot_day(spark, root), L)


def strict_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return H.strict_cutoff(_actions(spark, root), snapshot_day(spark, root))


def _window(spark: SparkSession, root: str) -> DataFrame:
    return H.history_window(_actions(spark, root), snapshot_day(spark, root), L)


def recency_rank(spark: SparkSession, root: str) -> DataFrame:
    return H.recency_rank(_window(spark, root))


def top_k_actions(spark: SparkSession, root: str) -> DataFrame:
    return H.top_k_actions(_window(spark, root), K)


def top_k_actions_salted(spark: SparkSession, root: str) -> DataFrame:
    return H.top_k_actions_salted(_window(spark, root), K, SALTS)


def collect_history(spark: SparkSession, root: str) -> DataFrame:
    return H.collect_history(H.top_k_actions(_window(spark, root), K))


def recent_history(spark: SparkSession, root: str) -> DataFrame:
    return H.recent_history(_actions(spark, root), snapshot_day(spark, root), K, L)


def pad_sequences(spark: SparkSession, root: str) -> DataFrame:
    history = H.recent_history(_actions(spark, root), snapshot_day(spark, root), K, L)
    items, types = padded_sequences(F.col("recent_actions"), K)
    return history.select("customer_id", items.alias("action_items"), types.alias("action_types"))


def attach_history(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    history = H.recent_history(A.unify_actions(*raw.actions()), snapshot_day(spark, root), K, L)
    return M.items_with_history(M.rankings_with_history(raw.impressions, history, ["customer_id"]))


def training_set_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return build_snapshot_training_set(_raw(spark, root), snapshot_day(spark, root), K, L)


def training_set_coded(spark: SparkSession, root: str) -> DataFrame:
    return build_legacy_training_set(_raw(spark, root), snapshot_day(spark, root), K)


# ---------------------------------------------------------------------------
# Point-in-time histories and the training set


def point_in_time_history(spark: SparkSession, root: str) -> DataFrame:
    return anchor_histories(_raw(spark, root), K, L)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The training set.

    Rows dropped per action source and the total output rows are observed
    metrics of the run (``dropped_actions``, ``training_set_output``), reported
    to query listeners without a second pass.
    """
    rows = build_training_set(_raw(spark, root), K, L, observation=Observation("dropped_actions"))
    return rows.observe("training_set_output", F.count(F.lit(1)).alias("total_records"))


def training_set_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Write the training set and return the run's total records and dropped rows per source."""
    run = storage.run_training_set(spark, _raw(spark, root), new_run_folder(spark, "training-set"), K, L)
    names = {"clicks_dropped": "clicks", "carts_dropped": "cart_adds", "orders_dropped": "orders"}
    counts = [run.total_records, *(run.dropped[f"dropped_{source}"] for source in names.values())]
    return spark.createDataFrame([counts], ", ".join(f"{n} bigint" for n in ("total_records", *names)))


def training_set_salted(spark: SparkSession, root: str) -> DataFrame:
    return build_training_set(_raw(spark, root), K, L, salts=SALTS)


def output_record_count(spark: SparkSession, root: str) -> DataFrame:
    return Q.output_record_count(build_training_set(_raw(spark, root), K, L))


def stage_volume_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return Q.stage_volume_audit(
        raw.clicks, raw.carts, raw.orders, raw.impressions, build_training_set(raw, K, L)
    )


def training_set_validation(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return Q.training_set_validation(build_training_set(raw, K, L), raw.impressions, K)


def training_set_day_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    actions = needed_actions(A.unify_actions(*raw.actions()), raw.impressions, L)
    return Q.training_set_day_summary(actions, raw.impressions, K, L)


def truncated_histories(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return Q.truncated_histories(A.unify_actions(*raw.actions()), raw.impressions, K, L)


def future_leak_report(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return Q.future_leak_report(A.unify_actions(*raw.actions()), raw.impressions)


def training_set_compact(spark: SparkSession, root: str) -> DataFrame:
    return build_compact_training_set(_raw(spark, root), K, L)


def sparse_sequences_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return M.from_compact(build_compact_training_set(_raw(spark, root), K, L), K)


def training_set_deltas(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    histories = anchor_histories(raw, K, L, with_times=True)
    return M.delta_encode(I.anchor_keys(raw.impressions), histories)


def delta_history_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild full histories from the delta encoding and assemble the training rows."""
    raw = _raw(spark, root)
    anchors = I.anchor_keys(raw.impressions)
    deltas = M.delta_encode(anchors, anchor_histories(raw, K, L, with_times=True))
    rebuilt = H.point_in_time_history(M.delta_entries(deltas), anchors, K, L)
    return M.training_rows(M.rankings_with_history(raw.impressions, rebuilt, ["customer_id", "dt"]), K)


def training_set_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    actions = needed_actions(A.unify_actions(*raw.actions()), raw.impressions, L)
    return C.item_coverage(actions, raw.impressions, load_table(spark, root, S.CATALOGUE), K, L, SALTS)


def label_order_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return C.label_order_audit(raw.impressions, raw.orders)


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return B.order_attribution(raw.impressions, raw.orders)


def carousel_order_quality(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    actions = needed_actions(A.unify_actions(*raw.actions()), raw.impressions, L)
    return B.carousel_order_quality(actions, raw.impressions, L)


def product_partners(spark: SparkSession, root: str) -> DataFrame:
    return P.product_partners(_actions(spark, root))


def purchase_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the items shown on the seven latest days, by a model stored below the shared folder."""
    return purchases.train_and_score(_raw(spark, root), new_run_folder(spark, "purchase-model"), 7, K, L)


# ---------------------------------------------------------------------------
# Written outputs


def training_set_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "training-set")
    return storage.write_training_set(spark, _raw(spark, root), out, K, L)


def sized_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "training-set-sized")
    return storage.write_training_set(
        spark, _raw(spark, root), out, K, L, max_rows_per_file=ROWS_PER_FILE
    )


def training_set_day_range(spark: SparkSession, root: str) -> DataFrame:
    first, last = impression_day_span(spark, root)
    return storage.training_set_day_range(spark, root, first, last, K, L)


def training_set_daily_run(spark: SparkSession, root: str) -> DataFrame:
    _, last = impression_day_span(spark, root)
    out = new_run_folder(spark, "training-set-daily")
    rows, _report = storage.daily_run(spark, root, out, last, K, L)
    return rows


def training_set_backfill_resume(spark: SparkSession, root: str) -> DataFrame:
    first, last = impression_day_span(spark, root)
    out = new_run_folder(spark, "training-set-backfill")
    return storage.backfill_training_set(spark, _raw(spark, root), out, first, last, K, L)


# ---------------------------------------------------------------------------
# Streaming and incremental state


def streaming_action_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "action-log-stream")
    sources = {t: stream_path(root, t) for t in S.ACTION_TABLES}
    query = ingest.start_action_log_ingest(spark, sources, f"{run}/log", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.read_ingested_log(spark, f"{run}/log")


def streaming_training_set(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "training-set-stream")
    query = streamed.start_streaming_training_set(
        spark,
        stream_path(root, S.IMPRESSIONS),
        _raw(spark, root),
        f"{run}/rows",
        f"{run}/checkpoint",
        f"{run}/index",
        K,
        L,
    )
    query.awaitTermination()
    return streamed.read_streamed_training_set(spark, f"{run}/rows")


def rolling_history_state(spark: SparkSession, root: str) -> DataFrame:
    days = storage.raw_action_days(spark, root)
    state = new_run_folder(spark, "history-state")
    return rolling.roll_history_state(spark, _raw(spark, root), state, days, K, L)


def stream_path(root: str, table: str) -> str:
    """Stream source path of a raw table: its file or folder, matched by a glob."""
    return table_path(root, table) + "*"


def training_set_morning_runs(spark: SparkSession, root: str) -> DataFrame:
    """The seven latest impression days, each as built in its morning from the stored state."""
    _, last = impression_day_span(spark, root)
    run, days = new_run_folder(spark, "training-set-mornings"), [shift_day(last, i) for i in range(-6, 1)]
    return mornings.run_mornings(spark, _raw(spark, root), f"{run}/state", f"{run}/rows", days, K, L)
