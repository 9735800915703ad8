"""A per-customer history state merged day by day as raw action partitions arrive.

The state keeps, per customer, the K newest valid actions of the window
``[E+1-L, E+1)`` after partition day E, plus any actions dated after that
window (clock glitches) that later days will need. It is stored as a full
version and the changes of the days since, so that a day costs as much as the
rows that it brings, not as much as the whole state. Once the changes have grown
as large as the full version, the next merge unions both with the new day's valid
rows, expires what fell out of the lookback, keeps the top K per customer and
writes a new full version. Readers apply the same rules to what is stored, so
they see the exact state of every day. A folder that finished writing (it carries
``_SUCCESS``) is the record that its day was merged, so a restart resumes after
the last one.

Truncating to K is safe: an action dropped for being older than K kept ones
can only come back into play once those expire, and by then it has expired
too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actseq import schemas as S
from actseq.functions.sequences import recency_order
from actseq.functions.time import parse_day
from actseq.operators.actions import is_valid_action, tag_action_types
from actseq.operators.history import collect_history, history_window, newest_actions, top_k_actions
from actseq.session import new_run_folder
from actseq.sources.raw import RawTables, is_day, shift_day

STATE_COLUMNS = ["customer_id", "timestamp", "action_type", "item_id"]
VERSIONS = "versions"
CHANGES = "changes"
ARRIVALS = "arrivals"
_ARRIVAL_SCHEMA = T.StructType(
    [f for f in S.ACTION_LOG_SCHEMA.fields if f.name in STATE_COLUMNS]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished_days(spark: SparkSession, state_path: str, kind: str) -> set[str]:
    root, fs = _fs(spark, f"{state_path.rstrip('/')}/{kind}")
    if not fs.exists(root):
        return set()
    days = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("day=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            days.add(name[len("day=") :])
    return days


def merged_days(spark: SparkSession, state_path: str) -> list[str]:
    """Days whose merge finished writing, oldest first."""
    return sorted(_finished_days(spark, state_path, VERSIONS) | _finished_days(spark, state_path, CHANGES))


def _version(state_path: str, day: str, kind: str = VERSIONS) -> str:
    return f"{state_path.rstrip('/')}/{kind}/day={day}"


def _state_folders(spark: SparkSession, state_path: str, day: str) -> list[str]:
    """What holds the state after ``day``: the latest full version, then the changes since."""
    full = max(d for d in _finished_days(spark, state_path, VERSIONS) if d <= day)
    changed = sorted(d for d in _finished_days(spark, state_path, CHANGES) if full < d <= day)
    return [_version(state_path, full), *(_version(state_path, d, CHANGES) for d in changed)]


def _entries(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_ARRIVAL_SCHEMA).parquet(*folders)


def _stored_bytes(spark: SparkSession, folder: str) -> int:
    path, fs = _fs(spark, folder)
    return fs.getContentSummary(path).getLength()


UNDATED = "undated"


def landed_actions(raw: RawTables) -> DataFrame:
    """Valid actions with their raw partition day as ``dt``, ``UNDATED`` if it is no date."""
    actions = tag_action_types(*raw.actions(), keep_raw=True).filter(is_valid_action())
    return actions.select(*STATE_COLUMNS, F.coalesce(parse_day("raw_day"), F.lit(UNDATED)).alias("dt"))


def stage_arrivals(raw: RawTables, folder: str, span: tuple[str, str] | None = None) -> None:
    """Write the valid actions of ``raw`` once, one folder per raw partition day.

    This is the layout a daily feed arrives in; each merge then reads exactly
    one day's folder instead of scanning the raw tables again. Partitions whose
    day is no date share a folder of their own. With a ``span``, only partitions from
    its first to its last day are staged.
    """
    if span is not None:
        first, after = span[0], shift_day(span[1], 1)
        tables = {S.CLICKS: raw.clicks, S.CARTS: raw.carts, S.ORDERS: raw.orders}
        days = {table: F.col(S.PARTITION_DAY[table]) for table in tables}
        raw = RawTables(raw.impressions, *(df.filter((days[t] >= first) & (days[t] < after)) for t, df in tables.items()))
    actions = landed_actions(raw)
    actions.hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(folder)


def _arrivals(spark: SparkSession, folder: str, day: str) -> DataFrame:
    return spark.read.schema(_ARRIVAL_SCHEMA).parquet(f"{folder}/dt={day}")


def _midnight(day: str):
    return F.lit(day).cast("date").cast("timestamp_ntz")


def merge_day(
    previous: DataFrame | None,
    new_actions: DataFrame,
    day: str,
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """State entries after merging partition ``day`` into ``previous``.

    One shuffle by customer: the previous entries and the day's arrivals are
    ranked together, expired entries are dropped, the K newest in the window
    are kept, and future-dated entries wait for their day, the K newest of each
    date. Rows beyond K are mostly dropped before the shuffle. Without ``previous``,
    the result is what the day adds to a state.
    """
    cand = new_actions.select(*STATE_COLUMNS)
    if previous is not None:
        cand = previous.select(*STATE_COLUMNS).unionByName(cand)
    next_day = shift_day(day, 1)
    lo, hi = _midnight(shift_day(next_day, -lookback_days)), _midnight(next_day)
    cand = cand.filter(F.col("timestamp") >= lo)
    cand = cand.withColumn("waits_for", F.when(F.col("timestamp") >= hi, F.to_date("timestamp")))
    newest = Window.partitionBy("customer_id", "waits_for").orderBy(*recency_order())
    ranked = cand.withColumn("rank", F.row_number().over(newest))
    return ranked.filter(F.col("rank") <= max_actions).select(*STATE_COLUMNS)


def start_state(
    spark: SparkSession,
    raw: RawTables,
    state_path: str,
    day: str,
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Write the state after partition ``day`` in one pass, as if all days had been merged.

    Later days are then merged one by one by ``roll_history_state``.
    """
    landed = landed_actions(raw).filter((F.col("dt") <= day) | (F.col("dt") == UNDATED)).select(*STATE_COLUMNS)
    next_day = shift_day(day, 1)
    lo, hi = _midnight(shift_day(next_day, -lookback_days)), _midnight(next_day)
    in_window = landed.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    kept = top_k_actions(in_window, max_actions).select(*STATE_COLUMNS)
    future = landed.filter(F.col("timestamp") >= hi)
    kept.unionByName(future).write.mode("overwrite").parquet(_version(state_path, day))


def state_histories(
    spark: SparkSession,
    state_path: str,
    day: str,
    customers: DataFrame,
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The histories of some customers after partition ``day``, the last that was merged."""
    entries = _entries(spark, _state_folders(spark, state_path, day))
    return published_state(entries.join(customers, "customer_id", "left_semi"), day, max_actions, lookback_days)


def published_state(
    entries: DataFrame, day: str, max_actions: int, lookback_days: int = S.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The state table after ``day``: one row per customer with its ordered history."""
    return collect_history(newest_actions(history_window(entries, shift_day(day, 1), lookback_days), max_actions))


def roll_history_state(
    spark: SparkSession,
    raw: RawTables,
    state_path: str,
    days: list[str],
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame | None:
    """Merge partition ``days`` in order into the state below ``state_path``.

    Valid actions are first staged by arrival day in a scratch folder of this
    run, removed at the end. Days up to the last merged one are skipped, so a
    restarted run resumes where the last one stopped. Each merged
    day is one write job. Actions whose partition day is no date join the first day
    that is merged; texts in ``days`` that are no date name no day of their own.
    Returns the published state after the last merged day, or ``None`` when
    nothing was merged yet.
    """
    done = merged_days(spark, state_path)
    last = done[-1] if done else None
    todo = [d for d in sorted(filter(is_day, set(days))) if last is None or d > last]
    folders = [] if last is None else _state_folders(spark, state_path, last)
    if not todo:
        return None if last is None else published_state(_entries(spark, folders), last, max_actions, lookback_days)
    full_bytes, *changed = [_stored_bytes(spark, folder) for folder in folders] or [0]
    changed_bytes = sum(changed)
    arrivals = new_run_folder(spark, ARRIVALS)
    stage_arrivals(raw, arrivals, None if last is None else (todo[0], todo[-1]))
    staged = set(_staged_days(spark, arrivals))
    written_now: list[str] = []
    for day in todo:
        new = (
            _arrivals(spark, arrivals, day)
            if day in staged
            else spark.createDataFrame([], _ARRIVAL_SCHEMA)
        )
        if not folders and UNDATED in staged:
            new = new.unionByName(_arrivals(spark, arrivals, UNDATED))
        renews = changed_bytes >= full_bytes
        previous = _entries(spark, folders) if renews and folders else None
        folder = _version(state_path, day, VERSIONS if renews else CHANGES)
        merge_day(previous, new, day, max_actions, lookback_days).write.mode("overwrite").parquet(folder)
        if renews:
            for old in written_now:
                path, fs = _fs(spark, old)
                fs.delete(path, True)
            folders, written_now = [], []
            full_bytes, changed_bytes = _stored_bytes(spark, folder), 0
        else:
            changed_bytes += _stored_bytes(spark, folder)
        folders.append(folder)
        written_now.append(folder)
    path, fs = _fs(spark, arrivals)
    fs.delete(path, True)
    return published_state(_entries(spark, folders), todo[-1], max_actions, lookback_days)


def _staged_days(spark: SparkSession, folder: str) -> list[str]:
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return [n[len("dt=") :] for n in names if n.startswith("dt=")]
