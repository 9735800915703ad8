"""Written outputs: reruns, stops and restarts lose and repeat nothing."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from actseq.operators.actions import invalid_action_report, unify_actions
from actseq.operators.history import recent_history
from actseq.plans.mornings import run_mornings
from actseq.session import new_run_folder
from actseq.sources.raw import shift_day
from actseq.streaming import rolling
from tests.helpers import raw_tables, rows_of, ts

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rolling_state_resumes_and_equals_snapshot(spark):
    # Made-up actions over a week, with a late row, an expiring row and a future-dated glitch.
    clicks = [
        ("2023-01-01", 1, 11, ts("2023-01-01 10:00:00")),
        ("2023-01-02", 1, 12, ts("2023-01-02 10:00:00")),
        ("2023-01-04", 1, 13, ts("2023-01-02 11:00:00")),
        ("2023-01-03", 2, 21, ts("2023-01-03 09:00:00")),
        ("2023-01-03", 2, 22, ts("2023-01-06 09:00:00")),
        ("2023-01-05", 3, 31, ts("2023-01-05 08:00:00")),
        ("2023-01-06", 1, 14, ts("2023-01-06 07:00:00")),
    ]
    raw = raw_tables(spark, clicks=clicks)
    days = sorted({c[0] for c in clicks})
    state = new_run_folder(spark, "test-rolling")
    K, L = 2, 4
    assert rolling.roll_history_state(spark, raw, state, days[:2], K, L) is not None
    assert rolling.merged_days(spark, state)[-1] == days[1]
    final = rolling.roll_history_state(spark, raw, state, days, K, L)
    expected = recent_history(unify_actions(*raw.actions()), shift_day(days[-1], 1), K, L)
    assert rows_of(final) == rows_of(expected)


def test_rolling_state_stores_only_what_a_day_adds(spark):
    # Made-up clicks: a year of one customer lands at once, then a few rows a day.
    clicks = [("2023-01-01", 1, item, ts("2023-01-01 10:00:00")) for item in range(3000)]
    clicks += [(f"2023-01-0{day}", 2, day, ts(f"2023-01-0{day} 09:00:00")) for day in range(2, 6)]
    raw = raw_tables(spark, clicks=clicks)
    state, days = new_run_folder(spark, "test-rolling-size"), sorted({c[0] for c in clicks})
    final = rolling.roll_history_state(spark, raw, state, days, 2000, 365)
    assert rows_of(final) == rows_of(recent_history(unify_actions(*raw.actions()), "2023-01-06", 2000, 365))
    assert rolling.merged_days(spark, state) == days
    newest = spark.read.parquet(f"{state}/{rolling.CHANGES}/day={days[-1]}")
    assert newest.count() == 1


def test_morning_runs_stage_and_store_no_more_than_their_days(spark, monkeypatch):
    clicks = [(f"2023-01-0{d}", 1, d, ts(f"2023-01-0{d} 10:00:00")) for d in range(1, 9)]
    raw = raw_tables(spark, [("2023-01-04", "a", 1, [(7, True)]), ("2023-01-05", "b", 1, [(7, False)])], clicks)
    staged, stage = [], rolling.stage_arrivals

    def noted(raw, folder, *args):
        stage(raw, folder, *args)
        staged.append(sorted(os.path.basename(f) for f in glob.glob(f"{folder}/dt=*")))

    monkeypatch.setattr(rolling, "stage_arrivals", noted)
    run = new_run_folder(spark, "test-mornings")
    rolling.start_state(spark, raw, f"{run}/state", "2023-01-02", 3, 30)
    days = ["2023-01-04", "2023-01-05", "2023-01-06"]
    rows = run_mornings(spark, raw, f"{run}/state", f"{run}/rows", days, 3, 30)
    assert rows_of(rows, "dt", "action_items") == [("2023-01-04", (3, 2, 1)), ("2023-01-05", (4, 3, 2))]
    assert staged == [["dt=2023-01-03"], ["dt=2023-01-04"], ["dt=2023-01-05"]]
    # Padded sequences are stored as plain repeated values, without a group per element.
    for file in glob.glob(f"{run}/rows/dt=*/*.parquet"):
        paths = {pq.ParquetFile(file).schema.column(i).path for i in range(6)}
        assert {"action_items.array", "action_types.array"} <= paths
