"""Data that arrives day by day: odd day texts, late rows, restarts and busy customers.

All rows are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest

from actseq import schemas as S
from actseq.operators.actions import invalid_action_report, unify_actions
from actseq.operators.history import busy_customers, newest_actions, recent_history, top_k_actions
from actseq.session import new_run_folder
from actseq.sources.daily import read_by_raw_day, store_by_day
from actseq.sources.raw import shift_day
from actseq.streaming import rolling
from tests.helpers import raw_tables, rows_of, ts

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_raw_days_come_back_exactly(spark):
    days = ["2025-01-01", "2025-1-1", "", None, "~", "~x", "a/b=c %41", "__HIVE_DEFAULT_PARTITION__", "01", "1", " 1", "null", "é\n"]
    rows = [(d, i, None, i, "2025-01-01 10:00:00", {"k": i}) for i, d in enumerate([*days, *days])]
    kinds = "order_date string, customer_id long, config_id long, simple_id long, occurred_at string, extra map<string, int>"
    table, path = spark.createDataFrame(rows, kinds), f"{new_run_folder(spark, 'test-raw-days')}/{S.ORDERS}.parquet"
    store_by_day(table, path, S.ORDERS)
    back = read_by_raw_day(spark, path, S.ORDERS)
    assert back.schema == table.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert len(glob.glob(f"{path}/order_date=*")) == len(days)


def _late_shop() -> tuple[list, list, list]:
    impressions = [(f"2023-01-{d:02}", f"r{d}-{c}", c, [(7, True), (8, None)]) for d in range(2, 9) for c in (1, 2, 3)]
    impressions += [("2023-01-05", "r5-1", 1, [(7, True)]), ("2023-01-05", "none", None, [(7, False)]), ("soon", "odd", 1, [(7, False)])]
    on_time = [(f"2023-01-{d:02}", c, 10 * d + c, ts(f"2023-01-{d:02} 10:00:00")) for d in range(1, 8) for c in (1, 2)]
    late = [
        ("2023-01-05", 1, 99, ts("2023-01-03 11:00:00")),  # missed on the 4th and 5th
        ("2023-01-04", 1, 98, ts("2023-01-02 09:00:00")),  # missed on the 3rd and 4th, but too old for two entries on the 4th
        ("someday", 3, 97, ts("2023-01-05 09:00:00")),  # never seen
        ("2023-01-09", 2, 96, ts("2022-01-01 09:00:00")),  # outside every window
        ("2023-01-07", 4, 95, ts("2023-01-05 09:00:00")),  # no impressions
    ]
    return impressions, on_time, late


def test_rolling_state_holds_actions_of_odd_partition_days(spark):
    orders = [
        ("2023-01-01", 1, 11, 1, "2023-01-01 10:00:00"),
        ("01.01.2023", 1, 12, 1, "2023-01-01 11:00:00"),
        ("", 2, 13, 1, "2023-01-02 12:00:00"),
        ("2023-02-30", 3, 14, 1, "2023-01-02 12:00:00"),
        ("2023-01-02", 2, 15, 1, "2023-01-02 13:00:00"),
    ]
    raw, days = raw_tables(spark, orders=orders), [o[0] for o in orders]
    state = new_run_folder(spark, "test-rolling-odd")
    assert rolling.roll_history_state(spark, raw, state, days[:1], 5, 9) is not None
    final = rolling.roll_history_state(spark, raw, state, days, 5, 9)
    assert rows_of(final) == rows_of(recent_history(unify_actions(*raw.actions()), shift_day("2023-01-02", 1), 5, 9))
    assert final.count() == 3


@pytest.mark.parametrize("share", [0.01, 0.5])
def test_only_busy_customers_take_the_salted_way(spark, share):
    clicks = [("2023-01-01", c, i, ts(f"2023-01-{i % 28 + 1:02} 10:00:00")) for c in range(300) for i in range(2)]
    clicks += [("2023-01-01", 7, i, ts(f"2023-01-{i % 28 + 1:02} 11:00:00")) for i in range(900)]
    actions = unify_actions(*raw_tables(spark, clicks=clicks).actions())
    assert busy_customers(actions, share) == [7]
    assert busy_customers(actions.limit(0)) == []
    assert rows_of(top_k_actions(actions, 40)) == rows_of(newest_actions(actions, 40))
