"""Exact expected outputs on hand-written tables, including the edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actseq import schemas as S
from actseq.operators.actions import invalid_action_report, unify_actions
from actseq.operators.assemble import from_compact, to_compact
from actseq.operators.history import (
    point_in_time_history,
    recent_history,
    top_k_actions,
    top_k_actions_salted,
)
from actseq.operators.impressions import flatten_impressions
from actseq.plans.training import (
    build_legacy_training_set,
    build_snapshot_training_set,
    build_training_set,
)
from actseq.sources.raw import MissingColumnError, RawTables, enforce_schema
from tests.helpers import raw_tables, rows_of, sample_tables, ts


def _pairs(history_rows):
    return {
        r["customer_id"]: (
            [e["item_id"] for e in r["recent_actions"]],
            [e["action_type"] for e in r["recent_actions"]],
        )
        for r in history_rows
    }


def test_sample_training_set(spark):
    out = build_training_set(sample_tables(spark)).collect()
    assert len(out) == 3
    got = {
        (r.customer_id, r.impression_item): (
            r.is_order,
            [x for x in r.action_items if x],
            [t for t in r.action_types if t],
        )
        for r in out
    }
    assert got[(1, 101)] == (1, [101, 102, 101, 101], [3, 1, 2, 1])
    assert got[(1, 103)] == (0, [101, 102, 101, 101], [3, 1, 2, 1])
    assert got[(2, 201)] == (0, [202, 201, 201], [3, 2, 1])
    for r in out:
        assert len(r.action_items) == len(r.action_types) == S.DEFAULT_MAX_ACTIONS
        assert r.action_types[4:] == [0] * (S.DEFAULT_MAX_ACTIONS - 4)
    assert build_training_set(sample_tables(spark)).columns == S.TRAINING_COLUMNS


@pytest.mark.parametrize(
    "day,strict,c1,c2",
    [
        ("2023-01-04", True, ([102, 101, 101], [1, 2, 1]), ([201, 201], [2, 1])),
        ("2023-01-04", False, ([101, 102, 101, 101], [3, 1, 2, 1]), ([202, 201, 201], [3, 2, 1])),
        ("2024-01-01", True, ([101, 102, 101, 101], [3, 1, 2, 1]), ([202, 201, 201], [3, 2, 1])),
        ("2024-01-02", True, ([101, 102], [3, 1]), ([202, 201], [3, 2])),
    ],
)
def test_snapshot_histories(spark, day, strict, c1, c2):
    actions = unify_actions(*sample_tables(spark).actions())
    got = _pairs(recent_history(actions, day, strict=strict).collect())
    assert got == {1: c1, 2: c2}


def test_empty_inputs(spark):
    raw = raw_tables(spark)
    assert build_training_set(raw).count() == 0
    assert build_snapshot_training_set(raw, "2023-01-10").count() == 0


def test_repeated_click_kept(spark):
    # Made-up rows: one customer clicks the same item twice.
    raw = raw_tables(
        spark,
        impressions=[("2023-01-02", "r", 1, [(101, False)])],
        clicks=[
            ("2023-01-01", 1, 101, ts("2023-01-01 10:00:00")),
            ("2023-01-01", 1, 101, ts("2023-01-01 10:05:00")),
        ],
    )
    row = build_training_set(raw).collect()[0]
    assert row.action_items[:3] == [101, 101, 0]
    assert row.action_types[:3] == [1, 1, 0]


def _history_of(spark, clicks, day, max_actions=S.DEFAULT_MAX_ACTIONS, lookback=365, salts=1):
    raw = raw_tables(spark, impressions=[(day, "r", 1, [(1, False)])], clicks=clicks)
    rows = build_training_set(raw, max_actions, lookback, salts).collect()
    assert len(rows) == 1
    return [i for i, t in zip(rows[0].action_items, rows[0].action_types) if t != 0]


def test_window_bounds(spark):
    clicks = [
        ("2024-03-01", 1, 10, ts("2024-03-01 00:00:00")),  # midnight of dt: excluded
        ("2024-02-29", 1, 11, ts("2024-02-29 23:59:59.999999")),  # 1 microsecond earlier
        ("2023-03-02", 1, 12, ts("2023-03-02 00:00:00")),  # lower bound, leap year: kept
        ("2023-03-01", 1, 13, ts("2023-03-01 23:59:59.999999")),  # 1 microsecond earlier
    ]
    assert _history_of(spark, clicks, "2024-03-01") == [11, 12]


def test_two_impression_days(spark):
    raw = raw_tables(
        spark,
        impressions=[
            ("2023-01-05", "a", 1, [(1, False)]),
            ("2023-01-09", "b", 1, [(1, False)]),
        ],
        clicks=[("2023-01-06", 1, 7, ts("2023-01-06 12:00:00"))],
    )
    got = {r.dt: r.action_items[0] for r in build_training_set(raw).collect()}
    assert got == {"2023-01-05": 0, "2023-01-09": 7}


def test_cold_start_and_null_customer(spark):
    raw = raw_tables(
        spark,
        impressions=[
            ("2023-01-05", "a", 5, [(1, None)]),
            ("2023-01-05", "b", None, [(2, True)]),
        ],
        clicks=[("2023-01-01", 9, 7, ts("2023-01-01 12:00:00"))],
    )
    rows = build_training_set(raw, max_actions=4).collect()
    assert sorted((r.ranking_id, r.is_order, r.action_items, r.action_types) for r in rows) == [
        ("a", 0, [0, 0, 0, 0], [0, 0, 0, 0]),
        ("b", 1, [0, 0, 0, 0], [0, 0, 0, 0]),
    ]
    legacy = build_legacy_training_set(raw, "2023-01-05", max_actions=4).collect()
    assert all(r.action_items is None and r.action_types is None for r in legacy)
    assert sorted(r.is_order for r in legacy if r.is_order is not None) == [True]


@pytest.mark.parametrize("n,expected_len,first_kept", [(999, 999, 1), (1000, 1000, 1), (1001, 1000, 2)])
def test_truncation(spark, n, expected_len, first_kept):
    clicks = [
        ("2023-01-01", 1, i, ts("2023-01-01 00:00:00").replace(second=i % 60, minute=i // 60 % 60))
        for i in range(1, n + 1)
    ]
    hist = _history_of(spark, clicks, "2023-01-02")
    assert len(hist) == expected_len
    assert hist[0] == n and hist[-1] == first_kept


def test_ties_order(spark):
    at = ts("2023-01-01 10:00:00")
    raw = raw_tables(
        spark,
        impressions=[("2023-01-02", "r", 1, [(1, False)])],
        clicks=[("2023-01-01", 1, 5, at), ("2023-01-01", 1, 6, at)],
        carts=[("2023-01-01", 1, 5, 50, at)],
        orders=[("2023-01-01", 1, 5, 50, "2023-01-01 10:00:00")],
    )
    row = build_training_set(raw, max_actions=5).collect()[0]
    assert row.action_types == [3, 2, 1, 1, 0]
    assert row.action_items == [5, 5, 6, 5, 0]


def test_invalid_actions_dropped_and_counted(spark):
    raw = raw_tables(
        spark,
        clicks=[
            ("2023-01-01", None, 1, ts("2023-01-01 10:00:00")),
            ("2023-01-01", 1, None, ts("2023-01-01 10:00:00")),
            ("2023-01-01", 1, 0, None),
            ("2023-01-01", 1, 0, ts("2023-01-01 10:00:00")),
        ],
        orders=[
            ("2023-01-01", 1, 5, 50, "31/12/2025 10:00"),
            ("2023-01-01", 1, 5, 50, "2025-02-30 10:00:00"),
            ("2023-01-01", 1, 5, 50, "2025-11-05 25:10:00"),
            ("2023-01-01", 1, 5, 50, None),
            ("2023-01-01", 1, 5, 50, "2023-01-01T10:00:00.123456"),
            ("2023-01-01", 1, 5, 50, "2023-01-01 10:00:00.5"),
        ],
    )
    log = unify_actions(*raw.actions())
    assert sorted((r.item_id, r.action_type) for r in log.collect()) == [(0, 1), (5, 3), (5, 3)]
    report = rows_of(invalid_action_report(*raw.actions()))
    assert report == [
        ("click_events", "null_customer", 1),
        ("click_events", "null_item", 1),
        ("click_events", "null_time", 1),
        ("order_items", "bad_time", 3),
        ("order_items", "null_time", 1),
    ]


def test_empty_and_null_rankings_give_no_rows(spark):
    raw = raw_tables(
        spark,
        impressions=[
            ("2023-01-05", "a", 1, []),
            ("2023-01-05", "b", 1, None),
            ("2023-01-05", "c", 1, [(None, None)]),
            ("2023-01-05", "c", 1, [(None, None)]),
        ],
    )
    items = flatten_impressions(raw.impressions).collect()
    assert [(r.ranking_id, r.item_id, r.is_order) for r in items] == [("c", None, None)] * 2


def test_struct_fields_matched_by_name(spark):
    swapped = T.StructType(
        [
            T.StructField("dt", T.StringType()),
            T.StructField("ranking_id", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField(
                "impressions",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("is_order", T.BooleanType()),
                            T.StructField("item_id", T.LongType()),
                            T.StructField("extra", T.StringType()),
                        ]
                    )
                ),
            ),
            T.StructField("ignored", T.StringType()),
        ]
    )
    df = spark.createDataFrame(
        [("2023-01-05", "a", 3_000_000_000, [(True, 3_000_000_001, "x")], "y")], swapped
    )
    typed = enforce_schema(df, S.IMPRESSIONS)
    assert typed.schema.simpleString() == S.DECLARED[S.IMPRESSIONS].simpleString()
    row = flatten_impressions(typed).collect()[0]
    assert (row.customer_id, row.item_id, row.is_order) == (3_000_000_000, 3_000_000_001, True)


def test_missing_columns_fail(spark):
    clicks = spark.createDataFrame([("2023-01-01", 1, 1)], "dt string, customer_id long, item_id long")
    with pytest.raises(MissingColumnError):
        enforce_schema(clicks, S.CLICKS)
    bad = spark.createDataFrame(
        [("d", "r", 1, [(1,)])],
        "dt string, ranking_id string, customer_id long, impressions array<struct<item_id:long>>",
    )
    with pytest.raises(MissingColumnError):
        enforce_schema(bad, S.IMPRESSIONS)


def test_item_zero_survives_sparse_roundtrip(spark):
    raw = raw_tables(
        spark,
        impressions=[("2023-01-02", "r", 1, [(1, False)])],
        clicks=[("2023-01-01", 1, 0, ts("2023-01-01 10:00:00"))],
    )
    full = build_training_set(raw, max_actions=3)
    compact = to_compact(full).collect()[0]
    assert (compact.action_items, compact.action_types, compact.history_len) == ([0], [1], 1)
    assert rows_of(from_compact(to_compact(full), 3)) == rows_of(full)


def test_hot_customer_salted_equals_plain(spark):
    # Made-up activity: customer 7 makes most of the clicks, with many exact ties.
    clicks = [
        ("2023-01-01", 7, i % 13, ts("2023-01-01 00:00:00").replace(minute=i % 60, second=i % 7))
        for i in range(3000)
    ] + [("2023-01-02", 8, 1, ts("2023-01-02 05:00:00"))]
    raw = raw_tables(
        spark,
        impressions=[("2023-01-03", "r", 7, [(1, False)]), ("2023-01-03", "s", 8, [(2, True)])],
        clicks=clicks,
    )
    plain = build_training_set(raw, max_actions=50)
    for salts in (2, 16):
        assert rows_of(build_training_set(raw, max_actions=50, salts=salts)) == rows_of(plain)
    actions = unify_actions(*raw.actions())
    assert rows_of(top_k_actions_salted(actions, 50, 16)) == rows_of(top_k_actions(actions, 50))


def test_point_in_time_matches_brute_force(spark):
    """Random actions and anchors against a per-anchor brute force, block boundaries included."""
    import random

    from datetime import date, datetime, timedelta

    rnd = random.Random(7)
    # Made-up activity for three customers over two months.
    clicks = []
    for c in (1, 2, 3):
        for _ in range({1: 400, 2: 30, 3: 5}[c]):
            t = datetime(2023, 1, 1) + timedelta(
                days=rnd.randint(0, 58), hours=rnd.randint(0, 23), minutes=rnd.randint(0, 59)
            )
            clicks.append((t.date().isoformat(), c, rnd.randint(0, 5), t))
    anchors_days = ["2023-01-10", "2023-01-20", "2023-02-01", "2023-02-15", "2023-03-01"]
    raw = raw_tables(
        spark,
        impressions=[(d, f"r{c}{d}", c, [(1, False)]) for d in anchors_days for c in (1, 2, 3)],
        clicks=clicks,
    )
    K, L = 7, 20
    actions = unify_actions(*raw.actions())
    anchors = raw.impressions.select("customer_id", "dt").distinct()
    got = {
        (r.customer_id, r.dt): [(e.item_id, e.action_type) for e in r.recent_actions]
        for r in point_in_time_history(actions, anchors, K, L).collect()
    }
    expected = {}
    for c in (1, 2, 3):
        for d in anchors_days:
            hi = datetime.combine(date.fromisoformat(d), datetime.min.time())
            lo = hi - timedelta(days=L)
            window = sorted(
                [(t, 1, i) for (_, cc, i, t) in clicks if cc == c and lo <= t < hi], reverse=True
            )[:K]
            if window:
                expected[(c, d)] = [(i, ty) for (_, ty, i) in window]
    assert got == expected


def test_training_rows_types(spark):
    out = build_training_set(sample_tables(spark))
    assert out.schema.simpleString() == S.TRAINING_SCHEMA.simpleString()
    assert out.filter(F.size("action_items") != S.DEFAULT_MAX_ACTIONS).count() == 0


def test_raw_tables_of_accepts_string_times(spark):
    clicks = spark.createDataFrame(
        [("2023-01-01", 1, 101, "2023-01-01 10:00:00")],
        "dt string, customer_id int, item_id int, click_time string",
    )
    empty_carts = spark.createDataFrame([], S.DECLARED[S.CARTS])
    empty_orders = spark.createDataFrame([], S.DECLARED[S.ORDERS])
    imps = spark.createDataFrame([], S.DECLARED[S.IMPRESSIONS])
    raw = RawTables.of(imps, clicks, empty_carts, empty_orders)
    row = unify_actions(*raw.actions()).collect()[0]
    assert (row.customer_id, row.item_id, str(row.timestamp)) == (1, 101, "2023-01-01 10:00:00")


def test_typed_source_report_counts_failed_values(spark):
    from actseq.sources.raw import typed_source_report

    # Made-up raw rows as text, the way a loose export would deliver them.
    clicks = spark.createDataFrame(
        [
            ("2023-01-01", "7", "101", "2023-01-01 10:00:00"),
            ("2023-01-01", "seven", "101", "2023-01-01 10:00:00"),
            ("2023-01-01", "7", None, "not a time"),
        ],
        "dt string, customer_id string, item_id string, click_time string",
    )
    orders = spark.createDataFrame(
        [("2023-01-01", 1, 5, 50, "2023-01-01 10:00:00"), ("2023-01-01", 1, 5, 50, "yesterday")],
        S.DECLARED[S.ORDERS],
    )
    report = {r.table_name: (r.rows, r.bad_values) for r in typed_source_report(
        {S.CLICKS: clicks, S.ORDERS: orders}
    ).collect()}
    assert report == {S.CLICKS: (3, 2), S.ORDERS: (2, 1)}
