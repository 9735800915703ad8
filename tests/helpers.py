"""Small builders for hand-written test tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from actseq import schemas as S
from actseq.sources.raw import RawTables


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def raw_tables(
    spark: SparkSession,
    impressions=(),
    clicks=(),
    carts=(),
    orders=(),
) -> RawTables:
    """Typed raw tables from row tuples in the declared column order."""
    return RawTables.of(
        spark.createDataFrame(list(impressions), S.DECLARED[S.IMPRESSIONS]),
        spark.createDataFrame(list(clicks), S.DECLARED[S.CLICKS]),
        spark.createDataFrame(list(carts), S.DECLARED[S.CARTS]),
        spark.createDataFrame(list(orders), S.DECLARED[S.ORDERS]),
    )


def sample_tables(spark: SparkSession) -> RawTables:
    """The seven-action, two-ranking sample shop."""
    clicks = [
        ("2023-01-01", 1, 101, ts("2023-01-01 10:00:00")),
        ("2023-01-02", 1, 102, ts("2023-01-02 11:00:00")),
        ("2023-01-01", 2, 201, ts("2023-01-01 09:00:00")),
    ]
    carts = [
        ("2023-01-01", 1, 101, 1, ts("2023-01-01 12:00:00")),
        ("2023-01-03", 2, 201, 1, ts("2023-01-03 10:00:00")),
    ]
    orders = [
        ("2023-01-05", 1, 101, 1, "2023-01-05 15:00:00"),
        ("2023-01-04", 2, 202, 1, "2023-01-04 14:00:00"),
    ]
    impressions = [
        ("2023-01-10", "ranking1", 1, [(101, True), (103, False)]),
        ("2023-01-10", "ranking2", 2, [(201, False)]),
    ]
    return raw_tables(spark, impressions, clicks, carts, orders)


def rows_of(df, *cols):
    """Rows as plain sorted tuples (arrays become tuples)."""
    out = []
    for r in df.select(*cols).collect() if cols else df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)
