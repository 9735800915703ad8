"""Raw input tables: reading, declared-schema enforcement and day-range scans.

Each raw table is read as it is stored, then every declared column is cast by
name with ``try_cast``; nested impression fields are matched by name, never by
position. Extra columns are dropped, and a missing required column or struct
field raises ``MissingColumnError`` before any job runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actseq import schemas as S
from actseq.functions.time import DAY_TEXT_PATTERN, parse_datetime_text
from actseq.sources.daily import is_stored_by_day, read_by_raw_day


class MissingColumnError(ValueError):
    """A required column or nested field is absent from a raw table."""


def table_path(root: str, table: str) -> str:
    """Location of a raw table below ``root`` (a file or a day-partitioned folder)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a raw table as stored, by day or not; ``enforce_schema`` types it."""
    path = table_path(root, table)
    if table in S.PARTITION_DAY and is_stored_by_day(spark, path, table):
        return read_by_raw_day(spark, path, table)
    return spark.read.parquet(path)


def _field_type(schema: T.StructType, name: str) -> T.DataType | None:
    for f in schema.fields:
        if f.name == name:
            return f.dataType
    return None


def require_columns(df: DataFrame, table: str) -> None:
    """Raise ``MissingColumnError`` if ``df`` lacks a declared column of ``table``."""
    declared = S.DECLARED[table]
    missing = [f.name for f in declared.fields if _field_type(df.schema, f.name) is None]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    if table == S.IMPRESSIONS:
        arr = _field_type(df.schema, "impressions")
        if arr is not None and not isinstance(arr, T.NullType):
            element = arr.elementType if isinstance(arr, T.ArrayType) else None
            if not isinstance(element, T.StructType):
                raise MissingColumnError(
                    f"{table}: impressions must be an array of struct, got {arr.simpleString()}"
                )
            names = {f.name for f in element.fields}
            lost = [f.name for f in S.IMPRESSION_ELEMENT.fields if f.name not in names]
            if lost:
                raise MissingColumnError(f"{table}: impressions element lacks field(s) {lost}")


def _typed_column(df: DataFrame, table: str, field: T.StructField) -> Column:
    raw = F.col(field.name)
    if table == S.IMPRESSIONS and field.name == "impressions":
        if isinstance(_field_type(df.schema, "impressions"), T.NullType):
            return F.lit(None).cast(field.dataType)
        return F.transform(
            raw,
            lambda x: F.struct(
                x["item_id"].try_cast("bigint").alias("item_id"),
                x["is_order"].try_cast("boolean").alias("is_order"),
            ),
        )
    if isinstance(field.dataType, T.TimestampNTZType):
        source = _field_type(df.schema, field.name)
        if isinstance(source, T.StringType):
            return parse_datetime_text(raw)
        return raw.try_cast(field.dataType)
    return raw.try_cast(field.dataType)


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table`` by column and field name."""
    require_columns(df, table)
    return df.select(
        *[_typed_column(df, table, f).alias(f.name) for f in S.DECLARED[table].fields]
    )


def bad_value_count(df: DataFrame, table: str) -> Column:
    """Aggregate: non-null raw values, nested ones included, that the declared type nulls."""
    require_columns(df, table)
    terms = []
    for f in S.DECLARED[table].fields:
        raw = F.col(f.name)
        if table == S.IMPRESSIONS and f.name == "impressions":
            if isinstance(_field_type(df.schema, "impressions"), T.NullType):
                continue
            per_row = F.aggregate(
                raw,
                F.lit(0).cast("bigint"),
                lambda acc, x: acc
                + F.when(
                    x["item_id"].isNotNull() & x["item_id"].try_cast("bigint").isNull(), 1
                ).otherwise(0)
                + F.when(
                    x["is_order"].isNotNull() & x["is_order"].try_cast("boolean").isNull(), 1
                ).otherwise(0),
            )
            terms.append(F.coalesce(per_row, F.lit(0)))
            continue
        if table == S.ORDERS and f.name == "occurred_at":
            typed = parse_datetime_text(raw)
        else:
            typed = _typed_column(df, table, f)
        terms.append(F.when(raw.isNotNull() & typed.isNull(), 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.sum(total).cast("bigint")


def day_range_filter(table: str, first_day: str, last_day: str) -> Column:
    """Predicate on a table's partition day, inclusive on both ends.

    It is placed directly over the scan so that it reaches Parquet as a pushed
    filter, or as a partition filter when the table is stored by day.
    """
    part = F.col(S.PARTITION_DAY[table]).cast("string")
    return (part >= F.lit(first_day)) & (part <= F.lit(last_day)) & part.rlike(DAY_TEXT_PATTERN)


def is_day(text: str | None) -> bool:
    """Whether ``text`` is a date written ``YYYY-MM-DD``."""
    try:
        return text is not None and date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def shift_day(day: str, days: int) -> str:
    """``day`` (YYYY-MM-DD) moved by ``days`` days, as text."""
    return (date.fromisoformat(day) + timedelta(days=days)).isoformat()


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs, typed to their declared schemas."""

    impressions: DataFrame
    clicks: DataFrame
    carts: DataFrame
    orders: DataFrame

    @classmethod
    def of(
        cls, impressions: DataFrame, clicks: DataFrame, carts: DataFrame, orders: DataFrame
    ) -> "RawTables":
        """Type in-memory or already loaded DataFrames."""
        return cls(
            enforce_schema(impressions, S.IMPRESSIONS),
            enforce_schema(clicks, S.CLICKS),
            enforce_schema(carts, S.CARTS),
            enforce_schema(orders, S.ORDERS),
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        """Read and type the four tables stored below ``root``."""
        return cls.of(*(load_table(spark, root, t) for t in S.RAW_TABLES))

    def actions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.clicks, self.carts, self.orders


def load_days(
    spark: SparkSession,
    root: str,
    impression_days: tuple[str, str] | None,
    action_days: tuple[str, str] | None,
) -> RawTables:
    """Read the raw tables with day-range predicates placed on the raw scans.

    The predicates sit below the casts, on the stored columns, so Catalyst can
    push them into the Parquet reader (``PushedFilters``) or prune day folders
    (``PartitionFilters``).
    """

    def scan(table: str, days: tuple[str, str] | None) -> DataFrame:
        df = load_table(spark, root, table)
        if days is not None:
            df = df.filter(day_range_filter(table, *days))
        return enforce_schema(df, table)

    return RawTables(
        scan(S.IMPRESSIONS, impression_days),
        scan(S.CLICKS, action_days),
        scan(S.CARTS, action_days),
        scan(S.ORDERS, action_days),
    )


def typed_source_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: all rows, and non-null values that fail the declared type."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.coalesce(bad_value_count(df, name), F.lit(0).cast("bigint")).alias(
                    "bad_values"
                ),
            ).select(F.lit(name).alias("table_name"), "rows", "bad_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
