"""Time-range filters and as-of joins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.clock import add_seconds
from gaugeloom.operators.series import build_series


def get_reference_time(
    rows: DataFrame, now: datetime | None = None, time: str = "ts"
) -> Column:
    """Return ``now``, or else the latest timestamp in ``rows``, as a literal to allow predicate pushdown."""
    if now is not None:
        return F.lit(now)
    return F.timestamp_micros(
        F.lit(rows.agg(F.unix_micros(F.max(time))).first()[0]).cast("bigint")
    )


def filter_recent(
    rows: DataFrame, lookback_seconds: int, now: datetime | None = None
) -> DataFrame:
    """Return rows whose ``ts`` is in the lookback window ending at ``now`` (start exclusive, end inclusive)."""
    end = get_reference_time(rows, now)
    return rows.filter(
        (F.col("ts") > add_seconds(end, -lookback_seconds)) & (F.col("ts") <= end)
    )


def as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str = "ts",
    tie_break: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """As-of join each row to the latest non-null event values for its keys, at or before its timestamp.

    Both inputs are unioned and filled in one pass, so the cost scales with the sum of their sizes, not the product.

    Args:
        rows: Left side of the join, with the ``keys`` and ``time`` columns.
        events: Right side, with the ``keys``, ``time``, ``tie_break`` and value columns. Null values do not overwrite
            those of other events. Events with a null timestamp are treated as the earliest.
        keys: Join key columns.
        time: Timestamp column. An event with the same timestamp as a row matches it.
        tie_break: Columns that order events with equal timestamps.
        forward: Take each value from the next event instead of the previous one.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, time, *tie_break)
    ]
    row_sort_key = -1 if forward else 1
    unioned = rows.withColumn("_turn", F.lit(row_sort_key)).unionByName(
        events.withColumn("_turn", F.lit(0)), allowMissingColumns=True
    )
    series = build_series(
        unioned, keys, [time, "_turn", *tie_break], descending=forward
    )
    filled = series.last_known({name: F.col(name) for name in value_cols}).rows
    return filled.filter(F.col("_turn") == row_sort_key).select(
        *rows.columns, *value_cols
    )
