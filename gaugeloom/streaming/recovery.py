"""Replay a streaming source after checkpoint loss without writing duplicate rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.clock import DAY, period_index
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import BATCH_COLUMN, Table
from gaugeloom.sources.workspace import cached
from gaugeloom.streaming.runner import Sink, StreamSettings, get_stream_name

_RECOVERY_MARKER_PREFIX = "inherited-up-to-"


def with_replay_deduplication(
    output: Sink, settings: StreamSettings, key: Sequence[str] = ("msg_id",)
) -> Sink:
    """Wrap ``output`` to skip rows that it already contained before the checkpoint in ``settings`` was created.

    Rows are matched on ``key``, whose first column must be an increasing ID or timestamp. A new checkpoint records that
    column's maximum in the table as a high-water mark. Only rows at or below it are looked up, so the lookup cost ends
    with the replay, and a stream that started with an empty table has none. Database sinks rely on their primary key.
    """
    if not isinstance(output, Table):
        return output
    checkpoint_dir = Folder(output.spark, settings.progress)
    if not checkpoint_dir.count() and output.exists():
        high_water_mark = output.read().agg(F.max(_position(key))).first()[0]
        if high_water_mark is not None:
            (checkpoint_dir / f"{_RECOVERY_MARKER_PREFIX}{high_water_mark}").create()
    if not (high_water_marks := checkpoint_dir.numbers(_RECOVERY_MARKER_PREFIX)):
        return output
    return _DeduplicatingSink(
        output, key, high_water_marks[0], get_stream_name(output.spark, settings)
    )


def read_overlapping_rows(
    table: Table, df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Read the rows of ``table`` that could match ``df``, pruned to its day partitions and timestamp range."""
    min_micros, max_micros, days, has_null_ts = df.agg(
        F.unix_micros(F.min("ts")),
        F.unix_micros(F.max("ts")),
        F.collect_set(period_index("ts", DAY)),
        F.bool_or(F.isnull("ts")),
    ).first()
    bounds = (
        F.timestamp_micros(F.lit(micros or 0)) for micros in (min_micros, max_micros)
    )
    return table.read({*days, None} if has_null_ts else {*days}, condition).filter(
        F.col("ts").between(*bounds) | F.isnull("ts")
    )


class _DeduplicatingSink(NamedTuple):
    table: Table
    key: Sequence[str]
    inherited_up_to: int
    stream: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        with cached(df):
            candidates_df = df.filter(_position(self.key) <= self.inherited_up_to)
            existing_df = read_overlapping_rows(
                self.table, candidates_df, ~F.col(BATCH_COLUMN).startswith(self.stream)
            )
            self.table.append(
                df.join(
                    existing_df,
                    [df[c].eqNullSafe(existing_df[c]) for c in self.key],
                    "left_anti",
                ),
                label,
            )

    def read(self) -> DataFrame:
        return self.table.read()


def _position(key: Sequence[str]) -> Column:
    return F.col(key[0]).cast("bigint")
