"""Skew-tolerant window functions over ordered series.

A regular window processes each series in one task, and a single plant machine can account for a third of all rows.
Series of normal size use a regular window, while hot-key series are range-partitioned into consecutive *slices*.
Each slice is windowed independently and combined with a one-row summary of the preceding slices. Both paths produce
the same result.

    features = build_series(readings, SERIES_KEY, ["ts"]).numbered("seq_no").lagged("valeur", LAGS).rows
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_shuffle_partitions,
    get_hot_key_threshold,
    estimate_shuffle_partitions,
)
from gaugeloom.sources.workspace import materialise

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_place"


@dataclass(frozen=True)
class Series:
    """Ordered series created by :func:`build_series`. Each method adds columns; chained calls share one shuffle.

    Attributes:
        keys: Partition columns that identify a series.
        order: Sort order within a series.
        whole: Rows of the series that are small enough for a single task.
        sliced: Rows of the hot-key series, with their slice ID and sort position.
        stored: The materialised sliced rows, used for summaries that do not depend on added columns.
        added: Names of the columns added so far.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    whole: DataFrame | None
    sliced: DataFrame | None = None
    stored: DataFrame | None = None
    added: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        parts = [
            part.drop(SLICE_COLUMN, POSITION_COLUMN)
            for part in (self.whole, self.sliced)
            if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    @property
    def along_series(self) -> WindowSpec:
        """Window over the rows of an unsliced series."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def along_slice(self) -> WindowSpec:
        """Window over the rows of one slice."""
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(POSITION_COLUMN)

    @property
    def across_slices(self) -> WindowSpec:
        """Window over the slice summaries of one series."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each series."""
        return self.running_sum({name: F.lit(1)})

    def running_sum(
        self, columns: Mapping[str, Column], inclusive: bool = True
    ) -> "Series":
        """Add the cumulative sum of each column, including the current row if ``inclusive``."""
        return self._running(
            columns,
            inclusive,
            F.sum,
            F.sum,
            lambda local, offset: F.coalesce(local + offset, local, offset),
        )

    def running_max(
        self, columns: Mapping[str, Column], inclusive: bool = True
    ) -> "Series":
        """Add the cumulative maximum of each column."""
        return self._running(columns, inclusive, F.max, F.max, F.greatest)

    def last_known(
        self, columns: Mapping[str, Column], inclusive: bool = True
    ) -> "Series":
        """Forward-fill each column with its last non-null value."""
        return self._running(
            columns,
            inclusive,
            over_rows=lambda value: F.last(value, ignorenulls=True),
            of_slice=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))
            ),
            combine=F.coalesce,
        )

    def lagged(self, column: str, names: Sequence[str]) -> "Series":
        """Add lag 1 of ``column`` as ``names[0]``, lag 2 as ``names[1]``, and so on."""
        offsets = {name: offset for offset, name in enumerate(names, start=1)}

        def transform_unsliced(df: DataFrame) -> DataFrame:
            window = self.along_series
            return df.withColumns(
                {
                    name: F.lag(column, offset).over(window)
                    for name, offset in offsets.items()
                }
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            reverse_row_number = F.row_number().over(
                self.along_slice.orderBy(F.desc(POSITION_COLUMN))
            )
            tails = (
                (df if column in self.added else self.stored)
                .withColumn("_from_end", reverse_row_number)
                .filter(F.col("_from_end") <= len(names))
                .groupBy(SLICE_COLUMN, *self.keys)
                .agg(
                    F.sort_array(F.collect_list(F.struct(POSITION_COLUMN, column)))[
                        column
                    ].alias("_tail")
                )
            )
            # A slice may contain only one row, so a lag of n can span up to n preceding slices.
            prev_values = F.flatten(
                F.collect_list("_tail").over(
                    self.across_slices.rowsBetween(-len(names), -1)
                )
            )
            row_number = F.row_number().over(self.along_slice)
            lags = {
                name: F.when(
                    row_number > offset, F.lag(column, offset).over(self.along_slice)
                ).otherwise(F.try_element_at("_tail", row_number - offset - 1))
                for name, offset in offsets.items()
            }
            return (
                self.join_summaries(df, tails.withColumn("_tail", prev_values))
                .withColumns(lags)
                .drop("_tail")
            )

        return self.adding(names, transform_unsliced, transform_sliced)

    def adding(
        self,
        names: Iterable[str],
        whole: Callable[[DataFrame], DataFrame],
        sliced: Callable[[DataFrame], DataFrame],
    ) -> "Series":
        """Add the columns ``names`` by applying ``whole`` to the unsliced rows and ``sliced`` to the sliced rows."""
        return replace(
            self,
            whole=None if self.whole is None else whole(self.whole),
            sliced=None if self.sliced is None else sliced(self.sliced),
            added=(*self.added, *names),
        )

    def join_summaries(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left-join sliced rows to their summaries on the series keys and slice ID.

        There are at most four slices and two hot-key series per shuffle partition, which bounds the broadcast size.
        """
        key_aliases = {name: f"_summary_{name}" for name in (SLICE_COLUMN, *self.keys)}
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        return df.join(
            F.broadcast(summaries.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        ).drop(*key_aliases.values())

    def _running(
        self,
        columns: Mapping[str, Column],
        inclusive: bool,
        over_rows: Callable[[Column], Column],
        of_slice: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Series":
        """Add running aggregates. ``combine`` merges the in-slice and preceding-slice results; either may be null."""
        frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        total_cols = {name: f"_total_{name}" for name in columns}

        def transform_unsliced(df: DataFrame) -> DataFrame:
            window = self.along_series.rowsBetween(*frame)
            return df.withColumns(
                {name: over_rows(value).over(window) for name, value in columns.items()}
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            window = self.along_slice.rowsBetween(*frame)
            preceding_slices = self.across_slices.rowsBetween(
                Window.unboundedPreceding, -1
            )
            summaries = (
                (df if self.added else self.stored)
                .groupBy(SLICE_COLUMN, *self.keys)
                .agg(
                    *(
                        of_slice(value).alias(total_cols[name])
                        for name, value in columns.items()
                    )
                )
                .withColumns(
                    {
                        total: over_rows(F.col(total)).over(preceding_slices)
                        for total in total_cols.values()
                    }
                )
            )
            results = {
                name: combine(over_rows(value).over(window), F.col(total_cols[name]))
                for name, value in columns.items()
            }
            return (
                self.join_summaries(df, summaries)
                .withColumns(results)
                .drop(*total_cols.values())
            )

        return self.adding(columns, transform_unsliced, transform_sliced)


def build_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    longest: int | None = None,
    costly: bool = False,
) -> Series:
    """Partition a DataFrame into ordered series, splitting hot keys into slices.

    Args:
        df: Input rows. Null is treated as a regular key value.
        keys: Partition columns that identify a series. If empty, all rows form one series.
        order: Columns to sort each series by, nulls first when ascending.
        descending: Reverse the sort order of each series.
        longest: Optional upper bound on the row count of a series. A bound at or below the hot-key threshold
            skips hot-key detection.
        costly: Whether the input is more expensive than a scan to compute. If so, and it must be read more than
            once, it is materialised and counted, and gets more partitions than the session default if needed.
    """
    spark = df.sparkSession
    sort_order = [F.desc(name) if descending else F.asc(name) for name in order]
    if longest is not None and longest <= get_hot_key_threshold(spark):
        return Series(keys, sort_order, df)
    num_partitions = None
    if costly:
        df = materialise(df)
        num_partitions = estimate_shuffle_partitions(spark, df.count())

    def repartition_if_needed(whole: DataFrame) -> DataFrame:
        return whole.repartition(num_partitions, *keys) if num_partitions else whole

    hot_keys = (
        find_hot_keys(df, keys, num_partitions)
        if keys
        else HotKeys(F.lit(True), num_partitions or get_shuffle_partitions(spark))
    )
    if hot_keys is None:
        return Series(keys, sort_order, repartition_if_needed(df))
    materialised = _slice(
        df.filter(hot_keys.condition), [*map(F.asc, keys), *sort_order], hot_keys.tasks
    )
    # Partition by slice ID; the window's own hash partitioning would put several slices in the same task.
    sliced = materialised.repartitionById(hot_keys.tasks, SLICE_COLUMN)
    return Series(
        keys,
        sort_order,
        repartition_if_needed(df.filter(~hot_keys.condition)) if keys else None,
        sliced,
        materialised,
    )


def _slice(df: DataFrame, sort_order: Sequence[Column], num_slices: int) -> DataFrame:
    """Range-partition rows into ``num_slices`` sorted slices of roughly equal size.

    The input partition ID breaks ties, so even large runs of identical rows are spread out, consistently across
    retries. Range boundaries are sampled and would differ between evaluations, so the result is materialised.
    """
    sliced = (
        df.withColumn(SLICE_COLUMN, F.spark_partition_id())
        .repartitionByRange(num_slices, *sort_order, F.asc(SLICE_COLUMN))
        .sortWithinPartitions(*sort_order)
        .withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    return materialise(sliced)
