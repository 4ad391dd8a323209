"""Parquet tables: reading the plant's input tables, and writing output tables safely."""

import math
import time
import uuid
from collections.abc import Callable, Container
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from gaugeloom.functions.clock import DAY, utc_day
from gaugeloom.schemas import PLANT_TABLES, TableSpec
from gaugeloom.sources.folders import VERSION_PREFIX, Folder
from gaugeloom.sources.workspace import make_unique_path

# Partition column that identifies a row's batch directory.
BATCH_COLUMN = "batch"

_BATCH_PREFIX = f"{BATCH_COLUMN}="
_BASE_BATCH_PARTITION = f"{_BATCH_PREFIX}_base"
_DAY_COLUMN = "day"
_NULL_DAY_PARTITION = f"{_DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"
_REVISION_COLUMN = "revision"

# UTC days since the epoch. ``None`` is the partition for null timestamps and for tables not partitioned by day.
Days = Container[int | None]


def read_parquet(spark: SparkSession, path: str, layout: TableSpec) -> DataFrame:
    """Read a Parquet file or directory, the current contents of a :class:`Table`, or the latest published snapshot."""
    folder = Folder(spark, path)
    if _is_versioned_table(folder):
        return Table(spark, path, layout).read()
    source_dir = (
        folder.version(folder.newest_version())
        if folder.numbers(VERSION_PREFIX)
        else folder
    )
    return (
        spark.read.schema(layout.ddl).parquet(source_dir.path).select(*layout.columns)
    )


def publish_snapshot(df: DataFrame, path: str, layout: TableSpec) -> None:
    """Publish ``df`` as a full snapshot that supersedes the one at ``path``. Safe on object stores."""
    writer = (
        _add_day_column(df, layout).write.partitionBy(_DAY_COLUMN)
        if layout.day_of
        else df.selectExpr(*layout.casts).write
    )
    Folder(df.sparkSession, path).publish_version(writer.parquet)


def read_last_days(
    spark: SparkSession,
    path: str,
    layout: TableSpec,
    lookback_seconds: int,
    now: datetime | None = None,
) -> DataFrame:
    """Read at least the rows in the ``lookback_seconds`` before ``now``, or before the latest row by default.

    For a :class:`Table`, only the matching day partitions are listed. Plain Parquet is returned unfiltered and relies
    on file statistics for data skipping.
    """
    if not _is_versioned_table(Folder(spark, path)):
        return read_parquet(spark, path, layout)
    table = Table(spark, path, layout)
    last_day = int(now.timestamp() // DAY) if now else table.last_day() or 0
    return table.read(range(last_day - math.ceil(lookback_seconds / DAY), last_day + 1))


def plant_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a plant data directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", PLANT_TABLES[name])


def create_empty_df(spark: SparkSession, layout: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the schema of ``layout``."""
    return (
        spark.range(1)
        .selectExpr(*(f"NULL AS {name}" for name in layout.columns))
        .selectExpr(*layout.casts)
        .limit(0)
    )


class Table:
    """An output table stored as plain Parquet files in ``<path>/day=DATE/version=N/batch=LABEL``.

    Day partitions are independent: each append or rewrite is committed with one rename per partition, and operations
    touch only the partitions they target. Retrying a write that was interrupted between partitions completes it. Data
    files are immutable. A rewrite hides earlier versions, except that a table not partitioned by day retains the
    previous one for in-flight readers.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        if self.folder.is_file() or self.folder.count() > self.folder.count(
            f"{_DAY_COLUMN}=*"
        ):
            raise ValueError(
                f"{path} holds files that are not a table's; load them into a table in another folder"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, layout: TableSpec) -> "Table":
        """Create an empty table in the cluster's shared directory."""
        return cls(spark, make_unique_path(spark, "table"), layout)

    @classmethod
    def copy_of(cls, df: DataFrame, layout: TableSpec) -> "Table":
        """Create a table from ``df`` in the cluster's shared directory."""
        table = cls.fresh(df.sparkSession, layout)
        table.replace(df)
        return table

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return _is_versioned_table(self.folder)

    def versions(self) -> dict[int | None, int]:
        """Return the current version (number of rewrites) of each non-empty day partition."""
        return {
            day: _get_latest_version(folder)
            for day, folder in self._days().items()
            if _get_latest_version_folder(folder).count()
        }

    def last_day(self) -> int | None:
        """Return the latest day that has rows."""
        days = self._days()
        return next(
            (
                day
                for day in sorted(days.keys() - {None}, reverse=True)
                if _get_latest_version_folder(days[day]).count()
            ),
            None,
        )

    def batch_count(self, days: Days | None = None) -> int:
        """Count the current batch directories in the given day partitions."""
        return sum(
            _get_latest_version_folder(folder).count()
            for folder in self._days(days).values()
        )

    def has_batch(self, label_prefix: str, days: Days | None = None) -> bool:
        """Return whether the given day partitions contain a batch whose label starts with ``label_prefix``."""
        return any(
            _get_latest_version_folder(folder).count(f"{_BATCH_PREFIX}{label_prefix}*")
            for folder in self._days(days).values()
        )

    def read(
        self,
        days: Days | None = None,
        only: Column | None = None,
        single_partition: bool = False,
    ) -> DataFrame:
        """Read the current contents of the table.

        Args:
            days: Day partitions to read; all by default.
            only: A filter on :data:`BATCH_COLUMN` or on the key columns.
            single_partition: Whether to coalesce to one partition to avoid a shuffle. Use when few rows match.
        """
        layout = self.layout
        batch_counts = {
            folder.path: folder.count()
            for folder in map(_get_latest_version_folder, self._days(days).values())
        }
        if not any(batch_counts.values()):
            return create_empty_df(self.spark, layout)
        schema = f"{layout.ddl}, {_REVISION_COLUMN} bigint, {BATCH_COLUMN} string"
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*filter(batch_counts.get, batch_counts))
        df = df if only is None else df.filter(only)
        df = df.coalesce(1) if single_partition else df
        if layout.key and max(batch_counts.values()) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(layout.key)} ORDER BY {_REVISION_COLUMN} DESC) AS _age"
            df = df.selectExpr("*", rank_expr).filter("_age = 1")
        return df.selectExpr(*layout.columns)

    def stream(self) -> DataFrame:
        """Read appended rows as a stream. Rewritten rows are not emitted, so consumers must keep up with compaction."""
        reader = self.spark.readStream.schema(self.layout.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            f"{self.folder.path}/{_DAY_COLUMN}=*/{VERSION_PREFIX}*/{_BATCH_PREFIX}[^_]*"
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. Repeated appends with the same ``label`` are ignored, so retrying a batch is idempotent."""
        batch = f"{_BATCH_PREFIX}{label or uuid.uuid4()}"
        with self.folder.draft() as staging_dir:
            self._write(
                df,
                staging_dir,
                revision=1 + self.folder.reserve() if self.layout.key else 0,
            )
            for day in staging_dir.names():
                if not (self.folder / day).count(f"*/{batch}"):
                    (staging_dir / day).move_to(
                        _get_latest_version_folder(self.folder / day) / batch
                    )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update rows by primary key. Only ``df`` is written, regardless of table size."""
        if not self.layout.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        self.append(df, label)

    def exchange(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys`` and insert ``df`` in a single rewrite."""
        self.rewrite(
            lambda existing_df: existing_df.join(
                keys, list(self.layout.key), "left_anti"
            ).unionByName(df)
        )

    def replace(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the given day partitions (all by default) with ``df``."""
        self._supersede(df, self._batches_per_day(days))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame | None],
        days: Days | None = None,
    ) -> None:
        """Apply ``transform`` to the given day partitions and overwrite them, unless it returns ``None``.

        If a partition receives a concurrent append, it is left unchanged and the rewrite fails.
        """
        expected_batch_counts = self._batches_per_day(days)
        if (df := transform(self.read(days))) is not None:
            self._supersede(df, expected_batch_counts)

    def compact(
        self,
        quiet_seconds: float = 0,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact each day partition that has multiple batches and no writes in the last ``quiet_seconds``.

        Output files are rebalanced and sorted by the key, if any. ``fold`` can merge rows during compaction.
        """
        latest_dirs = {
            day: _get_latest_version_folder(folder)
            for day, folder in self._days().items()
        }
        cutoff = time.time() - quiet_seconds if quiet_seconds else math.inf
        days = {
            day: folder.path
            for day, folder in latest_dirs.items()
            if folder.count() > 1 and folder.modified_at() < cutoff
        }
        if not days:
            return
        existing_df = self.spark.read.option("recursiveFileLookup", True).parquet(
            *days.values()
        )
        if extra_columns := set(existing_df.columns) - {
            *self.layout.columns,
            _REVISION_COLUMN,
        }:
            raise ValueError(
                f"{self.folder.path} has another layout; compacting would lose {sorted(extra_columns)}"
            )

        def rebalance_and_sort(df: DataFrame) -> DataFrame:
            partition_columns = (
                {_DAY_COLUMN: utc_day(self.layout.day_of)} if self.layout.day_of else {}
            )
            df = (
                fold(df)
                .withColumns(partition_columns)
                .hint("rebalance", *partition_columns)
            )
            return df.sortWithinPartitions(*self.layout.key) if self.layout.key else df

        self.rewrite(rebalance_and_sort, days)

    def _batches_per_day(self, days: Days | None) -> dict[str, int]:
        return {
            folder.path.rpartition("/")[2]: _get_latest_version_folder(folder).count()
            for folder in self._days(days).values()
        }

    def _supersede(self, df: DataFrame, expected_batch_counts: dict[str, int]) -> None:
        with self.folder.draft() as staging_dir:
            self._write(df, staging_dir, revision=0)
            for day in sorted({*expected_batch_counts, *staging_dir.names()}):
                day_dir, staged_version_dir = self.folder / day, staging_dir / f"_{day}"
                next_version = _get_latest_version(day_dir) + 1
                staged_version_dir.create()
                if (staging_dir / day).exists():
                    (staging_dir / day).move_to(
                        staged_version_dir / _BASE_BATCH_PARTITION
                    )
                if day_dir.version(
                    next_version - 1
                ).count() != expected_batch_counts.get(day, 0):
                    raise OSError(
                        f"Rows were appended to {day_dir.path} while it was rewritten; try again"
                    )
                staged_version_dir.move_to(day_dir.version(next_version))
                self._retire(day_dir, next_version)

    def _days(self, days: Days | None = None) -> dict[int | None, Folder]:
        partition_names = {
            _parse_epoch_day(name): name
            for name in self.folder.names(f"{_DAY_COLUMN}=*")
        }
        return {
            day: self.folder / name
            for day, name in partition_names.items()
            if days is None or day in days
        }

    def _write(self, df: DataFrame, staging_dir: Folder, revision: int) -> None:
        revision_exprs = (
            [f"{revision}L AS {_REVISION_COLUMN}"] if self.layout.key else []
        )
        if self.layout.day_of:
            _add_day_column(df, self.layout, *revision_exprs).write.partitionBy(
                _DAY_COLUMN
            ).parquet(staging_dir.path)
        else:
            df.selectExpr(*self.layout.casts, *revision_exprs).write.parquet(
                f"{staging_dir.path}/{_NULL_DAY_PARTITION}"
            )

    def _retire(self, day: Folder, latest_version: int) -> dict[int, Folder]:
        return day.hide_versions_before(
            latest_version if self.layout.day_of else latest_version - 1
        )


class StreamTable(Table):
    """An unpartitioned table owned by a single stream. It stays small by deleting the superseded versions it wrote."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        super().__init__(spark, path, layout)
        self._own_versions: set[int] = set()

    def tidy(self, most_batches: int, label: str) -> None:
        """Compact before batch ``label`` if there are at least ``most_batches`` batches, unless it is a retry."""
        if self.batch_count() >= most_batches and not self.has_batch(label):
            self.compact()

    def _retire(self, day: Folder, latest_version: int) -> dict[int, Folder]:
        self._own_versions.add(latest_version)
        hidden = super()._retire(day, latest_version)
        for version in self._own_versions & hidden.keys():
            self._own_versions.remove(version)
            hidden.pop(version).discard()
        return hidden


def _is_versioned_table(folder: Folder) -> bool:
    return folder.count(f"{_DAY_COLUMN}=*/{VERSION_PREFIX}*") > 0


def _add_day_column(df: DataFrame, layout: TableSpec, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(*layout.casts, *extra_exprs).withColumn(
        _DAY_COLUMN, utc_day(layout.day_of)
    )


def _parse_epoch_day(name: str) -> int | None:
    return (
        None
        if name == _NULL_DAY_PARTITION
        else int(np.datetime64(name.partition("=")[2], "D").astype(int))
    )


def _get_latest_version(day: Folder) -> int:
    return max(day.numbers(VERSION_PREFIX), default=0)


def _get_latest_version_folder(day: Folder) -> Folder:
    return day.version(_get_latest_version(day))
