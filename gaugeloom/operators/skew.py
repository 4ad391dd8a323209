"""Hot-key detection, shuffle sizing and skew-aware joins."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.sources.workspace import is_single_machine

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADAPTIVE_SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark's default 64 MB partition holds millions of readings, so disable coalescing and rebalance to a smaller size.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Target rows per sort or aggregation task, used when the row count is known.
TASK_ROWS_SETTING = "spark.gaugeloom.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Row count above which a key is hot. Defaults to half the average rows per task, but at least DEFAULT_HOT_KEY_ROWS.
HOT_ROWS_SETTING = "spark.gaugeloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum measured size, in bytes, of a table that may be broadcast.
BROADCAST_BYTES_SETTING = "spark.gaugeloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


class HotKeys(NamedTuple):
    """A filter ``condition`` matching hot-key rows, and the number of ``tasks`` to distribute them across."""

    condition: Column
    tasks: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core.

    Spark's default is sized for a cluster, so it is ignored on a single machine.
    """
    default = (
        "1" if is_single_machine(spark) else spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    configured = spark.conf.get(_ADAPTIVE_SHUFFLE_SETTING, None) or spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, default
    )
    return max(int(configured), spark.sparkContext.defaultParallelism)


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the shuffle partition count needed for ``row_count`` rows, or ``None`` if the session has enough."""
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)
    )
    return num_partitions if num_partitions > get_shuffle_partitions(spark) else None


@contextmanager
def shuffling_into(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily use ``tasks`` shuffle partitions, if given. Unlike a repartition, this keeps map-side aggregation."""
    overrides = (
        {SHUFFLE_PARTITIONS_SETTING: str(tasks), **_SMALL_PARTITION_SETTINGS}
        if tasks
        else {}
    )
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> HotKeys | None:
    """Detect hot keys in a single pass over the key columns; return ``None`` if there are none.

    Fewer than ``2 * tasks`` keys can each exceed half the average rows per task, which bounds the result collected
    to the driver. ``tasks`` defaults to the session's shuffle partition count. The condition lists the hot values of
    string key columns to allow predicate pushdown.
    """
    spark = df.sparkSession
    max_keys, threshold = 2 * (
        tasks or get_shuffle_partitions(spark)
    ), get_hot_key_threshold(spark)
    string_keys = [
        name for name, dtype in df.dtypes if name in keys and dtype == "string"
    ]
    key_hash = F.xxhash64(*keys)
    count = F.col("count")
    # Group keys that cannot be hot under null, so the single task computing the total receives only aggregates.
    grouped = (
        df.groupBy(*keys)
        .count()
        .groupBy(
            F.when(count > threshold, F.struct(key_hash, *string_keys)).alias("key")
        )
    )
    key_counts = (
        grouped.agg(F.sum(count).alias("count"))
        .coalesce(1)
        .withColumn("total", F.expr("sum(count) OVER ()"))
    )
    candidates = (
        key_counts.filter(F.col("key").isNotNull())
        .orderBy(F.desc("count"))
        .limit(max_keys)
        .collect()
    )
    if candidates and not spark.conf.get(HOT_ROWS_SETTING, None):
        threshold = max(threshold, candidates[0].total // max_keys)
    hot_key_counts = {
        key: row_count for key, row_count, _ in candidates if row_count > threshold
    }
    if not hot_key_counts:
        return None
    condition = key_hash.isin([key[0] for key in hot_key_counts])
    for name in string_keys:
        condition &= F.col(name).isNull() | F.col(name).isin(
            list({key[name] for key in hot_key_counts} - {None})
        )
    return HotKeys(
        condition,
        2 * min(math.ceil(sum(hot_key_counts.values()) / threshold), max_keys),
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper estimate of each row's in-memory size in bytes. Assumes a flat schema."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        F.lit(16 * (len(df.columns) + 1)),
    )


def can_broadcast(spark: SparkSession, size_bytes: float | None) -> bool:
    """Return whether a table's measured size (``None`` if it is empty) is within the broadcast threshold."""
    return (size_bytes or 0) <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, None) or DEFAULT_BROADCAST_BYTES
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with a flat schema and one row per ``join_key``.

    The lookup table is broadcast if its measured size is small enough. Otherwise a sort-merge join is used, except
    for hot keys: their few lookup rows are broadcast to avoid a skewed shuffle.
    """
    if can_broadcast(
        df.sparkSession, lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0]
    ):
        return df.join(F.broadcast(lookup_df), join_key, how)
    hot_keys = find_hot_keys(df, [join_key])
    if hot_keys is None:
        return df.join(lookup_df.hint("merge"), join_key, how)
    non_skewed_df = df.filter(~hot_keys.condition).join(
        lookup_df.hint("merge"), join_key, how
    )
    return non_skewed_df.unionByName(
        df.filter(hot_keys.condition).join(
            F.broadcast(lookup_df.filter(hot_keys.condition)), join_key, how
        )
    )
