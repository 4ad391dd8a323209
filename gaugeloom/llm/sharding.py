"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeloom.llm.documents import nest_rows, row_hash, unnest_rows
from gaugeloom.operators.skew import get_shuffle_partitions
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.workspace import materialise

# Multiplier of the paper's linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)

# Shards are split into cells (hash-range buckets) for row numbering. Several per task keep hash partitions balanced.
_CELLS_PER_TASK = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard ID from 0 to ``num_shards - 1``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _JUMP_HASH_MULTIPLIER + 1
        next_shards = (shard_ids[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < num_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard ID for ``key``, based only on its string value and the shard count. Null keys share one shard.

    Adding a shard moves ``1 / (num_shards + 1)`` of the keys into the new shard and leaves the rest in place.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of the whole row, giving a pseudorandom order that is independent of input order.
    Duplicate rows get adjacent slots. To avoid numbering a whole shard in one task, shards are split into cells that
    are numbered independently and offset by the row count of preceding cells. This also spreads the rows of a hot key.
    """
    cells_per_shard = math.ceil(
        _CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    sharded_df = nest_rows(df, shard=shard_for_key(F.col(key), num_shards)).withColumn(
        "draw", row_hash()
    )
    high_bits = F.shiftright("draw", 32) + 2**31
    sharded_df = materialise(
        sharded_df.withColumn("cell", F.shiftright(high_bits * cells_per_shard, 32))
    )

    # The offsets table is safe to broadcast: it has one row per cell regardless of data size.
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", preceding_count.alias("first_slot"))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("shard", "cell").orderBy("draw"))
        - 1
    )
    return unnest_rows(
        sharded_df.join(F.broadcast(offsets_df), ["shard", "cell"]),
        shard=F.col("shard"),
        slot=slot,
    )


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, added: int = 1, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when ``added`` shards are appended, with old ``shard`` and new ``grown_shard``."""
    shard_columns = {
        "shard": shard_for_key(F.col(key), num_shards),
        "grown_shard": shard_for_key(F.col(key), num_shards + added),
    }
    return df.withColumns(shard_columns).filter(F.col("grown_shard") >= num_shards)


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write all rows as Parquet to ``<path>/shard=N``. The path must not exist. Any ``shard`` column is replaced.

    Spark splits a large shard into several files, so no single task writes all of it. Empty input reads back as empty.
    """
    _write_by_shard(df.withColumn("shard", shard_for_key(F.col(key), num_shards)), path)
    df.drop("shard").limit(0).write.mode("ignore").parquet(f"{path}/shard=0")


def read_shards(
    spark: SparkSession, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Read rows with their ``shard``. ``num_shards`` must be a count the dataset was written with or expanded to.

    Stale copies of moved rows are filtered out of their old shards. Filters on ``shard`` use partition pruning.
    """
    stored_df = spark.read.parquet(path).filter(F.col("shard") < num_shards)
    return stored_df.filter(F.col("shard") == shard_for_key(F.col(key), num_shards))


def append_shards(
    spark: SparkSession, path: str, num_shards: int, added: int = 1, key: str = "doc_id"
) -> None:
    """Append ``added`` shards to a dataset, writing only the rows that move.

    Existing files are not modified, so readers can keep using the old shard count until this returns. Each new shard
    is committed with a single rename, and an interrupted run can be completed by rerunning it.
    """
    resharded_df = read_shards(spark, path, num_shards, key).withColumn(
        "shard", shard_for_key(F.col(key), num_shards + added)
    )
    dataset_dir = Folder(spark, path)
    with dataset_dir.draft() as staging_dir:
        _write_by_shard(
            resharded_df.filter(F.col("shard") >= num_shards), staging_dir.path
        )
        for name in {*staging_dir.names()} - {*dataset_dir.names()}:
            (staging_dir / name).move_to(dataset_dir / name)


def _write_by_shard(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
