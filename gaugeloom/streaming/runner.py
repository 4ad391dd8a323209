"""Helpers for running streaming queries that can be stopped and resumed without losing or duplicating rows."""

import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeloom.domain import TICK_SECONDS
from gaugeloom.operators.skew import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.workspace import make_unique_path, unless_set

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_IDLE_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: Durable directory for the query's offsets and state. Reusing it resumes the query.
        interval: Trigger interval between micro-batches.
        until_caught_up: Process the currently available data and then stop, instead of running indefinitely.
    """

    progress: str
    interval: str = f"{TICK_SECONDS} seconds"
    until_caught_up: bool = False

    @classmethod
    def for_backlog(cls, spark: SparkSession) -> "StreamSettings":
        """Return settings for a one-off full backfill, checkpointed in the cluster's shared directory."""
        return cls(make_unique_path(spark, "progress"), until_caught_up=True)

    def of(self, name: str) -> "StreamSettings":
        """Return settings with a separate checkpoint subdirectory for one of several concurrent queries."""
        return replace(self, progress=f"{self.progress}/{name}")


class Sink(Protocol):
    """A Parquet or database table with idempotent writes: replaying a batch does not duplicate its rows."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Write the batch identified by ``label``."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def start(writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    """Start the query with the configured checkpoint location and trigger."""
    trigger = (
        {"availableNow": True}
        if settings.until_caught_up
        else {"processingTime": settings.interval}
    )
    return (
        writer.option("checkpointLocation", f"{settings.progress}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stop_when_idle(queries: Sequence[StreamingQuery], grace_seconds: float) -> None:
    """Stop each query gracefully, after its current micro-batch and the next one, which emits newly closed windows.

    If a query stopped between the two, Spark would not emit those windows until the next message arrived. Queries
    still running after ``grace_seconds`` are stopped regardless.
    """
    deadline = time.monotonic() + grace_seconds
    try:
        target_batch_ids = [_get_last_batch_id(query) + 2 for query in queries]
        while any(query.isActive for query in queries) and time.monotonic() < deadline:
            for query, target_id in zip(queries, target_batch_ids):
                if _is_idle(query) or (
                    len(query.recentProgress) > 1
                    and _get_last_batch_id(query) >= target_id
                ):
                    query.stop()
            time.sleep(_IDLE_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its unique label.

    After a restart, the last batch may be replayed with the same label.
    """
    spark = stream_df.sparkSession
    stream_name = get_stream_name(spark, settings)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, f"{stream_name}-{batch_id}")
    )
    # AQE does not adjust the partition count for streaming state or, by default, for a cached batch.
    defaults = {
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    if mode == "update":
        # No-data micro-batches produce no updates, and state eviction can wait for the next batch with data.
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    with unless_set(spark, defaults):
        return start(writer.outputMode(mode), settings)


def write_to_sink(
    stream_df: DataFrame, sink: Sink, settings: StreamSettings, mode: str = "append"
) -> StreamingQuery:
    """Start a query that writes each micro-batch to ``sink``. The ``update`` output mode requires a keyed table."""
    return for_each_batch(stream_df, sink.append, settings, mode)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB instead of on-heap state for queries started in this context, unless the session overrides it."""
    return unless_set(spark, _ROCKSDB_STATE_SETTINGS)


def get_stream_name(spark: SparkSession, settings: StreamSettings) -> str:
    """Get or create a stream name that is stable for the lifetime of the checkpoint.

    Batch IDs reset when the checkpoint is lost. Without a new name, new batches would be treated as already written.
    """
    name_dir = Folder(spark, settings.progress) / "name"
    if not name_dir.count():
        (name_dir / f"stream-{uuid.uuid4().hex[:12]}").create()
    return name_dir.names()[0]


def _get_last_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return progress.batchId if progress else -1


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return (
        status["message"].startswith("Waiting")
        and not status["isDataAvailable"]
        and not status["isTriggerActive"]
    )
