"""Message topics, backed by Kafka or by a directory of Parquet files.

Both are read as a stream of ``msg_id``, ``msg_key``, ``payload`` and ``received_at``, starting at the earliest message.
Both accept records with ``key``, ``value`` and ``timestamp``; additional string columns are sent as headers.

Batch size limits apply only to ``paced`` (rate-limited) streams, which are meant for stateless jobs. Watermarks and lag
state would advance between the micro-batches of a split backlog, so stateful jobs process the backlog in one batch.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.schemas import (
    ARCHIVE,
    OUTGOING_MESSAGES,
    PLANT_TABLES,
    SENSOR_MESSAGES,
    TableSpec,
)
from gaugeloom.sources.folders import Folder
from gaugeloom.sources.tables import plant_table
from gaugeloom.sources.workspace import cached, use_small_splits

_PARTITION_BITS = 16

# Mask for the bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_MASK = 2**33 - 1

# The smallest file split size that Spark uses.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Attributes:
        servers: Bootstrap servers.
        name: Topic name.
        max_per_batch: Maximum messages per micro-batch when the stream is ``paced``.
        options: Additional options for Spark's Kafka source and sink, such as ``kafka.security.protocol``.
    """

    servers: str
    name: str
    max_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, tasks: int, paced: bool = False) -> dict[str, str]:
        """Return the source options. Skewed partitions are split by offset to spread the work over ``tasks`` tasks."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_per_batch)}
            if paced and self.max_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession, paced: bool = False) -> DataFrame:
        """Subscribe to the topic."""
        options = self.read_options(spark.sparkContext.defaultParallelism, paced)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since topics are created by the broker."""

    def send(self, records: DataFrame, label: str | None = None) -> None:
        """Publish records with at-least-once delivery. ``label`` is ignored."""
        to_kafka_records(records).write.format("kafka").options(
            **self.write_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic in which each new Parquet file is a new segment.

    Attributes:
        path: Directory path. The raw archive has a compatible format, so it can be replayed as a topic.
        max_per_batch: Maximum files per micro-batch when the stream is ``paced``.
    """

    path: str
    max_per_batch: int | None = None

    def stream(self, spark: SparkSession, paced: bool = False) -> DataFrame:
        """Read the directory as a stream."""
        return stream_parquet(
            spark, self.path, SENSOR_MESSAGES, self.max_per_batch if paced else None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory, including their ``headers``."""
        reader = spark.read.schema(f"{SENSOR_MESSAGES.ddl}, headers map<string,string>")
        return reader.parquet(self.path, recursiveFileLookup=True)

    def create(self, spark: SparkSession) -> None:
        """Create the directory so that a stream can start before the first message arrives."""
        Folder(spark, self.path).create()

    def send(self, records: DataFrame, label: str | None = None) -> None:
        """Append records atomically with increasing, offset-like IDs. Idempotent for a given ``label``."""
        folder = Folder(records.sparkSession, self.path)
        batch_dir = folder / (label or uuid.uuid4().hex)
        folder.create()
        if batch_dir.exists():
            return
        with use_small_splits(records.sparkSession), cached(
            records
        ), folder.draft() as staging_dir:
            if partition_sizes := dict(
                records.groupBy(F.spark_partition_id()).count().collect()
            ):
                counts = [
                    partition_sizes.get(partition, 0)
                    for partition in range(max(partition_sizes))
                ]
                start_ids = list(
                    accumulate(
                        counts, initial=folder.reserve(sum(partition_sizes.values()))
                    )
                )
                _to_messages(records, start_ids).write.parquet(staging_dir.path)
                staging_dir.move_to(batch_dir)


Topic = KafkaTopic | FolderTopic


def open_topic(topic: str, max_per_batch: int | None = None) -> Topic:
    """Return a :class:`KafkaTopic` for ``kafka://<servers>/<name>``, or a :class:`FolderTopic` for any other path."""
    if not topic.startswith("kafka://"):
        return FolderTopic(topic, max_per_batch)
    servers, _, name = topic.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://<servers>/<name>, got {topic}")
    return KafkaTopic(servers, name, max_per_batch)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived messages. Filtering on ``archive_day`` enables partition pruning."""
    return spark.read.schema(ARCHIVE.ddl).parquet(path).select(*ARCHIVE.columns)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` combines offset and partition, so it increases over time."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to the schema of Spark's Kafka sink. The broker assigns its own timestamps."""
    headers = F.map_entries(_build_headers(records)).cast(
        "array<struct<key:string,value:binary>>"
    )
    return records.select("key", "value", headers.alias("headers"))


def stream_parquet(
    spark: SparkSession, path: str, layout: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, or a single file as a bounded stream."""
    reader = spark.readStream.schema(layout.ddl).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Folder(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path).select(*layout.columns)


def read_plant_stream(
    spark: SparkSession, data_dir: str, name: str = "sensor_messages"
) -> DataFrame:
    """Read a table from a plant data directory as a stream, with the entire table as its backlog."""
    path = f"{data_dir}/{name}.parquet"
    layout = PLANT_TABLES[name]
    df = stream_parquet(spark, path, layout)
    return _repartition_if_small(df, path) if "payload" in layout.columns else df


def read_plant_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor messages from a plant data directory as a batch DataFrame, ready for decoding."""
    return read_repartitioned_table(spark, data_dir, "sensor_messages")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table from a plant data directory, repartitioning it if needed to use all cores."""
    return _repartition_if_small(
        plant_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def _repartition_if_small(messages: DataFrame, path: str) -> DataFrame:
    """Repartition a table too small to be split across all cores, since JSON parsing costs far more than the scan."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if Folder(messages.sparkSession, path).size() >= cores * _MIN_SPLIT_BYTES:
        return messages
    return (
        messages.repartition(cores, "msg_id")
        if "msg_id" in messages.columns
        else messages.repartition(cores)
    )


def _to_messages(records: DataFrame, start_ids: list[int]) -> DataFrame:
    """Convert records to messages, assigning sequential IDs from each partition's start ID."""
    start_id = F.split(F.lit(" ".join(map(str, start_ids))), " ").cast("array<bigint>")[
        F.spark_partition_id()
    ]
    return records.select(
        (start_id + F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)).alias(
            "msg_id"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("received_at"),
        _build_headers(records).alias("headers"),
    )


def _build_headers(records: DataFrame) -> Column:
    header_columns = [
        name for name in records.columns if name not in OUTGOING_MESSAGES.columns
    ]
    return F.create_map(
        *(part for name in header_columns for part in (F.lit(name), name))
    ).cast("map<string,string>")
