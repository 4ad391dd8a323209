"""Ingestion queries, from device messages to clean readings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.domain import READING_KEY
from gaugeloom.functions.clock import format_time
from gaugeloom.jobs import maintenance
from gaugeloom.operators import ingest
from gaugeloom.plans.backlog import process_backlog
from gaugeloom.sources.tables import Table, plant_table
from gaugeloom.sources.topics import (
    FolderTopic,
    read_plant_messages,
    read_plant_stream,
    read_archive,
    read_repartitioned_table,
)
from gaugeloom.sources.workspace import make_unique_path, use_small_splits
from gaugeloom.streaming import ingest as streams
from gaugeloom.streaming.runner import StreamSettings

log = logging.getLogger(__name__)


def stream_bridge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward device messages through the bridge and return the contents of the readings topic."""
    topic = FolderTopic(make_unique_path(spark, "topic"))
    settings = StreamSettings.for_backlog(spark)
    streams.start_bridge(
        read_plant_stream(spark, data_dir, "device_publishes"), topic, settings
    ).awaitTermination()
    log.info("Bridge: %s", streams.bridge_counts(spark, settings))
    channel = F.col("headers")["channel"]
    message = F.col("payload").cast("string")
    return topic.read(spark).select(
        "msg_key", channel.alias("channel"), "received_at", message.alias("message")
    )


def stream_debug_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the topic, valid or not, into typed columns for debugging."""
    return process_backlog(
        streams.start_debug,
        read_plant_stream(spark, data_dir),
        into=schemas.CLEAN_READINGS,
    )


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean readings table from messages with a known sensor type and an in-range value."""
    return process_backlog(
        streams.start_cleaning,
        read_plant_stream(spark, data_dir),
        into=schemas.CLEAN_READINGS,
    )


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic byte for byte for replay, partitioned by day, and return the archive."""
    path = make_unique_path(spark, "archive")
    messages = read_plant_stream(spark, data_dir)
    with use_small_splits(spark):
        streams.start_archive(
            messages, path, StreamSettings.for_backlog(spark)
        ).awaitTermination()
    return read_archive(spark, path).drop("reading_day")


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's readings, dropping resent copies."""
    return process_backlog(
        streams.start_dedupe, read_plant_stream(spark, data_dir), into=schemas.READINGS
    ).select(*READING_KEY)


def stream_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic twice into a copy of the stored readings, each time with a fresh checkpoint."""
    stored = plant_table(spark, data_dir, "reading_history").withColumn(
        "origin", F.lit("stored")
    )
    with use_small_splits(spark):
        table = Table.copy_of(stored, schemas.MERGED_READINGS)
        messages = read_plant_stream(spark, data_dir)
        for _ in range(2):
            streams.start_replay(
                messages, table, StreamSettings.for_backlog(spark)
            ).awaitTermination()
    return table.read()


def stream_enabled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings of enabled machines, enriched with machine type and set-point."""
    load_config = partial(plant_table, spark, data_dir, "machine_config")
    return process_backlog(
        streams.start_enabled_only,
        read_plant_stream(spark, data_dir),
        load_config,
        into=schemas.ENABLED_READINGS,
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table: messages that fail validation or have no timestamp, with the reason for each."""
    table = Table.fresh(spark, schemas.QUARANTINE)
    maintenance.quarantine_messages(read_plant_messages(spark, data_dir), table)
    return table.read()


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, valid readings and resends per sender and day, to find faulty devices."""
    return ingest.compute_sender_quality(
        plant_table(spark, data_dir, "sensor_messages")
    )


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day that the bridge forwards, misses, or forwards despite a payload/topic mismatch."""
    return ingest.audit_routing(
        read_repartitioned_table(spark, data_dir, "device_publishes")
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings that a live KPI stream's watermark would have dropped, and how late they were."""
    return ingest.find_late_readings(
        ingest.decode_timestamped_readings(read_plant_messages(spark, data_dir))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of sensor-to-topic latency per hour."""
    return ingest.compute_hourly_latency(
        ingest.decode_timestamped_readings(read_plant_messages(spark, data_dir))
    )


def encode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings to a topic as keyed JSON for replay, and return the messages."""
    topic = FolderTopic(make_unique_path(spark, "topic"))
    topic.send(
        ingest.encode(read_repartitioned_table(spark, data_dir, "reading_history"))
    )
    message = F.col("payload").cast("string")
    return topic.read(spark).select(
        "msg_key", format_time("received_at").alias("ts_text"), message.alias("message")
    )
