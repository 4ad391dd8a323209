"""Decode raw messages into valid readings, and report on data lost during ingestion.

Decoding, validation and routing are row-level operations that work on both batch and streaming DataFrames.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import LATENESS_SECONDS, SENSORS, SERIES_KEY, TOPIC_ROOT
from gaugeloom.functions import clock, payloads
from gaugeloom.functions.quantiles import tail_quantiles
from gaugeloom.functions.sensors import (
    is_known_sensor,
    is_in_valid_range,
    map_sensor_type,
)
from gaugeloom.operators.series import build_series
from gaugeloom.schemas import READINGS
from gaugeloom.sources.workspace import materialise


def decode(messages: DataFrame) -> DataFrame:
    """Add ``machine_id``, ``valeur``, ``ts`` and ``type_capteur`` from the ``payload``; no row is dropped."""
    canonical_payload, parsed, fields = _decoding_columns()
    staged = (
        messages.withColumn("_usual", canonical_payload)
        .withColumn("_parsed", parsed)
        .withColumns(fields)
    )
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would re-decode the payload.
    return staged.select(
        *messages.columns,
        F.inline(F.array(F.struct(*fields))).alias(*payloads.Reading._fields),
    )


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep in-range readings of known sensor types. Machine ID and timestamp may be null."""
    return decode(messages).filter(is_in_valid_range()).drop("payload", "msg_key")


def decode_timestamped_readings(messages: DataFrame) -> DataFrame:
    """Return the valid readings that have a timestamp and can therefore be assigned to a KPI window."""
    return decode_valid_readings(messages).filter(F.col("ts").isNotNull())


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their first failed check. Those that only lack a timestamp are not ``dropped``."""
    is_undecodable = F.coalesce(
        *(F.col(name).cast("string") for name in READINGS.columns)
    ).isNull()
    reason = (
        F.when(is_undecodable, "undecodable")
        .when(~is_known_sensor(), "unknown_type")
        .when(F.col("valeur").isNull(), "no_value")
        .when(~is_in_valid_range(), "out_of_range")
        .when(F.col("ts").isNull(), "no_time")
    )
    validated = decode(messages).select(
        "msg_id",
        reason.alias("reason"),
        (~is_in_valid_range()).alias("dropped"),
        "payload",
    )
    return validated.filter(F.col("reason").isNotNull())


def compute_sender_quality(messages: DataFrame) -> DataFrame:
    """Count messages, valid readings and resends per sender and day. Duplicate payloads are decoded only once."""
    group_keys = ["received_day", "msg_key"]
    payload_counts = (
        messages.withColumn("received_day", clock.utc_day("received_at"))
        .groupBy(*group_keys, "payload")
        .count()
    )
    count = F.col("count")
    message_count = F.sum(count)
    valid_count = F.sum(F.when(is_in_valid_range(), count).otherwise(0))
    return (
        decode(payload_counts)
        .groupBy(*group_keys)
        .agg(
            message_count.alias("message_count"),
            valid_count.alias("valid_count"),
            (valid_count / message_count).alias("valid_share"),
            F.sum(F.when(F.col("payload").isNotNull(), count - 1).otherwise(0)).alias(
                "resent_count"
            ),
        )
    )


def compute_hourly_latency(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of measurement-to-arrival latency in seconds, per hour of arrival."""
    latency = clock.seconds_between("ts", "received_at")
    return (
        readings.groupBy(
            clock.period_start("received_at", clock.HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(latency > LATENESS_SECONDS).alias("over_30s_count"),
            tail_quantiles(latency).alias("quantiles"),
        )
        .select("hour_start", "reading_count", "over_30s_count", "quantiles.*")
    )


def find_late_readings(
    readings: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Find readings that arrived after a KPI stream's watermark would have closed their one-minute window.

    ``frontier`` is the maximum event time among earlier arrivals. Only two small sets are sorted by arrival time: the
    first arrival of each distinct event time, which alone can advance it, and the readings that could be late given the
    maximum clock skew. Simultaneous arrivals are ordered by event time, so none of them makes another late.
    """
    arrivals = materialise(readings.select("msg_id", *SERIES_KEY, "ts", "received_at"))
    max_skew_micros = (
        arrivals.agg(F.max(clock.micros_between("received_at", "ts"))).first()[0] or 0
    )
    closed_at = clock.add_seconds(
        clock.period_start("ts", clock.MINUTE), clock.MINUTE + lateness_seconds
    )
    candidates = arrivals.filter(
        clock.micros_between("received_at", closed_at) <= max_skew_micros
    )
    first_arrivals = arrivals.groupBy("ts").agg(
        F.min("received_at").alias("received_at")
    )
    combined = candidates.withColumn("closed_at", closed_at).unionByName(
        first_arrivals, allowMissingColumns=True
    )
    with_max_event_time = (
        build_series(combined, [], ["received_at", "ts"])
        .running_max({"frontier": F.col("ts")})
        .rows
    )
    return with_max_event_time.filter(F.col("closed_at") <= F.col("frontier")).select(
        "msg_id",
        *SERIES_KEY,
        "ts",
        "frontier",
        clock.seconds_between("ts", "frontier").alias("seconds_behind"),
    )


def add_routing_columns(messages: DataFrame, root: str = TOPIC_ROOT) -> DataFrame:
    """Add the columns the bridge uses to route each published message.

    Adds ``subscribed`` (the topic is ``<root>/<machine>/<channel>``), the topic levels ``msg_key`` and ``channel``, and
    ``readable`` (the payload is JSON).
    """
    channels = "|".join(sensor.channel for sensor in SENSORS)
    return messages.withColumns(
        {
            "subscribed": F.col("topic").rlike(
                rf"^{re.escape(root)}/[^/]*/({channels})\z"
            ),
            "msg_key": F.split_part("topic", F.lit("/"), F.lit(-2)),
            "channel": F.substring_index("topic", "/", -1),
            "readable": payloads.is_json(F.col("payload")),
        }
    )


def audit_routing(messages: DataFrame, root: str = TOPIC_ROOT) -> DataFrame:
    """Count published messages and distinct topics per day and bridge routing outcome."""
    payload_matches_topic = (
        (F.col("machine_id") == F.col("msg_key"))
        & (map_sensor_type(lambda sensor: sensor.channel) == F.col("channel"))
        & payloads.has_string_machine_id(F.col("payload"))
    )
    outcome = (
        F.when(
            F.col("topic").isin([f"{root}/{sensor.channel}" for sensor in SENSORS]),
            "legacy_topic",
        )
        .when(~F.col("subscribed"), "other_topic")
        .when(~F.col("readable"), "bad_payload")
        .when(payload_matches_topic, "consistent")
        .otherwise("mismatch")
    )
    return (
        add_routing_columns(decode(messages), root)
        .groupBy(
            clock.utc_day("received_at").alias("received_day"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("publish_count"),
            F.count_distinct("topic").alias("topic_count"),
        )
    )


def encode(readings: DataFrame) -> DataFrame:
    """Encode readings as topic records: ``key`` (machine ID), ``value`` (JSON) and ``timestamp`` (event time)."""
    return readings.select(
        F.col("machine_id").cast("binary").alias("key"),
        payloads.serialize_reading().cast("binary").alias("value"),
        F.col("ts").alias("timestamp"),
    )


@cache
def _decoding_columns() -> tuple[Column, Column, dict[str, Column]]:
    """Build the expressions for the three steps of :func:`decode`. Cached because this takes a thousand JVM calls."""
    payload = F.col("payload")
    canonical_payload = F.col("_usual")
    field_values = map(
        F.coalesce,
        payloads.parse_canonical_reading(canonical_payload),
        payloads.extract_reading(F.col("_parsed")),
    )
    return (
        F.when(payloads.has_canonical_layout(payload), payload),
        F.when(canonical_payload.isNull(), payloads.parse_message(payload)),
        {
            f"_{name}": value
            for name, value in zip(payloads.Reading._fields, field_values)
        },
    )
