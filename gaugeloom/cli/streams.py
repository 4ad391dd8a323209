"""Streaming commands. Each can be interrupted at any time and resumes from its ``--progress`` checkpoint directory."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from gaugeloom import schemas
from gaugeloom.cli.login import connect
from gaugeloom.domain import ALERT_THRESHOLD, LATENESS_SECONDS, TOPIC_ROOT
from gaugeloom.sources.tables import Table, read_parquet
from gaugeloom.sources.topics import Topic, open_topic, stream_parquet
from gaugeloom.streaming import alerts as alert_streams
from gaugeloom.streaming import ingest, scoring
from gaugeloom.streaming import kpi as kpi_streams
from gaugeloom.streaming.runner import StreamSettings
from gaugeloom.streaming.service import MonitoringService, ServiceOutputs

log = logging.getLogger(__name__)


def serve(
    spark: SparkSession,
    *,
    source: Topic,
    model: str,
    rules: str,
    output: str,
    settings: StreamSettings,
    publishes: str | None = None,
    bridge_progress: str | None = None,
) -> None:
    """Run the monitoring service: consume one topic and write the clean readings, KPI and predictions tables.

    With --publishes, also run the bridge that forwards device messages to the topic.
    """
    start_bridge = None
    if publishes:
        device_stream = stream_parquet(spark, publishes, schemas.DEVICE_PUBLISHES)
        bridge_settings = replace(
            settings, progress=bridge_progress or f"{output}/_bridge"
        )
        start_bridge = partial(
            ingest.start_bridge, device_stream, source, bridge_settings
        )
        source.create(spark)
    outputs = ServiceOutputs.in_folder(spark, output)
    load_rules = partial(read_parquet, spark, rules, schemas.ALERT_CONFIG)
    unthrottled_stream = source.stream(spark)
    throttled_stream = source.stream(spark, paced=True)
    MonitoringService(
        unthrottled_stream,
        outputs,
        model,
        load_rules,
        settings,
        throttled_stream,
        start_bridge,
    ).run()


def serve_database(
    spark: SparkSession,
    *,
    source: Topic,
    model: str,
    database: str,
    settings: StreamSettings,
    jdbc_class: str | None = None,
) -> None:
    """Run the monitoring service with its three output tables and the alert rules in a SQL database."""
    db = connect(database, jdbc_class)
    outputs = ServiceOutputs.in_database(spark, db)
    load_rules = partial(db.alert_rules, spark)
    unthrottled_stream = source.stream(spark)
    throttled_stream = source.stream(spark, paced=True)
    MonitoringService(
        unthrottled_stream, outputs, model, load_rules, settings, throttled_stream
    ).run()


def bridge(
    spark: SparkSession,
    *,
    publishes: str,
    topic: str,
    settings: StreamSettings,
    root: str = TOPIC_ROOT,
) -> None:
    """Forward temperature and vibration messages from the devices to the readings topic."""
    device_stream = stream_parquet(spark, publishes, schemas.DEVICE_PUBLISHES)
    query = ingest.start_bridge(device_stream, open_topic(topic), settings, root)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(timeout=60)
        log.info("Payloads so far: %s", ingest.bridge_counts(spark, settings))


def debug(
    spark: SparkSession,
    *,
    source: Topic,
    settings: StreamSettings,
    output: str | None = None,
    console_rows: int = ingest.CONSOLE_ROWS,
) -> None:
    """Print the topic's decoded, unfiltered messages, or write them all to a table with --output."""
    table = Table(spark, output, schemas.CLEAN_READINGS) if output else None
    ingest.start_debug(
        source.stream(spark, paced=True), table, settings, console_rows
    ).awaitTermination()


def archive(
    spark: SparkSession, *, source: Topic, output: str, settings: StreamSettings
) -> None:
    """Archive the raw topic, partitioned by day. The archive can later be passed as --topic."""
    ingest.start_archive(
        source.stream(spark, paced=True), output, settings
    ).awaitTermination()


def clean(
    spark: SparkSession, *, source: Topic, output: str, settings: StreamSettings
) -> None:
    """Append the topic's valid readings to a table."""
    table = Table(spark, output, schemas.CLEAN_READINGS)
    ingest.start_cleaning(
        source.stream(spark, paced=True), table, settings
    ).awaitTermination()


def replay(
    spark: SparkSession, *, source: Topic, readings: str, settings: StreamSettings
) -> None:
    """Merge a topic into a readings table populated from another source, inserting only missing readings."""
    table = Table(spark, readings, schemas.CLEAN_READINGS)
    ingest.start_replay(
        source.stream(spark, paced=True), table, settings
    ).awaitTermination()


def dedupe(
    spark: SparkSession,
    *,
    source: Topic,
    output: str,
    settings: StreamSettings,
    remember: str = ingest.REMEMBER_FOR,
) -> None:
    """Deduplicate the topic's readings and append them to a table."""
    table = Table(spark, output, schemas.READINGS)
    ingest.start_dedupe(
        source.stream(spark), table, settings, remember
    ).awaitTermination()


def enabled_only(
    spark: SparkSession,
    *,
    source: Topic,
    register: str,
    output: str,
    settings: StreamSettings,
) -> None:
    """Append readings from currently enabled machines to a table."""
    load_register = partial(read_parquet, spark, register, schemas.MACHINE_CONFIG)
    table = Table(spark, output, schemas.ENABLED_READINGS)
    ingest.start_enabled_only(
        source.stream(spark, paced=True), load_register, table, settings
    ).awaitTermination()


def kpi(
    spark: SparkSession,
    *,
    source: Topic,
    output: str,
    settings: StreamSettings,
    slide: int | None = None,
    lateness: int = LATENESS_SECONDS,
) -> None:
    """Append the mean value per sensor type to a table as each one-minute window closes."""
    table = Table(spark, output, schemas.KPI)
    kpi_streams.start_kpi(
        source.stream(spark), table, settings, slide, lateness
    ).awaitTermination()


def machine_kpi(
    spark: SparkSession,
    *,
    source: Topic,
    output: str,
    settings: StreamSettings,
    lateness: int = LATENESS_SECONDS,
) -> None:
    """Maintain a table of one-minute KPIs per machine and sensor."""
    table = Table(spark, output, schemas.MACHINE_KPI)
    kpi_streams.start_machine_kpi(
        source.stream(spark), table, settings, lateness
    ).awaitTermination()


def active_machines(
    spark: SparkSession,
    *,
    source: Topic,
    output: str,
    settings: StreamSettings,
    lateness: int = LATENESS_SECONDS,
) -> None:
    """Maintain a table of hourly counts of readings and active machines."""
    table = Table(spark, output, schemas.ACTIVE_MACHINES)
    kpi_streams.start_active_machines(
        source.stream(spark), table, settings, lateness
    ).awaitTermination()


def score(
    spark: SparkSession,
    *,
    source: Topic,
    model: str,
    output: str,
    settings: StreamSettings,
    within_batch: bool = False,
) -> None:
    """Score each valid reading and append the prediction to a table. The latest model is loaded on restart."""
    table = Table(spark, output, schemas.PREDICTIONS)
    scoring.start_scoring(
        source.stream(spark), model, table, settings, not within_batch
    ).awaitTermination()


def alerts(
    spark: SparkSession,
    *,
    predictions: str,
    rules: str,
    changes: str,
    output: str,
    settings: StreamSettings,
) -> None:
    """Append predictions at or above the global threshold to a table. The threshold can change at runtime."""
    load_rules = partial(read_parquet, spark, rules, schemas.ALERT_CONFIG)
    load_changes = partial(read_parquet, spark, changes, schemas.CONFIG_CHANGES)
    scores = Table(spark, predictions, schemas.SCORES).stream()
    table = Table(spark, output, schemas.ALERTS)
    alert_streams.start_alerts(
        scores, load_rules, load_changes, table, settings
    ).awaitTermination()


def notices(
    spark: SparkSession,
    *,
    predictions: str,
    output: str,
    settings: StreamSettings,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Append a notification to a table each time a sensor enters the alert state."""
    scores = Table(spark, predictions, schemas.SCORES).stream()
    table = Table(spark, output, schemas.ALERT_NOTICES)
    alert_streams.start_notices(scores, table, settings, threshold).awaitTermination()


def alarms(
    spark: SparkSession,
    *,
    predictions: str,
    output: str,
    settings: StreamSettings,
    m: int = 3,
    n: int = 5,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Append a row to a table whenever a sensor's m-of-n alarm is raised or cleared."""
    scores = Table(spark, predictions, schemas.SCORES).stream()
    table = Table(spark, output, schemas.ALARM_TRANSITIONS)
    alert_streams.start_alarms(
        scores, table, settings, m, n, threshold
    ).awaitTermination()


def gauges(
    spark: SparkSession, *, predictions: str, output: str, settings: StreamSettings
) -> None:
    """Maintain a table of the latest score and status colour for each sensor."""
    scores = Table(spark, predictions, schemas.SCORES).stream()
    table = Table(spark, output, schemas.GAUGES)
    alert_streams.start_gauges(scores, table, settings).awaitTermination()


COMMANDS = (
    serve,
    serve_database,
    bridge,
    debug,
    archive,
    clean,
    replay,
    dedupe,
    enabled_only,
    kpi,
    machine_kpi,
    active_machines,
    score,
    alerts,
    notices,
    alarms,
    gauges,
)
