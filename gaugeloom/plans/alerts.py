"""Queries that raise, count and rank alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeloom import schemas
from gaugeloom.operators import alerts, thresholds
from gaugeloom.plans.backlog import process_backlog
from gaugeloom.sources.tables import plant_table
from gaugeloom.sources.topics import read_plant_stream
from gaugeloom.streaming import alerts as streams


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics: new alerts in the last five minutes, latest score and enabled machine count."""
    return alerts.board(
        _read_scores(spark, data_dir), plant_table(spark, data_dir, "machine_config")
    )


def current_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert, with its severity and recommended action, for the alert banner."""
    return alerts.newest_alert(_read_scores(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions at or above the configured global threshold."""
    threshold = thresholds.global_threshold(
        plant_table(spark, data_dir, "alert_config")
    )
    return alerts.feed(_read_scores(spark, data_dir), threshold)


def specific_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per machine and sensor using the most specific matching rule."""
    return thresholds.alerts_by_specific_rule(
        _read_scores(spark, data_dir), plant_table(spark, data_dir, "alert_config")
    )


def m_of_n_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score, flagged when at least three of the sensor's last five scores are high."""
    return alerts.persistent_alarms(_read_scores(spark, data_dir))


def operator_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each score into an operator state: normal, drift, confirmed, persistent or settled."""
    return alerts.states(_read_scores(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive high scores, for the maintenance log."""
    return alerts.episodes(_read_scores(spark, data_dir))


def top_risk_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten enabled machines per type by new alerts in the last week, for inspection planning."""
    return alerts.riskiest_machines(
        _read_scores(spark, data_dir), plant_table(spark, data_dir, "machine_config")
    )


def stream_alert_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications emitted when a sensor's score enters the alert range."""
    return process_backlog(
        streams.start_notices,
        _read_score_stream(spark, data_dir),
        into=schemas.ALERT_NOTICES,
    )


def stream_m_of_n_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raised and cleared transitions of three-of-five alarms."""
    return process_backlog(
        streams.start_alarms,
        _read_score_stream(spark, data_dir),
        into=schemas.ALARM_TRANSITIONS,
    )


def stream_threshold_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when the global threshold is refreshed from the change log every minute."""
    load_rules, load_changes = (
        partial(plant_table, spark, data_dir, name)
        for name in ("alert_config", "config_changes")
    )
    return process_backlog(
        streams.start_alerts,
        _read_score_stream(spark, data_dir),
        load_rules,
        load_changes,
        into=schemas.ALERTS,
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_table(spark, data_dir, "score_history")


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plant_stream(spark, data_dir, "score_history")
