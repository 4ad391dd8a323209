"""Streaming jobs that monitor anomaly scores and alert operators."""

import time
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeloom.domain import (
    ALERT_THRESHOLD,
    CONFIG_REFRESH_SECONDS,
    SCORE_COLUMN,
    SERIES_KEY,
)
from gaugeloom.functions.scores import count_above, is_rising_edge, severity
from gaugeloom.functions.sensors import has_machine_and_timestamp
from gaugeloom.operators import panels
from gaugeloom.operators.alerts import SCORE_ORDER, earlier_scores
from gaugeloom.operators.thresholds import threshold_in_force
from gaugeloom.sources.tables import Table
from gaugeloom.streaming.memory import start_with_lags
from gaugeloom.streaming.recovery import with_replay_deduplication
from gaugeloom.streaming.runner import (
    Sink,
    StreamSettings,
    for_each_batch,
    use_rocksdb_state_store,
)

# Base deduplication key for alerts replayed after checkpoint loss.
_MOMENT = ("ts", *SERIES_KEY)


def start_notices(
    scores: DataFrame,
    output: Sink,
    settings: StreamSettings,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append one notice, with its severity, each time a sensor's score crosses into the alert range."""

    def detect_rising_edges(df: DataFrame) -> DataFrame:
        return df.filter(
            is_rising_edge(SCORE_COLUMN, "prev_score", threshold)
        ).withColumn("niveau", severity(SCORE_COLUMN))

    output = with_replay_deduplication(output, settings, (*_MOMENT, SCORE_COLUMN))
    return start_with_lags(
        _select_score_series(scores),
        SCORE_ORDER,
        SCORE_COLUMN,
        ["prev_score"],
        detect_rising_edges,
        output,
        settings,
    )


def start_alarms(
    scores: DataFrame,
    output: Sink,
    settings: StreamSettings,
    m: int = 3,
    n: int = 5,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append a row whenever an alarm (at least ``m`` of a sensor's last ``n`` scores are high) is raised or cleared."""
    lag_columns = earlier_scores(n)

    def detect_transitions(df: DataFrame) -> DataFrame:
        is_on, was_on = (
            count_above(window, threshold) >= m
            for window in ([SCORE_COLUMN, *lag_columns[:-1]], lag_columns)
        )
        return df.filter(is_on != was_on).withColumn(
            "transition", F.when(is_on, "raised").otherwise("cleared")
        )

    output = with_replay_deduplication(output, settings, (*_MOMENT, "transition"))
    return start_with_lags(
        _select_score_series(scores),
        SCORE_ORDER,
        SCORE_COLUMN,
        lag_columns,
        detect_transitions,
        output,
        settings,
    )


def start_alerts(
    scores: DataFrame,
    load_rules: Callable[[], DataFrame],
    load_changes: Callable[[], DataFrame],
    output: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append scores at or above the global threshold in effect at their event time, skipping null timestamps.

    The rules and change log are reloaded when their files change, and otherwise once a minute, so a new threshold needs
    no restart. It applies from the next full minute of event time, so a replay raises the same alerts as the live run.
    """
    output = with_replay_deduplication(output, settings, (*_MOMENT, SCORE_COLUMN))

    @lru_cache(maxsize=1)
    def load_thresholds(
        config_files: frozenset[str], time_bucket: float
    ) -> Callable[[DataFrame], DataFrame]:
        return threshold_in_force(load_rules(), load_changes())

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        config_files = frozenset(
            load_rules().inputFiles() + load_changes().inputFiles()
        )
        with_threshold = load_thresholds(
            config_files, time.monotonic() // CONFIG_REFRESH_SECONDS
        )
        output.append(
            with_threshold(batch_df).filter(F.col(SCORE_COLUMN) >= F.col("seuil")),
            label,
        )

    timestamped_df = scores.filter(F.col("ts").isNotNull()).select(
        *SERIES_KEY, *SCORE_ORDER
    )
    return for_each_batch(timestamped_df, write_alerts, settings)


def start_gauges(
    scores: DataFrame, table: Table, settings: StreamSettings, most_batches: int = 100
) -> StreamingQuery:
    """Upsert the latest score and colour band for each reporting sensor.

    Most rows are quickly superseded, so the table is compacted whenever its batch count exceeds ``most_batches``.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df, label)
        if table.batch_count() > most_batches:
            table.compact()

    with use_rocksdb_state_store(scores.sparkSession):
        return for_each_batch(panels.gauges(scores), upsert_batch, settings, "update")


def _select_score_series(scores: DataFrame) -> DataFrame:
    return scores.filter(has_machine_and_timestamp()).select(*SERIES_KEY, *SCORE_ORDER)
