"""Test streaming jobs over multiple batches, with restarts between batches and crashes before the checkpoint commit."""

import time
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from gaugeloom import schemas
from gaugeloom.plans import alerts_sql, panels_sql
from gaugeloom.sources.tables import Table
from gaugeloom.sources.topics import FolderTopic, stream_parquet
from gaugeloom.streaming import alerts
from gaugeloom.streaming.runner import StreamSettings
from tests.support import (
    assert_matches_sql,
    at,
    deliver,
    create_df,
    payload,
    read_plant_rows,
    collect_tuples,
)

DAY = 86_400
ALL_TIME = 3_000 * 365 * DAY
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MESSAGE_IDS = count()


class CrashingTable(Table):
    """Table that fails once when ``crash`` is set, after writing the batch but before the checkpoint commit."""

    crash = False

    def append(self, df, label=None):
        super().append(df, label)
        if self.crash:
            self.crash = False
            raise RuntimeError("Crash")


class StreamHarness:
    """Run a streaming job from a source directory to an output table, restarting it for each input batch."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        job: Callable,
        into,
        source=schemas.SENSOR_MESSAGES,
        extra_inputs=(),
    ):
        self.deliver = partial(deliver, base_dir / "source", source)
        self.table = CrashingTable(spark, str(base_dir / "table"), into)
        settings = StreamSettings(str(base_dir / "progress"), until_caught_up=True)
        self.start = lambda: job(
            stream_parquet(spark, str(base_dir / "source"), source),
            *extra_inputs,
            self.table,
            settings,
        )

    def feed(self, rows: list[tuple], crash: bool = False) -> None:
        self.deliver(rows)
        if crash:
            self.table.crash = True
            with pytest.raises(StreamingQueryException, match="Crash"):
                self.start().awaitTermination()
        self.start().awaitTermination()

    def feed_in_thirds(self, rows: list[tuple]) -> None:
        batch_size = len(rows) // 3
        self.feed(rows[:batch_size])
        self.feed(rows[batch_size : 2 * batch_size], crash=True)
        self.feed(rows[2 * batch_size :])


@pytest.fixture
def rig(spark, tmp_path) -> Callable[..., StreamHarness]:
    return partial(StreamHarness, spark, tmp_path)


def message(
    value: float,
    event_second: int,
    machine_id: str = "pipe-1",
    arrival_second: int | None = None,
) -> tuple:
    return (
        next(MESSAGE_IDS),
        machine_id,
        payload(machine_id, value, at(event_second)),
        at(event_second if arrival_second is None else arrival_second),
    )


def test_gauges_handle_out_of_order_data_and_compact_output(rig, awkward_plant):
    harness = rig(
        partial(alerts.start_gauges, most_batches=2), schemas.GAUGES, schemas.SCORES
    )
    harness.feed_in_thirds(read_plant_rows(awkward_plant, "score_history"))
    assert_matches_sql(
        harness.table.read(), panels_sql.STREAM_RISK_GAUGE, awkward_plant
    )
    assert harness.table.batch_count() == 1


def test_running_stream_applies_threshold_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "CONFIG_REFRESH_SECONDS", ALL_TIME)
    monkeypatch.setattr(
        alerts, "threshold_in_force", Mock(wraps=alerts.threshold_in_force)
    )
    config_table, changes_table, alerts_table = (
        Table(spark, str(tmp_path / name), spec)
        for name, spec in (
            ("rules", schemas.ALERT_CONFIG),
            ("log", schemas.CONFIG_CHANGES),
            ("out", schemas.ALERTS),
        )
    )

    def write_scores(*seconds: int) -> str:
        scores = [
            (at(second), "pipe-1", "vibration", 1.0, 1.0, 0.6) for second in seconds
        ]
        return deliver(tmp_path / "scores", schemas.SCORES, scores)

    stream_settings = StreamSettings(str(tmp_path / "progress"), "100 milliseconds")
    query = alerts.start_alerts(
        stream_parquet(spark, write_scores(0), schemas.SCORES),
        config_table.read,
        changes_table.read,
        alerts_table,
        stream_settings,
    )
    try:
        query.processAllAvailable()
        changes_table.append(
            create_df(
                spark,
                schemas.CONFIG_CHANGES,
                [(1, at(10), "threshold", None, None, None, None, 0.5)],
            )
        )
        for second in (59, 60):
            write_scores(second)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(alerts_table.read(), "ts", "seuil") == [(at(60), 0.5)]
    assert alerts.threshold_in_force.call_count == 2


def test_backfilled_score_updates_gauge(spark, settings):
    scores_table = Table.fresh(spark, schemas.SCORES)
    gauges_table = Table.fresh(spark, schemas.GAUGES)
    for second, score, label in ((0, 0.1, "stream-a-0"), (2, 0.99, "backfill-a")):
        scores_table.append(
            create_df(
                spark,
                schemas.SCORES,
                [(at(second), "pipe-1", "vibration", 1.0, 1.0, score)],
            ),
            label,
        )
        alerts.start_gauges(
            scores_table.stream(), gauges_table, settings
        ).awaitTermination()
    assert collect_tuples(gauges_table.read(), "band") == [("red",)]


def test_notices_are_not_duplicated_after_checkpoint_loss(
    spark, tmp_path, settings, awkward_plant
):
    table = Table(spark, str(tmp_path / "table"), schemas.ALERT_NOTICES)
    scores_df = stream_parquet(
        spark, f"{awkward_plant}/score_history.parquet", schemas.SCORES
    )
    for checkpoint_name in ("first", "lost"):
        alerts.start_notices(
            scores_df, table, settings.of(checkpoint_name)
        ).awaitTermination()
    assert_matches_sql(table.read(), alerts_sql.STREAM_ALERT_EDGES, awkward_plant)
