"""Tests for the CLI commands, in the order they would be used at a plant."""

import json

import pytest

from gaugeloom import schemas
from gaugeloom.cli import batch, streams
from gaugeloom.cli.main import main
from gaugeloom.plans import kpi_sql
from gaugeloom.plans.catalogue import QUERIES
from gaugeloom.sources.tables import read_parquet
from gaugeloom.sources.topics import FolderTopic
from tests.support import assert_matches_sql, at, deliver


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command and return its stdout. Streaming commands get a checkpoint directory and stop once caught up."""

    def run_command(command: str, **options: object) -> str:
        args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        if command.replace("-", "_") in [
            function.__name__ for function in streams.COMMANDS
        ]:
            args += [f"--progress={tmp_path}/progress/{command}", "--until-caught-up"]
        main([command, *args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark):
    return lambda path, table_spec: read_parquet(spark, str(path), table_spec)


@pytest.mark.parametrize("command", [*streams.COMMANDS, *batch.COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_named_queries(spark, run, awkward_plant, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    assert "advice" in run("query", name="current_alert", data=awkward_plant)
    run(
        "query",
        name="confusion_by_threshold",
        data=awkward_plant,
        output=tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 21


def test_banner_formats_latest_alert(run, tmp_path):
    scores = [
        (at(0), "pipe-1", "temperature", 149.0, 1, 0.99),
        (at(2), "pump-2", "vibration", 4.126, 1, 0.85),
    ]
    path = deliver(tmp_path / "scores", schemas.SCORES, scores)
    advice = "Intervention urgente - Réduire la charge"
    assert (
        run("banner", predictions=path)
        == f"[critique] VIBRATION pump-2: 4.13 mm/s, score 0.85. {advice}\n"
    )
    assert run("banner", predictions=path, threshold=1) == "No alert\n"


def test_command_requires_either_paths_or_database(run):
    with pytest.raises(
        SystemExit, match="either --database or --predictions and --register"
    ):
        run("board", predictions="somewhere")


def test_repair_kpi_backfills_recent_minutes_from_archive(
    run, read, awkward_plant, tmp_path
):
    run(
        "archive",
        topic=f"{awkward_plant}/sensor_messages.parquet",
        output=tmp_path / "archive",
    )
    run(
        "repair-kpi",
        archive=tmp_path / "archive",
        kpi=tmp_path / "kpi",
        since="2025-03-10T01:00:30+01:00",
    )
    closed_minutes_sql = f"""
        SELECT ts, type_kpi, valeur, reading_count FROM ({kpi_sql.KPI_LATE_REPAIR})
        WHERE ts >= '2025-03-10' AND ts + INTERVAL 90 SECOND <= (SELECT max(received_at) FROM sensor_messages)"""
    assert_matches_sql(
        read(tmp_path / "kpi", schemas.KPI).drop("unite"),
        closed_minutes_sql,
        awkward_plant,
    )
