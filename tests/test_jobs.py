"""Test that jobs that write tables are idempotent and recover from a crash between writes."""

import pytest
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.jobs import maintenance
from gaugeloom.sources.tables import Table, plant_table
from gaugeloom.sources.topics import FolderTopic
from tests.support import at, deliver, create_df, collect_tuples

DAY = 86_400


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def copy(spark, awkward_plant):
    return lambda name: Table.copy_of(
        plant_table(spark, awkward_plant, name), schemas.PLANT_TABLES[name]
    )


@pytest.fixture
def changes(spark, awkward_plant):
    return plant_table(spark, awkward_plant, "config_changes")


def test_retention_counts_readings_exactly_once_after_crash(spark, monkeypatch):
    def create_readings_df(*rows):
        return create_df(
            spark,
            schemas.READINGS,
            [(None, value, timestamp, "temperature") for value, timestamp in rows],
        )

    raw_table = Table.copy_of(
        create_readings_df(
            (90, at(-1)), (91, at(0)), (92, at(7 * DAY + 59)), (93, None)
        ),
        schemas.READINGS,
    )
    rollup_table = Table.fresh(spark, schemas.MINUTE_MEANS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(raw_table, "_write", stop)
        maintenance.apply_retention(raw_table, rollup_table)
    assert raw_table.read().count() == 4

    raw_table.append(create_readings_df((100, at(-2))))
    for _ in range(2):
        maintenance.apply_retention(raw_table, rollup_table)
        assert collect_tuples(raw_table.read(), "valeur") == [(91,), (92,), (93,)]
        assert collect_tuples(rollup_table.read(), "ts", "valeur", "reading_count") == [
            (at(-60), 95, 2)
        ]

    raw_table.append(create_readings_df((110, at(-3))))
    maintenance.apply_retention(raw_table, rollup_table)
    assert collect_tuples(
        spark.read.parquet(rollup_table.folder.path), "ts", "valeur", "reading_count"
    ) == [(at(-60), 100, 3)]


def test_retention_does_not_rewrite_retained_partitions(spark):
    rows = [
        ("pipe-1", 90, at(hours * 3600), "temperature") for hours in range(0, 240, 12)
    ]
    raw_table = Table.copy_of(
        create_df(spark, schemas.READINGS, rows), schemas.READINGS
    )
    retained_partitions = sorted(raw_table.versions())[-7:]
    original_files = raw_table.read(retained_partitions).inputFiles()
    maintenance.apply_retention(raw_table, Table.fresh(spark, schemas.MINUTE_MEANS))
    assert raw_table.read(retained_partitions).inputFiles() == original_files
    assert (
        spark.read.parquet(raw_table.folder.path).count()
        == raw_table.read().count()
        == 15
    )


def test_compaction_accounts_for_every_score(spark, awkward_plant):
    scores_df = plant_table(spark, awkward_plant, "score_history")
    compacted_table = Table.fresh(spark, schemas.COMPACT_SCORES)
    null_key_table = Table.fresh(spark, schemas.SCORES)
    maintenance.compact_scores(scores_df, compacted_table, null_key_table)
    assert collect_tuples(null_key_table.read()) == collect_tuples(
        scores_df.filter("machine_id IS NULL OR ts IS NULL")
    )
    assert (
        compacted_table.read().agg(F.sum("copies")).first()[0]
        + null_key_table.read().count()
        == scores_df.count()
    )
