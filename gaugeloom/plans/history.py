"""Maintenance queries for the stored readings and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.jobs import maintenance
from gaugeloom.operators import history, inertia
from gaugeloom.sources.tables import Table, plant_table


def retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return both storage tiers: seven days of raw readings and one-minute means of older ones."""
    raw_table = Table.fresh(spark, schemas.READINGS)
    minute_table = Table.fresh(spark, schemas.MINUTE_MEANS)
    maintenance.apply_retention(
        raw_table, minute_table, initial=plant_table(spark, data_dir, "reading_history")
    )
    raw_tier = raw_table.read().withColumns(
        {"tier": F.lit("raw"), "reading_count": F.lit(1)}
    )
    return (
        minute_table.read()
        .select(F.lit("minute").alias("tier"), "*")
        .unionByName(raw_tier)
    )


def compact_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the predictions to one row per reading, removing duplicates appended by restarts."""
    compacted = Table.fresh(spark, schemas.COMPACT_SCORES)
    unidentified = Table.fresh(spark, schemas.SCORES)
    maintenance.compact_scores(
        plant_table(spark, data_dir, "score_history"), compacted, unidentified
    )
    return compacted.read()


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors and days with unscored readings or orphaned scores, which indicate a failed sink."""
    readings, scores = (
        plant_table(spark, data_dir, name)
        for name in ("reading_history", "score_history")
    )
    return history.reconcile(readings, scores)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's readings that are longer than the model's lag window."""
    return history.find_gaps(plant_table(spark, data_dir, "reading_history"))


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each stored series, using its machine's smoothing factor."""
    readings, machine_config = (
        plant_table(spark, data_dir, name)
        for name in ("reading_history", "machine_config")
    )
    return inertia.smooth(readings, machine_config)
