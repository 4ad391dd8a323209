"""Queries that compute KPIs over time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.jobs import maintenance
from gaugeloom.operators import ingest, kpi
from gaugeloom.plans.backlog import process_backlog
from gaugeloom.sources.tables import Table, plant_table
from gaugeloom.sources.topics import read_plant_messages, read_plant_stream
from gaugeloom.sources.workspace import materialise
from gaugeloom.streaming import kpi as streams


def history_minute_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored readings per minute and sensor type, to backfill KPIs that the topic no longer covers."""
    return kpi.mean_per_type(plant_table(spark, data_dir, "reading_history"))


def stream_minute_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table: the mean value per sensor type for each closed one-minute window."""
    return process_backlog(
        streams.start_kpi, read_plant_stream(spark, data_dir), into=schemas.KPI
    ).drop("reading_count")


def stream_sliding_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per sensor type over a one-minute window that slides every 15 seconds."""
    return process_backlog(
        streams.start_kpi,
        read_plant_stream(spark, data_dir),
        into=schemas.KPI,
        slide=15,
    ).drop("unite")


def stream_machine_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute aggregates per machine and sensor, including the current open window."""
    return process_backlog(
        streams.start_machine_kpi,
        read_plant_stream(spark, data_dir),
        into=schemas.MACHINE_KPI,
    )


def stream_approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and the approximate distinct count of reporting machines per hour."""
    return process_backlog(
        streams.start_active_machines,
        read_plant_stream(spark, data_dir),
        into=schemas.ACTIVE_MACHINES,
    )


def kpi_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI table from on-time readings, upsert corrections for late ones, and report each window's outcome."""
    readings = ingest.decode_timestamped_readings(read_plant_messages(spark, data_dir))
    readings = materialise(
        readings.select("type_capteur", "ts", "valeur", "received_at")
    )
    table = Table.copy_of(
        kpi.mean_per_type(readings.filter(kpi.is_prompt())), schemas.KPI
    )
    key = list(schemas.KPI.key)
    old_kpi = table.read().select(
        *key,
        F.col("valeur").alias("old_valeur"),
        F.col("reading_count").alias("old_count")
    )
    maintenance.repair_kpi(readings, table)
    outcome = (
        F.when(F.col("old_count").isNull(), "inserted")
        .when(F.col("old_count") < F.col("reading_count"), "updated")
        .otherwise("kept")
    )
    repaired = table.read().join(old_kpi, key, "left")
    return repaired.select(
        *key, "valeur", "reading_count", "old_valeur", outcome.alias("outcome")
    )


def trailing_minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's trailing one-minute mean at each of its reading timestamps."""
    return kpi.trailing_mean(plant_table(spark, data_dir, "reading_history"))
