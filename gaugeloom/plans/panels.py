"""Queries for the control room's dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from gaugeloom import schemas
from gaugeloom.operators import panels
from gaugeloom.plans.backlog import process_backlog
from gaugeloom.sources.tables import plant_table
from gaugeloom.sources.topics import read_plant_stream
from gaugeloom.streaming.alerts import start_gauges


def sensor_panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ordered time series per machine for the temperature and vibration panels."""
    return panels.sensor_curves(plant_table(spark, data_dir, "reading_history"))


def score_panel_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full history for the score panel to at most 1,000 points per series, preserving peaks."""
    return panels.score_curves(plant_table(spark, data_dir, "score_history"))


def score_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of scores across the green, yellow and red bands per machine and day."""
    return panels.band_distribution(plant_table(spark, data_dir, "score_history"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the scores per sensor type and day."""
    return panels.score_quantiles(plant_table(spark, data_dir, "score_history"))


def latest_machine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered machine's latest values, flagging enabled machines with no recent readings."""
    machine_config, readings = (
        plant_table(spark, data_dir, name)
        for name in ("machine_config", "reading_history")
    )
    return panels.machine_status(machine_config, readings)


def stream_risk_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gauge table: the latest score and colour band for each sensor."""
    return process_backlog(
        start_gauges,
        read_plant_stream(spark, data_dir, "score_history"),
        into=schemas.GAUGES,
    )
