"""Build the datasets for the control room's dashboard panels and gauges."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import SCORE_COLUMN, SENSORS, SERIES_KEY
from gaugeloom.functions import clock
from gaugeloom.functions.quantiles import tail_quantiles
from gaugeloom.functions.scores import BANDS, band, reaches_threshold
from gaugeloom.functions.sensors import has_machine_and_timestamp, is_known_sensor, unit
from gaugeloom.operators.series import build_series
from gaugeloom.operators.temporal import get_reference_time


def sensor_curves(readings: DataFrame) -> DataFrame:
    """Return the readings as numbered points of one time series per sensor type and machine."""
    points = readings.filter(has_machine_and_timestamp() & is_known_sensor())
    numbered = (
        build_series(points, SERIES_KEY, ["ts", "valeur"]).numbered("point_no").rows
    )
    return numbered.select(
        "type_capteur", "machine_id", "point_no", "ts", "valeur", unit().alias("unite")
    )


def score_curves(scores: DataFrame, max_buckets: int = 1_000) -> DataFrame:
    """Downsample each score series to at most ``max_buckets`` buckets. Each keeps its maximum so no alert is hidden."""
    scores = scores.filter(has_machine_and_timestamp())
    min_micros, max_micros = (
        micros or 0
        for micros in scores.agg(
            F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        ).first()
    )
    bucket_width = (
        (max_micros - min_micros) // (max_buckets * clock.MICROS_PER_SECOND) + 1
    ) * clock.MICROS_PER_SECOND
    bucket_start = F.timestamp_micros(
        clock.floor_div(F.unix_micros("ts") - min_micros, bucket_width) * bucket_width
        + min_micros
    )
    return (
        scores.groupBy(*SERIES_KEY, bucket_start.alias("bucket_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(SCORE_COLUMN).alias("mean_score"),
            F.max(SCORE_COLUMN).alias("max_score"),
        )
        .withColumn("over_threshold", reaches_threshold("max_score"))
    )


def band_distribution(scores: DataFrame) -> DataFrame:
    """Count the scores in each gauge colour band per machine and day."""
    return (
        scores.filter(has_machine_and_timestamp())
        .groupBy("machine_id", clock.utc_day("ts").alias("score_day"))
        .agg(
            *(
                F.count_if(band(SCORE_COLUMN) == colour).alias(f"{colour}_count")
                for colour in BANDS
            ),
            (F.count_if(reaches_threshold(SCORE_COLUMN)) / F.count("*")).alias(
                "red_share"
            ),
        )
    )


def score_quantiles(scores: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of the scores per sensor type and day."""
    return (
        scores.filter(F.col("ts").isNotNull())
        .groupBy("type_capteur", clock.utc_day("ts").alias("score_day"))
        .agg(
            F.count("*").alias("row_count"),
            tail_quantiles(F.col(SCORE_COLUMN)).alias("quantiles"),
        )
        .select("type_capteur", "score_day", "row_count", "quantiles.*")
    )


def gauges(scores: DataFrame) -> DataFrame:
    """Return each sensor's latest score and colour band. Accepts batch or streaming input in any arrival order."""
    return (
        scores.filter(has_machine_and_timestamp())
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.struct("ts", SCORE_COLUMN, "valeur")).alias("latest"))
        .select(*SERIES_KEY, "latest.ts", "latest.valeur", f"latest.{SCORE_COLUMN}")
        .withColumn("band", band(SCORE_COLUMN))
    )


def machine_status(
    registry: DataFrame,
    readings: DataFrame,
    timeout_seconds: int = 5 * clock.MINUTE,
    now: datetime | None = None,
) -> DataFrame:
    """Return each registered machine's latest values, and flag enabled machines that have stopped reporting."""

    def get_latest_reading(sensor_type: str) -> Column:
        return F.max(
            F.when(F.col("type_capteur") == sensor_type, F.struct("ts", "valeur"))
        ).alias(sensor_type)

    reference_time = get_reference_time(readings, now)
    sensor_names = [sensor.name for sensor in SENSORS]
    latest_readings = (
        readings.filter(has_machine_and_timestamp() & (F.col("ts") <= reference_time))
        .groupBy("machine_id")
        .agg(*map(get_latest_reading, sensor_names))
    )
    is_reporting = F.greatest(
        *(F.col(name).ts for name in sensor_names)
    ) > clock.add_seconds(reference_time, -timeout_seconds)
    sensor_columns = [
        column
        for name in sensor_names
        for column in (
            F.col(name).valeur.alias(name),
            F.col(name).ts.alias(f"{name}_ts"),
        )
    ]
    is_stale = F.col("enabled").eqNullSafe(True) & ~is_reporting.eqNullSafe(True)
    return registry.join(latest_readings, "machine_id", "left").select(
        "machine_id", "enabled", *sensor_columns, is_stale.alias("silent")
    )
