"""Estimate plant parameters and calibrate scores from historical data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import SCORE_COLUMN, SENSORS, SERIES_KEY, TICK_SECONDS
from gaugeloom.functions import clock
from gaugeloom.functions.sensors import is_known_sensor, map_sensor_type
from gaugeloom.operators.faults import mark_faults
from gaugeloom.sources.workspace import materialise

# Below this alpha a series converges too slowly for its set-point to be estimated.
_MIN_ALPHA = 0.001


def estimate_inertia(
    readings: DataFrame, reports: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Estimate each sensor's alpha and set-point by regressing its value on the previous tick's value.

    Readings in fault periods are excluded. Each reading is exploded to its own tick and the next, so a single
    aggregation both deduplicates the values of a tick and pairs the result with its predecessor.
    """
    normal_readings = mark_faults(readings, reports).filter(~F.col("faulty"))
    current, previous = (
        F.max(F.when(F.col("ticks_back") == lag, F.col("valeur").cast("double")))
        for lag in (0, 1)
    )
    pairs = (
        normal_readings.select(
            *SERIES_KEY,
            "valeur",
            F.posexplode(F.array("ts", clock.add_seconds("ts", TICK_SECONDS))).alias(
                "ticks_back", "tick"
            ),
        )
        .groupBy(*SERIES_KEY, "tick")
        .agg(current.alias("later"), previous.alias("earlier"))
        .dropna()
    )
    slope = F.when(
        F.min("earlier") < F.max("earlier"), F.regr_slope("later", "earlier")
    )
    alpha = 1 - slope
    intercept = F.avg("later") - slope * F.avg("earlier")
    return (
        pairs.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            alpha.alias("alpha"),
            F.when(alpha > _MIN_ALPHA, intercept / alpha).alias("target"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def estimate_regime_levels(readings: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Estimate each sensor type's normal and fault levels with k-means (k=2), initialised at the nominal levels.

    The readings are scanned once; the iterations run on a histogram of their distinct values.
    """
    value, count = F.col("value"), F.col("count")
    known_readings = readings.filter(is_known_sensor())
    histogram = materialise(
        known_readings.groupBy(
            "type_capteur", F.col("valeur").cast("double").alias("value")
        ).count()
    )

    def update_centroids(centroids: dict[str, tuple[float, float]]) -> DataFrame:
        normal, fault = (
            map_sensor_type(
                lambda sensor, cluster=cluster: centroids[sensor.name][cluster]
            )
            for cluster in (0, 1)
        )
        is_normal = value <= (normal + fault) / 2
        normal_count, fault_count = (
            F.sum(F.when(in_cluster, count).otherwise(0))
            for in_cluster in (is_normal, ~is_normal)
        )
        normal = F.coalesce(
            F.try_divide(F.sum(F.when(is_normal, value * count)), normal_count), normal
        )
        fault = F.coalesce(
            F.try_divide(F.sum(F.when(~is_normal, value * count)), fault_count), fault
        )
        return histogram.groupBy("type_capteur").agg(
            normal.alias("normal_level"),
            fault.alias("fault_level"),
            ((normal + fault) / 2).alias("boundary"),
            normal_count.alias("normal_count"),
            fault_count.alias("fault_count"),
        )

    centroids = {
        sensor.name: (sensor.set_point, sensor.fault_level) for sensor in SENSORS
    }
    clusters = update_centroids(centroids)
    previous_sizes = None
    for _ in range(max_iterations - 1):
        cluster_rows = clusters.collect()
        sizes = {row.type_capteur: row.normal_count for row in cluster_rows}
        if sizes == previous_sizes:
            break
        centroids |= {
            row.type_capteur: (row.normal_level, row.fault_level)
            for row in cluster_rows
        }
        clusters = update_centroids(centroids)
        previous_sizes = sizes
    return clusters


def fit_score_calibration(labelled_scores: DataFrame) -> DataFrame:
    """Fit a logistic regression from score to fault probability per sensor type, and compute its log loss.

    If the scores of the two classes do not overlap, there is no maximum-likelihood estimate and the fit is null.
    """
    score = F.col(SCORE_COLUMN)
    faulty = F.col("faulty")
    count = F.col("count")
    histogram = materialise(
        labelled_scores.groupBy("type_capteur", SCORE_COLUMN, "faulty").count()
    )
    faulty_score = F.when(faulty, score)
    normal_score = F.when(~faulty, score)
    has_overlap = (F.min(faulty_score) < F.max(normal_score)) & (
        F.max(faulty_score) > F.min(normal_score)
    )
    fittable_types = (
        histogram.filter(is_known_sensor())
        .groupBy("type_capteur")
        .agg(has_overlap.alias("overlap"))
        .filter("overlap")
    )
    coefficients = {
        name: _fit_logistic(histogram.filter(F.col("type_capteur") == name))
        for name, _ in fittable_types.collect()
    }

    def get_coefficient(index: int) -> Column:
        return map_sensor_type(
            lambda sensor: F.lit(
                coefficients.get(sensor.name, (None, None))[index]
            ).cast("double")
        )

    margin = F.when(faulty, 1).otherwise(-1) * (
        get_coefficient(0) + get_coefficient(1) * score
    )
    loss = F.log1p(F.exp(-F.abs(margin))) + (F.abs(margin) - margin) / 2
    return histogram.groupBy("type_capteur").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(faulty, count).otherwise(0)).alias("faulty_count"),
        get_coefficient(0).alias("intercept"),
        get_coefficient(1).alias("slope"),
        (F.sum(count * loss) / F.sum(count)).alias("log_loss"),
    )


def _fit_logistic(histogram: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood intercept and slope, weighting each distinct score by its row count."""
    training_df = VectorAssembler(
        inputCols=[SCORE_COLUMN], outputCol="features"
    ).transform(histogram)
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.0, tol=1e-14, maxIter=500
    )
    model = estimator.fit(
        training_df.withColumn("label", F.col("faulty").cast("double"))
    )
    return model.intercept, float(model.coefficients[0])
