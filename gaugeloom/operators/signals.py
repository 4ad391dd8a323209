"""Statistics on stored sensor signals, used for feature selection."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.domain import SERIES_KEY, VIBRATION
from gaugeloom.functions import clock
from gaugeloom.functions.sensors import (
    clamp,
    is_finite,
    has_machine_and_timestamp,
    is_known_sensor,
    map_sensor_type,
)
from gaugeloom.operators.series import Series, build_series
from gaugeloom.sources.workspace import materialise

# Number of readings per spectrum, and the frequencies (in cycles per block) summed into each band.
SPECTRUM_BLOCK_SIZE = 32
SPECTRUM_BANDS = {
    "low_power": range(1, 5),
    "mid_power": range(5, 11),
    "high_power": range(11, 17),
}


def compute_autocorrelations(
    readings: DataFrame, max_lag: int = 6, min_pairs: int = 30
) -> DataFrame:
    """Compute each sensor's Pearson autocorrelation at lags 1 to ``max_lag``; null for a constant signal."""
    value = F.col("value")
    lag_value = F.col("earlier")
    both_vary = (F.min(value) < F.max(value)) & (F.min(lag_value) < F.max(lag_value))
    correlation = F.try_divide(
        F.covar_pop(value, lag_value), F.stddev_pop(value) * F.stddev_pop(lag_value)
    )
    return (
        _build_lag_pairs(readings, max_lag)
        .filter(lag_value.isNotNull())
        .groupBy(*SERIES_KEY, "lag_rows")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def compute_partial_autocorrelations(
    readings: DataFrame, max_lag: int = 6, negligible_threshold: float = 0.1
) -> DataFrame:
    """Compute the fleet-wide autocorrelation (ACF) and partial autocorrelation (PACF) per sensor type."""
    value = F.col("value")
    lag_value = F.col("earlier")
    # Re-centre the pair covariance on the series mean after aggregating, to avoid a separate pass for the mean.
    mean_correction = (F.regr_avgy(value, lag_value) - F.avg(value)) * (
        F.avg(lag_value) - F.avg(value)
    )
    series_stats = (
        _build_lag_pairs(readings, max_lag)
        .groupBy(*SERIES_KEY, "lag_rows")
        .agg(
            (
                F.count(lag_value) * (F.covar_pop(value, lag_value) + mean_correction)
            ).alias("products"),
            (F.count(value) * F.var_pop(value)).alias("squares"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .fillna({"products": 0.0})
    )
    lags = range(1, max_lag + 1)

    def sum_at_lag(column: str, lag: int) -> Column:
        return F.sum(
            F.when(F.col("varies") & (F.col("lag_rows") == lag), F.col(column))
        )

    acf_df = series_stats.groupBy("type_capteur").agg(
        *(
            F.try_divide(sum_at_lag("products", lag), sum_at_lag("squares", lag)).alias(
                f"r{lag}"
            )
            for lag in lags
        )
    )
    lag_structs = [
        F.struct(
            F.lit(lag).alias("lag_rows"),
            F.col(f"r{lag}").alias("autocorrelation"),
            F.col(f"partial{lag}").alias("partial_correlation"),
        )
        for lag in lags
    ]
    return (
        _durbin_levinson(acf_df, max_lag)
        .select("type_capteur", F.inline(F.array(*lag_structs)))
        .withColumn("negligible", F.abs("partial_correlation") < negligible_threshold)
    )


def compute_vibration_spectra(readings: DataFrame) -> DataFrame:
    """Compute the power per frequency band for each complete block of a machine's vibration readings.

    Each Fourier coefficient is a weighted sum of a block's values, so the DFT is a regular aggregation.
    """
    numbered_df = (
        _build_value_series(readings.filter(F.col("type_capteur") == VIBRATION.name))
        .numbered("seq_no")
        .rows
    )
    block_index = clock.floor_div(F.col("seq_no") - 1, SPECTRUM_BLOCK_SIZE)
    sample_index = (F.col("seq_no") - 1 - block_index * SPECTRUM_BLOCK_SIZE).cast("int")
    cosines = F.lit(
        [
            math.cos(2 * math.pi * step / SPECTRUM_BLOCK_SIZE)
            for step in range(SPECTRUM_BLOCK_SIZE)
        ]
    )

    def compute_power(frequency: int) -> Column:
        cosine_indices = [
            F.pmod(F.col("place") * frequency + phase, SPECTRUM_BLOCK_SIZE)
            for phase in (0, SPECTRUM_BLOCK_SIZE // 4)
        ]
        return (
            sum(F.sum(F.col("value") * cosines[index]) ** 2 for index in cosine_indices)
            / SPECTRUM_BLOCK_SIZE
        )

    return (
        numbered_df.withColumns({"block_no": block_index + 1, "place": sample_index})
        .groupBy(*SERIES_KEY, "block_no")
        .agg(
            F.count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(
                sum(map(compute_power, frequencies)).alias(name)
                for name, frequencies in SPECTRUM_BANDS.items()
            ),
        )
        .filter(F.col("readings") == SPECTRUM_BLOCK_SIZE)
        .drop("type_capteur", "readings")
    )


def compute_input_drift(readings: DataFrame, training_records: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each day's readings and the training data, per sensor type.

    Both are binned at a width of 0.01. Stored readings lie within their sensor's valid range, and training outliers
    are clamped to just outside it, so each histogram has a few thousand bins regardless of data volume. The
    maximum distance occurs at a stored value or just below one.
    """
    low, high = (
        map_sensor_type(lambda sensor, bound=bound: sensor.valid_range[bound])
        for bound in (0, 1)
    )
    value_bin = F.floor(
        100 * clamp(F.col("valeur").cast("double"), low - 1, high + 1) + 0.5
    ).alias("bin")
    daily_keys = ["type_capteur", "reading_day"]
    observed_df = readings.filter(F.col("ts").isNotNull()).withColumn(
        "reading_day", clock.utc_day("ts")
    )
    observed_df = materialise(observed_df.groupBy(*daily_keys, value_bin).count())
    training_df = (
        training_records.filter(is_known_sensor() & is_finite(F.col("valeur")))
        .groupBy("type_capteur", value_bin)
        .count()
    )
    training_df = training_df.unionByName(
        observed_df.select("type_capteur", "bin", F.lit(0).alias("count"))
    )
    training_df = training_df.groupBy("type_capteur", "bin").agg(
        F.sum("count").alias("count")
    )
    distances = [
        F.abs(F.col(f"reading_{suffix}") - F.col(f"training_{suffix}"))
        for suffix in ("up_to", "below")
    ]
    return (
        _compute_ecdf(observed_df, daily_keys, "reading")
        .join(
            F.broadcast(_compute_ecdf(training_df, ["type_capteur"], "training")),
            ["type_capteur", "bin"],
        )
        .groupBy(*daily_keys, "reading_count", "training_count")
        .agg(F.max(F.greatest(*distances)).alias("ks_distance"))
    )


def _build_value_series(readings: DataFrame) -> Series:
    values = readings.filter(has_machine_and_timestamp()).select(
        *SERIES_KEY, "ts", F.col("valeur").cast("double").alias("value")
    )
    return build_series(values, SERIES_KEY, ["ts", "value"])


def _build_lag_pairs(readings: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per reading and lag, with its ``value`` and the lagged value in ``earlier`` (null if none)."""
    lag_cols = {lag: f"lag{lag}" for lag in range(1, max_lag + 1)}
    pairs = [
        F.struct(F.lit(lag).alias("lag_rows"), F.col(name).alias("earlier"))
        for lag, name in lag_cols.items()
    ]
    lagged = _build_value_series(readings).lagged("value", list(lag_cols.values())).rows
    return lagged.select(*SERIES_KEY, "value", F.inline(F.array(*pairs)))


def _durbin_levinson(df: DataFrame, max_lag: int) -> DataFrame:
    """Recursively derive the PACF columns ``partial1``, ``partial2``, ... from the ACF columns ``r1``, ``r2``, ..."""
    for order in range(1, max_lag + 1):
        weights = {lag: F.col(f"weight{lag}") for lag in range(1, order)}
        predicted = sum(
            (weight * F.col(f"r{order - lag}") for lag, weight in weights.items()),
            F.lit(0.0),
        )
        explained_variance = sum(
            (weight * F.col(f"r{lag}") for lag, weight in weights.items()), F.lit(0.0)
        )
        df = df.withColumn(
            f"partial{order}",
            F.try_divide(F.col(f"r{order}") - predicted, 1 - explained_variance),
        )
        pacf = F.col(f"partial{order}")
        updated_weights = {
            f"weight{lag}": weight - pacf * weights[order - lag]
            for lag, weight in weights.items()
        }
        df = df.withColumns({**updated_weights, f"weight{order}": pacf})
    return df


def _compute_ecdf(histogram: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Return the sample size and the empirical CDF at each bin, both including and excluding that bin."""
    window = Window.partitionBy(*keys)
    sample_size = F.sum("count").over(window)
    cumulative_count = F.sum("count").over(window.orderBy("bin"))
    return histogram.select(
        *keys,
        "bin",
        sample_size.alias(f"{prefix}_count"),
        F.try_divide(cumulative_count, sample_size).alias(f"{prefix}_up_to"),
        F.try_divide(cumulative_count - F.col("count"), sample_size).alias(
            f"{prefix}_below"
        ),
    )
