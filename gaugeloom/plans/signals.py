"""Queries that analyse the stored signals and estimate the plant's parameters from them."""

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.operators import calibration, signals
from gaugeloom.sources.tables import plant_table


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's autocorrelation at lags one to six."""
    return signals.compute_autocorrelations(_load_readings(spark, data_dir))


def partial_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's partial autocorrelation up to lag six, to check whether five lags are enough."""
    return signals.compute_partial_autocorrelations(_load_readings(spark, data_dir))


def spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vibration power in the low, mid and high frequency bands, per machine and block of 32 readings."""
    return signals.compute_vibration_spectra(_load_readings(spark, data_dir))


def input_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure input drift as the Kolmogorov-Smirnov distance between each day's values and the training data."""
    return signals.compute_input_drift(
        _load_readings(spark, data_dir),
        plant_table(spark, data_dir, "training_records"),
    )


def fit_series_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's smoothing factor (alpha) and set-point from its readings during normal operation."""
    return calibration.estimate_inertia(
        _load_readings(spark, data_dir), plant_table(spark, data_dir, "fault_reports")
    )


def fit_regime_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor type's normal level, fault level and the threshold between them, without labels."""
    return calibration.estimate_regime_levels(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_table(spark, data_dir, "reading_history")
