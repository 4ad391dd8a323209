"""Queries that evaluate the stored scores against staff-reported faults."""

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.operators import calibration, evaluation
from gaugeloom.operators.faults import mark_faults
from gaugeloom.sources.tables import plant_table


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, per sensor type and overall."""
    return evaluation.auc_per_type(_read_labelled_scores(spark, data_dir))


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily ROC AUC to within 0.01."""
    return evaluation.daily_auc(_read_labelled_scores(spark, data_dir))


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall at every configurable threshold."""
    return evaluation.confusion(_read_labelled_scores(spark, data_dir))


def score_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores for normal operation and each fault type, to show which sensors respond to which faults."""
    return evaluation.levels_by_regime(_read_labelled_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect model drift by comparing each sensor's daily fault-free mean score with the fleet's initial baseline."""
    return evaluation.drift(_read_labelled_scores(spark, data_dir))


def onset_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by seconds since fault onset."""
    return evaluation.onset_profile(_read_labelled_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve per sensor type that maps scores to fault probabilities."""
    return calibration.fit_score_calibration(_read_labelled_scores(spark, data_dir))


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's alert lead time over a fixed limit for each fault."""
    return evaluation.lead_times(*_read_scores_and_reports(spark, data_dir))


def m_of_n_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false alarms, detected faults and delay for rules requiring one to five high scores out of five."""
    return evaluation.persistence_tradeoff(*_read_scores_and_reports(spark, data_dir))


def _read_scores_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return plant_table(spark, data_dir, "score_history"), plant_table(
        spark, data_dir, "fault_reports"
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_faults(*_read_scores_and_reports(spark, data_dir))
