"""Queries that build the labelled dataset and the model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.domain import NUMERIC_FEATURES, SERIES_KEY
from gaugeloom.operators import features, inertia, ingest, oversampling
from gaugeloom.plans.backlog import process_backlog
from gaugeloom.sources.labelled_set import write_labelled_set
from gaugeloom.sources.tables import plant_table
from gaugeloom.sources.topics import read_plant_messages, read_plant_stream
from gaugeloom.sources.workspace import make_unique_path, materialise
from gaugeloom.streaming.scoring import start_features


def build_labelled_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a labelled dataset from the test-bench schedules, write it as JSON Lines and return its records."""
    records = materialise(
        inertia.simulate_bench_records(plant_table(spark, data_dir, "scenario_ticks"))
    )
    write_labelled_set(records, make_unique_path(spark, "labelled-set"))
    return records


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and label distribution of the labelled dataset."""
    return features.compute_label_distribution(
        plant_table(spark, data_dir, "training_records")
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine model features for each labelled record, dropping records with missing features."""
    return features.build_record_features(
        plant_table(spark, data_dir, "training_records")
    )


def lookahead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build early-warning labels: the label five steps ahead, and whether a fault is about to begin."""
    return features.build_early_warning_labels(
        plant_table(spark, data_dir, "training_records")
    )


def synthetic_fault_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic fault rows as real ones by interpolating between pairs of similar real rows."""
    return oversampling.generate_synthetic_faults(training_features(spark, data_dir))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and slope features for every stored reading, filling missing lags with the current value."""
    features_df = features.build_reading_features(
        plant_table(spark, data_dir, "reading_history")
    )
    cast_df = features_df.withColumn("valeur", F.col("valeur").cast("double"))
    return cast_df.select(*SERIES_KEY, "seq_no", "ts", *NUMERIC_FEATURES)


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and slope features for every reading in the topic, keeping state across micro-batches."""
    return process_backlog(
        start_features, read_plant_stream(spark, data_dir), into=schemas.LAG_FEATURES
    )


def microbatch_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the slope error that would result from computing lags within each two-second micro-batch."""
    return features.compare_batch_slopes(
        ingest.decode_valid_readings(read_plant_messages(spark, data_dir))
    )
