"""Reconcile, deduplicate and downsample stored readings and scores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.domain import (
    LAG_COLUMNS,
    READING_KEY,
    SCORE_COLUMN,
    SERIES_KEY,
    TICK_SECONDS,
)
from gaugeloom.functions import clock
from gaugeloom.functions.sensors import has_machine_and_timestamp
from gaugeloom.operators.skew import join_lookup


def flag_table_presence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct reading across all tables, with a presence flag for each table.

    Unlike a join, this needs a single shuffle, is null-safe, and collapses heavily duplicated keys map-side.
    """
    tagged = [
        df.select(*READING_KEY, F.lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    ]
    flags = [
        F.bool_or(F.col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy(*READING_KEY).agg(*flags)


def find_missing_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each distinct ``incoming`` reading not in ``stored``, with its first ``msg_id``. Matching is null-safe."""
    combined = incoming.select(*READING_KEY, "msg_id").unionByName(
        stored.select(*READING_KEY), allowMissingColumns=True
    )
    return (
        combined.groupBy(*READING_KEY)
        .agg(
            F.min("msg_id").alias("msg_id"), F.every(F.isnotnull("msg_id")).alias("new")
        )
        .filter("new")
        .drop("new")
    )


def reconcile(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Return reconciliation counts for each sensor and day with unscored readings or orphaned scores."""
    presence = flag_table_presence(
        {
            "stored": readings.filter(has_machine_and_timestamp()),
            "scored": scores.filter(has_machine_and_timestamp()),
        }
    )
    is_stored = F.col("stored")
    is_scored = F.col("scored")
    return (
        presence.groupBy(*SERIES_KEY, clock.utc_day("ts").alias("reading_day"))
        .agg(
            F.count_if(is_stored & is_scored).alias("matched"),
            F.count_if(~is_scored).alias("unscored"),
            F.count_if(~is_stored).alias("orphaned"),
        )
        .filter(F.col("unscored") + F.col("orphaned") > 0)
    )


def trace_readings(
    clean_readings: DataFrame, kpi: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each distinct reading's clean and scored row counts, the KPI for its minute, and its maximum score."""
    combined = clean_readings.select(*READING_KEY).unionByName(
        scores.select(*READING_KEY, SCORE_COLUMN), allowMissingColumns=True
    )
    reading_stats = combined.groupBy(*READING_KEY).agg(
        F.count_if(F.isnull(SCORE_COLUMN)).alias("clean_copies"),
        F.count(SCORE_COLUMN).alias("scored_copies"),
        F.max(SCORE_COLUMN).alias(SCORE_COLUMN),
    )
    join_key = F.concat_ws(
        " ", clock.period_index("ts", clock.MINUTE), "type_capteur"
    ).alias("_minute")
    means = kpi.withColumnRenamed("type_kpi", "type_capteur").select(
        join_key, F.col("valeur").alias("minute_mean")
    )
    joined = join_lookup(reading_stats.select("*", join_key), means, "_minute")
    return joined.select(
        *READING_KEY, "clean_copies", "scored_copies", "minute_mean", SCORE_COLUMN
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by reading key, keeping the highest score so that no alert is lost."""
    max_score = F.max(SCORE_COLUMN)
    max_fault_score = F.max(F.when(F.col("prediction") == 1, F.col(SCORE_COLUMN)))
    return scores.groupBy(*READING_KEY).agg(
        F.when(max_fault_score == max_score, 1.0).otherwise(0.0).alias("prediction"),
        max_score.alias(SCORE_COLUMN),
        F.count("*").alias("copies"),
    )


def split_by_age(
    readings: DataFrame, cutoff_epoch_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the readings to retain unchanged, and one-minute means of those before the minute-aligned cutoff."""
    cutoff = F.timestamp_seconds(F.lit(cutoff_epoch_seconds))
    means = (
        readings.filter(F.col("ts") < cutoff)
        .groupBy(*SERIES_KEY, clock.period_start("ts", clock.MINUTE).alias("ts"))
        .agg(F.avg("valeur").alias("valeur"), F.count("*").alias("reading_count"))
    )
    return readings.filter((F.col("ts") >= cutoff) | F.col("ts").isNull()), means


def fold_means(means: DataFrame) -> DataFrame:
    """Merge partial means into a weighted mean per sensor and minute. A negative ``reading_count`` is a retraction."""
    count = F.col("reading_count")
    weighted_mean = F.try_divide(F.sum(F.col("valeur") * count), F.sum(count))
    merged = means.groupBy(*SERIES_KEY, "ts").agg(
        weighted_mean.alias("valeur"), F.sum(count).alias("reading_count")
    )
    return merged.filter(count > 0)


def find_gaps(
    readings: DataFrame, threshold_seconds: int = len(LAG_COLUMNS) * TICK_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive readings of a sensor.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps are kept.
    This bounds the window partition size (8,640 rows a day by default), however many probes share a series key.
    """
    buckets = (
        readings.filter(has_machine_and_timestamp())
        .groupBy(*SERIES_KEY, clock.period_index("ts", threshold_seconds).alias("slot"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    gap_seconds = clock.seconds_between("gap_start", "gap_end")
    return (
        buckets.withColumn(
            "gap_start",
            F.lag("last_ts").over(Window.partitionBy(*SERIES_KEY).orderBy("slot")),
        )
        .filter(gap_seconds > threshold_seconds)
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            gap_seconds.alias("gap_seconds"),
            (F.ceil(gap_seconds / TICK_SECONDS) - 1).alias("missed_readings"),
        )
    )
