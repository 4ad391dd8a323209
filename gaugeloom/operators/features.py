"""Build the fault model's features and labels, shared by training, batch scoring and streaming."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import LAG_COLUMNS, SEED, SENSORS, SERIES_KEY, TICK_SECONDS
from gaugeloom.functions import clock
from gaugeloom.functions.draws import uniform
from gaugeloom.functions.sensors import (
    is_finite,
    has_machine_and_timestamp,
    is_known_sensor,
    map_sensor_type,
)
from gaugeloom.operators.series import build_series

SLOPE_LAGS = (1, 3)
BATCH_LAG_COLUMNS = tuple(f"batch_{name}" for name in LAG_COLUMNS)
RECORD_ORDER = ("ts_text", "line_no")
TRAIN_PERCENT = 80


def add_slopes(df: DataFrame) -> DataFrame:
    """Widen the lag columns to double and add slope features. Requires ``valeur`` and its lags.

    Null lags are filled with the row's own value, so a series can be scored from its first reading.
    """
    value = F.col("valeur").cast("double")
    filled = df.withColumns({name: F.coalesce(name, value) for name in LAG_COLUMNS})
    return filled.withColumns(
        {
            f"slope_{offset}": _slope(LAG_COLUMNS[offset - 1], offset)
            for offset in SLOPE_LAGS
        }
    )


def build_reading_features(readings: DataFrame) -> DataFrame:
    """Add ``seq_no``, lags and slopes to every stored reading; no rows are dropped."""
    return add_slopes(
        build_series(readings, SERIES_KEY, ["ts", "valeur"])
        .numbered("seq_no")
        .lagged("valeur", LAG_COLUMNS)
        .rows
    )


def build_record_features(records: DataFrame) -> DataFrame:
    """Return labelled records with all nine features. Records without a timestamp or label still supply lag values."""
    candidates = records.filter(F.col("machine_id").isNotNull() & is_known_sensor())
    cleaned = candidates.withColumn(
        "valeur", F.when(is_finite(F.col("valeur")), F.col("valeur"))
    )
    complete_records = (
        build_series(cleaned, SERIES_KEY, RECORD_ORDER)
        .lagged("valeur", LAG_COLUMNS)
        .rows.dropna(subset=["ts_text", "valeur", *LAG_COLUMNS])
        .filter(_has_label())
        .select(
            "line_no",
            *SERIES_KEY,
            "ts_text",
            F.col("label").try_cast("int").alias("label"),
            "valeur",
            *LAG_COLUMNS,
        )
    )
    return add_slopes(complete_records).withColumn(
        "sensor_idx", map_sensor_type(lambda sensor: float(SENSORS.index(sensor)))
    )


def build_early_warning_labels(records: DataFrame, horizon: int = 5) -> DataFrame:
    """Return the label ``horizon`` records ahead, and flag normal records followed by a fault within that horizon."""
    labelled = records.dropna(subset=[*SERIES_KEY, "ts_text"]).filter(_has_label())
    labelled = labelled.select(
        *SERIES_KEY, *RECORD_ORDER, F.col("label").try_cast("int").alias("label")
    )
    lead_columns = [f"label_lead{offset}" for offset in range(1, horizon + 1)]
    with_leads = (
        build_series(labelled, SERIES_KEY, RECORD_ORDER, descending=True)
        .lagged("label", lead_columns)
        .rows
    )
    before_fault = (F.col("label") == 0) & F.array_max(
        F.array(*lead_columns)
    ).eqNullSafe(1)
    return with_leads.select(
        "line_no",
        "label",
        F.col(lead_columns[-1]).alias("label_ahead"),
        before_fault.alias("before_fault"),
    )


def compute_label_distribution(records: DataFrame) -> DataFrame:
    """Compute the count and percentage of records per label."""
    total = records.agg(F.count("*")).scalar()
    counts = (
        records.groupBy("label")
        .agg(F.count("*").alias("record_count"))
        .withColumn("total_count", total)
    )
    return counts.withColumn(
        "share_pct", 100 * F.col("record_count") / F.col("total_count")
    )


def split_at_random(df: DataFrame, *key_columns: str, seed: int = SEED) -> DataFrame:
    """Add a pseudorandom ``split`` (``train`` or ``test``) that is deterministic for a given seed and row key."""
    return df.withColumn(
        "split",
        _split_label(100 * uniform("split", seed, *key_columns) < TRAIN_PERCENT),
    )


def split_by_time(df: DataFrame) -> tuple[DataFrame, str | None]:
    """Add a chronological train/test ``split``, and return the result with the last training timestamp.

    A random split causes data leakage: adjacent rows share four of their five lags and can end up in different sets.
    """
    counts_by_time = df.groupBy("ts_text").count()
    cumulative_counts = (
        build_series(counts_by_time, [], ["ts_text"])
        .running_sum({"so_far": F.col("count")})
        .rows
    )
    cutoff_candidates = cumulative_counts.filter(
        100 * F.col("so_far") >= TRAIN_PERCENT * df.count()
    )
    cutoff = cutoff_candidates.agg(F.min("ts_text")).first()[0]
    return (
        df.withColumn("split", _split_label(F.col("ts_text") <= F.lit(cutoff))),
        cutoff,
    )


def add_true_and_batch_lags(
    readings: DataFrame, batch_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Add full-series lags and per-micro-batch lags (:data:`BATCH_LAG_COLUMNS`) to the topic's readings."""
    order = ["ts", "msg_id"]
    batch = clock.period_index("received_at", batch_seconds).alias("batch")
    batched = readings.filter(has_machine_and_timestamp()).select(
        *SERIES_KEY, *order, "valeur", batch
    )

    def add_batch_lags(subset: DataFrame, longest: int | None = None) -> DataFrame:
        return (
            build_series(subset, [*SERIES_KEY, "batch"], order, longest=longest)
            .lagged("valeur", BATCH_LAG_COLUMNS)
            .rows
        )

    # If a series fits in one task, its batches need no further count or shuffle.
    lagged = build_series(batched, SERIES_KEY, order, costly=True).lagged(
        "valeur", LAG_COLUMNS
    )
    return lagged.adding(
        BATCH_LAG_COLUMNS,
        whole=partial(add_batch_lags, longest=0),
        sliced=add_batch_lags,
    ).rows


def compare_batch_slopes(
    readings: DataFrame, batch_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Compare slopes computed over the full series with slopes computed within each micro-batch."""
    slopes = [
        F.struct(
            F.lit(offset).alias("lag_rows"),
            _slope(LAG_COLUMNS[offset - 1], offset).alias("in_full"),
            _slope(BATCH_LAG_COLUMNS[offset - 1], offset).alias("in_batch"),
        )
        for offset in SLOPE_LAGS
    ]
    return (
        add_true_and_batch_lags(readings, batch_seconds)
        .select("type_capteur", F.inline(F.array(*slopes)))
        .groupBy("type_capteur", "lag_rows")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("in_full") != F.col("in_batch")).alias("changed_count"),
            F.avg(F.abs("in_full")).alias("mean_abs_full"),
            F.avg(F.abs("in_batch")).alias("mean_abs_batch"),
        )
    )


def _slope(lag_column: str, offset: int) -> Column:
    """Return the average change per row over the last ``offset`` rows, or 0 if either value is null."""
    return F.coalesce(
        (F.col("valeur").cast("double") - F.col(lag_column)) / offset, F.lit(0.0)
    )


def _has_label() -> Column:
    return F.col("label").isin(0, 1)


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("test")
