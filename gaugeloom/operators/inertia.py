"""The inertia model: on each tick, a sensor's state moves a fraction ``alpha`` of the way to its target.

    state = clamp(state * (1 - alpha) + target * alpha + noise)

Although this is a recurrence, steps of the form ``clamp(decay * x + offset)`` are closed under composition. Each slice
can therefore be composed independently (a parallel prefix scan), so a long series scales as well as many short ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gaugeloom.domain import NORMAL_SCENARIO, SENSORS, SERIES_KEY
from gaugeloom.functions.clock import format_time
from gaugeloom.functions.kernels import STEP_COLUMNS, chain_steps
from gaugeloom.functions.sensors import (
    clamp,
    has_machine_and_timestamp,
    is_known_sensor,
    map_sensor_type,
    get_registry_setting,
)
from gaugeloom.operators.register import ALPHAS
from gaugeloom.operators.series import POSITION_COLUMN, SLICE_COLUMN, build_series
from gaugeloom.operators.skew import join_lookup


def compute_inertial_response(
    df: DataFrame,
    order: Sequence[str],
    target: Column,
    alpha: Column,
    noise: Column,
    start: Column,
) -> DataFrame:
    """Add ``seq_no`` and the ``state`` of each machine's sensor after each row, clamped to its physical range.

    Args:
        df: Rows of known sensor types.
        order: Columns that order the rows of a machine and sensor.
        target: Level the state moves towards; must be finite.
        alpha: Fraction of the distance to the target covered per row, from 0 to 1.
        noise: Additive noise per row; must not be null or NaN.
        start: Initial state of a series, evaluated on its first row.
    """
    series = build_series(df, SERIES_KEY, order).numbered("seq_no")
    low, high = (
        map_sensor_type(lambda sensor, index=index: sensor.physical_range[index])
        for index in (0, 1)
    )
    is_first = F.col("seq_no") == 1
    offset = (
        F.when(is_first, start * (1 - alpha)).otherwise(0.0) + target * alpha + noise
    )
    # An offset outside [-high, high] saturates the clamp from any state; bounding it keeps all sums finite.
    step_columns = dict(
        zip(
            STEP_COLUMNS,
            [
                F.when(is_first, 0.0).otherwise(1 - alpha),
                clamp(offset, -high, high),
                low,
                high,
            ],
        )
    )

    def add_state_unsliced(subset: DataFrame) -> DataFrame:
        return _compose_over_window(
            subset.withColumns(step_columns), series.along_series
        ).withColumn("state", _apply_step(F.lit(0.0)))

    def add_state_sliced(subset: DataFrame) -> DataFrame:
        composed = _compose_over_window(
            subset.withColumns(step_columns), series.along_slice
        )
        slice_steps = composed.groupBy(SLICE_COLUMN, *SERIES_KEY).agg(
            *(F.max_by(name, POSITION_COLUMN).alias(name) for name in step_columns)
        )
        initial_state = F.lag(_apply_step(F.lit(0.0)), default=0.0).over(
            series.across_slices
        )
        initial_states = _compose_over_window(slice_steps, series.across_slices).select(
            SLICE_COLUMN, *SERIES_KEY, initial_state.alias("_entry")
        )
        return (
            series.join_summaries(composed, initial_states)
            .withColumn("state", _apply_step(F.col("_entry")))
            .drop("_entry")
        )

    return series.adding(["state"], add_state_unsliced, add_state_sliced).rows.drop(
        *STEP_COLUMNS
    )


def smooth(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Exponentially smooth each series with its machine's alpha, or the sensor type's if that is missing or invalid."""
    valid_readings = readings.filter(has_machine_and_timestamp() & is_known_sensor())
    df = join_lookup(
        valid_readings, registry.select("machine_id", *ALPHAS), "machine_id"
    )
    machine_alpha = get_registry_setting("alpha")
    alpha = F.when((machine_alpha > 0) & (machine_alpha <= 1), machine_alpha).otherwise(
        map_sensor_type(lambda sensor: sensor.alpha)
    )
    df = df.select(*SERIES_KEY, "ts", "valeur", alpha.alias("alpha"))
    value = F.col("valeur").cast("double")
    smoothed = compute_inertial_response(
        df, ["ts", "valeur"], value, F.col("alpha"), noise=F.lit(0.0), start=value
    )
    return smoothed.select(
        *SERIES_KEY, "seq_no", "ts", "valeur", F.col("state").alias("smoothed")
    )


def simulate_bench_records(ticks: DataFrame) -> DataFrame:
    """Simulate one labelled record per sensor and tick from test-bench scenario schedules."""
    scenario = F.coalesce("scenario", F.lit(NORMAL_SCENARIO))
    target = map_sensor_type(
        lambda sensor: F.when(scenario == sensor.fault, sensor.fault_level).otherwise(
            sensor.set_point
        )
    )
    sensor_ticks = (
        ticks.withColumn(
            "type_capteur", F.explode(F.lit([sensor.name for sensor in SENSORS]))
        )
        .select(
            "tick_id",
            *SERIES_KEY,
            "ts",
            (scenario != NORMAL_SCENARIO).cast("int").alias("label"),
            target.alias("target"),
            map_sensor_type(lambda sensor: F.col(f"noise_{sensor.channel}")).alias(
                "noise"
            ),
        )
        .fillna({"noise": 0.0})
    )
    states = compute_inertial_response(
        sensor_ticks,
        ["ts", "tick_id"],
        target=F.col("target"),
        alpha=map_sensor_type(lambda sensor: sensor.alpha),
        noise=F.col("noise"),
        start=map_sensor_type(lambda sensor: sensor.bench_start),
    )
    value = F.round("state", 2).alias("valeur")
    ts_text = format_time("ts").alias("ts_text")
    return states.select(
        "tick_id", "type_capteur", "machine_id", value, ts_text, "label"
    )


def _compose_over_window(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the steps cumulatively, relying on the window to emit each partition contiguously and in order."""
    numbered = steps.withColumn("_link", F.row_number().over(window))
    return numbered.mapInArrow(chain_steps, numbered.schema).drop("_link")


def _apply_step(state: Column) -> Column:
    """Apply the row's step to ``state``. A step composed from the start of its series does not depend on ``state``."""
    decay, offset, low, high = map(F.col, STEP_COLUMNS)
    return clamp(decay * state + offset, low, high)
