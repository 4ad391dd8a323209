"""Expressions on the reading columns ``machine_id``, ``type_capteur``, ``ts`` and ``valeur``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeloom.domain import SENSORS, Sensor


def map_sensor_type(selector: Callable[[Sensor], Column | float | str]) -> Column:
    """Return the result of ``selector`` for the row's sensor type, or null for an unknown type."""
    return F.coalesce(
        *(
            F.when(F.col("type_capteur") == sensor.name, selector(sensor))
            for sensor in SENSORS
        )
    )


def is_known_sensor() -> Column:
    """Check whether the row's sensor type is listed in ``SENSORS``. Never null."""
    return F.coalesce(
        F.col("type_capteur").isin([sensor.name for sensor in SENSORS]), F.lit(False)
    )


def is_in_valid_range() -> Column:
    """Check whether the sensor type is known and the value is within its valid range. Never null."""
    return F.coalesce(
        map_sensor_type(lambda sensor: F.col("valeur").between(*sensor.valid_range)),
        F.lit(False),
    )


def has_machine_and_timestamp() -> Column:
    """Check whether ``machine_id`` and ``ts`` are both non-null."""
    return F.col("machine_id").isNotNull() & F.col("ts").isNotNull()


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def unit() -> Column:
    """Return the unit of measurement for the row's sensor type."""
    return map_sensor_type(lambda sensor: sensor.unit)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.greatest(low, F.least(high, value))


def get_registry_setting(setting: str) -> Column:
    """Return the registry's ``target`` or ``alpha`` for the row's sensor type."""
    return map_sensor_type(lambda sensor: F.col(f"{setting}_{sensor.channel}"))


def settling_steps(alpha: Column, tolerance: float = 0.05) -> Column:
    """Return the ticks until only the fraction ``tolerance`` of a step change remains; null unless 0 < alpha <= 1."""
    return F.when(
        (alpha > 0) & (alpha < 1), F.log(F.lit(tolerance)) / F.log1p(-alpha)
    ).when(alpha == 1, 0.0)
