"""Approximate quantile aggregates. Their sketches support map-side aggregation, so they scale to very large groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percentiles shown on the monitoring dashboards.
TAIL_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def tail_quantiles(value: Column) -> Column:
    """Return a struct of the group's approximate quantiles at :data:`TAIL_LEVELS`."""
    quantiles = F.percentile_approx(value, list(TAIL_LEVELS.values()), SKETCH_ACCURACY)
    return F.struct(
        *(quantiles[index].alias(name) for index, name in enumerate(TAIL_LEVELS))
    )


def evenly_spaced_quantiles(value: Column, num_bins: int) -> Column:
    """Return the ascending approximate medians of ``num_bins`` equal-frequency bins, or null if there are no values."""
    return F.percentile_approx(
        value, [(index + 0.5) / num_bins for index in range(num_bins)], SKETCH_ACCURACY
    )
