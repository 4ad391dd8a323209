"""Oversample the minority fault class by interpolating between nearest neighbours (SMOTE, Chawla et al. 2002).

The neighbour search uses shifted Z-order curves (Zhang, Li and Jestes 2012). Sorting by a curve adapts to any
density and gives blocks of equal size, so the work scales linearly with the row count rather than quadratically.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.domain import LAG_COLUMNS, NUMERIC_FEATURES, SEED
from gaugeloom.functions import kernels
from gaugeloom.functions.clock import floor_div
from gaugeloom.functions.draws import uniform
from gaugeloom.functions.sensors import clamp
from gaugeloom.operators.series import build_series
from gaugeloom.sources.workspace import materialise

# Z-order keys use the value and its lags, which determine the slopes, quantised to a grid of 2**32 cells per axis.
_FEATURE_AXES = ("valeur", *LAG_COLUMNS)
_CELLS_PER_UNIT = 10_000
_MIDDLE_CELL = 2**31

_CANDIDATE_SCHEMA = "id bigint, neighbour bigint, distance double"


def find_nearest_neighbours(
    features: DataFrame,
    k: int = 5,
    num_curves: int = 3,
    block_size: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Return each feature row's ``line_no`` and its approximate ``k`` nearest ``neighbours`` of the same sensor type.

    Each sensor type needs more than ``k`` rows. Increasing ``num_curves`` or ``block_size`` improves recall.
    """
    rng = random.Random(seed)
    z_order_udf = F.arrow_udf(kernels.z_order, "binary")

    def build_curve_key():
        cells = [
            F.col(axis) * _CELLS_PER_UNIT + _MIDDLE_CELL + rng.randrange(2**24)
            for axis in _FEATURE_AXES
        ]
        return z_order_udf(
            *(
                clamp(cell, F.lit(0), F.lit(2 * _MIDDLE_CELL - 1)).cast("bigint")
                for cell in cells
            )
        )

    points = features.select(
        F.col("line_no").alias("id"),
        "type_capteur",
        F.array(*NUMERIC_FEATURES).alias("point"),
        F.posexplode(F.array(*(build_curve_key() for _ in range(num_curves)))).alias(
            "curve", "key"
        ),
    )
    ranked = (
        build_series(materialise(points), ["type_capteur", "curve"], ["key", "id"])
        .numbered("rank")
        .rows
    )
    # Blocks overlap so that rows at a block boundary have candidate neighbours on both sides.
    rank = F.col("rank") - 1
    overlap = max(k, block_size // 8)
    block_ids = F.sequence(
        floor_div(rank - overlap, block_size), floor_div(rank + overlap, block_size)
    )
    candidates = (
        ranked.withColumn("block", F.explode(block_ids))
        .withColumn("own", F.col("block") == floor_div(rank, block_size))
        .drop("key", "rank")
        .groupBy("type_capteur", "curve", "block")
        .applyInArrow(
            lambda block: kernels.nearest_in_block(block, k), _CANDIDATE_SCHEMA
        )
    )
    nearest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    ).neighbour
    return candidates.groupBy(F.col("id").alias("line_no")).agg(
        nearest.alias("neighbours")
    )


def generate_synthetic_faults(
    features: DataFrame, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Generate one synthetic row per fault row by random interpolation towards one of its ``k`` nearest neighbours."""
    faults = materialise(
        features.filter("label = 1").select(
            "line_no", "type_capteur", "label", *NUMERIC_FEATURES
        )
    )
    sampled_neighbour = F.col("neighbours")[
        F.floor(k * uniform("neighbour", seed, "line_no")).cast("int")
    ]
    pairs = find_nearest_neighbours(faults, k, seed=seed).select(
        "line_no", sampled_neighbour.alias("neighbour_line_no")
    )
    neighbour_features = faults.select(
        F.col("line_no").alias("neighbour_line_no"),
        F.struct(*NUMERIC_FEATURES).alias("far"),
    )
    weight = uniform("weight", seed, "line_no")
    interpolated = [
        (F.col(name) + weight * (F.col("far")[name] - F.col(name))).alias(name)
        for name in NUMERIC_FEATURES
    ]
    return (
        pairs.join(faults, "line_no")
        .join(neighbour_features, "neighbour_line_no")
        .select(
            "line_no",
            "neighbour_line_no",
            weight.alias("weight"),
            "type_capteur",
            "label",
            *interpolated,
        )
    )
