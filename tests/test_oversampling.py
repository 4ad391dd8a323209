"""Test that synthetic fault rows interpolate between near neighbours, using brute-force search as the reference."""

import numpy as np
import pytest

from gaugeloom.domain import NUMERIC_FEATURES
from gaugeloom.operators.oversampling import generate_synthetic_faults
from gaugeloom.plans.features import synthetic_fault_rows
from gaugeloom.plans.features_sql import TRAINING_FEATURES
from tests.support import create_df, collect_dicts, run_sql, collect_tuples

FEATURE_SCHEMA = "line_no bigint, type_capteur string, label int, " + ", ".join(
    f"{name} double" for name in NUMERIC_FEATURES
)


def point(row: dict) -> np.ndarray:
    return np.array([row[name] for name in NUMERIC_FEATURES])


@pytest.mark.parametrize("data", ["plant", "awkward_plant"])
def test_synthetic_rows_interpolate_between_near_neighbours(request, spark, data):
    data = request.getfixturevalue(data)
    faults = {
        row["line_no"]: row
        for row in collect_dicts(run_sql(TRAINING_FEATURES, data))
        if row["label"] == 1
    }
    vectors_by_sensor = {
        sensor: np.array(
            [point(row) for row in faults.values() if row["type_capteur"] == sensor]
        )
        for sensor in ("temperature", "vibration")
    }
    synthetic_rows = collect_dicts(synthetic_fault_rows(spark, data))
    near_count = 0
    assert sorted(row["line_no"] for row in synthetic_rows) == sorted(faults)
    for row in synthetic_rows:
        original = faults[row["line_no"]]
        neighbour = faults[row["neighbour_line_no"]]
        assert original is not neighbour
        assert (
            row["type_capteur"] == original["type_capteur"] == neighbour["type_capteur"]
        )
        assert point(row) == pytest.approx(
            point(original) + row["weight"] * (point(neighbour) - point(original)),
            abs=1e-9,
        )
        fifth_nearest_distance = np.sort(
            np.linalg.norm(
                vectors_by_sensor[original["type_capteur"]] - point(original), axis=1
            )
        )[5]
        near_count += (
            np.linalg.norm(point(neighbour) - point(original))
            <= 1.5 * fifth_nearest_distance
        )
    assert near_count >= 0.97 * len(synthetic_rows)
    weights = np.array([row["weight"] for row in synthetic_rows])
    assert (
        0 <= weights.min() < 0.1 < 0.4 < weights.mean() < 0.6 < 0.9 < weights.max() < 1
    )


@pytest.mark.usefixtures("as_if_huge")
def test_pairs_duplicate_rows_and_skips_rare_sensor_types(spark):
    duplicate_rows = [
        (line_no, "temperature", 1, *[140.0] * 6, 0.0, 0.0) for line_no in range(1_500)
    ]
    rare_rows = [(-i, "vibration", 1, *[float(i)] * 8) for i in range(1, 6)]
    synthetic_rows = collect_tuples(
        generate_synthetic_faults(
            create_df(spark, FEATURE_SCHEMA, duplicate_rows + rare_rows)
        ),
        "line_no",
        "neighbour_line_no",
        "valeur",
    )
    assert sorted(line_no for line_no, _, _ in synthetic_rows) == list(range(1_500))
    assert all(
        line_no != neighbour_line_no and value == 140
        for line_no, neighbour_line_no, value in synthetic_rows
    )
