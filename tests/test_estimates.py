"""Compare approximate aggregates and fitted models with exact NumPy computations."""

from collections import defaultdict

import numpy as np
import pytest

from gaugeloom.operators import calibration
from gaugeloom.plans import evaluation, ingest, panels, signals
from gaugeloom.plans.evaluation_sql import LABELLED_SCORES
from gaugeloom.plans.kpi import stream_approx_active_machines
from gaugeloom.plans.shared_sql import READING_SERIES, SCORES, VALID, seconds
from gaugeloom.schemas import READINGS
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    pairwise_auc,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_plant,
)


@pytest.fixture(params=["plant", "awkward_plant"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def group_sql_rows(
    sql: str, data_dir: str, num_key_columns: int
) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in (
        tuple(record.values()) for record in collect_dicts(run_sql(sql, data_dir))
    ):
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return dict(groups)


def assert_tail_quantiles(values: np.ndarray, quantiles: list[float]) -> None:
    assert values.min() <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values.max()
    for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
        assert (values < quantile).mean() <= probability + 0.005
        assert (values <= quantile).mean() >= probability - 0.005


def test_score_quantiles(spark, data):
    daily_groups = group_sql_rows(
        f"WITH {SCORES} SELECT type_capteur, ts::DATE, score_anomalie FROM scores WHERE ts NOTNULL",
        data,
        2,
    )
    for sensor, day, count, *quantiles in collect_tuples(
        panels.approx_score_quantiles(spark, data)
    ):
        scores = np.ravel(daily_groups.pop((sensor, day)))
        assert count == len(scores)
        assert_tail_quantiles(scores, quantiles)
    assert not daily_groups


def test_latency_quantiles(spark, data):
    sql = f"WITH {VALID} SELECT date_trunc('hour', received_at), {seconds('ts', 'received_at')} FROM timed"
    hourly_groups = group_sql_rows(sql, data, 1)
    for hour, count, slow_count, *quantiles in collect_tuples(
        ingest.approx_latency_quantiles(spark, data)
    ):
        latencies = np.ravel(hourly_groups.pop((hour,)))
        assert (count, slow_count) == (len(latencies), (latencies > 30).sum())
        assert_tail_quantiles(latencies, quantiles)
    assert not hourly_groups


def test_active_machines(spark, data):
    sql = f"WITH {VALID} SELECT date_trunc('hour', ts), machine_id FROM timed WHERE machine_id NOTNULL"
    hourly_groups = group_sql_rows(sql, data, 1)
    for hour, count, estimate in collect_tuples(
        stream_approx_active_machines(spark, data)
    ):
        machine_ids = hourly_groups.pop((hour,))
        assert count == len(machine_ids)
        assert estimate == pytest.approx(len(set(machine_ids)), rel=0.05)
    assert not hourly_groups


def test_daily_auc(spark, data):
    daily_groups = group_sql_rows(
        f"WITH {LABELLED_SCORES} SELECT type_capteur, ts::DATE, score_anomalie, faulty FROM marked",
        data,
        2,
    )
    for sensor, day, faulty_count, normal_count, auc in collect_tuples(
        evaluation.approx_daily_auc(spark, data)
    ):
        labelled_scores = daily_groups.pop((sensor, day))
        assert (faulty_count, faulty_count + normal_count) == (
            sum(label for _, label in labelled_scores),
            len(labelled_scores),
        )
        assert auc == pytest.approx(pairwise_auc(labelled_scores), abs=0.01)
    assert not daily_groups


def test_calibration_matches_newtons_method(spark, data):
    expected = []
    sql = f"WITH {LABELLED_SCORES} SELECT type_capteur, score_anomalie, faulty FROM marked"
    for (sensor,), labelled_scores in group_sql_rows(sql, data, 1).items():
        scores, labels = np.array(labelled_scores, dtype=float).T
        design = np.column_stack([np.ones_like(scores), scores])
        coefficients = np.zeros(2)
        for _ in range(50):
            probs = 1 / (1 + np.exp(-design @ coefficients))
            coefficients += np.linalg.solve(
                (design.T * probs * (1 - probs)) @ design, design.T @ (labels - probs)
            )
        log_loss = -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
        expected.append(
            (sensor, len(labels), int(labels.sum()), *coefficients, log_loss)
        )
    assert_same_rows(
        collect_tuples(evaluation.calibrate_scores(spark, data)),
        expected,
        tolerance=1e-5,
    )


def test_calibration_is_null_for_separable_classes(spark):
    rows = [
        ("temperature", 0.1, False),
        ("temperature", 0.5, False),
        ("temperature", 0.5, True),
    ]
    labelled_df = create_df(
        spark,
        "type_capteur string, score_anomalie double, faulty boolean",
        [*rows, ("vibration", 1, True)],
    )
    calibration_df = calibration.fit_score_calibration(labelled_df)
    assert collect_tuples(calibration_df) == [
        ("temperature", 3, 1, None, None, None),
        ("vibration", 1, 1, None, None, None),
    ]


def test_regime_levels_match_reference_kmeans(spark, data):
    expected = []
    for (sensor,), rows in group_sql_rows(
        "SELECT type_capteur, valeur FROM reading_history", data, 1
    ).items():
        values, centroids = (
            np.ravel(rows),
            {"temperature": (95, 145), "vibration": (1.2, 4.5)}[sensor],
        )
        for _ in range(100):
            clusters = (
                values[values <= np.mean(centroids)],
                values[values > np.mean(centroids)],
            )
            centroids = [
                cluster.mean() if cluster.size else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        expected.append((sensor, *centroids, np.mean(centroids), *map(len, clusters)))
    assert_same_rows(collect_tuples(signals.fit_regime_levels(spark, data)), expected)


def test_empty_regime_keeps_initial_level(spark):
    readings_df = create_df(
        spark,
        READINGS,
        [(None, 100.0, None, "temperature"), (None, 120.0, None, "temperature")],
    )
    assert collect_tuples(calibration.estimate_regime_levels(readings_df)) == [
        ("temperature", 110.0, 145.0, 127.5, 2, 0)
    ]


def test_partial_autocorrelations_match_yule_walker_solution(spark, data):
    sql = f"WITH {READING_SERIES} SELECT type_capteur, machine_id, valeur FROM reading_series ORDER BY seq_no"
    lag_product_sums = defaultdict(lambda: np.zeros(7))
    for (sensor, _), rows in group_sql_rows(sql, data, 2).items():
        deviations = np.ravel(rows) - np.mean(rows)
        lag_product_sums[sensor] += [
            deviations[lag:] @ deviations[: len(deviations[lag:])] for lag in range(7)
        ]
    expected = []
    for sensor, sums in lag_product_sums.items():
        acf = sums / sums[0]
        for lag in range(1, 7):
            pacf = np.linalg.solve(
                acf[abs(np.subtract.outer(range(lag), range(lag)))], acf[1 : lag + 1]
            )[-1]
            expected.append((sensor, lag, acf[lag], pacf, bool(abs(pacf) < 0.1)))
    assert_same_rows(
        collect_tuples(signals.partial_lag_correlation(spark, data)),
        expected,
        tolerance=1e-7,
    )


def test_autocorrelation_is_null_for_constant_readings(spark, tmp_path):
    constant_readings = [
        (f"pipe-{value}", value, at(tick), "vibration")
        for value in (1.1, 2.3)
        for tick in range(20)
    ]
    result_df = signals.partial_lag_correlation(
        spark, write_plant(tmp_path, {"reading_history": constant_readings})
    )
    assert collect_tuples(result_df) == [
        ("vibration", lag, None, None, None) for lag in range(1, 7)
    ]
