"""Test that the labelled dataset matches the inertia model at each tick and round-trips through JSON Lines."""

import json
import math

import pytest

from gaugeloom import schemas
from gaugeloom.operators.inertia import simulate_bench_records
from gaugeloom.plans.features import build_labelled_set
from gaugeloom.sources.labelled_set import read_labelled_set, write_labelled_set
from tests.support import (
    at,
    create_df,
    read_plant_rows,
    session_settings,
    time_text,
    collect_tuples,
)

# Per sensor: initial value, alpha, normal target, fault scenario, fault target, and lower and upper clamp bounds.
PHYSICS = {
    "temperature": (90.0, 0.05, 95.0, "SURCHAUFFE", 145.0, 31.0, 149.0),
    "vibration": (1.1, 0.2, 1.2, "USURE_MECANIQUE", 4.5, 0.1, 4.9),
}
FIELDS = ("machine_id", "valeur", "ts_text", "type_capteur", "label")


def simulate_ticks(ticks: list[tuple]) -> list[tuple]:
    states, records = {}, []
    for tick_no, machine_id, timestamp, scenario, *noises in sorted(
        ticks, key=lambda tick: (tick[2], tick[0])
    ):
        for (
            sensor,
            (initial, alpha, normal_target, fault_scenario, fault_target, low, high),
        ), noise in zip(PHYSICS.items(), noises):
            state = states.get((machine_id, sensor), initial)
            state += alpha * (
                (fault_target if scenario == fault_scenario else normal_target) - state
            )
            state += 0 if noise is None or math.isnan(noise) else noise
            states[machine_id, sensor] = state = min(high, max(low, state))
            label = int(scenario not in (None, "NORMAL"))
            records.append(
                (tick_no, sensor, machine_id, state, time_text(timestamp), label)
            )
    return records


@pytest.mark.parametrize("sliced", [False, True])
def test_records_match_sequential_simulation(request, spark, awkward_plant, sliced):
    if sliced:
        request.getfixturevalue("as_if_huge")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual = collect_tuples(build_labelled_set(spark, awkward_plant))
    expected = {
        row[:2]: row
        for row in simulate_ticks(read_plant_rows(awkward_plant, "scenario_ticks"))
    }
    assert len(actual) == len(expected)
    for tick_no, sensor, machine_id, value, ts_text, label in actual:
        *_, expected_machine_id, expected_value, expected_ts_text, expected_label = (
            expected.pop((tick_no, sensor))
        )
        assert (machine_id, ts_text, label) == (
            expected_machine_id,
            expected_ts_text,
            expected_label,
        )
        assert (
            value == round(value, 2) == pytest.approx(expected_value, abs=0.005 + 1e-9)
        )


def test_new_version_replaces_previous_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "not" / "yet" / "there")
    for machine_id in ("old", 'é "new"'):
        ticks = [
            (tick, machine_id, at(2 * tick), "SURCHAUFFE", 0.1, None)
            for tick in range(5)
        ]
        labelled_df = simulate_bench_records(
            create_df(spark, schemas.SCENARIO_TICKS, ticks)
        )
        write_labelled_set(labelled_df, path)
    assert collect_tuples(read_labelled_set(spark, path), *FIELDS) == collect_tuples(
        labelled_df, *FIELDS
    )
    assert spark.read.json(path).count() == 10
    lines = [
        line
        for file in tmp_path.rglob("version=2/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [set(json.loads(line)) for line in lines] == [
        {*FIELDS, "timestamp"} - {"ts_text"}
    ] * 10


def test_uncommitted_version_is_ignored(spark, tmp_path):
    write_labelled_set(
        create_df(spark, "valeur double", [(1.0,)]), str(tmp_path), keep_older=True
    )
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part.json").write_text('{"valeur": 2.0}\n')
    snapshot_df = read_labelled_set(spark, str(tmp_path))
    write_labelled_set(
        create_df(spark, "valeur double", [(3.0,)]), str(tmp_path), keep_older=True
    )
    assert (
        collect_tuples(snapshot_df, "valeur"),
        collect_tuples(read_labelled_set(spark, str(tmp_path)), "valeur"),
    ) == ([(1,)], [(3,)])


def test_unversioned_files_are_read_in_line_order(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "set.json").write_text(
        '{"valeur": 1.5}\n{"valeur": \n{"valeur": 0.5}\n'
    )
    rows = read_labelled_set(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.valeur for row in rows] == [1.5, None, 0.5]
