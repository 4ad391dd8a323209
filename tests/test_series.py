"""Test that windows, lookup joins and temporal joins return the same rows with and without hot keys."""

import random
from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugeloom.operators.faults import mark_faults
from gaugeloom.operators.series import build_series
from gaugeloom.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_ROWS_SETTING,
    find_hot_keys,
    join_lookup,
)
from gaugeloom.operators.temporal import as_of
from gaugeloom.sources.tables import plant_table
from tests.support import (
    assert_same_rows,
    create_df,
    read_plant_rows,
    session_settings,
    collect_tuples,
)

SCHEMA = "key string, time int, value int"


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


def generate_skewed_rows(count: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.choices(
        ["busy", None, "", *"abcdefghijklmnop"], [20, 10, *[1] * 17], k=count
    )
    times = rng.sample(range(2 * count), count)
    return [
        (key, time, rng.choice([None, rng.randrange(99)]))
        for key, time in zip(keys, times)
    ]


def compute_expected_windows(rows: list[tuple], descending: bool) -> list[tuple]:
    values_by_key, result = defaultdict(list), []
    for key, time, value in sorted(rows, key=lambda row: row[1], reverse=descending):
        preceding = values_by_key[key]
        non_null = [x for x in preceding if x is not None]
        including_current = non_null if value is None else [*non_null, value]
        aggregates = (
            sum(including_current) if including_current else None,
            max(non_null, default=None),
            non_null[-1] if non_null else None,
        )
        result.append(
            (
                key,
                time,
                value,
                len(preceding) + 1,
                *[*reversed(preceding), None, None, None][:3],
                *aggregates,
            )
        )
        preceding.append(value)
    return result


def apply_all_windows(df, descending: bool = False):
    value = F.col("value")
    return (
        build_series(df, ["key"], ["time"], descending)
        .numbered("number")
        .lagged("value", ["lag1", "lag2", "lag3"])
        .running_sum({"total": value})
        .running_max({"peak": value}, inclusive=False)
        .last_known({"known": value}, inclusive=False)
        .rows
    )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("descending", [False, True])
def test_windows_match_python_reference(spark, descending):
    rows = generate_skewed_rows(300)
    assert_same_rows(
        collect_tuples(apply_all_windows(create_df(spark, SCHEMA, rows), descending)),
        compute_expected_windows(rows, descending),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_window_can_reference_derived_column(spark):
    series = build_series(
        create_df(spark, SCHEMA, [("busy", time, None) for time in range(40)]),
        ["key"],
        ["time"],
    )
    result_df = (
        series.numbered("value")
        .running_sum({"total": F.col("value")})
        .lagged("value", ["before"])
        .rows
    )
    expected = [(n, n * (n + 1) // 2, n - 1 or None) for n in range(1, 41)]
    assert_same_rows(collect_tuples(result_df, "value", "total", "before"), expected)


def test_lags_span_single_row_slices(spark):
    rows = [("busy", time, time * time) for time in range(9)]
    with session_settings(spark, {HOT_ROWS_SETTING: "1"}):
        assert_same_rows(
            collect_tuples(apply_all_windows(create_df(spark, SCHEMA, rows))),
            compute_expected_windows(rows, False),
        )


@pytest.mark.usefixtures("as_if_huge")
def test_windows_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The task is lost")

    rows = generate_skewed_rows(100)
    flaky_df = create_df(spark, SCHEMA, rows).mapInArrow(fail_first_attempt, SCHEMA)
    assert_same_rows(
        collect_tuples(apply_all_windows(flaky_df)),
        compute_expected_windows(rows, False),
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    is_duplicate = F.col("id") < 400_000
    df = spark.range(1_200_000, numPartitions=48).select(
        F.when(is_duplicate, -1).otherwise(F.shiftright("id", 8)).alias("key"),
        F.when(~is_duplicate, F.col("id")).alias("time"),
    )
    numbered_df = (
        build_series(df, ["key"], ["time"])
        .numbered("number")
        .sliced.withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        size for _, size in numbered_df.groupBy("task").agg(F.count("number")).collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) <= 100_000
    row_number_stats = numbered_df.agg(
        F.count_distinct("number"), F.max("number")
    ).first()
    assert tuple(row_number_stats) == (400_000, 400_000)


def test_small_groups_are_not_hot_keys(spark):
    assert (
        find_hot_keys(create_df(spark, SCHEMA, generate_skewed_rows(300)), ["key"])
        is None
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {BROADCAST_BYTES_SETTING: "1"},
        {BROADCAST_BYTES_SETTING: "1", HOT_ROWS_SETTING: "20"},
    ],
    ids=["broadcast", "shuffled", "hot keys apart"],
)
def test_join_lookup_preserves_all_rows(spark, settings):
    rows = generate_skewed_rows(200)
    name_by_key = {"busy": "Busy", "a": "A", "": "Blank", "unused": "Unused"}
    with session_settings(spark, settings):
        joined_df = join_lookup(
            create_df(spark, SCHEMA, rows),
            create_df(spark, "key string, name string", name_by_key.items()),
            "key",
        )
    assert_same_rows(
        collect_tuples(joined_df), [(*row, name_by_key.get(row[0])) for row in rows]
    )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, forward):
    rows = [row[:2] for row in generate_skewed_rows(150, seed=1)]
    events = generate_skewed_rows(150, seed=2)

    def find_nearest_value(key, time):
        offsets = [
            ((event_time - time) * (1 if forward else -1), value)
            for event_key, event_time, value in events
            if event_key == key
        ]
        candidates = [
            (offset, value)
            for offset, value in offsets
            if offset >= 0 and value is not None
        ]
        return min(candidates)[1] if candidates else None

    left_df = create_df(spark, "key string, time int", rows)
    events_df = create_df(spark, SCHEMA, events)
    joined_df = as_of(left_df, events_df, ["key"], "time", forward=forward)
    assert_same_rows(
        collect_tuples(joined_df), [(*row, find_nearest_value(*row)) for row in rows]
    )


@pytest.mark.usefixtures("either_way")
def test_mark_faults_uses_earliest_overlapping_report(spark, awkward_plant):
    reports = [
        report
        for report in read_plant_rows(awkward_plant, "fault_reports")
        if report[3] and report[4]
    ]

    def find_earliest_report_id(machine_id, ts):
        matches = [
            (start, report_id)
            for report_id, report_machine_id, _, start, end, _ in reports
            if report_machine_id == machine_id and start <= ts < end
        ]
        return min(matches)[1] if matches else None

    readings = [
        (machine_id, ts)
        for machine_id, _, ts, _ in read_plant_rows(awkward_plant, "reading_history")
    ]
    marked_df = mark_faults(
        *(
            plant_table(spark, awkward_plant, name)
            for name in ("reading_history", "fault_reports")
        )
    )
    expected = [
        (*reading, find_earliest_report_id(*reading))
        for reading in readings
        if None not in reading
    ]
    assert_same_rows(
        collect_tuples(marked_df, "machine_id", "ts", "report_id"), expected
    )
