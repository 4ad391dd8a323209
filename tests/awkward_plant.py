"""A small edge-case plant dataset whose tables satisfy only their minimal data contracts.

All data is synthetic, including the malformed payloads. One machine accounts for a third of the rows, one reading is
heavily duplicated, timestamps tie and span midnight, and values fall on every boundary.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import at, time_text, write_plant

DAY = 86_400
HOT_KEY_MACHINE = "pump-1"

# The last two sort differently by code point than by UTF-16 code unit.
MACHINES = ("pipe-2", "PIPE-2", "pipe-2 ", "", "réchauffeur", "～", "\U0001f527")
RUN_STARTS = (-9 * DAY, -7 * DAY - 30, -2 * DAY + 500, -100, 100)
PRE_EPOCH_TIMESTAMPS = (
    datetime(1, 1, 3, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
)
SCORES = (0.0, 0.05, 0.15, 0.399, 0.4, 0.5, 0.699, 0.7, 0.701, 0.849, 0.85, 0.95, 1.0)
SCENARIOS = ("SURCHAUFFE", "USURE_MECANIQUE", "NORMAL", "normal", "FUITE", None)
THRESHOLDS = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0, -0.1, 1.5, math.nan, None)
ALPHAS = (0.05, 0.2, 0.5, 0.001, 1.0, 0.0, -0.1, 1.5, math.nan, None)
MALFORMED_PAYLOADS = (
    b"",
    b"{}",
    b"7.5",
    b"[1, 2]",
    b"link down",
    b'{"machine_id": "pi',
    b'{"id": "\xe9"}',
    b"{'a': 1}",
)


def write_edge_case_plant(output_dir: Path, seed: int = 1) -> str:
    """Generate and write all ten tables."""
    rng = PlantRandom(seed)
    readings = list(_generate_readings(rng))
    tables = {
        "reading_history": readings,
        "score_history": list(_generate_scores(rng, readings)),
        "sensor_messages": _assign_random_ids(rng, _generate_messages(rng)),
        "device_publishes": list(_generate_publishes(rng)),
        "fault_reports": _assign_random_ids(rng, _generate_fault_reports(rng)),
        "training_records": _assign_random_ids(rng, _generate_training_records(rng)),
        "scenario_ticks": _assign_random_ids(rng, _generate_scenario_ticks(rng)),
        "machine_config": list(_generate_machine_config(rng)),
        "alert_config": _assign_random_ids(rng, _generate_alert_rules(rng)),
        "config_changes": _assign_random_ids(rng, _changes(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_plant(output_dir, tables)


class PlantRandom(random.Random):
    """Random generator with helpers for sampling plant data."""

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def machine(self) -> str:
        return HOT_KEY_MACHINE if self.random() < 1 / 3 else self.choice(MACHINES)

    def moment(self) -> datetime:
        return at(self.choice(RUN_STARTS) + self.randrange(-20, 100, 2))


def _assign_random_ids(rng: PlantRandom, rows: Iterator[tuple]) -> list[tuple]:
    rows = list(rows)
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-(2**40), 2**40), len(rows)), rows)
    ]


def _generate_readings(rng: PlantRandom) -> Iterator[tuple]:
    for machine in (*MACHINES, *[HOT_KEY_MACHINE] * 4):
        for start in rng.sample(RUN_STARTS, 2):
            for sensor, baseline, bounds in (
                ("temperature", 95.0, (30, 120, 150)),
                ("vibration", 1.2, (0, 3, 5)),
            ):
                level = baseline
                is_stuck = machine == "réchauffeur"
                for tick in range(rng.randrange(3, 60)):
                    if not is_stuck:
                        level += 0.2 * (baseline - level) + baseline * rng.uniform(
                            -0.05, 0.05
                        )
                    value = level if is_stuck else rng.mostly(round(level, 2), *bounds)
                    time = rng.mostly(
                        at(start + 2 * tick),
                        None,
                        at(start + tick + 0.25),
                        at(start + 2 * tick + 10),
                    )
                    yield from [
                        (rng.mostly(machine, None), value, time, sensor)
                    ] * rng.mostly(1, 0, 2, 3)
    yield from [(HOT_KEY_MACHINE, 1.25, at(0), "vibration")] * 150
    yield ("lonely", 88.0, at(-DAY), "temperature")
    yield from (
        ("unset-clock", 88.0, time, "temperature")
        for time in PRE_EPOCH_TIMESTAMPS
        for _ in range(3)
    )


def _generate_scores(rng: PlantRandom, readings: list[tuple]) -> Iterator[tuple]:
    for machine, value, time, sensor in readings:
        for _ in range(rng.mostly(1, 0, 2)):
            score = rng.choice([rng.choice(SCORES), rng.random()])
            prediction = rng.mostly(float(score > 0.5), 0.0, 1.0)
            yield time, rng.mostly(
                machine, machine, "orphan"
            ), sensor, value, prediction, score


def _generate_payload(
    rng: PlantRandom,
    machine: str | None,
    value: float,
    time: datetime | None,
    sensor: str,
) -> bytes:
    time_str = None
    if time:
        non_utc_time = time.astimezone(
            timezone(timedelta(hours=-3, minutes=-30))
        ).isoformat()
        invalid_times = ("2025-02-30T00:00:00Z", "10/03/2025 00:00:00", 1741564800, "")
        time_str = rng.mostly(
            time_text(time),
            non_utc_time,
            f"{time:%Y-%m-%d %H:%M:%S.%f}",
            *invalid_times,
        )
    fields = {
        "machine_id": rng.mostly(machine, machine, 7),
        "valeur": rng.mostly(
            value, None, str(value), -value, 5.0000001, 150.01, 1e40, True, [value]
        ),
        "timestamp": time_str,
        "type_capteur": rng.mostly(sensor, None, "pressure", sensor.title()),
    }
    base_payload = json.dumps(fields).encode()
    extended_payload = json.dumps(
        {"firmware": {"valeur": -1}, **fields}, indent=1, ensure_ascii=False
    ).encode()
    return rng.mostly(
        rng.mostly(base_payload, extended_payload),
        *MALFORMED_PAYLOADS,
        base_payload + b" x",
    )


def _generate_messages(rng: PlantRandom) -> Iterator[tuple]:
    for machine, value, time, sensor in _generate_readings(rng):
        delay = rng.mostly(rng.choice([0, 0.5, 1]), -5, 30, 30.000001, 95, 2 * DAY)
        payload = rng.mostly(_generate_payload(rng, machine, value, time, sensor), None)
        message = (
            rng.mostly(machine, None, "other"),
            payload,
            (time or rng.moment()) + timedelta(seconds=delay),
        )
        yield from [message] * rng.mostly(1, 2)


def _generate_publishes(rng: PlantRandom) -> Iterator[tuple]:
    for _ in range(400):
        machine = rng.mostly(rng.machine(), "7")
        time = rng.moment()
        sensor, channel = rng.choice([("temperature", "temp"), ("vibration", "vib")])
        base_topic = f"plant/{machine}/{channel}"
        variants = [
            f"plant/{channel}",
            f"{base_topic}/raw",
            f"{base_topic}\n",
            base_topic.title(),
            "plant/x/temp",
            "plant",
            "",
        ]
        topic = rng.choice([base_topic, base_topic, rng.choice(variants)])
        yield from [
            (topic, _generate_payload(rng, machine, 3.5, time, sensor), time)
        ] * rng.mostly(1, 2)


def _generate_fault_reports(rng: PlantRandom) -> Iterator[tuple]:
    for _ in range(70):
        start = rng.moment()
        end = start + timedelta(
            seconds=rng.mostly(rng.choice([2, 10, 31]), 0, -60, 3 * 3600)
        )
        scenario = rng.choice([*SCENARIOS[:2], rng.choice(SCENARIOS)])
        yield rng.mostly(rng.machine(), None), scenario, rng.mostly(
            start, None
        ), rng.mostly(end, None), None


def _generate_training_records(rng: PlantRandom) -> Iterator[tuple]:
    for machine, value, time, sensor in _generate_readings(rng):
        value = rng.mostly(value, value, value, None, math.nan, math.inf, 900.0, -4.0)
        label = rng.mostly(int(rng.random() < 0.2), None, 2, 2**40)
        time_str = time_text(time)
        yield machine, value, rng.mostly(time_str, time_str, "no sync"), rng.mostly(
            sensor, None, "pressure"
        ), label
    yield from (
        (
            "absurd",
            (-1) ** tick * 1.7e308,
            time_text(at(tick - 9 * DAY)),
            "vibration",
            0,
        )
        for tick in range(9)
    )


def _generate_scenario_ticks(rng: PlantRandom) -> Iterator[tuple]:
    for _ in range(40):
        machine = rng.machine()
        start = rng.moment()
        scenario = rng.choice(SCENARIOS)
        for tick in range(rng.randrange(1, 40)):
            noise = [
                rng.mostly(
                    rng.uniform(-0.2, 0.2), None, math.nan, 80.0, -80.0, math.inf
                )
                for _ in range(2)
            ]
            yield machine, start + timedelta(
                seconds=2 * tick + rng.mostly(0, 0.75)
            ), scenario, *noise


def _generate_machine_config(rng: PlantRandom) -> Iterator[tuple]:
    for machine in (
        HOT_KEY_MACHINE,
        *MACHINES[:-1],
        "lonely",
        *(f"idle-{i}" for i in range(30)),
    ):
        settings = [
            rng.mostly(95.0, None),
            rng.mostly(1.2, None),
            rng.choice(ALPHAS),
            rng.choice(ALPHAS),
        ]
        enabled = rng.choice([True, True, True, False, None])
        created_at = rng.mostly(at(-30 * DAY), None)
        yield machine, rng.choice(
            ["pipe", "pump", "Pump"]
        ), enabled, *settings, created_at, rng.mostly(created_at, None)


def _generate_alert_rules(rng: PlantRandom) -> Iterator[tuple]:
    for _ in range(30):
        machine = rng.choice([None, rng.machine(), rng.machine()])
        sensor = rng.choice(
            [None, None, "temperature", "Vibration", machine and "vibration"]
        )
        yield machine, sensor, rng.choice(THRESHOLDS), rng.choice(
            [None, at(-20 * DAY), at(-21 * DAY)]
        )


def _changes(rng: PlantRandom) -> Iterator[tuple]:
    for _ in range(200):
        op = rng.mostly(
            rng.choice(["add", "toggle", "toggle", "delete", "threshold"]), "ADD", ""
        )
        machine = rng.choice(
            [rng.machine(), rng.machine(), rng.choice(["new", "idle-3", " \t\n", None])]
        )
        machine_type = rng.choice(["pipe", "pump", "generic", "valve", None])
        targets = [
            rng.choice([low, high, high + 0.01, math.nan, None])
            for low, high in ((30.0, 150.0), (0.0, 5.0))
        ]
        yield rng.moment(), op, machine, machine_type, *targets, rng.choice(THRESHOLDS)
