"""A synthetic plant dataset with easily separable faults and a few invalid rows."""

import math
import random
from pathlib import Path

from tests.support import at, payload, time_text, write_plant

TICKS = 400
FAULT_TICKS = [range(start, start + 20) for start in range(45, TICKS, 100)]

# Per sensor: baseline level, fault level and noise amplitude.
LEVELS = {"temperature": (95.0, 145.0, 0.5), "vibration": (1.2, 4.5, 0.05)}


def write_learnable_plant(output_dir: Path) -> str:
    """Write the input tables for training and scoring, based on the same set of readings."""
    rng, readings, labels = random.Random(2), [], []
    machines = ("pipe-1", "pump-2", "")
    for machine in machines:
        for sensor, (baseline, fault_level, noise) in LEVELS.items():
            level = baseline
            for tick in range(TICKS):
                labels.append(int(any(tick in fault for fault in FAULT_TICKS)))
                level += 0.3 * (
                    (fault_level if labels[-1] else baseline) - level
                ) + rng.uniform(-noise, noise)
                readings.append(
                    (machine, round(level, 2), at(2 * tick - TICKS), sensor)
                )
    records = [
        (machine, value, time_text(time), sensor, label)
        for (machine, value, time, sensor), label in zip(readings, labels)
    ]
    time = records[100][2]
    records += [
        records[7],
        ("pipe-1", math.nan, time, "temperature", 0),
        ("pipe-1", 1.2, None, "vibration", 0),
        ("pump-2", 95.0, time, "temperature", None),
        ("pump-2", 3.0, time, "pressure", 1),
        (None, 95.0, time, "temperature", 7),
    ]
    readings += [
        readings[7],
        (None, 96.0, at(0), "temperature"),
        ("pipe-1", 1.3, None, "vibration"),
    ]
    messages = [
        (reading[0], payload(*reading), reading[2] or at(0)) for reading in readings
    ]
    messages += [
        (None, None, at(0)),
        ("pipe-1", b"{", at(0)),
        ("pipe-1", payload("pipe-1", 999.0, at(0)), at(0)),
    ]
    reports = [
        (
            machine,
            "SURCHAUFFE",
            at(2 * fault.start - TICKS),
            at(2 * fault.stop - TICKS),
            None,
        )
        for machine in (*machines, None)
        for fault in FAULT_TICKS
    ]
    scores = [
        (time, machine, sensor, value, 0.0, 0.1)
        for machine, value, time, sensor in readings[::3]
    ]
    tables = {
        "training_records": records,
        "sensor_messages": messages,
        "fault_reports": reports,
    }
    return write_plant(
        output_dir,
        {
            **{
                name: [(row_id, *row) for row_id, row in enumerate(rows)]
                for name, rows in tables.items()
            },
            "reading_history": readings,
            "score_history": scores,
            "alert_config": [
                (1, None, None, 0.6, at(0)),
                (2, None, None, math.nan, at(1)),
            ],
            "machine_config": [
                ("pipe-1", "pipe", True, 95.0, 1.2, 0.05, 0.2, at(0), at(0))
            ],
        },
    )
