"""Test payload decoding against Python's JSON parser. All payloads, valid or corrupted, are synthetic."""

import json
import random
import re
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeloom import schemas
from gaugeloom.functions import payloads
from gaugeloom.operators import ingest
from gaugeloom.plans.ingest import encode_topic_messages
from gaugeloom.sources.tables import plant_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    time_text,
    collect_tuples,
)

VALID_PAYLOAD = b'{"machine_id": "pipe-7", "valeur": 93.41, "timestamp": "2025-03-10T08:15:02Z", "type_capteur": "temperature"}'
ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?", re.ASCII
)
NOT_JSON = object()

EDGE_CASE_PAYLOADS = [
    None,
    *(
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{}",
        b"NaN",
        b"1,2",
        b"1]",
        b"[1",
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            b"",
            b"\n",
            b"}",
            b"]",
            b",",
            b"]}",
            b" x",
            b"\x00",
            VALID_PAYLOAD,
            b'],"x":[1',
            b",null",
        )
    ),
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD + b'],"list":[' + VALID_PAYLOAD,
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b" ", b""),
    VALID_PAYLOAD.replace(b"93.41", b'{"a": 1, "a": 2}'),
    VALID_PAYLOAD.replace(b"machine_id", b"Machine_ID"),
    *(
        VALID_PAYLOAD.replace(b"}", extra + b"}")
        for extra in (b",", b', "valeur": 31', b', "valeur": "x"', b', "x": NaN')
    ),
    *(
        VALID_PAYLOAD[:-1] + b', "x": ' + extra + b"}"
        for extra in (b'{"valeur": 1, "valeur": 2}', b"[" * 50 + b"]" * 50)
    ),
    *(
        VALID_PAYLOAD.replace(b'"pipe-7"', machine_id)
        for machine_id in (
            b'""',
            b"42",
            b"true",
            b"null",
            b'"a, b"',
            b'"\xc3\xa9"',
            b'"\xe9"',
            rb'"\u00e9\"\\"',
            b'"\t"',
        )
    ),
    *(
        VALID_PAYLOAD.replace(b"93.41", value)
        for value in b'0 -0.0 5.0000001 1e2 1e40 093 .5 5. +5 "93.41" "NaN" true [1] {} 16777217.000000001'.split()
    ),
    *(
        VALID_PAYLOAD.replace(b"2025-03-10T08:15:02Z", ts)
        for ts in (
            *(
                b"2025-03-10 08:15:02",
                b"2025-03-10T08:15:02.123456789",
                b"2025-03-10T08:15:02-03:30",
                b"2025-03-10",
            ),
            *(
                b"2025-02-29T00:00:00Z",
                b"2025-03-10T24:00:00Z",
                b"0000-01-01T00:00:00Z",
                b"10/03/2025",
                b"now",
            ),
        )
    ),
]


def generate_corrupted_payloads(count: int) -> list[bytes]:
    rng = random.Random(5)
    alphabet = b'{}[]",:\\ -+.0159eZT\n\xc3\xa9'
    corrupted = []
    for _ in range(count):
        payload = bytearray(VALID_PAYLOAD)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.choice([0, 1, 1, 3])] = rng.choices(
                alphabet, k=rng.randint(0, 2)
            )
        corrupted.append(bytes(payload))
    return corrupted


def reference_parse_json(payload: bytes | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def reference_decode_reading(payload: bytes | None) -> tuple:
    fields = parsed if isinstance(parsed := reference_parse_json(payload), dict) else {}

    def get_string_field(name: str) -> str | None:
        field = fields.get(name)
        return (
            field
            if field is None or isinstance(field, str)
            else json.dumps(field, separators=(",", ":"))
        )

    value, ts = fields.get("valeur"), None
    with np.errstate(over="ignore"):
        value = float(np.float32(value)) if type(value) in (int, float) else None
    if ISO_TIME.fullmatch(get_string_field("timestamp") or ""):
        try:
            ts = datetime.fromisoformat(get_string_field("timestamp"))
            ts = ts.replace(tzinfo=ts.tzinfo or UTC).astimezone(UTC)
        except ValueError:
            ts = None
    return get_string_field("machine_id"), value, ts, get_string_field("type_capteur")


@pytest.fixture(scope="module")
def messages(spark):
    return create_df(
        spark,
        "payload binary",
        [
            (payload,)
            for payload in EDGE_CASE_PAYLOADS + generate_corrupted_payloads(20_000)
        ],
    )


def test_decode_matches_python_reference(messages):
    decoded_rows = collect_tuples(ingest.decode(messages))
    assert_same_rows(
        decoded_rows,
        [(row[0], *reference_decode_reading(row[0])) for row in decoded_rows],
        tolerance=2e-7,
    )


def test_oversized_field_does_not_affect_other_fields(spark):
    oversized_fields = [
        b"1" * 1100,
        b"[" * 1100 + b"]" * 1100,
        b'{"a":' * 100_000 + b"1" + b"}" * 100_000,
    ]
    machine_id, valeur, ts, sensor = reference_decode_reading(VALID_PAYLOAD)
    value_by_payload = {
        VALID_PAYLOAD[:-1] + b', "x": ' + field + b"}": valeur
        for field in oversized_fields
    }
    value_by_payload |= {
        payload.replace(b"93.41", b'"93.41"'): None for payload in value_by_payload
    }
    value_by_payload |= {
        VALID_PAYLOAD.replace(b"93.41", field): None for field in oversized_fields[1:]
    }
    messages_df = create_df(
        spark, "payload binary", [(payload,) for payload in value_by_payload]
    )
    expected = [
        (payload, machine_id, value, ts, sensor)
        for payload, value in value_by_payload.items()
    ]
    assert_same_rows(collect_tuples(ingest.decode(messages_df)), expected)
    assert messages_df.filter(~payloads.is_json(F.col("payload"))).count() == 0


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    expected_by_literal = {
        text: text for text in ("1.50", "1e3", "-0", "2E+01", "9" * 1100)
    } | dict.fromkeys(("01", "1.", "1e"))
    rows = [
        (re.sub(b'"pipe-7"|"temperature"', text.encode(), VALID_PAYLOAD),)
        for text in expected_by_literal
    ]
    decoded_df = ingest.decode(create_df(spark, "payload binary", rows)).select(
        "machine_id", "type_capteur"
    )
    assert_same_rows(
        collect_tuples(decoded_df),
        [(text, text) for text in expected_by_literal.values()],
    )


def test_is_json_matches_python_reference(messages):
    results = collect_tuples(
        messages.withColumn("readable", payloads.is_json(F.col("payload")))
    )
    assert [
        payload
        for payload, is_json in results
        if is_json == (reference_parse_json(payload) is NOT_JSON)
    ] == []


def test_canonical_parser_matches_json_parser(messages):
    payload = F.col("payload")
    canonical_df = messages.filter(payloads.has_canonical_layout(payload)).withColumn(
        "message", payloads.parse_message(payload)
    )
    canonical_reading = F.struct(*payloads.parse_canonical_reading(payload))
    json_reading = F.struct(*payloads.extract_reading(canonical_df.message))
    total_count, match_count = canonical_df.agg(
        F.count("*"), F.count_if(canonical_reading.eqNullSafe(json_reading))
    ).first()
    assert match_count == total_count > 500


def test_filter_on_decoded_columns_does_not_reparse_payload(spark, small_plant):
    readings_df = ingest.decode_timestamped_readings(
        plant_table(spark, small_plant, "sensor_messages")
    )
    plan = readings_df._jdf.queryExecution().optimizedPlan().toString()
    # The fallback parser omits the value field and only runs on payloads that the primary parser rejects.
    assert (
        plan.count("from_json"),
        plan.count("StructField(valeur,VariantType,true)),true),true)"),
    ) == (3, 1)


@pytest.mark.parametrize(
    ("sensor", "kept", "dropped"),
    [
        ("temperature", [30, 150], [29.99, 150.01]),
        ("vibration", [0, 5.0000001], [-0.01, 5.01]),
        ("pressure", [], [50]),
    ],
)
def test_range_bounds_are_inclusive(spark, sensor, kept, dropped):
    rows = [
        (float(value), json.dumps({"valeur": value, "type_capteur": sensor}).encode())
        for value in kept + dropped
    ]
    valid_df = ingest.decode_valid_readings(
        create_df(spark, "sent double, payload binary", rows)
    )
    assert [value for (value,) in collect_tuples(valid_df, "sent")] == kept


def test_encode_decode_round_trip(spark, awkward_plant):
    expected = [
        (machine_id, value, ts and ts.replace(microsecond=0), sensor)
        for machine_id, value, ts, sensor in collect_tuples(
            plant_table(spark, awkward_plant, "reading_history")
        )
    ]
    encoded_df = encode_topic_messages(spark, awkward_plant)
    decoded_df = ingest.decode(
        encoded_df.withColumn("payload", F.col("message").cast("binary"))
    )
    assert_same_rows(
        collect_tuples(decoded_df, *schemas.READINGS.columns), expected, tolerance=0
    )
    for row in collect_dicts(decoded_df):
        assert row["msg_key"] == row["machine_id"]
        assert row["ts_text"] == json.loads(row["message"]).get("timestamp")
        assert row["ts_text"] == time_text(row["ts"])
