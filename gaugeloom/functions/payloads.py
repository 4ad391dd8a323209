"""Strict JSON decoding and encoding of sensor payloads. These expressions never raise, whatever the payload.

Healthy devices all send the same canonical layout, so a fast path extracts fields by position at a fraction of the
cost of ``from_json``. Other payloads fall back to full parsing. Both paths produce the same reading.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeloom.functions.clock import format_time, parse_time

_STRING_FIELDS_DDL = "machine_id: string, timestamp: string, type_capteur: string"

# Read ``valeur`` as a variant to distinguish JSON numbers from numeric strings.
MESSAGE_SCHEMA = f"struct<{_STRING_FIELDS_DDL}, valeur: variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}

# The parser's default limit on number length and nesting depth, enforced even for skipped fields.
_PARSER_LIMIT = 1000
_UNBOUNDED_JSON_OPTIONS = _STRICT_JSON_OPTIONS | dict.fromkeys(
    ("maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Matches a number in a string field. Unless it is quoted first, the parser normalizes it: ``1.50`` becomes ``1.5``.
_UNQUOTED_STRING_FIELD_PATTERN = r'("(?:machine_id|type_capteur)"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'

# Canonical layout: the fixed delimiters around the four values, and the patterns those values must match.
_ID_PREFIX = '{"machine_id": "'
_VALUE_PREFIX = '", "valeur": '
_TIME_PREFIX = ', "timestamp": "'
_TYPE_PREFIX = '", "type_capteur": "'
_MESSAGE_SUFFIX = '"}'
_PLAIN_ASCII_PATTERN = r"[\]-~#-\[ !]*+"
_PLAIN_NUMBER_PATTERN = r"(?:0|[1-9]\d{0,8})(?:\.\d{1,9})?"
_PLAIN_TIME_PATTERN = r"[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ"
_TIME_LENGTH = len("2025-01-31T23:59:58Z")
_CANONICAL_LAYOUT_PATTERN = (
    rf"^{re.escape(_ID_PREFIX)}{_PLAIN_ASCII_PATTERN}{_VALUE_PREFIX}{_PLAIN_NUMBER_PATTERN}"
    rf"{_TIME_PREFIX}{_PLAIN_TIME_PATTERN}{_TYPE_PREFIX}{_PLAIN_ASCII_PATTERN}{re.escape(_MESSAGE_SUFFIX)}\z"
)


class Reading(NamedTuple):
    """The decoded fields of a message."""

    machine_id: Column
    valeur: Column
    ts: Column
    type_capteur: Column


def has_canonical_layout(payload: Column) -> Column:
    """Check for an ASCII message without escapes, extra fields or unusual whitespace. Null input yields null."""
    return payload.cast("string").rlike(_CANONICAL_LAYOUT_PATTERN)


def parse_canonical_reading(payload: Column) -> Reading:
    """Parse a canonical payload by byte offset, since Spark needs a linear scan to resolve character offsets."""

    def slice_payload(start: Column, end: Column) -> Column:
        return F.substring(payload, start, end - start).cast("string")

    id_start = F.lit(len(_ID_PREFIX) + 1)
    type_end = F.length(payload) + 1 - len(_MESSAGE_SUFFIX)
    id_end = F.position(F.lit('"'), payload.cast("string"), id_start)
    sensor_type = F.substring_index(slice_payload(id_start, type_end), '"', -1)
    time_end = type_end - F.octet_length(sensor_type) - len(_TYPE_PREFIX)
    time_start = time_end - _TIME_LENGTH
    return Reading(
        machine_id=slice_payload(id_start, id_end),
        valeur=slice_payload(
            id_end + len(_VALUE_PREFIX), time_start - len(_TIME_PREFIX)
        ).try_cast("float"),
        ts=slice_payload(time_start, time_end).try_cast("timestamp"),
        type_capteur=sensor_type,
    )


def parse_message(payload: Column) -> Column:
    """Parse the payload into a :data:`MESSAGE_SCHEMA` struct; return null unless it is exactly one valid JSON object.

    Variants are built recursively, which is only safe within the parser's limits. A long payload that fails is
    therefore retried without the limits, reading ``valeur`` as a double. A ``valeur`` that fits neither type, such as
    an object with a duplicate key, would fail the whole record, so the final fallback omits that field.
    """

    def reparse(fields_ddl: str, get_value: Callable[[Column], Column]) -> Column:
        message_array = F.array(
            _parse_object(payload, f"struct<{fields_ddl}>", _UNBOUNDED_JSON_OPTIONS)
        )
        return F.transform(
            message_array,
            lambda msg: msg.withField("valeur", get_value(msg).cast("variant")),
        )[0]

    numeric_fallback = reparse(
        f"{_STRING_FIELDS_DDL}, valeur: double", lambda msg: msg.valeur
    )
    return F.coalesce(
        _parse_object(payload, MESSAGE_SCHEMA, _STRICT_JSON_OPTIONS),
        F.when(F.length(payload) > _PARSER_LIMIT, numeric_fallback),
        reparse(_STRING_FIELDS_DDL, lambda _: F.lit(None)),
    )


def extract_reading(message: Column) -> Reading:
    """Extract the reading from a :func:`parse_message` result. Invalid fields become null."""
    is_number = F.schema_of_variant(message.valeur).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    # Add zero to normalize -0.0 to 0.0, so that both map to the same state store key.
    value = F.try_variant_get(message.valeur, "$", "float") + F.lit(0).cast("float")
    return Reading(
        message.machine_id,
        F.when(is_number, value),
        parse_time(message.timestamp),
        message.type_capteur,
    )


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one valid UTF-8 JSON value of any type. Never returns null."""
    is_single_value = _parse_with_sentinels(
        payload, "string", '"%s"', lambda x: x, _UNBOUNDED_JSON_OPTIONS
    ).isNotNull()
    # Spark copies a value to read it as a string, and that copy is depth-limited. Object fields can be skipped instead.
    parsed_object = _parse_object(
        payload, "struct<machine_id: string>", _UNBOUNDED_JSON_OPTIONS
    )
    is_long_object = (F.length(payload) > _PARSER_LIMIT) & parsed_object.isNotNull()
    return F.coalesce(
        has_canonical_layout(payload) | is_single_value | is_long_object, F.lit(False)
    )


def has_string_machine_id(payload: Column) -> Column:
    """Check whether a JSON object's ``machine_id`` is a string rather than a number with the same text."""
    machine_id = F.from_json(payload.cast("string"), "machine_id variant").machine_id
    return has_canonical_layout(payload) | (F.schema_of_variant(machine_id) == "STRING")


def serialize_reading() -> Column:
    """Serialize a row's reading columns as a JSON message, omitting null fields."""
    return F.to_json(
        F.struct(
            "machine_id", "valeur", format_time("ts").alias("timestamp"), "type_capteur"
        )
    )


def _parse_object(payload: Column, schema: str, options: dict[str, str]) -> Column:
    return F.get(
        _parse_with_sentinels(
            payload, schema, '{"machine_id":"%s"}', lambda x: x.machine_id, options
        ),
        1,
    )


def _parse_with_sentinels(
    payload: Column,
    value_type: str,
    sentinel_template: str,
    get_hash: Callable[[Column], Column],
    options: dict[str, str],
) -> Column:
    """Parse the array ``[sentinel, payload, sentinel]``; return null unless the payload is exactly one complete value.

    ``from_json`` ignores trailing content after the first value. Each sentinel contains the payload's own hash, which
    the payload cannot forge, so the sentinels end up first and third only if the payload is a single value.
    """
    digest = F.xxhash64(payload).cast("string")
    text = F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")),
        _UNQUOTED_STRING_FIELD_PATTERN,
        '$1"$2"',
    )
    sentinel = F.replace(F.lit(sentinel_template), F.lit("%s"), digest)
    document = F.concat(
        F.lit('{"list":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def is_well_formed(parsed: Column) -> Column:
        leading_hash, trailing_hash = (
            get_hash(F.get(parsed.list, index)) for index in (0, 2)
        )
        return (
            parsed.bad.isNull() & (leading_hash == digest) & (trailing_hash == digest)
        )

    parsed = F.from_json(document, f"list array<{value_type}>, bad string", options)
    return F.get(F.filter(F.array(parsed), is_well_formed), 0).list
