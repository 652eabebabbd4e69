"""Decoding of wire-format messages: the table of loose-coercion cases and Spark/Python parity."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tumbleweed.functions.decode import decode_column, decode_payload

BASE = {"type_id": 1, "event_time": 1000, "temperature": 2.5, "humidity": 3.5}


def with_field(key, raw):
    """The base message with one field's JSON text replaced by ``raw``."""
    parts = []
    for k, v in BASE.items():
        parts.append(f'"{k}": {raw if k == key else json.dumps(v)}')
    return "{" + ", ".join(parts) + "}"


CASES = [
    (json.dumps(BASE), (1, 1000, 2.5, 3.5)),
    ('{"type_id": 1, "event_time": 1000, "temperature": 2.5, "humidity": 3.5, "fw": "1.2"}', (1, 1000, 2.5, 3.5)),
    (with_field("type_id", '"2"'), (2, 1000, 2.5, 3.5)),
    (with_field("type_id", '" 2 "'), (2, 1000, 2.5, 3.5)),
    (with_field("type_id", "2.9"), (2, 1000, 2.5, 3.5)),
    (with_field("type_id", "true"), (1, 1000, 2.5, 3.5)),
    (with_field("type_id", '"2.9"'), None),
    (with_field("type_id", "null"), None),
    (with_field("type_id", "[1]"), None),
    (with_field("type_id", "-1"), None),
    (with_field("type_id", "-1.5"), None),
    (with_field("type_id", '"1_0"'), None),
    (with_field("type_id", "3000000000"), None),
    (with_field("type_id", "NaN"), None),
    (with_field("event_time", "1.5e3"), (1, 1500, 2.5, 3.5)),
    (with_field("event_time", "NaN"), None),
    (with_field("event_time", "Infinity"), None),
    (with_field("event_time", "1781875965000000"), None),
    (with_field("event_time", "-1"), (1, -1, 2.5, 3.5)),
    (with_field("temperature", '"2.5"'), (1, 1000, 2.5, 3.5)),
    (with_field("temperature", "7"), (1, 1000, 7.0, 3.5)),
    (with_field("temperature", "true"), (1, 1000, 1.0, 3.5)),
    (with_field("temperature", '"inf"'), (1, 1000, math.inf, 3.5)),
    (with_field("temperature", "1e999"), (1, 1000, math.inf, 3.5)),
    (with_field("temperature", '"abc"'), None),
    (with_field("temperature", '"2.5d"'), None),
    ('{"type_id": 1, "event_time": 1000, "temperature": 2.5}', None),
    ("", None),
    ("42", None),
    ("[" + json.dumps(BASE) + "]", None),
    ("{'type_id': 1, 'event_time': 1000, 'temperature': 2.5, 'humidity': 3.5}", None),
    (json.dumps(BASE) + " trailing", None),
    ('{"type_id": 7, "type_id": 4, "event_time": 1000, "temperature": 2.5, "humidity": 3.5}', (4, 1000, 2.5, 3.5)),
    ('{"type_id": 1, "event_time": 1000, "tem', None),
    ("2026-06-18 00:00:01 INFO gateway started", None),
    (None, None),
]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return all(
        (isinstance(x, float) and math.isnan(x) and isinstance(y, float) and math.isnan(y)) or x == y
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("payload,expected", CASES)
def test_decode_payload_cases(payload, expected):
    assert same(decode_payload(payload), expected)


def test_bare_nan_temperature_is_kept_as_nan():
    got = decode_payload(with_field("temperature", "NaN"))
    assert got[:2] == (1, 1000) and math.isnan(got[2])


def test_spark_column_matches_python(spark):
    payloads = [c[0] for c in CASES] + [with_field("temperature", "NaN"), with_field("humidity", '"nan"')]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    rows = df.select("i", decode_column(F.col("payload")).alias("r")).collect()
    for row in rows:
        expected = decode_payload(payloads[row.i])
        got = None if row.r.type_id is None else tuple(row.r)
        assert same(got, expected), payloads[row.i]


readings = st.fixed_dictionaries(
    {
        "type_id": st.integers(-(2**31), 2**31 - 1).filter(lambda v: v != -1),
        "event_time": st.integers(-62135596800000, 253402300799999),
        "temperature": st.floats(allow_nan=False),
        "humidity": st.floats(allow_nan=False),
    }
)


@settings(max_examples=200, deadline=None)
@given(readings)
def test_round_trip_of_encoded_readings(reading):
    got = decode_payload(json.dumps(reading))
    assert got == (reading["type_id"], reading["event_time"], reading["temperature"], reading["humidity"])


def test_very_long_numbers_are_rejected_or_read():
    """Digit strings beyond what int() takes, made up for the test."""

    def text(type_id, event_time):
        return json.dumps({"type_id": type_id, "event_time": event_time, "temperature": 1, "humidity": 2})

    assert decode_payload(text("9" * 5000, 1)) is None
    assert decode_payload(text(1, "-" + "9" * 5000)) is None
    assert decode_payload(text("0" * 5000 + "1", " -007 ")) == (1, -7, 1.0, 2.0)
