"""Decoding of wire-format sensor messages into typed readings.

A message is one JSON object with four required fields::

    {"type_id": INT, "event_time": epoch ms, "temperature": DOUBLE, "humidity": DOUBLE}

The wire contract is defined by Python's standard JSON reader (``json.loads``): bare ``NaN`` and
``Infinity`` are numbers, text after the object is an error, a repeated key keeps its last value.
On top of that, fields are coerced loosely:

* ``type_id`` and ``event_time``: JSON integers as they are, JSON reals truncated toward zero,
  ``true``/``false`` as 1/0, and strings made of optional blanks, a sign and digits.
* ``temperature`` and ``humidity``: numbers, booleans, and numeric strings (``"7"``, ``" 7 "``,
  ``"nan"``, ``"inf"``), as ``float()`` reads them.

A message is rejected when it is not one JSON object, when a field is missing, null or cannot be
coerced, when ``type_id`` is -1 or outside INT, when ``event_time`` is outside BIGINT or outside
the instants 0001-01-01 .. 9999-12-31 UTC, or when an id or a time is NaN or infinite.

Because the contract *is* Python's JSON grammar, decoding runs ``json.loads`` in an
Arrow-batched pandas UDF: a map-only step with no state, run where the data is read and before any
shuffle. (A JVM path that recognised plain payloads with regular expressions and decoded them
with casts gave identical results but measured about three times slower than ``json.loads`` over
Arrow batches, so it was not kept.)
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tumbleweed.schemas import READING_SCHEMA

# Ship this module's code with the UDF, so executors need no installed copy of tumbleweed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
EVENT_TIME_MIN_MS = -62135596800000
EVENT_TIME_MAX_MS = 253402300799999
EVENT_TIMES = (EVENT_TIME_MIN_MS, EVENT_TIME_MAX_MS)
# Whatever a BIGINT holds: times in other units than milliseconds.
ANY_TIMES = (-(2**63), 2**63 - 1)
# The type id that marks a rejected message; a real reading never carries it.
REJECTED_TYPE_ID = -1

_INTEGER_TEXT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*\Z")


def _coerce_integer(value, low: int, high: int):
    """Loose integer coercion of one JSON value; None when it is not accepted."""
    if isinstance(value, bool):
        number = int(value)
    elif isinstance(value, int):
        number = value
    elif isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return None
        number = int(value)
    elif isinstance(value, str):
        if not _INTEGER_TEXT.match(value):
            return None
        digits = value.strip().lstrip("+-").lstrip("0")
        if len(digits) > len(str(high)):
            return None  # outside the accepted range, and perhaps too long for int()
        number = -int(digits or "0") if value.strip()[0] == "-" else int(digits or "0")
    else:
        return None
    return number if low <= number <= high else None


def _coerce_real(value):
    """Loose real coercion of one JSON value, as ``float()`` reads it; None when rejected."""
    if isinstance(value, (bool, int, float, str)):
        try:
            return float(value)
        except (ValueError, OverflowError):
            return None
    return None


def json_object(payload) -> dict | None:
    """The one JSON object that a message text is, or None."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_payload(payload, times=EVENT_TIMES):
    """Decode one message text; returns (type_id, event_time, temperature, humidity) or None.

    ``times`` are the smallest and largest event time to accept.
    """
    obj = json_object(payload)
    if obj is None:
        return None
    type_id = _coerce_integer(obj.get("type_id"), INT_MIN, INT_MAX)
    if type_id is None or type_id == REJECTED_TYPE_ID:
        return None
    event_time = _coerce_integer(obj.get("event_time"), *times)
    if event_time is None:
        return None
    temperature = _coerce_real(obj.get("temperature"))
    if temperature is None:
        return None
    humidity = _coerce_real(obj.get("humidity"))
    if humidity is None:
        return None
    return type_id, event_time, temperature, humidity


def rejection_reason(payload) -> str:
    """Why a rejected message is none: ``not_object``, ``missing_field`` or ``bad_value``."""
    obj = json_object(payload)
    if obj is None:
        return "not_object"
    complete = all(obj.get(field) is not None for field in READING_SCHEMA.names)
    return "bad_value" if complete else "missing_field"


def decode_series(payloads: pd.Series, times=EVENT_TIMES) -> pd.DataFrame:
    """Decode a batch of message texts; rejected messages give a row of nulls."""
    ids, event_times, temps, hums = [], [], [], []
    for payload in payloads:
        reading = decode_payload(payload, times)
        if reading is None:
            ids.append(None)
            event_times.append(None)
            temps.append(None)
            hums.append(None)
        else:
            ids.append(reading[0])
            event_times.append(reading[1])
            temps.append(reading[2])
            hums.append(reading[3])
    # Arrow-backed columns keep NaN (a real reading value) apart from null (a rejection).
    return pd.DataFrame(
        {
            "type_id": _arrow_series(ids, pa.int32()),
            "event_time": _arrow_series(event_times, pa.int64()),
            "temperature": _arrow_series(temps, pa.float64()),
            "humidity": _arrow_series(hums, pa.float64()),
        }
    )


def _arrow_series(values: list, arrow_type: pa.DataType) -> pd.Series:
    return pd.Series(pa.array(values, type=arrow_type), dtype=pd.ArrowDtype(arrow_type))


@F.pandas_udf(READING_SCHEMA)
def _decode_udf(payloads: pd.Series) -> pd.DataFrame:
    return decode_series(payloads)


@F.pandas_udf(READING_SCHEMA)
def _decode_any_time_udf(payloads: pd.Series) -> pd.DataFrame:
    return decode_series(payloads, ANY_TIMES)


@F.pandas_udf(StringType())
def rejection_reasons(payloads: pd.Series) -> pd.Series:
    """Column form of ``rejection_reason``, for messages known to be rejected."""
    return payloads.map(rejection_reason)


# Marked nondeterministic only so the optimizer evaluates it once per row: otherwise a filter on
# one of its fields is pushed below the projection and the UDF runs a second time.
_decode_once = _decode_udf.asNondeterministic()
_decode_any_time_once = _decode_any_time_udf.asNondeterministic()


def decode_payloads(
    df: DataFrame, payload: str = "payload", out: str = "_reading", any_time: bool = False
) -> DataFrame:
    """``df`` with struct column ``out`` = (type_id, event_time, temperature, humidity) decoded
    from ``payload``; all fields null when the message is rejected.

    With ``any_time``, an event time that is no valid instant in milliseconds is kept.
    """
    decode = _decode_any_time_once if any_time else _decode_once
    return df.withColumn(out, decode(F.col(payload)))


def decode_column(payload: Column) -> Column:
    """Struct column (type_id, event_time, temperature, humidity); all null when rejected."""
    return _decode_once(payload)


def is_accepted(decoded: Column) -> Column:
    """True for a decoded struct that holds a reading (an accepted message)."""
    return decoded.getField("type_id").isNotNull()
