"""Results with repaired time units, and the archive that grows every night, against plain models."""

from __future__ import annotations

import datetime as dt
import os

import brute
import pytest

from tumbleweed.functions.decode import ANY_TIMES, decode_payload
from tumbleweed.plans import time_units
from tumbleweed.sources import published

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
NEAR = 3 * 86_400_000_000  # microseconds


def folder(where: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], where)


def in_milliseconds(time: int, arrival: dt.datetime) -> int | None:
    arrived = (arrival.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
    for converted in (time, time * 1000, time // 1000, time // 1_000_000):
        if abs(converted * 1000 - arrived) <= NEAR:
            return converted
    return None


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_times_in_other_units_are_repaired(spark, where, tmp_path):
    names, old, new, affected = brute.dimension(folder(where)), [], [], set()
    messages = {(r["topic_partition"], r["topic_offset"]): r for r in brute.rows(folder(where), "sensor_messages")}
    for message in messages.values():
        reading = decode_payload(message["payload"], ANY_TIMES)
        if reading is None or reading[0] not in names:
            continue
        plain = decode_payload(message["payload"])
        before = plain and plain[1]
        after = in_milliseconds(reading[1], message["broker_ts"]) or before
        name = names[reading[0]]
        windows = {side and side // 60_000 * 60_000 for side in (before, after)}
        if len(windows) > 1:
            affected |= {(window, name) for window in windows if window is not None}
        old += [(name, before, *reading[2:])] if before is not None else []
        new += [(name, after, *reading[2:])] if after is not None else []
    was, now = brute.rollup(old, 60_000), brute.rollup(new, 60_000)

    table = str(tmp_path / "published")
    published.publish(time_units.minute_rollup(spark, folder(where)), table)
    rows = time_units.time_unit_repair(spark, folder(where), table).collect()
    found = {(round(r.window_start.timestamp() * 1000), r.type_name): r for r in rows}
    assert set(found) == affected and len(rows) == len(affected) > 0
    for key, row in found.items():
        mean, median, count = was.get(key, (None, None, 0))
        assert row.old_n_readings == count and brute.close(row.old_avg_temperature, mean)
        assert median != median or brute.close(row.old_median_humidity, median)
        mean, median, count = now.get(key, (None, None, 0))
        assert row.n_readings == count and brute.close(row.avg_temperature, mean)
        assert median != median or brute.close(row.median_humidity, median)
    standing = published.read_published(spark, table).collect()
    assert {(round(r.window_start.timestamp() * 1000), r.type_name) for r in standing} == set(now)
    assert all(brute.close(r.avg_temperature, now[round(r.window_start.timestamp() * 1000), r.type_name][0]) for r in standing)


def test_units_at_their_limits(spark):
    """Made-up times: each lies at or just beyond three days from the arrival, or fits no unit."""
    arrival = dt.datetime(2026, 6, 18, 12, 0, 0, 1)
    at = (arrival.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(milliseconds=1)
    edge = 3 * 86_400_000
    times = [at, at + edge, at + edge + 1, at - edge, at - edge + 1, at // 1000, at * 1000 + 999, at * 10**6, -1, 0, *ANY_TIMES]
    rows = spark.createDataFrame([(t,) for t in times], "t long").selectExpr("t", "timestamp_micros(%d) at" % (at * 1000 + 1))
    found = {r.t: r.repaired for r in rows.withColumn("repaired", time_units.repaired_time("t", "at")).collect()}
    assert found == {t: in_milliseconds(t, arrival) for t in times}
