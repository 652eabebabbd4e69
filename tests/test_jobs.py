"""The jobs against brute-force models, on the smallest tables and on the odd tables (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import json
import os

import pytest

import brute
from table_folders import data_dir
from tumbleweed.plans import (
    changelogs,
    decoding,
    dimensions,
    lateness,
    partials,
)

FOLDERS = ["0.001", "odd"]


def folder(name: str) -> str:
    return data_dir(name) if name != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def ms(ts) -> int:
    return int(round(ts.timestamp() * 1000))


def check_rollup(rows, expected, key_of=lambda r: (ms(r.window_start), r.type_name), label=True):
    got = {key_of(r): r for r in rows}
    assert set(got) == set(expected)
    for key, (avg, med, _n) in expected.items():
        r = got[key]
        assert brute.close(r.avg_temperature, avg), (key, r.avg_temperature, avg)
        if not (isinstance(med, float) and med != med):
            assert brute.close(r.median_humidity, med), (key, r.median_humidity, med)
        if label:
            assert r.window_time == brute.label(key[0])


@pytest.mark.parametrize("where", FOLDERS)
def test_decode_and_quarantine_partition_the_messages(spark, where):
    d = folder(where)
    expected = brute.decoded(d)
    got = {(r.topic_partition, r.topic_offset): r for r in decoding.decode_readings(spark, d).collect()}
    assert set(got) == set(expected)
    for key, r in got.items():
        e = expected[key]
        assert (r.type_id, r.event_time) == (e["type_id"], e["event_time"])
    rejected = {(r.topic_partition, r.topic_offset) for r in decoding.quarantine_malformed(spark, d).collect()}
    every = {(r["topic_partition"], r["topic_offset"]) for r in brute.rows(d, "sensor_messages")}
    assert rejected.isdisjoint(got) and rejected | set(got) == every


@pytest.mark.parametrize("where", FOLDERS)
def test_partials(spark, where):
    d = folder(where)
    check_rollup(partials.partials_minute_rollup(spark, d).collect(), brute.merged_partials(d, True))
    check_rollup(
        partials.partials_hourly_rollup(spark, d).collect(), brute.merged_partials(d, True, 3_600_000)
    )
    expected = brute.merged_partials(d, False)
    got = {(ms(r.window_start), r.type_id): r for r in partials.median_merge(spark, d).collect()}
    assert set(got) == set(expected)
    for key, (avg, med, n) in expected.items():
        assert got[key].n_values == n and brute.close(got[key].median_humidity, med)
        assert brute.close(got[key].avg_temperature, avg)


@pytest.mark.parametrize("where", FOLDERS)
def test_changelogs(spark, where):
    d = folder(where)
    expected = brute.replayed_changelog(d, by_name=False)
    got = {(r.type_id, ms(r.window_start)): r for r in changelogs.median_changelog(spark, d).collect()}
    assert set(got) == set(expected)
    for key, (_avg, med, n) in expected.items():
        assert got[key].n_values == n and brute.close(got[key].median_humidity, med), key
    check_rollup(
        changelogs.changelog_minute_rollup(spark, d).collect(),
        brute.replayed_changelog(d, by_name=True),
    )


@pytest.mark.parametrize("where", FOLDERS)
def test_watermark_and_late_rows(spark, where):
    d = folder(where)
    walk = brute.arrival_watermarks(d)
    marks = {(r.topic_partition, r.topic_offset): ms(r.watermark) for r in lateness.running_watermark(spark, d).collect()}
    assert marks == {w["key"]: w["after"] for w in walk}
    late = {
        w["key"]
        for w in walk
        if w["before"] is not None and (w["event_time"] - w["event_time"] % 60000 + 60000) <= w["before"]
    }
    got = {(r.topic_partition, r.topic_offset) for r in lateness.late_rows(spark, d).collect()}
    assert got == late
    dim = brute.dimension(d)
    on_time = [
        (dim[w["type_id"]], w["event_time"], w["temperature"], w["humidity"])
        for w in walk
        if w["key"] not in late and w["type_id"] in dim
    ]
    final = max(w["event_time"] for w in walk) - 5000
    expected = {k: v for k, v in brute.rollup(on_time, 60000).items() if k[0] + 60000 <= final}
    check_rollup(lateness.continuous_minute_rollup(spark, d).collect(), expected)


@pytest.mark.parametrize("where", FOLDERS)
def test_dimension_upsert_and_history(spark, where):
    d = folder(where)
    final, versions = brute.applied_updates(d)
    got = {r.id: r.type_name for r in dimensions.dimension_upsert(spark, d).collect()}
    assert got == final
    hist = {(r.id, r.type_name, r.valid_from) for r in dimensions.dimension_history(spark, d).collect()}
    assert {(i, n, None if at is None else at.replace(tzinfo=None)) for i, n, at in versions} == {
        (i, n, None if at is None else at.replace(tzinfo=None)) for i, n, at in hist
    }


@pytest.mark.parametrize("where", FOLDERS)
def test_arrival_lag_stats(spark, where):
    d = folder(where)
    dim = brute.dimension(d)
    groups = {}
    for r in brute.decoded(d).values():
        if r["type_id"] not in dim:
            continue
        arrival = round(r["broker_ts"].timestamp() * 1_000_000) // 1000
        lag = arrival - r["event_time"]
        groups.setdefault((arrival - arrival % 3_600_000, dim[r["type_id"]]), []).append(lag)
    got = {(ms(r.arrival_hour), r.type_name): r for r in lateness.arrival_lag_stats(spark, d).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        r = got[key]
        assert (r.n_readings, r.max_lag_ms, r.n_beyond_delay) == (len(lags), max(lags), sum(x > 5000 for x in lags))
        assert r.median_lag_ms == brute.median([float(x) for x in lags])
