"""Where messages end up, which readings are unusual and what gateways lost, against plain models."""

from __future__ import annotations

import json
import math
import os
import statistics
from collections import Counter, defaultdict

import brute
import pytest

from tumbleweed.plans import accounting, gateways, lateness, unusual

FOLDERS = ["sf0.001", "odd"]


def folder(where: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], where)


def reason(payload: str | None) -> str:
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return "not_object"
    if not isinstance(value, dict):
        return "not_object"
    fields = ("type_id", "event_time", "temperature", "humidity")
    return "missing_field" if any(value.get(field) is None for field in fields) else "bad_value"


@pytest.mark.parametrize("where", FOLDERS)
def test_every_message_has_one_fate(spark, where):
    names = brute.dimension(folder(where))
    landed = brute.rows(folder(where), "sensor_messages")
    walk = {step["key"]: step for step in brute.arrival_watermarks(folder(where))}
    last = max(step["after"] for step in walk.values())
    messages, rows = Counter(), Counter()
    first = {}
    for row in landed:
        key = row["topic_partition"], row["topic_offset"]
        if key not in first:
            if key not in walk:
                fate = reason(row["payload"])
            else:
                step = walk[key]
                end = step["event_time"] // 60_000 * 60_000 + 60_000
                if step["type_id"] not in names:
                    fate = "unknown_type"
                elif step["before"] is not None and end <= step["before"]:
                    fate = "late"
                else:
                    fate = "open" if end > last else "published"
            first[key] = row["broker_ts"].date(), row["msg_key"], fate
            messages[first[key]] += 1
        rows[first[key]] += 1
    found = accounting.message_accounting(spark, folder(where)).collect()
    assert {tuple(row[:3]): row.n_messages for row in found} == messages
    assert {tuple(row[:3]): row.n_messages + row.n_repeats for row in found} == rows
    assert len(found) == len(messages)
    late = sum(row.n_messages for row in found if row.fate == "late")
    assert late == sum(row.n_late for row in lateness.late_rows_by_window(spark, folder(where)).collect())


@pytest.mark.parametrize("where", FOLDERS)
def test_unusual_readings_are_far_from_the_archive(spark, where):
    names = brute.dimension(folder(where))
    archived = defaultdict(list)
    for row in brute.rows(folder(where), "reading_archive"):
        if None not in row.values() and row["type_id"] in names:
            for measure in ("temperature", "humidity"):
                if math.isfinite(row[measure]):
                    archived[names[row["type_id"]], measure].append(row[measure])
    usual = {}
    for key, values in archived.items():
        middle = statistics.median(values)
        usual[key] = middle, statistics.median(abs(value - middle) for value in values)

    def is_unusual(name, measure, value):
        if not math.isfinite(value):
            return True
        middle, spread = usual.get((name, measure), (value, 0))
        return abs(value - middle) > 3 * 1.4826 * spread

    want = {}
    for key, reading in brute.decoded(folder(where)).items():
        if name := names.get(reading["type_id"]):
            flags = tuple(is_unusual(name, m, reading[m]) for m in ("temperature", "humidity"))
            if any(flags):
                want[key] = (reading["msg_key"], name, *flags)
    rows = unusual.unusual_readings(spark, folder(where)).collect()
    found = {
        (r.topic_partition, r.topic_offset): (r.gateway, r.type_name, r.unusual_temperature, r.unusual_humidity)
        for r in rows
    }
    assert found == want and len(rows) == len(want) > 0


@pytest.mark.parametrize("where", FOLDERS)
def test_states_fill_in_what_gateways_lost(spark, where):
    names = brute.dimension(folder(where))
    sent, landed = defaultdict(list), defaultdict(list)
    for state in {row["state_id"]: row for row in brute.rows(folder(where), "gateway_states")}.values():
        minute = int(state["window_start"].timestamp()) // 60 * 60_000
        sent[minute, state["type_id"], state["gateway"]].append(state)
    for reading in brute.decoded(folder(where)).values():
        minute = reading["event_time"] // 60_000 * 60_000
        landed[minute, reading["type_id"], reading["msg_key"]].append(reading)
    counts, recovered, temperatures, values = Counter(), Counter(), defaultdict(list), defaultdict(list)
    for minute, type_id, gateway in {*sent, *landed}:
        if type_id not in names:
            continue
        states, readings = sent[minute, type_id, gateway], landed[minute, type_id, gateway]
        group, told = (minute, names[type_id]), sum(state["n_readings"] for state in states)
        if gateway is not None and told > len(readings):
            recovered[group] += told - len(readings)
            counts[group] += told
            temperatures[group] += [state["temperature_sum"] for state in states]
            values[group] += [h for state in states for h in state["humidity_values"] if h is not None]
        elif readings:
            counts[group] += len(readings)
            temperatures[group] += [reading["temperature"] for reading in readings]
            values[group] += [reading["humidity"] for reading in readings]
    rows = gateways.gateway_recovered_rollup(spark, folder(where)).collect()
    assert len(rows) == len(counts) and recovered.total() > 0
    for row in rows:
        group = round(row.window_start.timestamp() * 1000), row.type_name
        assert (row.n_readings, row.n_recovered) == (counts[group], recovered[group])
        assert row.window_time == brute.label(group[0])
        assert brute.close(row.avg_temperature, sum(temperatures[group]) / counts[group])
        if not any(h != h for h in values[group]):
            assert brute.close(row.median_humidity, brute.median(values[group]))
