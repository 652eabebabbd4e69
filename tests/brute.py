"""Brute-force models of the jobs in plain Python, for comparison on small tables.

Each model reads the parquet tables with pyarrow, walks the rows one at a time and applies the
rules literally (sorting whole groups, replaying changelogs in order). They are slow by design
and only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq

from tumbleweed.functions.decode import decode_payload

UTC = dt.timezone.utc


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def median(values: list[float]):
    if not values:
        return None
    low, high = statistics.median_low(values), statistics.median_high(values)
    if math.isfinite(low) and math.isfinite(high) and math.isinf(low + high):
        return low / 2 + high / 2  # the sum of two huge values overflows, their mean does not
    return statistics.median(values)


def instant(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def label(ms: int) -> str:
    minute_of_day = (ms // 60000) % 1440
    return f"{minute_of_day // 60:02d}:{minute_of_day % 60:02d}"


def decoded(tables_dir: str) -> dict[tuple, dict]:
    """(partition, offset) -> reading dict, for accepted distinct messages."""
    out = {}
    for r in rows(tables_dir, "sensor_messages"):
        key = (r["topic_partition"], r["topic_offset"])
        if key in out:
            continue
        reading = decode_payload(r["payload"])
        if reading is not None:
            out[key] = {
                "type_id": reading[0],
                "event_time": reading[1],
                "temperature": reading[2],
                "humidity": reading[3],
                "broker_ts": r["broker_ts"],
                "msg_key": r["msg_key"],
            }
    return out


def dimension(tables_dir: str) -> dict[int, str]:
    return {r["id"]: r["type_name"] for r in rows(tables_dir, "device_types")}


def rollup(readings, window_ms: int | None) -> dict[tuple, tuple]:
    """readings: iterable of (type_name, event_time, temperature, humidity)."""
    groups = defaultdict(lambda: ([], []))
    for name, t, temp, hum in readings:
        ws = t - t % window_ms if window_ms else 0
        temps, hums = groups[(ws, name)]
        temps.append(temp)
        hums.append(hum)
    out = {}
    for (ws, name), (temps, hums) in groups.items():
        out[(ws, name)] = (math.fsum(temps) / len(temps) if temps else None, median(hums), len(hums))
    return out


def minute_rollup(tables_dir: str, window_ms: int | None = 60000) -> dict[tuple, tuple]:
    dim = dimension(tables_dir)
    readings = [
        (dim[r["type_id"]], r["event_time"], r["temperature"], r["humidity"])
        for r in decoded(tables_dir).values()
        if r["type_id"] in dim
    ]
    return rollup(readings, window_ms)


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def archive_rollup(tables_dir: str, window_ms: int) -> dict[tuple, tuple]:
    dim = dimension(tables_dir)
    readings = []
    for r in rows(tables_dir, "reading_archive"):
        if any(r[f] is None for f in ("type_id", "event_time", "temperature", "humidity")):
            continue
        if r["type_id"] == -1 or r["type_id"] not in dim:
            continue
        readings.append((dim[r["type_id"]], r["event_time"], r["temperature"], r["humidity"]))
    return rollup(readings, window_ms)


def merged_partials(tables_dir: str, by_name: bool, window_ms: int = 60000) -> dict[tuple, tuple]:
    dim = dimension(tables_dir)
    states = {}
    for r in rows(tables_dir, "median_partials"):
        states.setdefault(r["partial_id"], r)
    groups = defaultdict(lambda: [[], 0.0, 0])
    for r in states.values():
        if by_name and r["type_id"] not in dim:
            continue
        ms = int(r["window_start"].timestamp() * 1000)
        ws = ms - ms % window_ms
        key = (ws, dim[r["type_id"]] if by_name else r["type_id"])
        g = groups[key]
        g[0].extend(r["humidity_values"] or [])
        g[1] += r["temperature_sum"]
        g[2] += r["temperature_count"]
    return {
        k: (tsum / tcnt if tcnt else None, median(vals), len(vals))
        for k, (vals, tsum, tcnt) in groups.items()
    }


def replayed_changelog(tables_dir: str, by_name: bool) -> dict[tuple, tuple]:
    dim = dimension(tables_dir)
    changes = sorted(rows(tables_dir, "reading_corrections"), key=lambda r: r["change_seq"])
    groups: dict[tuple, tuple[list, list]] = {}
    for r in changes:
        if by_name and r["type_id"] not in dim:
            continue
        ws = r["event_time"] - r["event_time"] % 60000
        key = (ws, dim[r["type_id"]]) if by_name else (r["type_id"], ws)
        temps, hums = groups.setdefault(key, ([], []))
        for bag, v in ((temps, r["temperature"]), (hums, r["humidity"])):
            if v is None:
                continue
            if r["diff"] > 0:
                bag.append(v)
            elif any(x == v or (x != x and v != v) for x in bag):
                idx = next(i for i, x in enumerate(bag) if x == v or (x != x and v != v))
                bag.pop(idx)
    return {
        k: (sum(t) / len(t) if t else None, median(h), len(h)) for k, (t, h) in groups.items()
    }


def arrival_watermarks(tables_dir: str, delay_ms: int = 5000) -> list[dict]:
    """Distinct readings in arrival order with the watermark before and after each."""
    readings = decoded(tables_dir)
    ordered = sorted(
        readings.items(), key=lambda kv: (kv[1]["broker_ts"], kv[0][0], kv[0][1])
    )
    out, running = [], None
    for key, r in ordered:
        before = None if running is None else running - delay_ms
        running = r["event_time"] if running is None else max(running, r["event_time"])
        out.append({**r, "key": key, "before": before, "after": running - delay_ms})
    return out


def applied_updates(tables_dir: str) -> tuple[dict[int, str], list[tuple]]:
    """Final dimension and the version list (id, name, valid_from) after the update batches."""
    current = dimension(tables_dir)
    versions = [(i, n, None) for i, n in current.items()]
    batches = defaultdict(set)
    for r in rows(tables_dir, "device_type_updates"):
        batches[r["batch_id"]].add((r["id"], r["type_name"], r["submitted_at"]))
    for b in sorted(batches):
        names = defaultdict(set)
        for i, n, _ in batches[b]:
            if n is not None:
                names[i].add(n)
        for i, n, at in sorted(batches[b], key=lambda x: (str(x[0]), str(x[1]))):
            if i is None or n is None or len(n) > 100 or len(names[i]) > 1:
                continue
            if current.get(i) != n:
                versions.append((i, n, at))
            current[i] = n
    return current, versions
