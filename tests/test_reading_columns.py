"""Readings with their time columns and names, against plain models."""

from __future__ import annotations

import brute
from table_folders import data_dir

from tumbleweed.plans import decoding


def ms(moment) -> int:
    return round(moment.timestamp() * 1000)


def test_time_columns_and_windows(spark):
    folder = data_dir("0.001")
    readings = brute.decoded(folder)
    rows = decoding.event_time_columns(spark, folder).collect()
    bounds = sorted((ms(r.ts_event), ms(r.ts_bound)) for r in rows)
    assert bounds == sorted((r["event_time"], r["event_time"] - 5000) for r in readings.values())
    rows = decoding.window_assign(spark, folder).collect()
    windows = sorted((ms(r.window_start), ms(r.window_end)) for r in rows)
    starts = [r["event_time"] // 60_000 * 60_000 for r in readings.values()]
    assert windows == sorted((start, start + 60_000) for start in starts)


def test_lookup_keeps_unknown_types_until_they_are_dropped(spark):
    folder = data_dir("0.001")
    names = brute.dimension(folder)
    want = {key: names.get(r["type_id"]) for key, r in brute.decoded(folder).items()}
    rows = decoding.lookup_enrich(spark, folder).collect()
    assert {(r.topic_partition, r.topic_offset): r.type_name for r in rows} == want and len(rows) == len(want)
    rows = decoding.drop_unknown_types(spark, folder).collect()
    known = {key: name for key, name in want.items() if name is not None}
    assert {(r.topic_partition, r.topic_offset): r.type_name for r in rows} == known and len(rows) == len(known)
