"""Rollups that depend on versions of the names or on stored states, and reports beside them."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from test_jobs import FOLDERS, check_rollup, folder, ms

from tumbleweed.plans import decoding, dimensions


def reading_rows(readings, name_of) -> list[tuple]:
    named = ((name_of(r), r["event_time"], r["temperature"], r["humidity"]) for r in readings)
    return [row for row in named if row[0] is not None]


@pytest.mark.parametrize("where", FOLDERS)
def test_rollups_by_updated_names(spark, where):
    final, versions = brute.applied_updates(folder(where))
    readings = brute.decoded(folder(where)).values()
    expected = brute.rollup(reading_rows(readings, lambda r: final.get(r["type_id"])), 60_000)
    check_rollup(dimensions.reprocess_minute_rollup(spark, folder(where)).collect(), expected)

    history = defaultdict(list)
    for type_id, name, since in versions:
        history[type_id].append((name, since))

    def name_at_arrival(reading):
        names = [name for name, since in history[reading["type_id"]] if since is None or since <= reading["broker_ts"]]
        return names[-1] if names else None

    expected = brute.rollup(reading_rows(readings, name_at_arrival), 60_000)
    check_rollup(dimensions.versioned_lookup_rollup(spark, folder(where)).collect(), expected)


@pytest.mark.parametrize("where", FOLDERS)
def test_unknown_types_and_their_time_span(spark, where):
    times = defaultdict(list)
    for reading in brute.decoded(folder(where)).values():
        if reading["type_id"] not in brute.dimension(folder(where)):
            times[reading["type_id"]].append(reading["event_time"])
    rows = decoding.unknown_type_summary(spark, folder(where)).collect()
    assert {r.type_id: (r.n_readings, ms(r.first_event), ms(r.last_event)) for r in rows} == {
        type_id: (len(own), min(own), max(own)) for type_id, own in times.items()
    }


def test_processing_time_is_the_same_for_all_readings_of_a_run(spark):
    before = dt.datetime.now()
    rows = decoding.processing_time_column(spark, folder("0.001")).collect()
    assert {(r.topic_partition, r.topic_offset) for r in rows} == set(brute.decoded(folder("0.001")))
    (moment,) = {r.proctime for r in rows}
    assert before <= moment <= dt.datetime.now()
