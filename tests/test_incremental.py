"""Incremental runs: each message processed by exactly one run, repeated runs change nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tumbleweed.plans import incremental
from tumbleweed.plans.incremental import incremental_run, read_incremental_results
from tumbleweed.schemas import MESSAGE_SCHEMA


def message(partition, offset, minute, humidity, type_id=1):
    """A made-up landed message for the test."""
    payload = json.dumps(
        {"type_id": type_id, "event_time": minute * 60_000 + 1000, "temperature": 10.0, "humidity": humidity}
    )
    return (partition, offset, dt.datetime(2026, 6, 18, tzinfo=dt.timezone.utc), None, payload)


def test_runs_without_readings_and_mixed_run_ids(spark, tmp_path):
    dim = spark.createDataFrame([(1, "probe")], "id int, type_name string")
    root = str(tmp_path / "incremental")
    bad = (0, 0, dt.datetime(2026, 6, 18, tzinfo=dt.timezone.utc), None, "junk made up for the test")
    landed = [bad]
    for run_id, more in (("1", []), ("2", []), ("rerun", [message(0, 1, 5, 4.0)]), ("3", [])):
        landed += more
        incremental_run(spark, spark.createDataFrame(landed, MESSAGE_SCHEMA), dim, root, run_id)
    assert [r.median_humidity for r in read_incremental_results(spark, root).collect()] == [4.0]


def test_a_run_that_stops_before_its_offsets_is_not_counted_twice(spark, tmp_path, monkeypatch):
    dim = spark.createDataFrame([(1, "probe")], "id int, type_name string")
    root = str(tmp_path / "incremental")
    rows = spark.createDataFrame([message(0, 0, 5, 1.0), message(0, 1, 5, 2.0)], MESSAGE_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_record_consumed", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental_run(spark, rows, dim, root, "a")
    more = rows.union(spark.createDataFrame([message(0, 2, 5, 9.0)], MESSAGE_SCHEMA))
    incremental_run(spark, more, dim, root, "b")
    assert [r.median_humidity for r in read_incremental_results(spark, root).collect()] == [2.0]


def test_runs_merge_windows_and_skip_consumed_offsets(spark, tmp_path):
    dim = spark.createDataFrame([(1, "probe")], "id int, type_name string")
    portion1 = [message(0, 0, 5, 1.0), message(0, 1, 5, 2.0), message(1, 0, 6, 7.0)]
    # Offsets 2 and 4 of partition 0: a gap at 3 makes the range sparse; offset 1 lands again.
    portion2 = portion1 + [message(0, 2, 5, 3.0), message(0, 4, 6, 9.0), message(0, 1, 5, 2.0)]
    portion3 = portion2 + [message(0, 3, 5, 100.0), message(1, 1, 6, 8.0)]
    root = str(tmp_path / "incremental")
    for run_id, rows in (("a", portion1), ("b", portion2), ("b", portion2), ("c", portion3)):
        incremental_run(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), dim, root, run_id)
    got = {r.window_time: r.median_humidity for r in read_incremental_results(spark, root).collect()}
    assert got == {"00:05": 2.5, "00:06": 8.0}


def test_a_run_keeps_typed_readings_and_no_message_text(spark, tmp_path, monkeypatch):
    dim = spark.createDataFrame([(1, "probe")], "id int, type_name string")
    root, kept = str(tmp_path / "incremental"), []

    def keep(df):
        kept.append(df.columns)
        return df

    monkeypatch.setattr(incremental, "materialize", keep)
    rows = [message(0, 0, 5, 1.0), message(0, 0, 5, 1.0), message(0, 1, 5, 4.0)]
    incremental_run(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), dim, root, "a")
    assert kept == [["topic_partition", "topic_offset", "type_id", "event_time", "temperature", "humidity"]]
    assert [r.median_humidity for r in read_incremental_results(spark, root).collect()] == [2.5]
