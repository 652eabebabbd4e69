"""The replayed watermark against a plain running maximum."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tumbleweed.operators import lateness

SCHEMA = "broker_ts timestamp, topic_partition int, topic_offset long, event_time long"


def test_a_burst_is_cut_into_blocks_and_keeps_its_watermarks(spark, monkeypatch):
    """Made-up arrivals: nine tenths of all readings have one arrival time."""
    monkeypatch.setattr(lateness, "GROUP_BLOCKS", 3)
    drawn, start = random.Random(3), dt.datetime(2026, 6, 18, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(2000):
        seconds = 50 if n % 10 else drawn.randrange(100)
        rows.append((start + dt.timedelta(seconds=seconds), n % 3, n, drawn.randrange(10**6) + 200 * n))
    readings = spark.createDataFrame(rows, SCHEMA)
    blocked = lateness.in_blocks(readings, lateness.ARRIVAL_ORDER, block_rows=100)
    sizes = [r["count"] for r in blocked.where(F.col("broker_ts") == start + dt.timedelta(seconds=50)).groupBy("_block").count().collect()]
    assert len(sizes) > 10 and max(sizes) < 400

    want, largest = {}, None
    for row in sorted(rows):
        before, largest = largest, max(row[3], largest or 0)
        want[row[2]] = (largest, before)
    got = lateness.with_running_max(readings, block_rows=100).collect()
    assert {r.topic_offset: (r._max_upto, r._max_before) for r in got} == want
    assert lateness.with_watermarks(readings.limit(0)).count() == 0
