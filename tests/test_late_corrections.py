"""Corrections of published results against the full and the continuous rollup."""

from __future__ import annotations

import os

import brute
from tumbleweed.plans import lateness
from tumbleweed.sources import published


def test_corrections_turn_published_results_into_the_full_rollup(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    late = {(r.window_start, r.type_name) for r in lateness.late_rows_by_window(spark, folder).collect()}
    stream = {(r.window_start, r.type_name): r for r in lateness.continuous_minute_rollup(spark, folder).collect()}
    full = brute.minute_rollup(folder)
    table = str(tmp_path / "published")
    # A row that no late reading concerns, with made-up values: it must stay as it is.
    untouched = next(row for key, row in sorted(stream.items()) if key not in late)
    own = [row for row in stream.values() if row is not untouched]
    own.append((untouched.window_start, untouched.window_time, untouched.type_name, -1.0, -2.0))
    published.publish(spark.createDataFrame(own, published.ROLLUP_SCHEMA), table)
    rows = lateness.late_result_corrections(spark, folder, table).collect()
    assert sorted(rows) == sorted(lateness.late_result_corrections(spark, folder).collect())
    assert len(rows) == len(late) > 0
    assert {(r.window_start, r.type_name) for r in rows} == late
    for r in rows:
        mean, median, _ = full[round(r.window_start.timestamp() * 1000), r.type_name]
        assert brute.close(r.avg_temperature, mean) and brute.close(r.median_humidity, median)
        old = stream.get((r.window_start, r.type_name))
        assert brute.close(r.published_avg_temperature, old and old.avg_temperature)
        assert brute.close(r.published_median_humidity, old and old.median_humidity)

    revisions = published.read_revisions(spark, table)
    assert revisions.where("revision = 1").count() == len(rows)
    standing = {(r.window_start, r.type_name): r for r in published.read_published(spark, table).collect()}
    assert set(standing) == set(stream) | late
    for (start, name), r in standing.items():
        if (start, name) == (untouched.window_start, untouched.type_name):
            assert (r.avg_temperature, r.median_humidity) == (-1.0, -2.0)
        else:
            mean, median, _ = full[round(start.timestamp() * 1000), name]
            assert brute.close(r.avg_temperature, mean) and brute.close(r.median_humidity, median)
