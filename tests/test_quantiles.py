"""Percentiles from merged summaries stay within their rank error."""

from __future__ import annotations

import datetime as dt
import math

import brute
import pytest
from table_folders import data_dir

from tumbleweed.plans import quantiles


def check(estimate: float, values: list[float], q: float) -> None:
    n = len(values)
    e = max(1, math.ceil(0.01 * n))
    assert values[max(1, math.ceil(q * n) - e) - 1] <= estimate <= values[min(n, math.floor(q * n) + 1 + e) - 1]


def test_days_and_months_of_live_and_archived_readings(spark):
    folder = data_dir("0.001")
    names, groups = brute.dimension(folder), {}
    archived = [r for r in brute.rows(folder, "reading_archive") if None not in r.values() and r["type_id"] != -1]
    for r in [*brute.decoded(folder).values(), *archived]:
        if r["type_id"] in names and r["humidity"] == r["humidity"]:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r["event_time"] // 86_400_000)
            for key in (("day", day), ("month", day.replace(day=1))):
                groups.setdefault((*key, names[r["type_id"]]), []).append(r["humidity"])
    rows = quantiles.humidity_quantile_store(spark, folder).collect()
    assert {tuple(r)[:3]: r.n_values for r in rows} == {key: len(values) for key, values in groups.items()}
    assert len(rows) == len(groups)
    for r in rows:
        for name, q in quantiles.QUANTILES.items():
            check(r[name], sorted(groups[tuple(r)[:3]]), q)


@pytest.mark.parametrize("parts", [1, 40])
def test_many_values_in_many_summaries(spark, parts):
    hours = spark.range(0, 400_000, 1, parts).selectExpr(
        "id % 720 * 3600000L as event_time", "'a' as type_name", "double(id * id % 399989) as humidity"
    )
    (row,) = quantiles.span_quantiles(quantiles.summarize_hours(hours), "month").collect()
    values = sorted(float(n * n % 399989) for n in range(400_000))
    for name, q in quantiles.QUANTILES.items():
        check(row[name], values, q)
