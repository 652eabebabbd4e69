"""Outages against a plain model over the minutes in which each type reports."""

from __future__ import annotations

import os

import pytest

import brute
from tumbleweed.plans import outages


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_silent_runs_are_the_gaps_between_reports(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    minutes: dict[str, set[int]] = {}
    for start, name in brute.minute_rollup(folder):
        minutes.setdefault(name, set()).add(start)
    end = max(max(own) for own in minutes.values()) + 60_000
    expected = set()
    for name, own in minutes.items():
        ordered = [*sorted(own), end]
        for one, following in zip(ordered, ordered[1:], strict=False):
            if following > one + 60_000:
                silent = one + 60_000
                expected.add((name, silent, following, (following - silent) // 60_000))
    found = outages.silent_device_types(spark, folder).selectExpr(
        "type_name", "unix_millis(silent_from)", "unix_millis(silent_to)", "n_minutes"
    )
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected
