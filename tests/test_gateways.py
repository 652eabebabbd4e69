"""The comparison of gateways' states with landed messages, against a plain model."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute
import pytest

from tumbleweed.plans import gateways


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_each_gateway_is_compared_by_itself(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    sent, landed = defaultdict(Counter), defaultdict(Counter)
    temperatures, values = defaultdict(list), defaultdict(list)
    for state in {row["state_id"]: row for row in brute.rows(folder, "gateway_states")}.values():
        group = int(state["window_start"].timestamp() * 1000), state["type_id"]
        sent[group][state["gateway"]] += state["n_readings"]
        temperatures[group, "state"].append(state["temperature_sum"])
        values[group, "state"] += state["humidity_values"]
    for reading in brute.decoded(folder).values():
        if reading["msg_key"] is not None:
            group = reading["event_time"] // 60_000 * 60_000, reading["type_id"]
            landed[group][reading["msg_key"]] += 1
            temperatures[group, "landed"].append(reading["temperature"])
            values[group, "landed"].append(reading["humidity"])
    found = gateways.gateway_partial_consistency(spark, folder).collect()
    assert len(found) == len({*sent, *landed})
    for row in found:
        group = int(row.window_start.timestamp() * 1000), row.type_id
        own, there = sent[group], landed[group]
        assert (row.state_count, row.landed_count) == (own.total(), there.total())
        assert row.losing_gateways == sorted(name for name in own if there[name] < own[name])
        assert row.duplicating_gateways == sorted(name for name in there if there[name] > own[name])
        for side in ("state", "landed"):
            parts = [t for t in temperatures[group, side] if t is not None]
            assert brute.close(row[f"{side}_temperature_sum"], sum(parts) if parts else None)
            kept = [h for h in values[group, side] if h is not None]
            if not any(h != h for h in kept):
                assert brute.close(row[f"{side}_median_humidity"], brute.median(kept))
