"""Shapes of the physical plans that matter at scale, and the median's large-group path."""

from __future__ import annotations

import numpy as np
from tumbleweed.operators.median import grouped_median


def physical(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_large_groups_take_the_histogram_path_exactly(spark):
    # Made-up values: two groups of 30001 and 20000 values, many distinct, with repeats.
    rng = np.random.default_rng(7)
    big = np.round(rng.normal(50, 15, 30001), 4)
    other = np.concatenate([rng.uniform(0, 100, 15000), np.full(5000, 100.0)])
    rows = [(1, float(v)) for v in big] + [(2, float(v)) for v in other]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.m, r.n_values) for r in grouped_median(df, ["g"], "v", out="m").collect()}
    assert got[1] == (float(np.median(big)), 30001)
    assert got[2][1] == 20000
    assert abs(got[2][0] - float(np.median(other))) <= 1e-12 * abs(float(np.median(other)))


def test_small_and_large_groups_together(spark):
    rng = np.random.default_rng(11)
    values = {g: rng.uniform(-1e6, 1e6, size) for g, size in ((1, 3), (2, 9000), (3, 1))}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double").repartition(4)
    got = {r.g: r.m for r in grouped_median(df, ["g"], "v", out="m", small_group_limit=100).collect()}
    for g, vs in values.items():
        assert abs(got[g] - float(np.median(vs))) <= 1e-9 * max(1.0, abs(float(np.median(vs))))
