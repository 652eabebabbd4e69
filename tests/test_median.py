"""The distributed exact median against hand-worked cases and against sorting."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tumbleweed.operators import changelog
from tumbleweed.operators.changelog import reconcile
from tumbleweed.operators.median import grouped_median, median_from_counts, order_bucket

from brute import median as brute_median


def medians_of(spark, groups: dict[int, list], small_group_limit: int = 4096):
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    out = grouped_median(df, ["g"], "v", out="m", small_group_limit=small_group_limit).collect()
    return {r.g: (r.m, r.n_values) for r in out}


@pytest.mark.parametrize("small_group_limit", [4096, 0])
def test_hand_worked_cases(spark, small_group_limit):
    got = medians_of(
        spark,
        {
            1: [3.0, 1.0, 2.0],
            2: [4.0, 1.0, 3.0, 2.0],
            3: [1.0, 1.0, 1.0, 9.0],
            4: [None, 5.0, None],
            5: [None],
            6: [1.0, 2.0, 3.0, 100.0],
            7: [-0.0, 0.0, 1.0],
            8: [1e308, 1e308],
            9: [-5.0, -1.0],
        },
        small_group_limit,
    )
    assert got[1] == (2.0, 3)
    assert got[2] == (2.5, 4)
    assert got[3] == (1.0, 4)
    assert got[4] == (5.0, 1)
    assert 5 not in got
    assert got[6] == (2.5, 4)
    assert got[7] == (0.0, 3)
    assert got[8] == (1e308, 2)
    assert got[9] == (-3.0, 2)


def test_counts_with_weights(spark):
    counts = spark.createDataFrame(
        [(1, 1.0, 3), (1, 5.0, 2), (1, 7.0, 0), (2, 2.0, 1)], "g int, value double, n bigint"
    )
    got = {r.g: (r.median, r.n_values) for r in median_from_counts(counts, ["g"]).collect()}
    assert got == {1: (1.0, 5), 2: (2.0, 1)}


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
values = st.lists(
    st.one_of(finite, st.sampled_from([0.0, 1.0, 45.12, 45.13, -2.5, 1e-310, 2.0**-1022])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(0, 5), values, min_size=1, max_size=4), st.sampled_from([0, 3, 4096]))
def test_matches_sorting(spark, groups, small_group_limit):
    got = medians_of(spark, groups, small_group_limit)
    for g, vals in groups.items():
        expected = brute_median(vals)
        m, n = got[g]
        assert n == len(vals)
        if math.isinf(expected) or math.isinf(m):
            assert m == expected
        else:
            # Halves of the smallest numbers are rounded to a whole unit, before or after adding.
            assert math.isclose(m, expected, rel_tol=1e-15, abs_tol=math.ulp(0.0))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(finite, st.just(float("inf")), st.just(float("-inf"))), min_size=2, max_size=60))
def test_bucket_preserves_order(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: r.v)
    for a, b in zip(ordered, ordered[1:]):
        assert a.b <= b.b


def test_merging_any_split_equals_the_whole(spark):
    whole = [float(v % 17) + 0.25 * (v % 3) for v in range(101)]
    parts = [whole[:10], whole[10:60], whole[60:]]
    rows = [(i, v) for i, part in enumerate(parts) for v in part]
    df = spark.createDataFrame(rows, "part int, v double")
    counts = df.groupBy(F.lit(1).alias("g"), F.col("v").alias("value")).agg(F.count("*").alias("n"))
    got = median_from_counts(counts, ["g"]).collect()[0]
    assert got.median == statistics.median(whole)


CHANGELOG_CASES = [
    ([(1, 1), (1, 1), (5, 1), (1, -1)], 3.0),
    ([(1, 1), (3, 1), (7, -1)], 2.0),
    ([(5, -1), (5, 1), (1, 1)], 3.0),
    ([(2, 1), (2, -1)], None),
]


@pytest.mark.parametrize("changes,expected", CHANGELOG_CASES)
def test_changelog_cases(spark, changes, expected):
    rows = [(i, 1, float(v), d) for i, (v, d) in enumerate(changes)]
    df = spark.createDataFrame(rows, "change_seq long, g int, v double, diff int")
    counts = reconcile(df, ["g"], "v")
    got = median_from_counts(counts, ["g"], "v", "n").collect()
    assert (got[0].median if got else None) == expected


def replay(changes):
    bag: list[float] = []
    for v, d in changes:
        if d > 0:
            bag.append(v)
        elif v in bag:
            bag.remove(v)
    return bag


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1.0, 2.0, 3.0, 4.5]), st.sampled_from([1, -1])), max_size=30))
def test_changelog_matches_replay(spark, changes):
    rows = [(i, 1, v, d) for i, (v, d) in enumerate(changes)]
    df = spark.createDataFrame(rows, "change_seq long, g int, v double, diff int")
    got = {r.v: r.n for r in reconcile(df, ["g"], "v").collect() if r.n > 0}
    bag = replay(changes)
    assert got == {v: bag.count(v) for v in set(bag)}


def test_stretches_of_a_changelog_merge_in_any_grouping(spark, monkeypatch):
    """One value takes most of the changes, as made up here, and is dealt over many stretches."""
    monkeypatch.setattr(changelog, "STRETCH", 7)
    drawn = random.Random(2)
    changes = [(drawn.choice([1.0, 1.0, 1.0, 2.0]), drawn.choice([1, -1, -1, 1, 1])) for _ in range(200)]
    rows = [(3 * i, 1, v, d) for i, (v, d) in enumerate(changes)]
    df = spark.createDataFrame(rows, "change_seq long, g int, v double, diff int")
    bag = replay(changes)
    want = {v: bag.count(v) for v in (1.0, 2.0)}
    assert {r.v: r.n for r in reconcile(df, ["g"], "v").collect()} == want
    states = changelog.change_states(df, ["g"], "v")
    assert states.where("v = 1").count() > 50
    early = changelog.merge_states(states.where("stretch < 30"), ["g"], "v")  # kept from an earlier run
    merged = changelog.merge_states(early.unionByName(states.where("stretch >= 30")), ["g"], "v")
    assert {r.v: r.total - min(0, r.low) for r in merged.collect()} == want


@pytest.mark.parametrize("small_group_limit", [0, 4096])
def test_extra_aggregates_on_both_paths(spark, small_group_limit):
    counts = spark.createDataFrame(
        [(1, 1.0, 2, 10.0), (1, 3.0, 1, 5.0), (2, 4.0, 1, 1.0), (2, 6.0, 1, 3.0)],
        "g int, value double, n bigint, t double",
    )
    got = median_from_counts(
        counts,
        ["g"],
        small_group_limit=small_group_limit,
        extra_aggs={"t_sum": F.sum("t"), "t_max": F.max("t")},
    ).collect()
    assert {r.g: (r.median, r.n_values, r.t_sum, r.t_max) for r in got} == {
        1: (1.0, 3, 15.0, 10.0),
        2: (5.0, 2, 4.0, 3.0),
    }


def test_huge_values_have_one_median_whatever_the_group_size(spark):
    rows = spark.createDataFrame([(1, 1.7e308), (1, 1.2e308)], "k int, value double")
    found = {
        limit: grouped_median(rows, ["k"], "value", small_group_limit=limit).first()["median"]
        for limit in (0, 4096)
    }
    assert found[0] == found[4096] == 1.45e308


@pytest.mark.parametrize("limit", [1, 100])
def test_counts_of_a_value_may_be_split_over_rows(spark, limit):
    rows = [("a", 1.0, 2), ("a", 3.0, 1), ("a", 1.0, 1), ("a", 3.0, 2), ("b", 5.0, 1), ("b", 2.0, 1), ("b", 5.0, 1)]
    counts = spark.createDataFrame(rows, "k string, value double, n bigint")
    got = median_from_counts(counts, ["k"], small_group_limit=limit).collect()
    assert {r.k: (r.median, r.n_values) for r in got} == {"a": (2.0, 6), "b": (5.0, 3)}
