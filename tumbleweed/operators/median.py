"""Exact grouped median, distributed so that no group is gathered on one task.

The median is exact: duplicates count, nulls are skipped, an odd count gives the middle value and
an even count the mean of the two middle values. NaN sorts above every number, as in Spark.

The input is a *value-count table*: per group and value, how often the value occurred. That table
is the mergeable state of a median -- summing counts of any partition of the readings gives the
state of the whole -- and it is what partial states, changelogs and stored minute states reduce to.

Selecting the middle ranks never sorts a whole group in one place:

1. Every value gets an order-preserving bucket: ``a <= b`` implies ``bucket(a) <= bucket(b)``.
   Buckets split each binary order of magnitude into 4096 slices, so a group has at most a few
   thousand buckets per magnitude it spans, however many readings it holds.
2. A histogram per (group, bucket) gives, by a running sum over the group's buckets, the bucket
   that holds each middle rank and the number of values below it.
3. Only the values of those one or two buckets per group are ranked exactly.

Groups with few distinct values skip the selection: Spark's weighted ``percentile`` finishes them
in one aggregation with a buffer bounded by ``SMALL_GROUP_LIMIT`` values.

The histogram is bounded by the value range, not by the data volume, and the final ranking only
touches one narrow slice of values, so a hot group costs about as much as a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleweed.operators.lookup import sized_broadcast
from tumbleweed.session import materialize

SLICE_BITS = 12
_SLICES = 1 << SLICE_BITS
# Offset that keeps the binary exponent of any double (>= -1023) non-negative.
_EXP_OFFSET = 1100
_TOP = (1 << 40)


def _pow2(e: Column) -> Column:
    return F.pow(F.lit(2.0), e.cast("double"))


def order_bucket(value: Column) -> Column:
    """Order-preserving BIGINT bucket of a DOUBLE: 4096 slices per binade, sign aware.

    The exponent from ``log2`` is corrected against exact powers of two, so the bucket is the same
    whichever code path evaluates it. Zero is bucket 0, subnormals share the smallest buckets,
    infinities sit at the ends and NaN above everything.
    """
    a = F.abs(value)
    normal = (a >= F.lit(2.0**-1022)) & (a < F.lit(float("inf")))
    safe = F.when(normal, a).otherwise(F.lit(1.0))
    e0 = F.floor(F.log2(safe))
    e = (
        F.when(safe < _pow2(e0), e0 - 1)
        .when(safe >= _pow2(e0 + 1), e0 + 1)
        .otherwise(e0)
    )
    slice_ = F.floor((safe / _pow2(e) - F.lit(1.0)) * F.lit(float(_SLICES)))
    magnitude = F.when(normal, (e + _EXP_OFFSET) * _SLICES + slice_ + 1).otherwise(F.lit(0))
    return (
        F.when(F.isnan(value), F.lit(_TOP + 1))
        .when(value == F.lit(float("inf")), F.lit(_TOP))
        .when(value == F.lit(float("-inf")), F.lit(-_TOP))
        .when(value > 0, magnitude + 1)
        .when(value < 0, -(magnitude + 1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, out_value: str = "value", out_n: str = "n"
) -> DataFrame:
    """Value-count table of ``value`` per ``keys``; nulls skipped, -0.0 counted as 0.0."""
    v = F.col(value) + F.lit(0.0)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, v.alias(out_value))
        .agg(F.count(F.lit(1)).alias(out_n))
    )


# Groups with at most this many distinct values are finished in one aggregation whose buffer holds
# their distinct values (about 400 KB; the object hash aggregate keeps at most 128 such buffers
# per task before it sorts instead); larger groups go through the histogram selection.
SMALL_GROUP_LIMIT = 16384


def median_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    n: str = "n",
    out: str = "median",
    out_count: str | None = "n_values",
    counts_materialized: bool = False,
    small_group_limit: int = SMALL_GROUP_LIMIT,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Exact median per group from a value-count table (rows with ``n <= 0`` are ignored).

    A value may have several rows in a group; their counts add up.

    Returns one row per group holding at least one value: ``keys``, ``out`` and, when
    ``out_count`` is given, the number of values. Groups with no values are absent; callers that
    must report them join their group list to this result.

    Groups with few distinct values (the usual case for short windows) are finished by Spark's
    exact weighted ``percentile`` in one aggregation, whose buffer is bounded by
    ``small_group_limit`` values. Larger groups take the histogram selection, which never holds a
    group in one place. The counts are read more than once, so unless the caller says they are
    already materialized they are written once and read back.

    ``extra_aggs`` (output name -> aggregate over the counts' other columns) are computed per
    group in the same pass: for small groups in the very aggregation that takes the median.
    """
    keys = list(keys)
    extra = dict(extra_aggs or {})
    cells = counts.where((F.col(n) > 0) & F.col(value).isNotNull()).withColumnsRenamed(
        {value: "_v", n: "_n"}
    ).withColumn("_n", F.col("_n").cast("bigint"))
    if not counts_materialized:
        cells = materialize(cells)
    # The keys of large groups: few (each holds more than ``small_group_limit`` distinct values),
    # so they are broadcast after a size check and the cells are split without being shuffled by
    # group, which would put a hot group's values in one task.
    large_keys = (
        cells.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_d"))
        .where(F.col("_d") > small_group_limit)
        .select(*keys)
    )
    has_large = large_keys.limit(1).count() > 0
    large_split = sized_broadcast(materialize(large_keys)) if has_large else None

    aggs = [F.percentile(F.col("_v"), F.lit(0.5), F.col("_n")).alias(out)]
    aggs += [F.sum("_n").alias("_total")] + [agg.alias(name) for name, agg in extra.items()]
    small_cells = cells.join(large_split, keys, "left_anti") if has_large else cells
    small = small_cells.groupBy(*keys).agg(*aggs)
    columns = [*keys, *extra, F.col(out)]
    if out_count:
        columns.append(F.col("_total").cast("bigint").alias(out_count))
    if not has_large:
        return small.select(*columns)
    large_cells = cells.join(large_split, keys, "left_semi")
    large_stats = large_cells.groupBy(*keys).agg(
        F.sum("_n").alias("_total"), *[agg.alias(name) for name, agg in extra.items()]
    )
    large = large_stats.join(_selected_median(large_cells, keys, out).drop("_total"), keys, "left")
    return small.select(*columns).unionByName(large.select(*columns))


def _selected_median(cells: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Exact median of large groups by histogram selection; returns keys, ``out``, ``_total``."""
    # One cell for each value, so that a very common one is ranked as a single row.
    cells = cells.groupBy(*keys, "_v").agg(F.sum("_n").alias("_n")).withColumn("_b", order_bucket(F.col("_v")))
    group = Window.partitionBy(*keys)
    below = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    histogram = (
        cells.groupBy(*keys, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn("_before", F.coalesce(F.sum("_bn").over(below), F.lit(0)))
        .withColumn("_total", F.sum("_bn").over(group))
        .withColumn("_r1", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_r2", F.floor(F.col("_total") / 2) + 1)
    )

    def holds(rank: str, lower: Column, upper: Column) -> Column:
        return (lower < F.col(rank)) & (F.col(rank) <= upper)

    targets = histogram.where(
        holds("_r1", F.col("_before"), F.col("_before") + F.col("_bn"))
        | holds("_r2", F.col("_before"), F.col("_before") + F.col("_bn"))
    ).select(*keys, "_b", "_before", "_total", "_r1", "_r2")

    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = (
        cells.join(targets, on=[*keys, "_b"], how="inner")
        .withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
        .withColumn("_from", F.col("_upto") - F.col("_n"))
    )
    hit1 = holds("_r1", F.col("_from"), F.col("_upto"))
    hit2 = holds("_r2", F.col("_from"), F.col("_upto"))
    picked = (
        ranked.where(hit1 | hit2)
        .groupBy(*keys)
        .agg(
            F.max(F.when(hit1, F.col("_v"))).alias("_lo"),
            F.max(F.when(hit2, F.col("_v"))).alias("_hi"),
            F.max("_total").alias("_total"),
        )
    )
    # Halved before adding, as ``percentile`` does for small groups, so huge values cannot overflow.
    # Equal middle values are returned as they are.
    middle = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") * F.lit(0.5) + F.col("_hi") * F.lit(0.5)
    )
    return picked.select(*keys, middle.alias(out), "_total")


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median",
    out_count: str | None = "n_values",
    small_group_limit: int = SMALL_GROUP_LIMIT,
) -> DataFrame:
    """Exact median of ``value`` per ``keys`` over raw rows (nulls skipped)."""
    return median_from_counts(
        value_counts(df, keys, value), keys, "value", "n", out=out, out_count=out_count,
        small_group_limit=small_group_limit,
    )

