"""Multisets maintained by a changelog of additions (+1) and withdrawals (-1).

A withdrawal removes one present copy of an equal value and does nothing when none is present,
so order matters: a withdrawal that arrives before its add is ignored and the later add counts.
For one (group, value) the copy count after each change is ``c_k = max(0, c_{k-1} + d_k)``, whose
closed form is the running sum minus its lowest point below zero::

    c_final = S_last - min(0, min_k S_k),   S_k = d_1 + ... + d_k   (in change order)

The total and the lowest running sum are a state that merges: of two stretches of changes, one after
the other, the total is ``t1 + t2`` and the lowest sum ``min(l1, t1 + l2)``. So a stretch of the
changelog is one ordered running sum per (group, value), a value with very many changes is dealt over
tasks by stretches, and states of earlier runs can be kept and merged with later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STRETCH = 1_000_000  # change numbers, and so changes of one value at most, that one task puts in order


def change_states(
    changes: DataFrame, keys: Sequence[str], value: str, seq: str = "change_seq", diff: str = "diff"
) -> DataFrame:
    """The state of each (``keys``, ``value``) in each stretch of the changelog, null values left out.

    Returns the keys, ``value``, ``stretch`` (rising with the changes), ``total`` and ``low``. ``seq``
    numbers must be unique.
    """
    group = [*keys, value, "stretch"]
    changed = changes.where(F.col(value).isNotNull()).select(
        *keys,
        (F.col(value) + F.lit(0.0)).alias(value),
        F.floor(F.col(seq) / STRETCH).alias("stretch"),
        F.col(seq),
        F.col(diff).cast("bigint").alias("_d"),
    )
    running = Window.partitionBy(*group).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    return changed.withColumn("_s", F.sum("_d").over(running)).groupBy(*group).agg(
        F.sum("_d").alias("total"), F.min("_s").alias("low")
    )


def merge_states(states: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One state for each (``keys``, ``value``) from those of all stretches, which must not overlap."""
    group = [*keys, value]
    earlier = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    return states.withColumn("low", before + F.col("low")).groupBy(*group).agg(
        F.max("stretch").alias("stretch"), F.sum("total").alias("total"), F.min("low").alias("low")
    )


def reconcile(
    changes: DataFrame,
    keys: Sequence[str],
    value: str,
    seq: str = "change_seq",
    diff: str = "diff",
    out_n: str = "n",
) -> DataFrame:
    """Final multiplicity of each (``keys``, ``value``); null values change nothing.

    Returns (``keys``, ``value``, ``out_n``) with ``out_n >= 0``; values with no copy left have 0.
    """
    merged = merge_states(change_states(changes, keys, value, seq, diff), keys, value)
    left = F.col("total") - F.least(F.lit(0).cast("bigint"), F.col("low"))
    return merged.select(*keys, value, left.alias(out_n))


def multiset_mean(counts: DataFrame, keys: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """Mean of each group's multiset from (keys, value, n); null when the multiset is empty."""
    present = counts.where(F.col(n) > 0)
    return present.groupBy(*keys).agg(
        (F.sum(F.col(value) * F.col(n)) / F.sum(n)).alias("mean")
    )
