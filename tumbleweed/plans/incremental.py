"""Incremental batch minute rollup: each run reads only messages no earlier run consumed.

Layout under a root folder:

* ``offsets/run=<id>``: the offsets each run consumed, as one range per topic partition
  (lowest, highest, count). Topic offsets are contiguous, so a range is usually dense (count =
  span) and stands for all its offsets; the exact offsets of a sparse range are kept in
  ``sparse_offsets/run=<id>``. The consumed record thus stays about one row per partition and
  run, however many messages were consumed;
* ``cells/run=<id>/_hour=<h>``: the value-count cells (count, temperature sum and count per
  minute, type name and humidity) that each run added -- the mergeable state;
* ``results/_hour=<h>``: the current minute results, one folder per hour of windows.

A run (1) drops landed messages that *other* runs consumed (a broadcast range join against the
dense ranges, an anti-join against sparse offsets), (2) decodes the new ones where they are read, so
that only short typed rows are shuffled to remove landed copies, and rolls them up into cells,
(3) overwrites its own cells and offsets folders, and (4) recomputes
the results of only the hours it touched, from every run's cells for those hours, with dynamic
partition overwrite; partitioned writes are rebalanced by hour so each hour gets few, full files.
Every write is keyed by the run id, so repeating a run after a stop writes
the same files again instead of counting anything twice; windows that span runs, or that
receive late readings, are merged, never replaced.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions.decode import decode_payloads
from tumbleweed.functions.eventtime import HOUR_MS, MINUTE_MS
from tumbleweed.operators.lookup import attach_type_names, sized_broadcast
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS, spread_for_decoding
from tumbleweed.operators.rollup import ROLLUP_OUTPUT, label_windows, rollup_cells, stats_from_cells
from tumbleweed.schemas import ROLLUP_SCHEMA
from tumbleweed.session import materialize
from tumbleweed.sources.files import read_parquet_if_present

# Declared, because run ids such as "1" and "rerun" would otherwise be read back as numbers.
OFFSET_SCHEMA = "topic_partition int, lo bigint, hi bigint, n bigint, run string"
SPARSE_SCHEMA = "topic_partition int, topic_offset bigint, run string"


def _paths(root: str) -> dict[str, str]:
    names = ("offsets", "sparse_offsets", "cells", "results")
    return {name: posixpath.join(root, name) for name in names}


def _unconsumed(spark: SparkSession, landed: DataFrame, paths: dict[str, str], run_id: str):
    """Landed messages whose offsets no run other than ``run_id`` consumed."""
    ranges = read_parquet_if_present(spark, paths["offsets"], OFFSET_SCHEMA)
    if ranges is None:
        return landed
    dense = ranges.where(
        (F.col("run") != run_id) & (F.col("n") == F.col("hi") - F.col("lo") + 1)
    ).select(F.col("topic_partition").alias("_rtp"), "lo", "hi")
    inside = (
        (F.col("topic_partition") == F.col("_rtp"))
        & (F.col("topic_offset") >= F.col("lo"))
        & (F.col("topic_offset") <= F.col("hi"))
    )
    fresh = landed.join(sized_broadcast(dense), inside, "left_anti")
    sparse = read_parquet_if_present(spark, paths["sparse_offsets"], SPARSE_SCHEMA)
    if sparse is not None:
        seen = sparse.where(F.col("run") != run_id).select(*MESSAGE_KEY)
        fresh = fresh.join(seen, MESSAGE_KEY, "left_anti")
    return fresh


def _record_consumed(new: DataFrame, paths: dict[str, str], run_id: str) -> None:
    """Write the run's consumed offsets as per-partition ranges (exact offsets if sparse)."""
    ranges = new.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("lo"),
        F.max("topic_offset").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    )
    sparse_partitions = ranges.where(F.col("n") != F.col("hi") - F.col("lo") + 1).select(
        "topic_partition"
    )
    new.join(sized_broadcast(sparse_partitions), "topic_partition", "left_semi").select(
        *MESSAGE_KEY
    ).write.mode("overwrite").parquet(posixpath.join(paths["sparse_offsets"], f"run={run_id}"))
    ranges.write.mode("overwrite").parquet(posixpath.join(paths["offsets"], f"run={run_id}"))


def incremental_run(
    spark: SparkSession, landed: DataFrame, dimension: DataFrame, root: str, run_id: str
) -> None:
    """Fold the messages of ``landed`` that no other run consumed into the stored state."""
    paths = _paths(root)
    unread = _unconsumed(spark, landed.select(*MESSAGE_KEY, "payload"), paths, run_id)
    decoded = decode_payloads(spread_for_decoding(unread, landed), "payload", "_reading")
    # Rejected messages stay, without values: they are consumed too.
    new = materialize(decoded.select(*MESSAGE_KEY, "_reading.*").dropDuplicates(MESSAGE_KEY))
    if new.isEmpty():
        return

    readings = new.where("type_id is not null").select(*READING_FIELDS)
    named = attach_type_names(readings, dimension.select("id", "type_name").distinct(), how="inner")
    cells = rollup_cells(named, MINUTE_MS, copy_key=None).withColumn(
        "_hour", F.col("_ws") - F.pmod(F.col("_ws"), F.lit(HOUR_MS))
    )
    cells.hint("rebalance", "_hour").write.mode("overwrite").partitionBy("_hour").parquet(
        posixpath.join(paths["cells"], f"run={run_id}")
    )
    stored = T.StructType([*cells.schema.fields, T.StructField("run", T.StringType())])
    every = spark.read.schema(stored).parquet(paths["cells"])
    # A run counts once its offsets are recorded. One that stopped before left cells behind, whose
    # messages a later run has read again.
    finished = read_parquet_if_present(spark, paths["offsets"], OFFSET_SCHEMA)
    if finished is not None:
        done = sized_broadcast(finished.select("run").distinct())
        others = every.where(F.col("run") != run_id).join(done, "run", "left_semi")
        every = every.where(F.col("run") == run_id).unionByName(others.select(*every.columns))
    else:
        every = every.where(F.col("run") == run_id)
    touched = every.where(F.col("run") == run_id).select("_hour").distinct()
    # The statistics add up cells of the same value, so the runs' cells need no merging before.
    merged = every.join(sized_broadcast(touched), "_hour", "left_semi")
    results = label_windows(stats_from_cells(merged, cells_materialized=True)).withColumn(
        "_hour", F.unix_millis("window_start") - F.pmod(F.unix_millis("window_start"), F.lit(HOUR_MS))
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        results.hint("rebalance", "_hour").write.mode("overwrite").partitionBy("_hour").parquet(
            paths["results"]
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    # Last: if the run stops earlier, the next one reads its messages again.
    _record_consumed(new, paths, run_id)


def read_incremental_results(spark: SparkSession, root: str) -> DataFrame:
    """The current minute results of an incremental rollup."""
    results = read_parquet_if_present(spark, _paths(root)["results"], ROLLUP_SCHEMA)
    if results is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return results.select(*ROLLUP_OUTPUT)
