"""The event-time watermark of a record-at-a-time job, replayed over a table in arrival order.

The watermark after a reading is the largest ``event_time`` among it and every earlier reading,
minus the delay. That is a running maximum over the whole table in arrival order, which a single
ordered window would compute on one task. Instead the order is cut into blocks of about a million
readings, at places that Spark finds by sampling it. A burst of readings with one arrival time is cut
like any others.

1. The largest event time of each block gives a table with one row for each block;
2. a running maximum over that table gives each block the largest event time before it;
3. a running maximum inside each block ranks the blocks in parallel.

The watermark of a reading is the larger of (2) for its block and (3) for its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import event_instant
from tumbleweed.session import materialize

ARRIVAL_ORDER = ["broker_ts", "topic_partition", "topic_offset"]
BLOCK_ROWS = 1_000_000  # readings ranked by one task, about
GROUP_BLOCKS = 10_000  # blocks ranked by one task


def in_blocks(readings: DataFrame, order: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``readings`` with ``_block``, a number that rises with ``order``.

    Small tables are cut into two blocks for each core. The table is written, since cutting it again
    could cut it elsewhere.
    """
    cores = readings.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-readings.count() // block_rows), 2 * cores)
    return materialize(readings.repartitionByRange(blocks, *order).withColumn("_block", F.spark_partition_id()))


def before_blocks(blocked: DataFrame, value: str) -> DataFrame:
    """For each block the largest ``value`` of all earlier blocks, null for the first.

    A very large table has millions of blocks; these are ranked in groups, which are ranked themselves.
    """
    def earlier(name: str, *within: str) -> Column:
        window = Window.partitionBy(*within).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("_largest").over(window)

    group = F.floor(F.col("_block") / GROUP_BLOCKS).alias("_group")
    blocks = blocked.groupBy("_block", group).agg(F.max(value).alias("_largest"))
    groups = blocks.groupBy("_group").agg(F.max("_largest").alias("_largest"))
    groups = groups.select("_group", earlier("_group").alias("_groups_before"))
    ranked = blocks.withColumn("_in_group", earlier("_block", "_group")).join(groups, "_group")
    return ranked.select("_block", F.greatest("_groups_before", "_in_group").alias("_blocks_before"))


def with_running_max(
    readings: DataFrame,
    value: str = "event_time",
    order: list[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``_max_upto`` (max of ``value`` over this and earlier rows) and ``_max_before``
    (over strictly earlier rows; null for the first row) in arrival order."""
    order = order or ARRIVAL_ORDER
    blocked = in_blocks(readings, order, block_rows)
    in_block = Window.partitionBy("_block").orderBy(*order)
    ranked = blocked.withColumn(
        "_in_upto", F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_in_before", F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    )
    joined = ranked.join(before_blocks(blocked, value), "_block", "inner")
    return joined.select(
        *readings.columns,
        F.greatest("_blocks_before", "_in_upto").alias("_max_upto"),
        F.greatest("_blocks_before", "_in_before").alias("_max_before"),
    )


def with_watermarks(readings: DataFrame, delay_ms: int = 5_000, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``watermark`` (after this reading) and ``watermark_before`` (after all earlier ones)."""
    r = with_running_max(readings, block_rows=block_rows)
    return r.withColumn("watermark", event_instant(F.col("_max_upto") - delay_ms)).withColumn(
        "watermark_before", event_instant(F.col("_max_before") - delay_ms)
    ).drop("_max_upto", "_max_before")


def late_flag(window_start_ms: str, window_ms: int, delay_ms: int = 5_000) -> F.Column:
    """True when the reading's window had closed before it arrived."""
    return F.coalesce(
        event_instant(F.col(window_start_ms) + F.lit(window_ms)) <= F.col("watermark_before"),
        F.lit(False),
    )
