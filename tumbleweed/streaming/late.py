"""The streaming rollup with a side table of the readings it drops as late.

A watermarked aggregation drops late rows without a trace. This job's one query therefore carries
every reading twice: through the aggregation, and as it arrived. The function that writes the closed
windows compares the readings as they arrived with the watermark that the aggregation dropped rows by,
and appends those behind it to the side table. So each reading of a known type and closed window is
either in the results or in the side table.

The input is the readings table that ``tumbleweed.streaming.landing.start_decoding`` appends to: typed,
each reading once. Reading its narrow columns twice costs little; messages would be decoded twice.

Spark drops rows by the watermark with which the micro-batch before closed its windows. That one
comes from the readings up to the batch before that. The job keeps the largest event time after each
micro-batch under the batch's number, so a batch that is repeated after a failure sees the same
watermark again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import event_instant, window_start_ms
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS
from tumbleweed.session import start_with_state_partitions
from tumbleweed.sources.files import read_parquet_if_present
from tumbleweed.streaming.rollup import RollupSinks, window_cells, write_closed_windows

READINGS_SCHEMA = (
    "topic_partition int, topic_offset bigint, type_id int, event_time bigint, temperature double, humidity double"
)
LATE_SCHEMA = (
    "topic_partition int, topic_offset bigint, window_start timestamp, type_name string, event_time bigint, "
    "temperature double, humidity double, watermark timestamp"
)
LATE_COLUMNS = [field.split()[0] for field in LATE_SCHEMA.split(", ")]


def read_decoded_stream(spark: SparkSession, decoding_root: str) -> DataFrame:
    """The readings table of a decoding job as a stream."""
    return spark.readStream.schema(READINGS_SCHEMA).parquet(posixpath.join(decoding_root, "readings"))


def largest_event_time(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    """The largest event time of all readings up to micro-batch ``batch_id``; None before the first."""
    kept = read_parquet_if_present(spark, posixpath.join(progress, f"batch={batch_id}"), "largest bigint")
    return kept.first()["largest"] if kept is not None else None


def write_late(
    arrivals: DataFrame, dimension: DataFrame, batch_id: int, root: str, window_ms: int, delay_ms: int
) -> None:
    """Append a micro-batch's late readings to the side table, and keep its largest event time.

    Readings of types that ``dimension`` doesn't know are not late: the lookup drops them.
    """
    spark = arrivals.sparkSession
    progress = posixpath.join(root, "progress")
    closed_by = largest_event_time(spark, progress, batch_id - 2)
    if closed_by is not None:
        start, watermark = window_start_ms("event_time", window_ms), closed_by - delay_ms
        behind = arrivals.where(start + window_ms <= watermark)
        late = attach_type_names(behind, dimension, how="inner").withColumns(
            {"window_start": event_instant(start), "watermark": event_instant(F.lit(watermark))}
        )
        folder = posixpath.join(root, "late", f"batch={batch_id}")
        late.select(*LATE_COLUMNS).write.mode("overwrite").parquet(folder)
    before = F.lit(largest_event_time(spark, progress, batch_id - 1)).cast("long")
    largest = arrivals.agg(F.greatest(F.max("event_time"), before).alias("largest"))
    largest.write.mode("overwrite").parquet(posixpath.join(progress, f"batch={batch_id}"))


def start_rollup_with_late(
    readings: DataFrame,
    dimension: DataFrame,
    sinks: RollupSinks,
    window_seconds: int = 60,
    delay_seconds: int = 5,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the rollup of a stream of readings; besides results and messages it writes a table
    ``late`` under the sinks' root."""
    cells = window_cells(readings, dimension, window_seconds, delay_seconds, copy_key=None)
    arrivals = readings.select(F.struct(*MESSAGE_KEY, *READING_FIELDS).alias("arrival"))

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            arrived = kept.where("arrival is not null").select("arrival.*")
            write_late(arrived, dimension, batch_id, sinks.root, window_seconds * 1000, delay_seconds * 1000)
            write_closed_windows(kept.where("arrival is null").drop("arrival"), batch_id, sinks)
        finally:
            kept.unpersist()

    both = cells.unionByName(arrivals, allowMissingColumns=True)
    writer = both.writeStream.outputMode("append").option("checkpointLocation", sinks.checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(readings.sparkSession, writer, state_partitions)


def read_late(spark: SparkSession, sinks: RollupSinks) -> DataFrame:
    """The side table so far."""
    rows = read_parquet_if_present(spark, posixpath.join(sinks.root, "late"), LATE_SCHEMA)
    return spark.createDataFrame([], LATE_SCHEMA) if rows is None else rows.select(*LATE_COLUMNS)
