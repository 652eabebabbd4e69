"""Jobs that turn landed messages into typed, time-stamped and enriched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS, event_instant
from tumbleweed.operators.lookup import attach_type_names, known_types_only, sized_broadcast
from tumbleweed.operators.readings import (
    MESSAGE_KEY,
    decoded_readings,
    rejected_messages,
    with_event_time_columns,
    with_window,
    with_window_label,
)
from tumbleweed.session import new_run_dir
from tumbleweed.sources import tables


def decode_readings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Typed readings, one per distinct accepted message, written as a table and read back.

    Malformed messages are dropped without failing the job (``quarantine_malformed`` keeps them).
    """
    out_dir = out_dir or new_run_dir(spark, "decoded_readings")
    decoded_readings(tables.messages(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def quarantine_malformed(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Distinct messages that decoding rejects, copied unchanged into a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    rejected_messages(tables.messages(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted readings (not written)."""
    return decoded_readings(tables.messages(spark, tables_dir))


def event_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with ``ts_event`` and the watermark bound ``ts_bound`` five seconds behind it."""
    return with_event_time_columns(readings(spark, tables_dir), delay_seconds=5)


def window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's one-minute tumbling window ``[window_start, window_end)``."""
    return with_window(readings(spark, tables_dir), MINUTE_MS).select(
        *MESSAGE_KEY, "event_time", "window_start", "window_end"
    )


def window_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's window start and its UTC ``HH:mm`` label, whatever the session zone."""
    return with_window_label(readings(spark, tables_dir), MINUTE_MS).select(
        *MESSAGE_KEY, "window_start", "window_time"
    )


def processing_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stamped with the processing time at which the lookup sees them.

    ``current_timestamp()`` is fixed once per query (per micro-batch in a stream), which is the
    instant a processing-time lookup of that batch observes.
    """
    return readings(spark, tables_dir).withColumn("proctime", F.current_timestamp())


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its device-type name; null where the type is unknown."""
    enriched = attach_type_names(
        readings(spark, tables_dir), tables.device_types(spark, tables_dir), how="left"
    )
    return enriched.select(
        *MESSAGE_KEY,
        event_instant("event_time").alias("ts_event"),
        "type_name",
        "temperature",
        "humidity",
    )


def drop_unknown_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings whose device type the dimension knows."""
    return known_types_only(lookup_enrich(spark, tables_dir))


def unknown_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type ids seen in readings without a dimension row: count and event-time span."""
    dim = tables.device_types(spark, tables_dir).select(F.col("id").alias("type_id"))
    unknown = readings(spark, tables_dir).join(sized_broadcast(dim), "type_id", "left_anti")
    return unknown.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        event_instant(F.min("event_time")).alias("first_event"),
        event_instant(F.max("event_time")).alias("last_event"),
    )


# Jobs of this module runnable as (spark, tables_dir).
JOBS = (
    "decode_readings",
    "quarantine_malformed",
    "event_time_columns",
    "window_assign",
    "window_label",
    "processing_time_column",
    "lookup_enrich",
    "drop_unknown_types",
    "unknown_type_summary",
)
