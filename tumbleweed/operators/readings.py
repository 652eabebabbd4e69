"""From landed messages to typed readings, and from readings to their event-time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.decode import decode_payloads, is_accepted
from tumbleweed.functions.eventtime import (
    MINUTE_MS,
    event_instant,
    hhmm_label,
    minus_seconds,
    window_start_ms,
)

MESSAGE_KEY = ["topic_partition", "topic_offset"]
READING_FIELDS = ["type_id", "event_time", "temperature", "humidity"]


def spread_for_decoding(messages: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Give the Python decoding step at least one task per core.

    A large input already has many more scan splits than cores and is left alone (no shuffle).
    A small one whose files hold few row groups would leave cores idle while Python decodes, so
    its rows are spread over the cores first, hashed on the message key when it is present: the
    landed copies of a record then already sit together, and removing them needs no shuffle.

    ``source`` is the table that ``messages`` were picked from by a join; its splits are counted,
    because counting those of a join would run it.
    """
    if messages.isStreaming:
        return messages
    try:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        splits = (messages if source is None else source).rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the scan's splits (Spark Connect) are left as they are.
        return messages
    if splits >= cores:
        return messages
    if all(c in messages.columns for c in MESSAGE_KEY):
        return messages.repartition(cores, *MESSAGE_KEY)
    return messages.repartition(cores)


def with_decoded(
    messages: DataFrame, keep: list[str] | None = None, any_time: bool = False
) -> DataFrame:
    """Messages with a ``_reading`` struct column; columns in ``keep`` are carried along."""
    keep = keep if keep is not None else [*MESSAGE_KEY, "broker_ts"]
    narrow = spread_for_decoding(messages.select(*keep, "payload"))
    return decode_payloads(narrow, "payload", "_reading", any_time).select(*keep, "_reading")


def decode_messages(
    messages: DataFrame, keep: list[str] | None = None, any_time: bool = False
) -> DataFrame:
    """Accepted messages as typed readings, one row per landed row (copies not yet removed).

    Decoding is map-only, so it runs before any shuffle; removing landed copies is left to the
    consumer, which can fold it into the shuffle it needs anyway. With ``any_time``, messages whose
    event time is no valid instant in milliseconds stay as well.
    """
    decoded = with_decoded(messages, keep, any_time)
    cols = [c for c in decoded.columns if c != "_reading"]
    return decoded.where(is_accepted(F.col("_reading"))).select(
        *cols, *[F.col("_reading").getField(f).alias(f) for f in READING_FIELDS]
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic_partition, topic_offset): landed copies of a record are identical."""
    return df.dropDuplicates(MESSAGE_KEY)


def decoded_readings(messages: DataFrame) -> DataFrame:
    """One typed reading per distinct accepted message (topic_partition, topic_offset)."""
    return distinct_messages(
        decode_messages(messages, keep=MESSAGE_KEY)
    ).select(*MESSAGE_KEY, *READING_FIELDS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message that decoding rejects, copied byte for byte."""
    decoded = with_decoded(messages, keep=[*MESSAGE_KEY, "broker_ts", "payload"])
    return distinct_messages(
        decoded.where(~is_accepted(F.col("_reading")))
    ).select(*MESSAGE_KEY, "broker_ts", "payload")


def with_event_time_columns(readings: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Add ``ts_event`` (the event instant) and ``ts_bound`` (``ts_event`` minus the delay)."""
    return readings.withColumn("ts_event", event_instant("event_time")).withColumn(
        "ts_bound", minus_seconds("ts_event", delay_seconds)
    )


def with_window(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window."""
    start = window_start_ms("event_time", size_ms)
    return readings.withColumn("window_start", event_instant(start)).withColumn(
        "window_end", event_instant(start + F.lit(size_ms))
    )


def with_window_label(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``window_start`` and its UTC ``HH:mm`` label ``window_time``."""
    start = window_start_ms("event_time", size_ms)
    return readings.withColumn("window_start", event_instant(start)).withColumn(
        "window_time", hhmm_label(start)
    )
