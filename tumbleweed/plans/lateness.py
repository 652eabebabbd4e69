"""What a continuously running job sees: its watermark, the readings it drops as late, and the
minute results it finally emits. Arrival order is (broker_ts, topic_partition, topic_offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS, event_instant, hhmm_label, window_start_ms
from tumbleweed.operators.lateness import late_flag, with_watermarks
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.median import median_from_counts
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS, decode_messages
from tumbleweed.operators.rollup import windowed_rollup
from tumbleweed.session import materialize, new_run_dir
from tumbleweed.sources import tables
from tumbleweed.sources.published import RESULT_KEY, publish, read_published

DELAY_MS = 5_000


def arrival_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted readings with their arrival time, computed once and written."""
    decoded = decode_messages(
        tables.messages(spark, tables_dir), keep=[*MESSAGE_KEY, "broker_ts"]
    ).dropDuplicates(MESSAGE_KEY)
    return materialize(decoded)


def watermarked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the watermark before each, and whether it had closed the reading's window."""
    return with_lateness(arrival_readings(spark, tables_dir))


def with_lateness(readings: DataFrame) -> DataFrame:
    return with_watermarks(readings, delay_ms=DELAY_MS).withColumn(
        "_ws", window_start_ms("event_time", MINUTE_MS)
    ).withColumn("late", late_flag("_ws", MINUTE_MS))


def running_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark after each reading in arrival order (max event time so far minus 5 s)."""
    r = with_watermarks(arrival_readings(spark, tables_dir), delay_ms=DELAY_MS)
    return r.select(*MESSAGE_KEY, "event_time", "watermark")


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose one-minute window had closed before they arrived."""
    r = watermarked_readings(spark, tables_dir)
    return r.where("late").select(
        *MESSAGE_KEY,
        "type_id",
        "event_time",
        event_instant("_ws").alias("window_start"),
        F.col("watermark_before").alias("watermark"),
    )


def late_rows_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute and type name, how many readings lateness removes."""
    late = watermarked_readings(spark, tables_dir).where("late")
    named = attach_type_names(late, tables.device_types(spark, tables_dir), how="inner")
    return (
        named.groupBy("_ws", "type_name")
        .agg(F.count(F.lit(1)).alias("n_late"))
        .select(
            event_instant("_ws").alias("window_start"),
            hhmm_label("_ws").alias("window_time"),
            "type_name",
            F.col("n_late").cast("bigint").alias("n_late"),
        )
    )


def continuous_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute results of a record-at-a-time job: late readings dropped, and only windows that the
    final watermark has closed."""
    readings = arrival_readings(spark, tables_dir)
    return continuous_results(readings, with_lateness(readings), tables.device_types(spark, tables_dir))


def continuous_results(readings: DataFrame, judged: DataFrame, dimension: DataFrame) -> DataFrame:
    """``judged`` are the same readings after ``with_lateness``."""
    final_watermark = readings.select(F.max("event_time") - F.lit(DELAY_MS)).scalar()
    on_time = attach_type_names(judged.where(~F.col("late")), dimension, how="inner").select(
        *MESSAGE_KEY, *READING_FIELDS, "type_name"
    )
    rolled = windowed_rollup(on_time, MINUTE_MS, copy_key=None)
    closes = F.unix_millis("window_start") + F.lit(MINUTE_MS)
    return rolled.where(closes <= final_watermark)


def late_result_corrections(spark: SparkSession, tables_dir: str, published_dir: str | None = None) -> DataFrame:
    """Correct published results that lost late readings, and return old and new values of these.

    ``published_dir`` is the table of published results (see ``tumbleweed.sources.published``); without
    one, a new table is filled with what a continuous job publishes. Only groups that lost a reading are
    rolled up again and written; all other published rows stay as they are. Old values are null where all
    readings of a group were late, so that none had been published.
    """
    readings = arrival_readings(spark, tables_dir)
    judged = materialize(with_lateness(readings))
    dimension = tables.device_types(spark, tables_dir)
    if published_dir is None:
        published_dir = new_run_dir(spark, "published_results")
        publish(continuous_results(readings, judged, dimension), published_dir)

    named = attach_type_names(judged, dimension, how="inner").select("_ws", "late", *READING_FIELDS, "type_name")
    group = ["_ws", "type_name"]
    affected = named.join(named.where("late").select(*group).distinct(), group, "left_semi")
    right = windowed_rollup(materialize(affected.select(*READING_FIELDS, "type_name")), MINUTE_MS, copy_key=None)
    old = read_published(spark, published_dir).select(
        *RESULT_KEY,
        F.col("avg_temperature").alias("published_avg_temperature"),
        F.col("median_humidity").alias("published_median_humidity"),
    )
    corrections = materialize(right.join(old, RESULT_KEY, "left"))
    publish(corrections, published_dir)
    return corrections.select(
        "window_start",
        "window_time",
        "type_name",
        "published_avg_temperature",
        "published_median_humidity",
        "avg_temperature",
        "median_humidity",
    )


def arrival_lag_stats(spark: SparkSession, tables_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """How far behind event time readings arrive, per arrival hour and type name.

    Lag is broker time minus event time in milliseconds (negative for clocks running ahead).
    Reports the number of readings, the exact median and the largest lag, and how many readings
    arrived more than the watermark delay after their event time: the numbers to tune the delay by.
    Lags are mostly distinct, so the median goes through the distributed selection.
    """
    r = named_readings_with_arrival(spark, tables_dir).withColumn(
        "_lag", F.unix_millis("broker_ts") - F.col("event_time")
    ).withColumn(
        "_hour", F.unix_millis("broker_ts") - F.pmod(F.unix_millis("broker_ts"), F.lit(3_600_000))
    )
    keys = ["_hour", "type_name"]
    stats = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max("_lag").alias("max_lag_ms"),
        F.sum(F.when(F.col("_lag") > delay_ms, 1).otherwise(0)).alias("n_beyond_delay"),
    )
    lag_counts = r.groupBy(*keys, F.col("_lag").cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    medians = median_from_counts(lag_counts, keys, out="median_lag_ms", out_count=None)
    return stats.join(medians, keys, "left").select(
        event_instant("_hour").alias("arrival_hour"),
        "type_name",
        F.col("n_readings").cast("bigint").alias("n_readings"),
        "median_lag_ms",
        "max_lag_ms",
        F.col("n_beyond_delay").cast("bigint").alias("n_beyond_delay"),
    )


def named_readings_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings of known types with their arrival time."""
    return attach_type_names(
        arrival_readings(spark, tables_dir), tables.device_types(spark, tables_dir), how="inner"
    )


# Jobs of this module runnable as (spark, tables_dir).
JOBS = (
    "running_watermark",
    "late_rows",
    "late_rows_by_window",
    "continuous_minute_rollup",
    "late_result_corrections",
    "arrival_lag_stats",
)
