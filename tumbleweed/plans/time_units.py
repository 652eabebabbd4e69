"""Repairs results that devices distort by sending event time in another unit than milliseconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.decode import EVENT_TIMES
from tumbleweed.functions.eventtime import DAY_MS, MINUTE_MS, event_instant, hhmm_label, window_start_ms
from tumbleweed.operators.lookup import attach_type_names, sized_broadcast
from tumbleweed.operators.median import median_from_counts
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS, decode_messages, distinct_messages
from tumbleweed.plans.rollups import minute_rollup
from tumbleweed.session import materialize, new_run_dir
from tumbleweed.sources import tables
from tumbleweed.sources.published import publish

NEAR_DAYS = 3


def whole_milliseconds(time: str) -> list[Column]:
    """``time`` read as milliseconds, seconds, microseconds and nanoseconds, rounded down."""

    def divided(by: int) -> Column:
        return F.expr(f"{time} div {by} - if({time} % {by} < 0, 1, 0)")

    return [F.col(time), F.try_multiply(F.col(time), F.lit(1000)), divided(1000), divided(1_000_000)]


def repaired_time(time: str, arrival: str, near_days: int = NEAR_DAYS) -> Column:
    """``time`` in the first unit that puts it within ``near_days`` of the arrival; null if none does."""
    micros = F.unix_micros(arrival)
    earliest = F.ceil(micros / F.lit(1000)) - F.lit(near_days * DAY_MS)
    latest = F.floor(micros / F.lit(1000)) + F.lit(near_days * DAY_MS)
    return F.coalesce(*(F.when(t.between(earliest, latest), t) for t in whole_milliseconds(time)))


def time_unit_repair(
    spark: SparkSession, tables_dir: str, published_dir: str | None = None, near_days: int = NEAR_DAYS
) -> DataFrame:
    """Correct published minute results for readings whose event time came in another unit.

    Returns old and new values of each minute and type name that gains or loses a reading. Only these
    are rolled up again and written to ``published_dir`` (see ``tumbleweed.sources.published``), where
    results that lose all readings are withdrawn. Without a folder, a new one is filled with the minute
    rollup first.
    """
    if published_dir is None:
        published_dir = new_run_dir(spark, "published_results")
        publish(minute_rollup(spark, tables_dir), published_dir)

    messages = tables.messages(spark, tables_dir)
    decoded = distinct_messages(decode_messages(messages, [*MESSAGE_KEY, "broker_ts"], any_time=True))
    old = F.when(F.col("event_time").between(*EVENT_TIMES), F.col("event_time"))
    new = F.coalesce(repaired_time("event_time", "broker_ts", near_days), old)
    readings = attach_type_names(decoded, tables.device_types(spark, tables_dir), how="inner")
    windows = materialize(
        readings.select(
            "type_name", *READING_FIELDS[2:],
            window_start_ms(old, MINUTE_MS).alias("old"), window_start_ms(new, MINUTE_MS).alias("new"),
        ).where("old is not null or new is not null")
    )

    group = ["_ws", "type_name"]
    sides = F.explode(F.array(*(F.struct(F.col(s).alias("_ws"), F.lit(s).alias("side")) for s in ("old", "new"))))
    moved = windows.where("not old <=> new").select("type_name", sides.alias("at"))
    affected = materialize(moved.select("at._ws", "type_name").where("_ws is not null").distinct())
    cells = (
        windows.select("*", sides.alias("at"))
        .select("at.*", "type_name", "temperature", (F.col("humidity") + F.lit(0.0)).alias("value"))
        .join(sized_broadcast(affected), group, "left_semi")
        .groupBy(*group, "side", "value")
        .agg(F.count("*").alias("n"), F.sum("temperature").alias("temperature_sum"))
    )
    stats = median_from_counts(
        cells, [*group, "side"], out="median_humidity", out_count="n_readings",
        extra_aggs={"avg_temperature": F.sum("temperature_sum") / F.sum("_n")},
    )

    def value(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    names = ["n_readings", "avg_temperature", "median_humidity"]
    both = stats.groupBy(*group).agg(
        *(value("old", name).alias(f"old_{name}") for name in names),
        *(value("new", name).alias(name) for name in names),
    )
    repairs = materialize(
        both.fillna(0, ["old_n_readings", "n_readings"]).select(
            event_instant("_ws").alias("window_start"), hhmm_label("_ws").alias("window_time"), "type_name",
            *(prefix + name for name in names for prefix in ("old_", "")),
        )
    )
    publish(repairs.withColumn("withdrawn", F.col("n_readings") == 0), published_dir)
    return repairs


# Jobs of this module runnable as (spark, tables_dir).
JOBS = ("time_unit_repair",)
