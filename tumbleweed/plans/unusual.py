"""Readings far outside what the archive shows for their device type: a sign of faulty sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import event_instant
from tumbleweed.operators.lookup import attach_type_names, sized_broadcast
from tumbleweed.operators.median import median_from_counts, value_counts
from tumbleweed.operators.readings import MESSAGE_KEY, decode_messages, distinct_messages
from tumbleweed.plans.archive import valid_archive
from tumbleweed.session import materialize
from tumbleweed.sources import tables

MEASURES = ("temperature", "humidity")
# The median distance from the median, times this, estimates a normal distribution's deviation.
DEVIATION = 1.4826
DEVIATIONS = 3


def usual_values(readings: DataFrame) -> DataFrame:
    """For each type name and measure the median and the median distance from it.

    Both are exact, repeats included, and taken over finite values. Only counts of values are kept, so
    a type with very many readings costs no more than its different values.
    """
    keys = ["type_name", "measure"]
    long = readings.unpivot("type_name", list(MEASURES), "measure", "value")
    counts = materialize(value_counts(long.where("abs(value) < double('inf')"), keys, "value"))
    middle = materialize(median_from_counts(counts, keys, out="middle", out_count=None, counts_materialized=True))
    distances = counts.join(sized_broadcast(middle), keys).groupBy(
        *keys, F.abs(F.col("value") - F.col("middle")).alias("value")
    )
    spread = median_from_counts(distances.agg(F.sum("n").alias("n")), keys, out="spread", out_count=None)
    return middle.join(spread, keys)


def unusual_readings(spark: SparkSession, tables_dir: str, deviations: float = DEVIATIONS) -> DataFrame:
    """Landed readings of known types whose temperature or humidity is unusual for their type name.

    A value is unusual if it is NaN or infinite, or further from the archive's median than
    ``deviations`` estimated standard deviations. Without archived values only the former count.
    """
    dimension = tables.device_types(spark, tables_dir)
    archived = attach_type_names(valid_archive(tables.reading_archive(spark, tables_dir)), dimension, "inner")

    def of(measure: str, column: str):
        return F.max(F.when(F.col("measure") == measure, F.col(column))).alias(f"{measure}_{column}")

    usual = usual_values(archived).groupBy("type_name").agg(
        *(of(measure, column) for measure in MEASURES for column in ("middle", "spread"))
    )

    def unusual(measure: str):
        value = F.col(measure)
        distance = F.abs(value - F.col(f"{measure}_middle"))
        far = distance > F.lit(deviations * DEVIATION) * F.col(f"{measure}_spread")
        return F.isnan(value) | (F.abs(value) == float("inf")) | F.coalesce(far, F.lit(False))

    landed = decode_messages(tables.messages(spark, tables_dir), keep=[*MESSAGE_KEY, "msg_key"])
    flagged = (
        attach_type_names(landed, dimension, "inner")
        .join(sized_broadcast(materialize(usual)), "type_name", "left")
        .withColumns({f"unusual_{measure}": unusual(measure) for measure in MEASURES})
        .where("unusual_temperature or unusual_humidity")
    )
    return distinct_messages(flagged).select(
        *MESSAGE_KEY,
        F.col("msg_key").alias("gateway"),
        "type_name",
        event_instant("event_time").alias("ts_event"),
        *MEASURES,
        *(f"unusual_{measure}" for measure in MEASURES),
    )


# Jobs of this module runnable as (spark, tables_dir).
JOBS = ("unusual_readings",)
