"""Humidity percentiles of long spans from stored hourly summaries.

An exact percentile needs all values again for every span asked about. A KLL sketch keeps a bounded
number of them, and sketches of hours merge into those of days, months or any other span. The rank of
an estimate is off by less than a fifth of a percent, however many sketches were merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.readings import MESSAGE_KEY
from tumbleweed.plans.archive import valid_archive
from tumbleweed.plans.common import named_readings
from tumbleweed.session import new_run_dir
from tumbleweed.sources import tables

HOUR_MS, HOURS_A_DAY = 3_600_000, 24
SUMMARY_VALUES = 1600  # a summary keeps about three times as many values
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize_hours(named: DataFrame) -> DataFrame:
    """One summary for each UTC hour and type name: ``hour`` (since 1970), ``type_name``, ``n_values``
    and ``summary``. NaN is no value.

    Tasks summarize their own readings first, so a busy type is a few summaries for each task.
    """
    hour = F.floor(F.col("event_time") / HOUR_MS).alias("hour")
    return named.where(~F.isnan("humidity")).groupBy(hour, "type_name").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("humidity", SUMMARY_VALUES).alias("summary")
    )


def span_quantiles(hours: DataFrame, span: str) -> DataFrame:
    """Percentiles of each UTC ``day`` or ``month`` from the summaries of its hours."""
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / HOURS_A_DAY).cast("int"))
    merged = hours.groupBy(F.trunc(date, "month").alias("start") if span == "month" else date.alias("start"), "type_name").agg(
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double("summary", SUMMARY_VALUES).alias("summary"),
    )

    def at(quantile: float) -> Column:
        return F.kll_sketch_get_quantile_double("summary", F.lit(quantile))

    return merged.select(
        F.lit(span).alias("period"),
        F.col("start").alias("period_start"),
        "type_name",
        "n_values",
        *(at(quantile).alias(name) for name, quantile in QUANTILES.items()),
    )


def humidity_quantile_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the hourly summaries of live and archived readings, and read days and months from them."""
    store = store or new_run_dir(spark, "humidity_summaries")
    fields = ["event_time", "humidity", "type_name"]
    live = named_readings(spark, tables_dir).dropDuplicates(MESSAGE_KEY).select(*fields)
    archive = valid_archive(tables.reading_archive(spark, tables_dir))
    archived = attach_type_names(archive, tables.device_types(spark, tables_dir), how="inner").select(*fields)
    summarize_hours(live.unionByName(archived)).write.mode("overwrite").parquet(store)
    hours = spark.read.parquet(store)
    return span_quantiles(hours, "day").unionByName(span_quantiles(hours, "month"))
