"""Outages: minutes in which a device type that had reported before sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS, event_instant, window_start_ms
from tumbleweed.plans.common import named_readings
from tumbleweed.session import materialize


def silent_device_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes without a reading, per type name, after its first report.

    A run ends at the type's next report, or with the latest minute in which any type reports.
    Only the distinct minutes of each type are ordered, not its readings.
    """
    start = window_start_ms("event_time", MINUTE_MS).alias("minute")
    reports = materialize(named_readings(spark, tables_dir).select("type_name", start).distinct())
    end = reports.select(F.max("minute") + F.lit(MINUTE_MS)).scalar()
    following = F.lead("minute").over(Window.partitionBy("type_name").orderBy("minute"))
    runs = reports.select(
        "type_name",
        (F.col("minute") + F.lit(MINUTE_MS)).alias("silent_from"),
        following.alias("next_report"),
    ).withColumn("silent_to", F.coalesce("next_report", end))
    return runs.where("silent_to > silent_from").select(
        "type_name",
        event_instant("silent_from").alias("silent_from"),
        event_instant("silent_to").alias("silent_to"),
        F.expr(f"(silent_to - silent_from) div {MINUTE_MS}").alias("n_minutes"),
    )


# Jobs of this module runnable as (spark, tables_dir).
JOBS = ("silent_device_types",)
