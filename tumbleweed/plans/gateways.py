"""Gateways checked against the topic: who loses readings on the way, who sends them twice, and the
minute results with what was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS, event_instant, hhmm_label, instant_ms, window_start_ms
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.median import median_from_counts, value_counts
from tumbleweed.operators.readings import MESSAGE_KEY, decode_messages
from tumbleweed.session import materialize
from tumbleweed.sources import tables

GROUP = ["_ws", "type_id"]


def gateway_partial_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute and device type: what gateways say they sent, and what landed from them.

    A gateway's messages carry its name as their key. States that were sent again count once, as do
    landed copies of a message. A gateway can lose as many readings as another repeats, so each is
    compared by itself.
    """
    states = tables.gateway_states(spark, tables_dir).dropDuplicates(["state_id"])
    states = states.withColumn("_ws", instant_ms("window_start"))
    keyed = tables.messages(spark, tables_dir).where("msg_key is not null")
    landed = materialize(
        decode_messages(keyed, keep=[*MESSAGE_KEY, "msg_key"])
        .dropDuplicates(MESSAGE_KEY)
        .select(window_start_ms("event_time", MINUTE_MS).alias("_ws"), "type_id", "msg_key", "temperature", "humidity")
    )

    sent = states.groupBy(*GROUP, "gateway").agg(
        F.sum("n_readings").alias("state_count"), F.sum("temperature_sum").alias("state_temperature_sum")
    )
    arrived = landed.groupBy(*GROUP, F.col("msg_key").alias("gateway")).agg(
        F.count("*").alias("landed_count"), F.sum("temperature").alias("landed_temperature_sum")
    )
    counts = ["state_count", "landed_count"]
    sums = ["state_temperature_sum", "landed_temperature_sum"]
    gateways = (
        sent.unionByName(arrived, allowMissingColumns=True)
        .groupBy(*GROUP, "gateway")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), *(F.sum(c).alias(c) for c in sums))
    )

    values = states.select(*GROUP, F.lit("state").alias("side"), F.explode("humidity_values").alias("humidity"))
    values = values.unionByName(landed.select(*GROUP, F.lit("landed").alias("side"), "humidity"))
    keys = [*GROUP, "side"]
    medians = median_from_counts(value_counts(values, keys, "humidity"), keys, out="median").drop("n_values")

    def names(condition: str):
        return F.array_sort(F.collect_list(F.when(F.expr(condition), F.col("gateway"))))

    def median(side: str):
        return F.max(F.when(F.col("side") == side, F.col("median"))).alias(f"{side}_median_humidity")

    both = gateways.unionByName(medians, allowMissingColumns=True).groupBy(*GROUP)
    return both.agg(
        *(F.sum(c).alias(c) for c in counts + sums),
        median("state"),
        median("landed"),
        names("landed_count < state_count").alias("losing_gateways"),
        names("landed_count > state_count").alias("duplicating_gateways"),
    ).select(
        event_instant("_ws").alias("window_start"), "type_id", *counts, *sums,
        "state_median_humidity", "landed_median_humidity", "losing_gateways", "duplicating_gateways",
    )


def gateway_recovered_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute rollup with readings that gateways lost on the way filled in from their states.

    Where a gateway's states count more readings of a minute and type than landed from it, they take
    the place of the landed ones. ``n_recovered`` counts what that adds; rows without any equal those
    of the plain minute rollup.
    """
    minute = window_start_ms(instant_ms("window_start"), MINUTE_MS)
    states = tables.gateway_states(spark, tables_dir).dropDuplicates(["state_id"]).withColumn("_ws", minute)
    landed = materialize(
        decode_messages(tables.messages(spark, tables_dir), keep=[*MESSAGE_KEY, "msg_key"])
        .dropDuplicates(MESSAGE_KEY)
        .select(
            window_start_ms("event_time", MINUTE_MS).alias("_ws"),
            "type_id", F.col("msg_key").alias("gateway"), "temperature", "humidity",
        )
    )
    keyed, unkeyed = landed.where("gateway is not null"), landed.where("gateway is null")
    source = [*GROUP, "gateway"]
    sent = states.groupBy(*source).agg(F.sum("n_readings").alias("sent"))
    arrived = keyed.groupBy(*source).agg(F.count("*").alias("arrived"))
    lost = (F.col("sent") - F.coalesce("arrived", F.lit(0))).alias("n_recovered")
    lossy = materialize(sent.join(arrived, source, "left").select(*source, lost).where("n_recovered > 0"))

    dimension = tables.device_types(spark, tables_dir)
    group = ["_ws", "type_name"]

    def named(rows: DataFrame) -> DataFrame:
        return attach_type_names(rows, dimension, how="inner")

    stayed = materialize(
        named(keyed.join(lossy, source, "left_anti").unionByName(unkeyed))
        .groupBy(*group, (F.col("humidity") + F.lit(0.0)).alias("value"))
        .agg(F.count("*").alias("n"), F.sum("temperature").alias("temperature_sum"))
    )
    filled = named(states.join(lossy.select(*source), source, "left_semi"))
    sums = (
        stayed.select(*group, F.col("n").alias("n_readings"), "temperature_sum")
        .unionByName(filled.select(*group, "n_readings", "temperature_sum"))
        .unionByName(named(lossy).select(*group, "n_recovered"), allowMissingColumns=True)
        .groupBy(*group)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.coalesce(F.sum("n_recovered"), F.lit(0)).alias("n_recovered"),
            (F.sum("temperature_sum") / F.sum("n_readings")).alias("avg_temperature"),
        )
    )
    values = filled.select(*group, F.explode("humidity_values").alias("humidity"))
    counts = stayed.select(*group, "value", "n").unionByName(value_counts(values, group, "humidity"))
    summed = counts.groupBy(*group, "value").agg(F.sum("n").alias("n"))
    medians = median_from_counts(summed, group, out="median_humidity", out_count=None)
    return sums.join(medians, group, "left").select(
        event_instant("_ws").alias("window_start"), hhmm_label("_ws").alias("window_time"), "type_name",
        "n_readings", "n_recovered", "avg_temperature", "median_humidity",
    )


# Jobs of this module runnable as (spark, tables_dir).
JOBS = ("gateway_partial_consistency", "gateway_recovered_rollup")
