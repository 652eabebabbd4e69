"""From the topic of minute results to a dated table that holds each result once.

A micro-batch that fails after publishing is published again, so a topic can hold a result several
times. Every message therefore carries an id in a header, made of its window and type name: the same
result always has the same id, and no other has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.encode import ID_HEADER
from tumbleweed.functions.eventtime import event_instant
from tumbleweed.session import materialize
from tumbleweed.sources.files import read_parquet_if_present

VALUE_FIELDS = "window_time string, type_name string, avg_temperature double, median_humidity double"
TABLE_SCHEMA = f"message_id string, window_start timestamp, {VALUE_FIELDS}, n_copies bigint, window_date date"


def distinct_results(messages: DataFrame) -> DataFrame:
    """Each result of a topic once, whatever the order and number of its copies.

    ``messages`` has the columns ``value`` and ``headers`` of a Kafka source that includes headers.
    Messages without an id are not results and are left out.
    """
    own = F.get(F.filter("headers", lambda header: header["key"] == ID_HEADER), F.lit(0))
    named = messages.select(
        F.decode(own["value"], "UTF-8").alias("message_id"), F.col("value").cast("string").alias("value")
    )
    once = named.where("message_id is not null").groupBy("message_id").agg(
        F.count("*").alias("n_copies"), F.max("value").alias("value")
    )
    started = event_instant(F.substring_index("message_id", "/", 1).cast("bigint"))
    day = F.floor(F.substring_index("message_id", "/", 1).cast("bigint") / 86_400_000).cast("int")
    return once.select(
        "message_id",
        started.alias("window_start"),
        F.from_json("value", VALUE_FIELDS).alias("result"),
        "n_copies",
        F.date_add(F.lit("1970-01-01").cast("date"), day).alias("window_date"),
    ).select("message_id", "window_start", "result.*", "n_copies", "window_date")


def update_table(messages: DataFrame, folder: str) -> None:
    """Bring the table in ``folder`` up to date with a topic.

    Only dates that the topic still has messages of are written. Results that the topic has dropped by
    now stay, so reading the topic again changes nothing.
    """
    spark = messages.sparkSession
    new = materialize(distinct_results(messages))
    known = read_table(spark, folder)
    if known is not None:
        dates = new.select("window_date").distinct()
        kept = known.join(dates, "window_date", "left_semi").join(new, "message_id", "left_anti")
        new = materialize(new.unionByName(kept))  # the files of ``kept`` are about to be replaced
    writer = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("window_date").parquet(folder)


def read_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table of results, or None before its first update."""
    return read_parquet_if_present(spark, folder, TABLE_SCHEMA)
