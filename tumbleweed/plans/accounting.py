"""What became of every landed message, so that no loss goes unnoticed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.decode import rejection_reasons
from tumbleweed.functions.eventtime import MINUTE_MS
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS, with_decoded
from tumbleweed.plans.lateness import DELAY_MS, with_lateness
from tumbleweed.session import materialize
from tumbleweed.sources import tables


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages of each arrival date (UTC) and gateway met which fate.

    Fates: ``not_object``, ``missing_field`` and ``bad_value`` (malformed), ``unknown_type``, ``late``
    (its minute had closed), ``open`` (its minute is still open at the end) and ``published``.
    ``n_repeats`` counts the landed copies of these messages beyond the first of each.
    """
    decoded = with_decoded(
        tables.messages(spark, tables_dir), keep=[*MESSAGE_KEY, "broker_ts", "msg_key", "payload"]
    )
    # Only rejected texts are kept for the question why; few messages are malformed.
    text = F.when(F.col("_reading.type_id").isNull(), F.col("payload")).alias("payload")
    reading = [F.col(f"_reading.{field}").alias(field) for field in READING_FIELDS[:2]]
    content = F.struct("broker_ts", "msg_key", *reading, text)
    messages = materialize(
        decoded.groupBy(*MESSAGE_KEY)
        .agg(F.any_value(content).alias("message"), F.count("*").alias("landed"))
        .select(*MESSAGE_KEY, "message.*", "landed")
    )

    accepted = messages.where("type_id is not null").drop("payload")
    watermark = accepted.select(F.max("event_time") - F.lit(DELAY_MS)).scalar()
    named = attach_type_names(with_lateness(accepted), tables.device_types(spark, tables_dir))
    fate = (
        F.when(F.col("type_name").isNull(), "unknown_type")
        .when(F.col("late"), "late")
        .when(F.col("_ws") + F.lit(MINUTE_MS) > watermark, "open")
        .otherwise("published")
    )
    malformed = messages.where("type_id is null").withColumn("fate", rejection_reasons("payload"))
    group = ["broker_ts", "msg_key", "fate", "landed"]
    fates = named.withColumn("fate", fate).select(*group).unionByName(malformed.select(*group))
    # Days are counted from epoch time, so the session's time zone doesn't matter.
    day = F.floor(F.unix_seconds("broker_ts") / F.lit(86_400)).cast("int")
    return fates.groupBy(
        F.date_from_unix_date(day).alias("arrival_date"), F.col("msg_key").alias("gateway"), "fate"
    ).agg(F.count("*").alias("n_messages"), F.sum(F.col("landed") - 1).alias("n_repeats"))


# Jobs of this module runnable as (spark, tables_dir).
JOBS = ("message_accounting",)
