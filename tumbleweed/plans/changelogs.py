"""Rollups over the corrections changelog (reading_corrections)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS, event_instant, hhmm_label, window_start_ms
from tumbleweed.operators.changelog import multiset_mean, reconcile
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.median import median_from_counts
from tumbleweed.sources import tables


def _with_minute(changes: DataFrame) -> DataFrame:
    return changes.withColumn("_ws", window_start_ms("event_time", MINUTE_MS))


def median_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-minute median humidity per type id after applying additions and withdrawals."""
    changes = _with_minute(tables.reading_corrections(spark, tables_dir))
    keys = ["type_id", "_ws"]
    groups = changes.select(*keys).distinct()
    counts = reconcile(changes, keys, "humidity")
    medians = median_from_counts(counts, keys, "humidity", "n", out="median_humidity")
    return groups.join(medians, keys, "left").select(
        "type_id",
        event_instant("_ws").alias("window_start"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        "median_humidity",
    )


def changelog_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup by type name of what remains after the changelog's withdrawals.

    Temperature and humidity are separate multisets per (minute, type name); each is reconciled
    in change order, then the mean and the exact median are taken over what remains.
    """
    changes = attach_type_names(
        _with_minute(tables.reading_corrections(spark, tables_dir)),
        tables.device_types(spark, tables_dir),
        how="inner",
    )
    keys = ["_ws", "type_name"]
    groups = changes.select(*keys).distinct()
    temps = multiset_mean(reconcile(changes, keys, "temperature"), keys, "temperature").select(
        *keys, F.col("mean").alias("avg_temperature")
    )
    medians = median_from_counts(
        reconcile(changes, keys, "humidity"), keys, "humidity", "n",
        out="median_humidity", out_count=None,
    )
    return (
        groups.join(temps, keys, "left")
        .join(medians, keys, "left")
        .select(
            event_instant("_ws").alias("window_start"),
            hhmm_label("_ws").alias("window_time"),
            "type_name",
            "avg_temperature",
            "median_humidity",
        )
    )


# DuckDB statement of median_changelog: per (type, minute, value) the copies left after the
# changes in change_seq order (running sum minus its lowest point below zero), then the median of
# the multiset with those multiplicities.
MEDIAN_CHANGELOG_SQL = """
WITH c AS (
  SELECT type_id, change_seq, diff, humidity + 0.0 AS h,
         event_time - (((event_time % 60000) + 60000) % 60000) AS ws
  FROM reading_corrections
),
groups AS (SELECT DISTINCT type_id, ws FROM c),
run AS (
  SELECT type_id, ws, h, diff,
         sum(diff) OVER (PARTITION BY type_id, ws, h ORDER BY change_seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM c WHERE h IS NOT NULL
),
net AS (
  SELECT type_id, ws, h, sum(diff) - least(0, min(s)) AS n FROM run GROUP BY type_id, ws, h
),
copies AS (SELECT type_id, ws, h FROM net, range(CAST(n AS BIGINT)) WHERE n > 0)
SELECT g.type_id, epoch_ms(g.ws) AS window_start, count(k.h) AS n_values,
       median(k.h) AS median_humidity
FROM groups g LEFT JOIN copies k ON k.type_id = g.type_id AND k.ws = g.ws
GROUP BY g.type_id, g.ws
"""


# Jobs of this module runnable as (spark, tables_dir).
JOBS = (
    "median_changelog",
    "changelog_minute_rollup",
)
