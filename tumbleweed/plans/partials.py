"""Merging gateway partial states (median_partials) into exact means and medians.

A partial state carries every humidity value one gateway saw for one minute and type, plus the
sum and count of the same readings' temperatures. States merge as a multiset union, never as a
median of medians: exploding the value lists into a value-count table gives the mergeable state,
and the exact median is selected from it as for raw readings. Re-sent states (same
``partial_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import HOUR_MS, event_instant, hhmm_label, instant_ms
from tumbleweed.operators.lookup import attach_type_names
from tumbleweed.operators.median import median_from_counts, value_counts
from tumbleweed.sources import tables


def distinct_states(partials: DataFrame) -> DataFrame:
    """One row per partial state: re-sent states are identical copies."""
    return partials.dropDuplicates(["partial_id"])


def merge_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: ``n_values``, ``avg_temperature`` and ``median_humidity`` of the union."""
    sums = states.groupBy(*keys).agg(
        F.sum("temperature_sum").alias("_tsum"), F.sum("temperature_count").alias("_tcnt")
    )
    values = states.select(*keys, F.explode("humidity_values").alias("_h"))
    medians = median_from_counts(
        value_counts(values, keys, "_h"), keys, "value", "n", out="median_humidity"
    )
    return sums.join(medians, keys, "left").select(
        *keys,
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        F.when(F.col("_tcnt") != 0, F.col("_tsum") / F.col("_tcnt")).alias("avg_temperature"),
        "median_humidity",
    )


def median_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-minute medians and means per type id from merged gateway states."""
    states = distinct_states(tables.median_partials(spark, tables_dir)).withColumn(
        "_ws", instant_ms("window_start")
    )
    merged = merge_states(states, ["_ws", "type_id"])
    return merged.select(
        event_instant("_ws").alias("window_start"),
        "type_id",
        "n_values",
        "avg_temperature",
        "median_humidity",
    )


def _named_rollup(spark: SparkSession, tables_dir: str, window_start: Column) -> DataFrame:
    states = attach_type_names(
        distinct_states(tables.median_partials(spark, tables_dir)),
        tables.device_types(spark, tables_dir),
        how="inner",
    ).withColumn("_ws", window_start)
    merged = merge_states(states, ["_ws", "type_name"])
    return merged.select(
        event_instant("_ws").alias("window_start"),
        hhmm_label("_ws").alias("window_time"),
        "type_name",
        "avg_temperature",
        "median_humidity",
    )


def partials_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute rollup by type name computed from gateway states instead of raw messages."""
    return _named_rollup(spark, tables_dir, instant_ms("window_start"))


def partials_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hourly means and medians by type name from gateway states."""
    ms = instant_ms("window_start")
    return _named_rollup(spark, tables_dir, ms - F.pmod(ms, F.lit(HOUR_MS)))


# DuckDB statement of median_merge: states counted once per partial_id, value lists unioned.
MEDIAN_MERGE_SQL = """
WITH states AS (SELECT DISTINCT ON (partial_id) * FROM median_partials),
sums AS (
  SELECT window_start, type_id, sum(temperature_sum) AS tsum, sum(temperature_count) AS tcnt
  FROM states GROUP BY window_start, type_id
),
vals AS (SELECT window_start, type_id, unnest(humidity_values) AS h FROM states)
SELECT s.window_start, s.type_id, count(v.h) AS n_values,
       CASE WHEN s.tcnt <> 0 THEN s.tsum / s.tcnt END AS avg_temperature,
       median(v.h) AS median_humidity
FROM sums s LEFT JOIN vals v ON v.window_start = s.window_start AND v.type_id = s.type_id
GROUP BY s.window_start, s.type_id, s.tsum, s.tcnt
"""


def _partials_rollup_sql(window_ms: int) -> str:
    return f"""
WITH states AS (
  SELECT p.*, d.type_name,
         epoch_ms(p.window_start) - (epoch_ms(p.window_start) % {window_ms}) AS ws
  FROM (SELECT DISTINCT ON (partial_id) * FROM median_partials) p
  JOIN device_types d ON p.type_id = d.id
),
sums AS (
  SELECT ws, type_name, sum(temperature_sum) AS tsum, sum(temperature_count) AS tcnt
  FROM states GROUP BY ws, type_name
),
vals AS (SELECT ws, type_name, unnest(humidity_values) AS h FROM states)
SELECT epoch_ms(s.ws) AS window_start,
       lpad(CAST(((s.ws // 60000) % 1440) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((s.ws // 60000) % 60 AS VARCHAR), 2, '0') AS window_time,
       s.type_name,
       CASE WHEN s.tcnt <> 0 THEN s.tsum / s.tcnt END AS avg_temperature,
       median(v.h) AS median_humidity
FROM sums s LEFT JOIN vals v ON v.ws = s.ws AND v.type_name = s.type_name
GROUP BY s.ws, s.type_name, s.tsum, s.tcnt
"""


# DuckDB statements of the rollups of gateway states by type name.
PARTIALS_MINUTE_ROLLUP_SQL = _partials_rollup_sql(60_000)
PARTIALS_HOURLY_ROLLUP_SQL = _partials_rollup_sql(3_600_000)


# Jobs of this module runnable as (spark, tables_dir).
JOBS = (
    "median_merge",
    "partials_minute_rollup",
    "partials_hourly_rollup",
)
