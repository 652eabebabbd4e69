"""Jobs that create, validate, upsert and version the device-type dimension, and rollups that
depend on which version of the dimension a reading meets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import MINUTE_MS
from tumbleweed.operators import dimension as dim_ops
from tumbleweed.operators.lookup import sized_broadcast
from tumbleweed.operators.readings import MESSAGE_KEY, READING_FIELDS
from tumbleweed.operators.rollup import windowed_rollup
from tumbleweed.plans.common import landed_readings, named_readings
from tumbleweed.session import new_run_dir
from tumbleweed.sources import tables
from tumbleweed.schemas import DIMENSION_SCHEMA
from tumbleweed.sources.files import read_parquet_if_present


def write_dimension(df: DataFrame, path: str) -> DataFrame:
    """Write a dimension snapshot after checking its constraints; returns the written table.

    The snapshot must have a unique, non-null id and a non-null name of at most 100 characters;
    a violating snapshot is refused before anything is written.
    """
    bad = dim_ops.violations(df, "snapshot").limit(1).count()
    if bad:
        raise ValueError("dimension snapshot violates its constraints; see violations()")
    df.select("id", "type_name").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dimension_bootstrap(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the device-type table if absent and upsert the four seed types into it."""
    out_dir = out_dir or new_run_dir(spark, "device_types")
    source = tables.table_path(tables_dir, "device_types")
    current = read_parquet_if_present(spark, source, DIMENSION_SCHEMA)
    return write_dimension(dim_ops.bootstrap(current, spark), out_dir)


def dimension_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the update batches; rejected update rows are reported beside the new snapshot."""
    out_dir = out_dir or new_run_dir(spark, "device_types_upserted")
    updates = tables.device_type_updates(spark, tables_dir)
    dim_ops.rejected_updates(updates).write.mode("overwrite").parquet(
        posixpath.join(out_dir, "rejected_updates")
    )
    final = dim_ops.apply_update_batches(tables.device_types(spark, tables_dir), updates)
    return write_dimension(final, posixpath.join(out_dir, "device_types"))


def dimension_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of device_types (as a whole) and of each update batch."""
    current = dim_ops.violations(tables.device_types(spark, tables_dir), "device_types")
    batches = dim_ops.violations(
        tables.device_type_updates(spark, tables_dir), "device_type_updates", batch_col="batch_id"
    )
    return current.unionByName(batches)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each device-type name from the initial table and the valid update batches."""
    return dim_ops.history(
        tables.device_types(spark, tables_dir), tables.device_type_updates(spark, tables_dir)
    )


def shared_type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type names held by more than one id; their readings roll up as one group."""
    return dim_ops.shared_names(tables.device_types(spark, tables_dir))


def reprocess_minute_rollup(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Minute rollup recomputed with the upserted dimension, overwriting the earlier results."""
    out_dir = out_dir or new_run_dir(spark, "reprocess")
    dimension = dimension_upsert(spark, tables_dir, posixpath.join(out_dir, "dimension"))
    results = posixpath.join(out_dir, "minute_results")
    windowed_rollup(named_readings(spark, tables_dir, dimension), MINUTE_MS).write.mode(
        "overwrite"
    ).parquet(results)
    return spark.read.parquet(results)


def versioned_lookup_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup where each message meets the dimension version in force at its arrival.

    The version history is dimension-sized; it is broadcast (after a size check) and joined on the
    type id with a validity-interval condition on ``broker_ts``.
    """
    versions = dimension_history(spark, tables_dir).select(
        F.col("id").alias("_vid"), "type_name", "valid_from", "valid_to"
    )
    readings = landed_readings(spark, tables_dir, keep_broker_ts=True)
    cond = (
        (F.col("type_id") == F.col("_vid"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("broker_ts")))
        & (F.col("valid_to").isNull() | (F.col("broker_ts") < F.col("valid_to")))
    )
    named = readings.join(sized_broadcast(versions), cond, "inner").select(
        *MESSAGE_KEY, *READING_FIELDS, "type_name"
    )
    return windowed_rollup(named, MINUTE_MS)


# DuckDB statements of the dimension reports.
SHARED_TYPE_NAMES_SQL = """
SELECT type_name, list_sort(list(id)) AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM device_types GROUP BY type_name HAVING count(*) > 1
"""

DIMENSION_VIOLATIONS_SQL = """
WITH src AS (
  SELECT 'device_types' AS source, CAST(NULL AS INTEGER) AS batch_id, id, type_name
  FROM device_types
  UNION ALL
  SELECT 'device_type_updates', batch_id, id, type_name FROM device_type_updates
)
SELECT source, batch_id, 'duplicate_id' AS violation, id, count(*) AS n_rows
FROM src WHERE id IS NOT NULL GROUP BY source, batch_id, id HAVING count(*) > 1
UNION ALL
SELECT source, batch_id, 'null_id', id, count(*) FROM src WHERE id IS NULL
GROUP BY source, batch_id, id
UNION ALL
SELECT source, batch_id, 'null_name', id, count(*) FROM src WHERE type_name IS NULL
GROUP BY source, batch_id, id
UNION ALL
SELECT source, batch_id, 'name_too_long', id, count(*) FROM src WHERE length(type_name) > 100
GROUP BY source, batch_id, id
"""

# Valid update rows: exact repeats within a batch once; null id or name, names over 100
# characters, and ids given two different names in one batch are rejected.
_VALID_UPDATES_SQL = """
valid AS (
  SELECT batch_id, id, type_name, submitted_at
  FROM (
    SELECT DISTINCT batch_id, id, type_name, submitted_at,
           count(DISTINCT type_name) OVER (PARTITION BY batch_id, id) AS names
    FROM (SELECT DISTINCT batch_id, id, type_name, submitted_at FROM device_type_updates)
  )
  WHERE id IS NOT NULL AND type_name IS NOT NULL AND length(type_name) <= 100 AND names = 1
)
"""

# DuckDB statement of dimension_upsert: the latest valid name per id, other rows unchanged.
DIMENSION_UPSERT_SQL = f"""
WITH {_VALID_UPDATES_SQL},
latest AS (
  SELECT id, type_name FROM (
    SELECT id, type_name, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rk
    FROM valid
  ) WHERE rk = 1
)
SELECT id, type_name FROM latest
UNION ALL
SELECT d.id, d.type_name FROM device_types d WHERE d.id NOT IN (SELECT id FROM latest)
"""

# DuckDB statement of dimension_history: a version starts when an id's name changes.
DIMENSION_HISTORY_SQL = f"""
WITH {_VALID_UPDATES_SQL},
steps AS (
  SELECT id, type_name, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 0 AS ord FROM device_types
  UNION ALL
  SELECT id, type_name, submitted_at, batch_id FROM valid
),
changes AS (
  SELECT id, type_name, valid_from, ord,
         lag(type_name) OVER (PARTITION BY id ORDER BY ord) AS prev
  FROM steps
),
versions AS (SELECT * FROM changes WHERE prev IS NULL OR prev <> type_name)
SELECT id, type_name, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY ord) AS valid_to
FROM versions
"""


# Jobs of this module runnable as (spark, tables_dir).
JOBS = (
    "dimension_bootstrap",
    "dimension_upsert",
    "dimension_violations",
    "dimension_history",
    "shared_type_names",
    "reprocess_minute_rollup",
    "versioned_lookup_rollup",
)
