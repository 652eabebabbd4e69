"""Readers for the parquet tables the jobs consume, each with its declared schema.

A tables folder holds one ``<name>.parquet`` per table. Declaring the schema keeps jobs from
depending on whatever a writer inferred; parquet still prunes columns and pushes filters down.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tumbleweed.schemas import (
    CORRECTION_SCHEMA,
    DIMENSION_SCHEMA,
    DIMENSION_UPDATE_SCHEMA,
    GATEWAY_STATE_SCHEMA,
    MESSAGE_SCHEMA,
    PARTIAL_STATE_SCHEMA,
    READING_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sensor_messages": MESSAGE_SCHEMA,
    "device_types": DIMENSION_SCHEMA,
    "device_type_updates": DIMENSION_UPDATE_SCHEMA,
    "reading_archive": READING_SCHEMA,
    "reading_corrections": CORRECTION_SCHEMA,
    "median_partials": PARTIAL_STATE_SCHEMA,
    "gateway_states": GATEWAY_STATE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


def device_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_types")


def device_type_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_type_updates")


def reading_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_archive")


def reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_corrections")


def median_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "median_partials")


def gateway_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gateway_states")
