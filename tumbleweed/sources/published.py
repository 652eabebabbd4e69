"""A table of published minute results that can be corrected without touching what is right.

Every publication is a revision of its own: a folder that holds only the rows it adds or replaces.
Readers see the latest row for each window and type name, unless that row withdraws the result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.operators.rollup import ROLLUP_OUTPUT
from tumbleweed.schemas import ROLLUP_SCHEMA
from tumbleweed.sources.files import read_parquet_if_present

RESULT_KEY = ["window_start", "type_name"]


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """All rows ever published, with their ``revision``."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ROLLUP_SCHEMA)}, withdrawn boolean, revision int"
    rows = read_parquet_if_present(spark, folder, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The results as they stand."""
    values = [name for name in ROLLUP_OUTPUT if name not in RESULT_KEY]
    latest = F.max(F.struct("revision", "withdrawn", *values)).alias("latest")
    rows = read_revisions(spark, folder).groupBy(*RESULT_KEY).agg(latest)
    return rows.select(*RESULT_KEY, "latest.*").where("withdrawn is not true").select(*ROLLUP_OUTPUT)


def publish(results: DataFrame, folder: str) -> None:
    """Add ``results`` as the next revision; they must not depend on the table they go to.

    Rows with a true ``withdrawn`` (a column they may have) take a result back.
    """
    before = read_revisions(results.sparkSession, folder).agg(F.max("revision")).first()[0]
    revision = 0 if before is None else before + 1
    extra = [name for name in results.columns if name == "withdrawn"]
    results.select(*ROLLUP_OUTPUT, *extra).write.parquet(posixpath.join(folder, f"revision={revision}"))
