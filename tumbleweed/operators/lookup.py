"""Many-to-one lookup of device-type names.

The dimension is joined on ``type_id = id``. It is broadcast only when its row count is measured
to be under a limit; a larger dimension takes a shuffle join (and adaptive execution may still
broadcast it from the runtime size). The dimension's ids must be unique, which the dimension
operators guarantee for the snapshots they write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped to every task; 58 device types today.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(dimension: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dimension)`` when it has at most ``row_limit`` rows, else the plain frame."""
    if dimension.isStreaming:
        return dimension
    rows = dimension.limit(row_limit + 1).count()
    return F.broadcast(dimension) if rows <= row_limit else dimension


def attach_type_names(
    readings: DataFrame,
    dimension: DataFrame,
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Readings with ``type_name`` from the dimension row whose id equals ``type_id``.

    ``how="left"`` keeps readings of unknown types with a null name; ``how="inner"`` drops them.
    """
    dim = dimension.select(F.col("id").alias("_dim_id"), F.col("type_name"))
    joined = readings.join(
        sized_broadcast(dim, row_limit), F.col("type_id") == F.col("_dim_id"), how
    )
    return joined.drop("_dim_id")


def known_types_only(enriched: DataFrame) -> DataFrame:
    """Readings whose device type the dimension knows."""
    return enriched.where(F.col("type_name").isNotNull())
