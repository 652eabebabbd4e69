"""Windowed rollup: mean temperature and exact median humidity per window and type name.

Plan shape for readings that may contain landed copies of a message:

1. Remove landed copies with the readings hashed on the message key (partition, offset) -- uniform
   by construction, whatever the skew of types, windows or values, and free when the input is
   already partitioned that way. Counting each humidity value per (window, name) is then a
   map-side partial aggregation followed by a small shuffle of partial cells, so a hot group or a
   hot value (humidity is clamped, so 100.0 is common) never lands on one task as raw readings.
2. The per-(window, name, humidity) cells carry counts and temperature sums: they are the whole
   state of both statistics, far smaller than the readings.
3. The mean comes from summing cell sums; the median from the distributed exact selection in
   ``tumbleweed.operators.median``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.eventtime import event_instant, hhmm_label, window_start_ms
from tumbleweed.operators.median import median_from_counts

ROLLUP_OUTPUT = ["window_start", "window_time", "type_name", "avg_temperature", "median_humidity"]


def rollup_cells(
    readings: DataFrame,
    window_ms: int | None,
    name_col: str = "type_name",
    copy_key: Sequence[str] | None = ("topic_partition", "topic_offset"),
) -> DataFrame:
    """Cells (``_ws``, name, ``_h``) with ``n``, ``_tsum`` and ``_tcnt``.

    ``readings`` needs ``event_time``, ``temperature``, ``humidity`` and ``name_col``; rows sharing
    ``copy_key`` are landed copies and count once. ``window_ms=None`` puts all times in one group.
    """
    start = window_start_ms("event_time", window_ms) if window_ms else F.lit(0).cast("bigint")
    r = readings.withColumn("_ws", start).withColumn("_h", F.col("humidity") + F.lit(0.0))
    keys = ["_ws", name_col, "_h"]
    if not copy_key:
        return r.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("temperature").alias("_tsum"),
            F.count("temperature").alias("_tcnt"),
        )
    return r.dropDuplicates([*copy_key, *keys]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("_tsum"),
        F.count("temperature").alias("_tcnt"),
    )


def stats_from_cells(
    cells: DataFrame, name_col: str = "type_name", cells_materialized: bool = False
) -> DataFrame:
    """Per (``_ws``, name): ``avg_temperature``, ``median_humidity``, ``n_readings``.

    The cells are written once; the mean is taken in the same aggregation as the median.
    """
    keys = ["_ws", name_col]
    return median_from_counts(
        cells,
        keys,
        value="_h",
        n="n",
        out="median_humidity",
        out_count="n_readings",
        extra_aggs={"avg_temperature": F.sum("_tsum") / F.sum("_tcnt")},
        counts_materialized=cells_materialized,
    )


def label_windows(stats: DataFrame, name_col: str = "type_name") -> DataFrame:
    """Rollup output columns from per-window statistics keyed by ``_ws`` (epoch ms)."""
    return stats.select(
        event_instant("_ws").alias("window_start"),
        hhmm_label("_ws").alias("window_time"),
        F.col(name_col).alias("type_name"),
        "avg_temperature",
        "median_humidity",
    )


def windowed_rollup(
    readings: DataFrame,
    window_ms: int,
    name_col: str = "type_name",
    copy_key: Sequence[str] | None = ("topic_partition", "topic_offset"),
) -> DataFrame:
    """Rollup rows (window_start, window_time, type_name, avg_temperature, median_humidity)."""
    cells = rollup_cells(readings, window_ms, name_col, copy_key)
    return label_windows(stats_from_cells(cells, name_col), name_col)
