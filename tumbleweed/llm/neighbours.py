"""Nearest neighbours by a block matrix join.

Queries and vectors are dealt over a grid of cells of bounded size; each cell compares its queries
with its vectors. A cell first multiplies tiles of vectors rounded to eight bits. The rounding
error of each vector is known, so a tile gives every cosine with a bound, and only pairs that can
still be among the nearest are computed again in double precision. Heaps keep the nearest of each
query while tiles pass, and the cells' short lists are merged at the end. No pair is lost: the
result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 16_384  # vectors or queries of one cell at most, up to chance
TILE_ROWS = 2048
PAIRS = 1 << 16  # computed in double precision at once
LEVELS = 127.0


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of length one as eight-bit integers, the size of a step, and the length of what
    rounding lost."""
    step = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / LEVELS
    whole = np.rint(vectors / step[:, None]).astype(np.int8)
    return whole, step, np.linalg.norm(vectors - whole * step[:, None], axis=1)


def nearest_pairs(a, b, cosines, ids, count: int) -> Iterator[tuple[int, int, float]]:
    """(row, id, cosine) of the ``count`` nearest of each row among the pairs of a tile.

    Many equal vectors leave all pairs of a tile, so they are computed a bounded number at a time, and
    of those no more than ``count`` a row go on, the smaller ids first among equal ones.
    """
    for first in range(0, len(a), PAIRS):
        row, other = a[first : first + PAIRS], b[first : first + PAIRS]
        exact = cosines(row, other)
        order = np.lexsort((ids[other], -exact, row))
        begins = np.flatnonzero(np.append(True, row[order][1:] != row[order][:-1]))
        place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        kept = order[place < count]
        yield from zip(row[kept].tolist(), ids[other[kept]].tolist(), exact[kept].tolist(), strict=True)


def cell_neighbours(query_ids, queries, ids, vectors, count: int) -> list[tuple[int, int, float]]:
    """(query, vector, cosine) of the ``count`` nearest vectors of each query within a cell."""
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    q, q_step, q_lost = rounded(queries / query_lengths[:, None])
    v, v_step, v_lost = rounded(vectors / lengths[:, None])
    # Products of eight-bit integers are exact in single precision up to a thousand dimensions.
    kind = np.float32 if vectors.shape[1] <= 1000 else np.float64
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for top in range(0, len(queries), TILE_ROWS):
        rows = slice(top, top + TILE_ROWS)
        left = q[rows].astype(kind)
        floor = np.full(len(left), -np.inf)  # the least cosine that can still count
        for start in range(0, len(vectors), TILE_ROWS):
            part = slice(start, start + TILE_ROWS)
            near = (left @ v[part].astype(kind).T) * q_step[rows, None] * v_step[None, part]
            bound = q_lost[rows, None] + (1 + q_lost[rows, None]) * v_lost[None, part] + 1e-6
            near[query_ids[rows, None] == ids[None, part]] = -np.inf
            if near.shape[1] > count:
                floor = np.maximum(floor, np.partition(near - bound, -count, axis=1)[:, -count])

            def exact_cosines(a, b, top=top, start=start):
                found = np.einsum("ij,ij->i", queries[a + top], vectors[b + start])
                return found / (query_lengths[a + top] * lengths[b + start])

            a, b = np.nonzero((near + bound >= floor[:, None]) & (near > -np.inf))
            for row, key, cosine in nearest_pairs(a, b, exact_cosines, ids[part], count):
                heap = heaps[row + top]
                if len(heap) < count:
                    heapq.heappush(heap, (cosine, -key))
                elif (cosine, -key) > heap[0]:
                    heapq.heapreplace(heap, (cosine, -key))
            full = [heap[0][0] if len(heap) == count else -np.inf for heap in heaps[rows]]
            floor = np.maximum(floor, full)
    return [(int(x), -key, cosine) for x, heap in zip(query_ids, heaps, strict=True) for cosine, key in heap]


def usable(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by number of dimensions, in double precision."""
    column = table.column("embedding").combine_chunks()
    ids, sizes = table.column("vec_id").to_numpy(), column.value_lengths().to_numpy()
    flat, ends = column.flatten().to_numpy().astype(np.float64), np.cumsum(sizes)
    found = {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        found[int(size)] = ids[rows], flat[(ends[rows] - size)[:, None] + np.arange(size)]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` vectors with the largest cosine for each query, other than the query's own id.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, all zero, or hold a null
    or non-finite component take no part; only vectors of equal dimensions are compared. Returns
    query_id, rank from 1, vec_id and score, ties by smaller vec_id.
    """

    def proper(df: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        good = df.where(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
        return good.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    own, asked = proper(vectors), proper(queries)
    sizes = own.agg(F.count("*")).first()[0], asked.agg(F.count("*")).first()[0]
    cores = own.sparkSession.sparkContext.defaultParallelism
    across = max(-(-sizes[0] // CELL_ROWS), min(cores, sizes[0] // 1000), 1)
    down = max(-(-sizes[1] // CELL_ROWS), 1)

    def dealt(df: DataFrame, parts: int, copies: int, names: tuple[str, str]) -> DataFrame:
        """Each row to one of ``parts`` at random by its id, and there to all ``copies`` cells."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(names[0])
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(names[1])
        return df.select("vec_id", "embedding", part, every)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            by_size = usable(right)
            for size, (ids, values) in usable(left).items():
                if size in by_size:
                    rows += cell_neighbours(ids, values, *by_size[size], count)
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = pa.int64(), pa.int64(), pa.float64()
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
        return pa.Table.from_arrays(arrays, ["query_id", "vec_id", "score"])

    cells = dealt(asked, down, across, ("i", "j")).groupBy("i", "j")
    others = dealt(own, across, down, ("j", "i")).groupBy("i", "j")
    found = cells.cogroup(others).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def sampled_queries(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """The neighbours of every ``every``-th vector among all others."""
    return nearest(embeddings, embeddings.where(F.col("vec_id") % every == 0))
