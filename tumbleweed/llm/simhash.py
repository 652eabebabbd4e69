"""Near-duplicates by SimHash: fingerprints that differ in few bits, linked into components.

A pair of fingerprints within ``distance`` bits is found by a generalised pigeonhole. The 64 bits
are dealt into groups, each with its own threshold; if the thresholds plus one sum to more than the
distance, any such pair is within the threshold of at least one group. Bits that tend to agree
together are put in one group, where they mislead least, and thresholds are chosen by dynamic
programming over the work that the statistics of all fingerprints predict. Every choice finds every
pair; choices differ in cost only.

To meet within threshold t of a group, a fingerprint is sent once for each t of its bits left out:
two fingerprints that agree on all other bits get the same key. Fingerprints that share a key are
compared, and those within the distance are linked. Where very many share a key, the pigeonhole is
applied again to the bits that the key leaves open, until no task must compare a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.llm.arrow import with_columns
from tumbleweed.llm.components import connected_components
from tumbleweed.session import materialize

BITS = 64
PIECE = 1 << 16  # shingles whose bits are summed at once
SEED = 42
KEY_COST = 20.0  # sending and sorting one key costs as much as comparing so many pairs
SMALL = 32  # groups of up to so many fingerprints are compared by shifting
LARGE = 4096  # groups of more fingerprints are split by further bits


def fingerprint(text: str, words_each: int) -> int:
    """SimHash of the shingles of ``words_each`` words, repeats included, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words
    is one shingle; one without words has the fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(words_each, len(words))
    shingles = map(b" ".join, zip(*(words[n:] for n in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, PIECE):
        bits = np.unpackbits(hashes[start : start + PIECE].view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def with_fingerprints(df: DataFrame, words_each: int = 3, name: str = "simhash") -> DataFrame:
    """``df`` with the fingerprint (long) of each whole text; null is the empty text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        return [pa.array([fingerprint(text or "", words_each) for text in texts], pa.int64())]

    return with_columns(df, [T.StructField(name, T.LongType())], compute)


class Group(NamedTuple):
    """Bits of one pigeonhole group (0 is the lowest) and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """The bits to agree on, for each choice of ``threshold`` bits left out."""
        return [
            sum(1 << bit for bit in self.bits if bit not in out)
            for out in combinations(self.bits, self.threshold)
        ]


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many have both set.

    Each task sums its own rows into one matrix of 64 x 64; the sums over tasks are made by Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = unpacked(batch.column(0).to_numpy()).astype(np.float32)
            both += bits.T @ bits
            total += len(bits)
        counts = np.append(both.ravel(), total).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["i", "n"])

    rows = prints.mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for row in rows:
        counts[row["i"]] = row["n"]
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def unpacked(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value, the lowest bit first."""
    as_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def plan_groups(total: int, both: np.ndarray, distance: int) -> list[Group]:
    """Groups and thresholds with the least predicted work among all that find every pair."""
    total = max(total, 1)
    share = np.diag(both) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)  # chance that a bit differs between two fingerprints
    plans = []
    for count in range(1, distance + 2):
        groups = correlated_groups(related, count)
        # cost[i][t]: keys sent, and pairs that meet, if group i has threshold t.
        cost = []
        for bits in groups:
            within = np.zeros(distance + 2)
            within[0] = 1
            for bit in bits:
                within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
                within[0] *= 1 - differ[bit]
            near = np.cumsum(within)
            ways = [comb(len(bits), t) for t in range(distance + 1)]
            cost.append([0.0, *(w * total * KEY_COST + total**2 / 2 * near[t] for t, w in enumerate(ways))])
        # best[s]: least cost of the groups so far whose thresholds plus one sum to s.
        best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for own in cost:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for done, (spent, chosen) in best.items():
                for plus_one in range(distance + 2 - done):
                    option = (spent + own[plus_one], (*chosen, plus_one))
                    if done + plus_one not in step or option < step[done + plus_one]:
                        step[done + plus_one] = option
            best = step
        spent, chosen = best[distance + 1]
        plans.append((spent, [Group(tuple(b), t - 1) for b, t in zip(groups, chosen, strict=True) if t]))
    return min(plans, key=lambda plan: plan[0])[1]


def correlated_groups(related: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` groups of nearly equal size, related bits together."""
    left, groups = set(range(BITS)), []
    for n in range(count):
        size = -(-len(left) // (count - n))
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda bit: (related[bit, group].sum(), -bit))
            group.append(nearest)
            left.remove(nearest)
        groups.append(sorted(group))
    return groups


def finer_masks(mask: int, distance: int) -> list[int]:
    """Masks of more bits: two values that agree on ``mask`` and differ in up to ``distance`` bits
    agree on one of them at least."""
    left = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in left[n :: distance + 1]) for n in range(distance + 1)]


def meeting_keys(prints: DataFrame, distance: int, large: int = LARGE) -> DataFrame:
    """Rows (``mask``, ``key``, ``value``) in which all fingerprints within ``distance`` bits meet.

    No key has more than ``large`` fingerprints (or 2 to the power of ``distance``, if that is
    more): those of a larger one get keys of finer masks instead.
    """
    spark, value = prints.sparkSession, F.col(prints.columns[0])
    groups = plan_groups(*bit_statistics(prints), distance)
    masks = {mask for group in groups for mask in group.masks()}
    key = F.explode(F.array(*(F.struct(F.lit(signed(m)).alias("mask"), value.bitwiseAND(F.lit(signed(m))).alias("key")) for m in sorted(masks))))
    sent = prints.select(value.alias("value"), key.alias("at")).select("at.mask", "at.key", "value")
    done = []
    while True:
        sizes = sent.groupBy("mask", "key").agg(F.count("*").alias("n"))
        crowded = materialize(sizes.where(F.col("n") > max(large, 1 << distance)).select("mask", "key"))
        wide = [row["mask"] for row in crowded.select("mask").distinct().collect()]
        if not wide:
            return reduce(DataFrame.unionByName, done, sent)
        # At most one key for each ``large`` rows is crowded, so these tables are small.
        crowded = F.broadcast(crowded)
        done.append(sent.join(crowded, ["mask", "key"], "left_anti"))
        pairs = [(mask, signed(finer)) for mask in wide for finer in finer_masks(mask % (1 << BITS), distance)]
        finer = F.broadcast(spark.createDataFrame(pairs, "mask long, finer long"))
        split = sent.join(crowded, ["mask", "key"], "left_semi").join(finer, "mask")
        sent = materialize(
            split.select(F.col("finer").alias("mask"), F.col("value").bitwiseAND(F.col("finer")).alias("key"), "value").distinct()
        )


def near_pairs(prints: DataFrame, distance: int = 3, large: int = LARGE) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints within ``distance`` bits.

    ``prints`` has one column of different fingerprints. Fingerprints that meet at a key are linked
    pair by pair while they are few, and else by a spanning forest, so the links grow with the
    fingerprints and not with the square of a group.
    """
    dealt = meeting_keys(prints, distance, large).repartition("mask", "key").sortWithinPartitions("mask", "key", "value")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, key, value in whole_groups(batches):
            new = np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))
            starts = np.append(np.flatnonzero(new), len(value))
            sizes = np.diff(starts)
            a, b = [], []
            for start, size in zip(starts[:-1][sizes > SMALL], sizes[sizes > SMALL], strict=True):
                x, y = spanning_links(value[start : start + size], distance)
                a.append(x)
                b.append(y)
            small = np.repeat(sizes <= SMALL, sizes)
            group, rest = np.repeat(np.arange(len(sizes)), sizes)[small], value[small]
            for shift in range(1, SMALL):
                same = np.flatnonzero(group[shift:] == group[:-shift])
                if not len(same):
                    break
                x, y = rest[same], rest[same + shift]
                near = np.bitwise_count((x ^ y).view(np.uint64)) <= distance
                a.append(x[near])
                b.append(y[near])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted (mask, key, value) columns, cut only where the key changes."""
    kept: list[np.ndarray] | None = None
    for batch in batches:
        columns = [batch.column(n).to_numpy() for n in range(3)]
        if kept is not None:
            columns = [np.concatenate(pair) for pair in zip(kept, columns, strict=True)]
        mask, key = columns[:2]
        last = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield tuple(column[:cut] for column in columns)
        kept = [column[cut:] for column in columns]
    if kept is not None and len(kept[0]):
        yield tuple(kept)


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``distance`` bits of each other, at most one a value."""
    left, a, b = values.view(np.uint64), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = np.bitwise_count(left ^ value) <= distance
            found = left[near]
            if len(found):
                queue += list(found)
                left = left[~near]
                a.append(np.full(len(found), value))
                b.append(found)
    empty = np.zeros(0, np.int64)
    return (np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)) if a else (empty, empty)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def near_duplicates(docs: DataFrame, words_each: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and component of each document.

    ``component_id`` is the smallest doc_id that links of up to ``distance`` bits reach. Repeated
    rows stay; a document without words has the fingerprint zero and is linked like any other.
    """
    prints = materialize(with_fingerprints(docs.select("doc_id", "text"), words_each).drop("text"))
    # Copies share a fingerprint: from here on one row stands for all of them.
    different = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_pairs(different.select("simhash"), distance))
    # Only linked fingerprints have a root; the smallest doc_id of each component names it.
    linked = different.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "root").select("simhash", "component_id")
    classes = different.join(named, "simhash", "left").select(
        "simhash", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(classes, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
