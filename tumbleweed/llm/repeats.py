"""Repeated byte strings: remove every byte that a long string found elsewhere covers.

A repeated string of ``length`` bytes starts at two places at least. All strings of that length are
first split by their smallest hash of ``GRAM`` bytes, which depends on the string alone, so equal
strings fall into one group. Neighbouring strings share their smallest hash most of the time; such
a run of starts, with the text it covers, is one row. Runs with equal text repeat as a whole and
need no further look. Where a group holds different texts, some of their strings may still be equal
(a shared passage inside different surroundings): these texts are laid out in one sequence for each
task, sorted by suffix, and searched through the Burrows-Wheeler transform. The search extends
intervals backwards, breadth first, so common prefixes come out by increasing length. It stops at
``length``: positions not yet told apart by then start repeated strings.

Groups with very many different texts (the edges of a passage that a large part of the corpus
shares) are not laid out in one task: their strings are counted one by one by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize

LENGTH = 400
GRAM = 200
PIECE = 1 << 20  # starts handled at once
TASK_BYTES = 4 << 20  # text compared in one task
SORT_BYTES = 1 << 17  # text sorted at once, by whole groups: small enough for a processor's cache
SEPARATOR = b"\xff"  # never occurs in UTF-8
MARK = b"\xfe%06x"  # nor does the first byte of this
WIDE_GROUP = 4000  # more different texts than this are compared string by string

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
RUN_SCHEMA = "doc_id long, text_hash long, start long, stop long, least long, d1 long, d2 long"


def gram_hashes(data: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position: a polynomial from running sums, mixed."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * inverses[: len(data) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for the hashes of ``size`` bytes."""
    ones = np.ones((2, size), np.uint64)
    ones[0, 1:], ones[1, 1:] = MULTIPLIER, INVERSE
    powers, inverses = np.cumprod(ones, axis=1)
    return powers, inverses


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


class RunFinder:
    """Finds the runs of texts that are laid out one after another in a buffer."""

    def __init__(self, length: int):
        self.length, self.size = length, 0
        self.grow(PIECE + 4 * length)

    def grow(self, size: int) -> None:
        if size > self.size:
            self.size = size
            self.powers, self.inverses = powers_up_to(size)

    def runs(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        """(text number, start and stop within the buffer, least hash, digest).

        ``ends`` are the ends of the texts in the buffer.
        """
        self.grow(len(data) + 1)
        if len(data) < self.length:
            return
        hashes = gram_hashes(data, self.powers, self.inverses)
        # The place of a hash in its lower bits: equal hashes count from the left.
        places = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << self.size.bit_length()) - 1)
        anchors = sliding_least(hashes & ~low | places, self.length - GRAM + 1) & low
        anchors = anchors.astype(np.int64)
        text = np.searchsorted(ends, np.arange(len(anchors)), side="right")
        valid = np.arange(len(anchors)) + self.length <= ends[text]
        new = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
        starts = np.flatnonzero(np.append(True, new))
        stops = np.append(starts[1:], len(anchors)) - 1 + self.length
        view = memoryview(np.ascontiguousarray(data))
        good = valid[starts]
        columns = (text[starts], starts, stops, hashes[anchors[starts]].view(np.int64))
        for n, a, b, value in zip(*(c[good].tolist() for c in columns), strict=True):
            yield n, a, b, value, xxhash.xxh3_128_digest(view[a:b])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, and the offsets of its texts in them."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text, in pieces of bounded size whatever the length of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(length)
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            ids, hashes = (batch.column(name).to_pylist() for name in ("doc_id", "text_hash"))
            first = 0
            while first < len(ids):
                # As many texts as fit a piece; a longer one alone, in overlapping pieces.
                last = max(int(np.searchsorted(bounds, bounds[first] + PIECE, side="right")) - 1, first + 1)
                rows = []
                for left in range(int(bounds[first]), int(bounds[last]), PIECE):
                    right = min(left + PIECE + length - 1, int(bounds[last]))
                    ends = np.minimum(bounds[first + 1 : last + 1], right) - left
                    for n, a, b, value, digest in finder.runs(data[left:right], ends):
                        shift = left - int(bounds[first + n])
                        rows.append((ids[first + n], hashes[first + n], a + shift, b + shift, value, digest))
                if rows:
                    columns = list(zip(*rows, strict=True))
                    digests = np.frombuffer(b"".join(columns[5]), "<i8").reshape(-1, 2)
                    numbers = [*columns[:5], digests[:, 0].copy(), digests[:, 1].copy()]
                    arrays = [pa.array(column, pa.int64()) for column in numbers]
                    yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in RUN_SCHEMA.split(", ")])
                first = last

    return texts.select("doc_id", "text_hash", "text").mapInArrow(run, RUN_SCHEMA)


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions of ``data`` sorted by the ``depth`` bytes from there.

    Ranks by a short prefix, put side by side, are the key for a longer one; as many ranks as fit
    64 bits are joined at once. The last ranks by fewer than ``depth`` bytes are returned too, with
    their number of bytes.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for n in range(8):
        key = (key << np.uint64(8)) | padded[n : n + size]
    known, joined = 8, max(2, 63 // (size + 1).bit_length())
    shorter, shared = data, 1
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if known >= depth or rank[order[-1]] == size - 1:
            return order, shorter, shared
        shorter, shared = rank, known
        key = rank.copy()
        for n in range(1, joined):
            key *= size + 1
            key[: max(size - n * known, 0)] += rank[n * known :] + 1
        known *= joined


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``data``: whether the ``length`` bytes from there start elsewhere too.

    ``apart[i]`` tells that the i-th suffix differs from the one before it within ``length`` bytes.
    Intervals of suffixes with a common prefix are extended by the byte before them; the extended
    interval ends where suffixes differ after one byte more. Each boundary is met first at its own
    common-prefix length, so it is searched from there only once. The first intervals are those of
    the prefixes that sorting has told apart already.
    """
    size = len(data)
    if not size:
        return np.zeros(0, bool)
    order, prefixes, shared = suffix_order(data, length)
    before = data[order - 1]  # the Burrows-Wheeler transform
    # Where each suffix goes when its preceding byte is put in front.
    target = np.empty(size, np.int64)
    target[np.argsort(before, kind="stable")] = np.arange(size)
    prefixes = prefixes[order]
    apart = np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
    edges = np.flatnonzero(apart)
    lows, highs = edges[:-1], edges[1:]
    for _ in range(length - shared):
        if not len(lows):
            break
        sizes = highs - lows
        owner = np.repeat(np.arange(len(lows)), sizes)
        places = np.arange(len(owner)) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        # The suffixes of an interval with one preceding byte stay neighbours when it is put first.
        key = owner * 256 + before[places]
        rank = np.argsort(key)
        key, moved = key[rank], target[places][rank]
        edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lows, highs = np.minimum.reduceat(moved, edges), np.maximum.reduceat(moved, edges) + 1
        fresh = ~apart[highs] | ~apart[lows]
        apart[highs] = apart[lows] = True
        lows, highs = lows[fresh], highs[fresh]
    repeated = np.zeros(size, bool)
    repeated[order] = ~(apart[:-1] & apart[1:])
    return repeated


def ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def fold_anchors(contexts: list[bytes], leasts: list[int]) -> list[bytes]:
    """The texts with a short mark in place of the ``GRAM`` bytes that gave their smallest hash.

    Every string of a run holds these bytes whole. Equal bytes get equal marks, so strings are equal
    after this if and only if they were before, and there is less to sort and to search.
    """
    data = np.frombuffer(b"".join(contexts), np.uint8)
    hashes = gram_hashes(data, *powers_up_to(len(data) + 1)).view(np.int64)
    marks: dict[bytes, bytes] = {}
    folded, at = [], 0
    for context, least in zip(contexts, leasts, strict=True):
        # The first place with this hash: equal hashes count from the left.
        place = int(np.argmax(hashes[at : at + len(context) - GRAM + 1] == least))
        anchor = context[place : place + GRAM]
        mark = marks.setdefault(anchor, MARK % len(marks))
        folded.append(context[:place] + mark + context[place + GRAM :])
        at += len(context)
    return folded


PLACE_SCHEMA = "doc_id long, text_hash long, start long, stop long"


def compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Covered stretches of the texts that occur once, found among all texts of a group.

    ``contexts`` are sorted by group within each partition.
    """

    def compare(rows: list[dict]) -> list[tuple]:
        folded = fold_anchors([row["context"] for row in rows], [row["least"] for row in rows])
        data = np.frombuffer(SEPARATOR.join(folded) + SEPARATOR, np.uint8)
        repeated, at, found = repeated_starts(data, length - GRAM + len(MARK % 0)), 0, []
        for row, text in zip(rows, folded, strict=True):
            if row["n"] == 1:
                for a, b in ranges(repeated[at : at + len(row["context"]) - length + 1]):
                    found.append((row["doc_id"], row["text_hash"], row["start"] + a, row["start"] + b - 1 + length))
            at += len(text) + 1
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in chain(batches, [None]):
            found = []
            for row in batch.to_pylist() if batch is not None else [None]:
                if row is None or (size > SORT_BYTES and row["least"] != rows[-1]["least"]):
                    found += compare(rows) if rows else []
                    rows, size = [], 0
                if row is not None:
                    rows.append(row)
                    size += len(row["context"])
            if found:
                arrays = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_hash", "start", "stop"])

    return contexts.mapInArrow(run, PLACE_SCHEMA)


def compare_strings(contexts: DataFrame, length: int) -> DataFrame:
    """The same for groups of very many texts: every string is counted by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["doc_id", "text_hash", "start", "n", "context"]).to_pylist():
                view, count = memoryview(row["context"]), len(row["context"]) - length + 1
                digests = b"".join(xxhash.xxh3_128_digest(view[n : n + length]) for n in range(count))
                both = np.frombuffer(digests, "<i8").reshape(-1, 2)
                columns = [np.full(count, row["doc_id"] or 0), np.full(count, row["text_hash"]), row["start"] + np.arange(count), both[:, 0].copy(), both[:, 1].copy(), np.full(count, row["n"])]
                arrays = [pa.array(c) for c in columns]
                if row["doc_id"] is None:
                    arrays[0] = pa.nulls(count, pa.int64())
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_hash", "start", "d1", "d2", "n"])

    strings = materialize(contexts.mapInArrow(run, "doc_id long, text_hash long, start long, d1 long, d2 long, n long"))
    again = strings.groupBy("d1", "d2").agg(F.sum("n").alias("total")).where("total > 1")
    return strings.where("n = 1").join(again, ["d1", "d2"], "left_semi").select("doc_id", "text_hash", "start", (F.col("start") + length).alias("stop"))


def cut_contexts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the runs that must be compared, from the texts that hold them."""
    at = wanted.select("at.*", "least", "n", "wide").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "stop", "least", "n", "wide")).alias("runs")
    )
    same = texts["doc_id"].eqNullSafe(at["doc_id"]) & (texts["text_hash"] == at["text_hash"])
    # Encoded before the join, so once for each text and not for each of its runs.
    data = texts.dropDuplicates(["doc_id", "text_hash"]).withColumn("data", F.encode("text", "UTF-8")).drop("text")
    rows = data.alias("t").join(at, same).select("t.*", F.explode("runs").alias("run"))
    start, size = F.col("run.start").cast("int") + 1, (F.col("run.stop") - F.col("run.start")).cast("int")
    return rows.select("doc_id", "text_hash", "run.*", F.substring("data", start, size).alias("context"))


def repeated_places(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Stretches covered by repeated strings, and the texts that can have any."""
    runs = materialize(find_runs(texts, length))
    first = F.min(F.struct("doc_id", "text_hash", "start", "stop")).alias("at")
    same = runs.groupBy("least", "d1", "d2").agg(F.count("*").alias("n"), first)
    groups = same.groupBy("least").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
    marked = materialize(same.join(groups.where("total > 1").select("least", "kinds"), "least"))

    whole = runs.join(marked.where("n > 1").select("least", "d1", "d2"), ["least", "d1", "d2"], "left_semi")
    whole = materialize(whole.select("doc_id", "text_hash", "start", "stop"))
    wanted = marked.where("kinds > 1").withColumn("wide", F.col("kinds") > WIDE_GROUP)
    keys = whole.select("doc_id", "text_hash").union(wanted.select("at.doc_id", "at.text_hash")).distinct()
    holds = texts["doc_id"].eqNullSafe(keys["doc_id"]) & (texts["text_hash"] == keys["text_hash"])
    holders = materialize(texts.join(keys, holds, "left_semi"))

    contexts = materialize(cut_contexts(holders, wanted))
    usual = contexts.where("not wide")
    size = usual.agg(F.sum(F.length("context"))).first()[0] or 0
    parts = int(size // TASK_BYTES) + 1
    dealt = usual.repartition(max(parts, min(8, size >> 16), 1), "least").sortWithinPartitions("least")
    found = compare_contexts(dealt, length).unionByName(compare_strings(contexts.where("wide"), length))
    return whole.unionByName(found), holders


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What stays of each document when bytes covered by repeated strings go.

    A string repeats if it starts at another place of the same or any other document. Matches never
    cross documents and are judged on the input. Null texts are empty; repeated rows repeat.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    places, holders = repeated_places(texts, length)
    spans = places.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    same = holders["doc_id"].eqNullSafe(spans["doc_id"]) & (holders["text_hash"] == spans["text_hash"])
    cut = holders.dropDuplicates(["doc_id", "text_hash"]).alias("t").join(spans, same).select("t.*", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, spans in zip(*(batch.column(n).to_pylist() for n in range(4)), strict=True):
                data = text.encode()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["stop"] for s in spans], -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
                rows.append((doc_id, text_hash, int(covered.sum()), len(ranges(covered)), hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            arrays = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_hash", "removed", "spans", "sha"])

    removed = cut.mapInArrow(run, "doc_id long, text_hash long, removed long, spans long, sha string")
    whole = materialize(
        texts.select("doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    )
    matched = whole["doc_id"].eqNullSafe(removed["doc_id"]) & (whole["text_hash"] == removed["text_hash"])
    return whole.join(removed, matched, "left").select(
        whole["doc_id"],
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "whole").alias("kept_sha256"),
        (F.col("n_bytes") - F.coalesce("removed", F.lit(0))).alias("n_kept"),
    )
