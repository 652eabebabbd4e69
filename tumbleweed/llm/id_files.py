"""Token ids of a corpus as one long sequence in shard files, with Elias-Fano document boundaries.

A training run reads ids by position: document n lies between two boundaries of the concatenated
ids. The boundaries of a shard are an increasing sequence, so Elias-Fano coding keeps them in about
two bits a document plus the bits of the mean length, instead of 64, and still finds any of them
without decoding the others: the lower bits lie in an array of fixed width, the upper bits in a bit
string in which boundary i is the i-th one. The place of every 64th one is stored as well, so that
finding a boundary starts close to it.

Shards are rows of a parquet table, so that Spark commits them and any store can hold them. Columns:
``part`` and ``first_id`` (position of the shard's first id within its part), ``n_ids``, ``ids``
(little-endian, ``width`` bytes each), ``doc_ids``, and ``low``, ``high``, ``low_bits``, ``marks``
(boundaries).
Parts follow each other in the order of doc_id; ``part_starts`` gives their first positions.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tumbleweed.session import materialize

SHARD_IDS = 1 << 19  # a shard is closed when it has so many ids; a longer document has its own
TEXTS = 1000  # texts encoded at once, so that words they share are looked up once
PIECE = 8 << 20  # bytes of text encoded at once, or one longer text
CACHE_BYTES = 120 << 20  # memory for the ids of words already seen, in each Python worker
WORD_BYTES = 200  # memory of a remembered word besides its text and ids
MARKED = 64  # every so many boundaries, the place of one is stored
SHARD_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("low", T.BinaryType()),
        T.StructField("high", T.BinaryType()),
        T.StructField("low_bits", T.IntegerType()),
        T.StructField("marks", T.BinaryType()),
    ]
)


class EliasFano(NamedTuple):
    """An increasing sequence of integers: lower bits apart, upper bits in unary."""

    low_bits: int
    low: bytes
    high: bytes
    marks: bytes  # places of every ``MARKED``-th one of the upper bits, four bytes each

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits((values[:, None] >> shifts) & 1 != 0)
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, bool)
        high[ones] = True
        return cls(low_bits, low.tobytes(), np.packbits(high).tobytes(), ones[::MARKED].astype("<u4").tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``, without decoding the others."""
        index = np.asarray(index, np.int64)
        high = np.frombuffer(self.high, np.uint8)
        mark = np.frombuffer(self.marks, "<u4")[index // MARKED].astype(np.int64)
        at = mark >> 3
        # Ones still to pass, from the start of the mark's byte.
        rank = index % MARKED + np.bitwise_count(high[at] >> (8 - (mark & 7)).astype(np.uint8))
        while (further := rank >= np.bitwise_count(high[at])).any():
            rank = rank - np.where(further, np.bitwise_count(high[at]), 0)
            at = at + further
        bits = np.unpackbits(high[at][:, None], axis=1)
        within = (np.cumsum(bits, axis=1) <= rank[:, None]).sum(axis=1)
        upper = at * 8 + within - index
        places = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = np.frombuffer(self.low, np.uint8)
        lower = (low[places >> 3] >> (7 - (places & 7))) & 1 if self.low_bits else places
        return (upper << self.low_bits) + (lower.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


def byte_table(values: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``values``."""
    return np.isin(np.arange(256), list(values))


LETTERS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
MARKS = byte_table(b"\n.,;:!?*#$%&()\"")  # no apostrophe: some tokenizers keep "'s" with its word
ASCII_VISIBLE = byte_table(bytes(range(33, 127)))
# The first bytes of characters that are surely no white space; that of 0xC2 and 0xE1 to 0xE3 may be.
VISIBLE = ASCII_VISIBLE | byte_table(bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]))


def word_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether byte-level tokenizers always cut before it.

    They do before a single space that a visible character follows, between a letter and a mark, and
    between a line break that stands alone and a letter. So the text between two such cuts has the
    same ids wherever it stands.
    """
    starts = np.zeros(len(data), bool)
    starts[:-1] = (data[:-1] == ord(" ")) & VISIBLE[data[1:]]
    letters = LETTERS[data]
    starts[1:] |= letters[:-1] & MARKS[data[1:]]
    starts[2:] |= ASCII_VISIBLE[data[:-2]] & (data[1:-1] == ord("\n")) & letters[2:]
    return starts


class WordIds(dict):
    """Ids of whole texts, with those of each word remembered as bytes of unsigned 32-bit integers."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.used = 0

    def encode_all(self, texts: list[str]) -> list[bytes]:
        return self.encode_column(pa.array(texts, pa.large_string()))

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a column without nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, buffer = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        if len(texts) > 1 and bounds[-1] - bounds[0] > PIECE:
            half = len(texts) // 2
            return self.encode_column(texts[:half]) + self.encode_column(texts[half:])
        data, bounds = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        starts = np.append(word_starts(data), True)
        for content in self.special:  # found before any cut, so their texts stay whole
            for n in np.flatnonzero(pc.match_substring(texts, content)):
                starts[bounds[n] : bounds[n + 1]] = False
        starts[bounds] = True
        places = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
        coded = words.dictionary_encode()
        known = self.look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())

        # The ids of all words in their order, taken from those of the different ones.
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        index = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[index]))
        shifts = (np.cumsum(sizes) - sizes)[index] - ends[:-1]
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shifts, sizes[index]) + np.arange(ends[-1])]
        ends = ends[np.searchsorted(places, bounds)].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(ends)]

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word; new words are encoded and remembered."""
        if self.used > CACHE_BYTES:
            self.clear()
            self.used = 0
        new = [word for word in words if word not in self]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[word] = found = np.array(encoding.ids, "<u4").tobytes()
            self.used += WORD_BYTES + len(word) + len(found)
        return [self[word] for word in words]


@lru_cache(maxsize=2)
def word_ids(definition: bytes) -> WordIds:
    """One encoder for each tokenizer and Python worker, so that later tasks find its words."""
    return WordIds(definition)


def write_shards(docs: DataFrame, definition: bytes, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the shard table in doc_id order.

    Null texts are empty: they have the end id only. Rows with a null doc_id come first; rows that
    share a doc_id all stay, next to each other. Returns the written table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = 2 if max(Tokenizer.from_str(definition.decode()).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()

    def shard(part: int, first: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        lengths = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
        bounds = EliasFano.encode(np.cumsum(lengths))
        flat = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
        row = {
            "part": part, "first_id": first, "n_ids": len(flat), "width": width,
            "ids": flat.tobytes(), "doc_ids": keys,
            "low": bounds.low, "high": bounds.high, "low_bits": bounds.low_bits, "marks": bounds.marks,
        }
        return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's tasks use every core already; more threads in each cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, part = word_ids(shared.value), TaskContext.get().partitionId()
        first = size = 0
        keys: list = []
        ids: list[bytes] = []
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                found = encoder.encode_column(pc.fill_null(batch.column("text"), ""))
                for key, own in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                    keys.append(key)
                    ids.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= SHARD_IDS:
                        yield shard(part, first, keys, ids)
                        first, size, keys, ids = first + size, 0, [], []
        if keys:
            yield shard(part, first, keys, ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, SHARD_SCHEMA))


SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
        ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("low", pa.binary()),
        ("high", pa.binary()), ("low_bits", pa.int32()), ("marks", pa.binary()),
    ]
)


def part_starts(shards: DataFrame) -> dict[int, int]:
    """The position of each part's first id in the whole sequence: one number for each partition
    that wrote shards, whatever the number of documents."""
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in sizes:
        starts[row["part"]] = total
        total += row["n"]
    return starts


def read_documents(shards: DataFrame) -> DataFrame:
    """Position, length and checksum of each document's ids, read from the shard table.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    starts = part_starts(shards)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # this worker may have written shards before
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row] for name in batch.schema.names}
                keys = x["doc_ids"].values
                ids = np.frombuffer(x["ids"].as_buffer(), f"<u{x['width'].as_py()}").astype("<u4")
                coded = EliasFano(*(x[name].as_py() for name in EliasFano._fields))
                bounds = np.concatenate([[0], coded.select(np.arange(len(keys)))])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                first = starts[x["part"].as_py()] + x["first_id"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(bounds[:-1] + first), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.mapInArrow(read, schema)


def encode_corpus(docs: DataFrame, definition: bytes, end_id: int = 2) -> DataFrame:
    """Write the ids of every document to shards and return what reading them back gives."""
    return read_documents(write_shards(docs, definition, end_id))
