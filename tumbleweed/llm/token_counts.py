"""Exact token counts of whole texts, from a tokenizer compiled into a transducer.

The tokenizer (BPE with word ends, after lower-casing and splitting) is compiled into a
deterministic transducer whose transitions carry how many tokens they emit (see ``merges``). White
space brings every state back to the start, so what a chunk of text does to any state has a small
description: the text before its first white space, the tokens counted between its first and last
white space, and the text after the last. Such descriptions compose associatively. Within a task, a
text is counted in chunks whose maps are combined pair by pair; the pieces of a very long text are
dealt to tasks, and their maps meet again by text and order.

Counts equal those of the tokenizers library without begin or end tokens. Strings of special
tokens inside a text count as one token each (they hold no white space). A null or empty text has
none. Text without any white space is one word, which one task counts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.llm.arrow import texts_of, with_columns
from tumbleweed.llm.merges import CountTransducer, Merges
from tumbleweed.session import materialize

CHUNK = 1 << 16
PIECE = 1 << 20  # characters; texts that are longer are counted by several tasks
MAX_WORDS = 1_000_000
REMEMBERED = 100  # characters; longer words are hardly met again
WORD_END = 0x1000  # added to the last symbol of a word; byte symbols lie below
# Python also splits at the separators U+001C to U+001F, which Unicode doesn't call white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


class ChunkMap(NamedTuple):
    """What a chunk adds to any state: ``head`` continues the word before it, ``tail`` is open.

    A chunk without white space is all ``head``, and its ``tail`` is None.
    """

    head: str
    count: int
    tail: str | None


class Counter(dict):
    """Counts the tokens of texts. As a dict: the count of each word met."""

    def __init__(self, definition: bytes):
        parsed = json.loads(definition)
        symbols = byte_symbols()
        self.symbols = {value: symbol for value, symbol in enumerate(symbols)}
        split = next(
            step for step in parsed["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"
        )
        self.split = regex.compile(split["pattern"]["Regex"])
        suffix = parsed["model"]["end_of_word_suffix"]

        def own(token: str) -> str:
            word = token.removesuffix(suffix)
            return word if word == token else word[:-1] + chr(ord(word[-1]) + WORD_END)

        merges = {(own(a), own(b)): n for n, (a, b) in enumerate(parsed["model"]["merges"])}
        rules = Merges({a + b for a, b in merges}, lambda a, b: merges.get((a, b)))
        self.transducer = CountTransducer(rules)
        special = [re.escape(token["content"]) for token in parsed["added_tokens"]]
        self.special = re.compile("|".join(special))
        self.special_starts = "<|" if all(s["content"][:2] == "<|" for s in parsed["added_tokens"]) else ""

    def __missing__(self, word: str) -> int:
        total = self.count_word(word)
        if len(word) <= REMEMBERED:
            self[word] = total
        return total

    def count_word(self, word: str) -> int:
        if self.special_starts in word and self.special.search(word):
            parts = self.special.split(word)
            return len(parts) - 1 + sum(self[part] for part in parts if part)
        plain = word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")
        total = 0
        for part in self.split.findall(plain.lower()):
            text = "".join(map(self.symbols.__getitem__, part.encode()))
            total += self.transducer.count(text[:-1] + chr(ord(text[-1]) + WORD_END))
        return total

    def chunk_map(self, text: str) -> ChunkMap:
        if len(self) > MAX_WORDS:
            self.clear()
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        if not words:
            return ChunkMap("", 0, "") if text else ChunkMap("", 0, None)
        tail = words.pop() if not is_space(text[-1]) else ""
        if not words and not is_space(text[0]):
            return ChunkMap(tail, 0, None)
        head = words.pop(0) if not is_space(text[0]) else ""
        return ChunkMap(head, sum(map(self.__getitem__, filter(None, words))), tail)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        seam = left.tail + right.head
        return ChunkMap(left.head, left.count + (self[seam] if seam else 0) + right.count, right.tail)

    def text_map(self, text: str, chunk: int = CHUNK) -> ChunkMap:
        return self.composed([self.chunk_map(text[n : n + chunk]) for n in range(0, len(text), chunk)])

    def composed(self, maps: list[ChunkMap]) -> ChunkMap:
        """One map for consecutive ones, combined pair by pair."""
        while len(maps) > 1:
            pairs = zip(maps[::2], maps[1::2], strict=False)
            maps = [self.compose(a, b) for a, b in pairs] + maps[len(maps) & ~1 :]
        return maps[0] if maps else ChunkMap("", 0, "")

    def total(self, whole: ChunkMap) -> int:
        """The number of tokens of a text that has this map."""
        return whole.count + sum(self[word] for word in (whole.head, whole.tail) if word)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """The number of tokens of a whole text."""
        return self.total(self.text_map(text, chunk))


def is_space(character: str) -> bool:
    return character.isspace() and not SEPARATORS.match(character)


def byte_symbols() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (n for n in range(256) if n not in visible)
    rest = {n: chr(256 + k) for k, n in enumerate(hidden)}
    return [rest.get(n) or chr(n) for n in range(256)]


@lru_cache(maxsize=2)
def counter(definition: bytes) -> Counter:
    """One counter for each tokenizer and Python worker, so that later tasks find its words."""
    return Counter(definition)


def count_tokens(
    df: DataFrame, definition: bytes, text: str = "text", count: str = "n_tokens", drop_text: bool = False
) -> DataFrame:
    """``df`` with the number of tokens (long) of each whole text, and without it if ``drop_text``."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = counter(shared.value)
        return [pa.array([counts.count(value) for value in texts_of(batch, text)], pa.int64())]

    return with_columns(df, [T.StructField(count, T.LongType())], compute, (text,) if drop_text else ())


def count_long_texts(texts: DataFrame, definition: bytes, text: str = "text", piece: int = PIECE) -> DataFrame:
    """``digest`` (SHA-256) and ``n_tokens`` of each different text, counted in pieces by many tasks."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, whole in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for number, start in enumerate(range(0, len(whole), piece)):
                    row = {"digest": digest, "number": number, "piece": whole[start : start + piece]}
                    yield pa.RecordBatch.from_pylist([row], PIECES)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                own = counts.text_map(row.pop("piece"))
                yield pa.RecordBatch.from_pylist([row | own._asdict()], MAPS)

    def combine(group: pa.Table) -> pa.Table:
        counts, rows = counter(shared.value), group.sort_by("number").to_pylist()
        whole = counts.composed([ChunkMap(row["head"], row["count"], row["tail"]) for row in rows])
        return pa.table({"digest": [rows[0]["digest"]], "n_tokens": [counts.total(whole)]})

    pieces = texts.select(F.sha2(text, 256).alias("digest"), text).mapInArrow(cut, "digest string, number int, piece string")
    # Copies of a text are counted once. Partitions whose number is given are not merged again.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    dealt = pieces.dropDuplicates(["digest", "number"]).repartition(tasks, "digest", "number")
    maps = dealt.mapInArrow(describe, "digest string, number int, head string, count long, tail string")
    return maps.groupBy("digest").applyInArrow(combine, "digest string, n_tokens long")


PIECES = pa.schema([("digest", pa.string()), ("number", pa.int32()), ("piece", pa.string())])
MAPS = pa.schema(
    [("digest", pa.string()), ("number", pa.int32()), ("head", pa.string()), ("count", pa.int64()), ("tail", pa.string())]
)


def document_lengths(docs: DataFrame, definition: bytes, limit: int = 2048, piece: int = PIECE) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it has more than ``limit`` tokens.

    Texts of more than ``piece`` characters are set aside in the one pass over all documents.
    """
    text = F.coalesce("text", F.lit(""))
    is_long = F.length(text) > piece
    rows = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.when(~is_long, text).alias("text"),
        F.when(is_long, text).alias("long_text"),
    )
    counted = count_tokens(rows, definition, count="short_tokens", drop_text=True)
    counted = materialize(counted.withColumn("digest", F.sha2("long_text", 256)))
    long = count_long_texts(counted.where("long_text is not null"), definition, "long_text", piece)
    columns = ["doc_id", "n_bytes", "n_tokens"]
    short = counted.where("digest is null").withColumnRenamed("short_tokens", "n_tokens").select(*columns)
    found = counted.select("doc_id", "n_bytes", "digest").join(long, "digest").select(*columns)
    return short.unionByName(found).withColumn("over_limit", F.col("n_tokens") > limit)
