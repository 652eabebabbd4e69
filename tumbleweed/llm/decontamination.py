"""Benchmark passages in training texts, also edited ones.

All runs of three words of the test items are seeds, also frequent ones: a leaked item can be
everywhere. A text that holds a seed is aligned with the item around it (Smith-Waterman on words),
so copies with changed, missing or added words still score high, while texts that merely share a
phrase score low. Most chance hits need no alignment: a passage that lacks too many of the item's
words can't score enough in any order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.llm.arrow import texts_of, with_columns

SEED_WORDS = 3  # from 11 words on, any copy that scores enough keeps a run of three
LEAST_SCORE = 0.6  # of the item's own score; a fifth of the words changed leaves 0.6
BLOCK_ITEMS = 20_000  # test items looked for in one pass over the texts

# Letters A-Z in lower case and ASCII punctuation as space, so that neither hides a copy.
PLAIN = bytes(
    n + 32 if 65 <= n <= 90 else n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
)

LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("first_word", T.IntegerType()),
        T.StructField("last_word", T.IntegerType()),
    ]
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(PLAIN).split()


class Seeds(NamedTuple):
    """Test items, for each seed its items and its places in them, and how many words seeds have."""

    items: dict[int, list[bytes]]
    index: dict[tuple[bytes, ...], list[tuple[int, int]]]
    lengths: list[int]


def seeds_of(items: dict[int, list[bytes]]) -> Seeds:
    index: dict = defaultdict(list)
    for item, words in items.items():
        for start in range(max(1, len(words) - SEED_WORDS + 1)):
            index[tuple(words[start : start + SEED_WORDS])].append((item, start))
    return Seeds(items, dict(index), sorted(set(map(len, index))))


def align(item: list[bytes], passage: list[bytes]) -> tuple[float, int, int]:
    """Best local alignment: its share of the item's own score, and its words in the passage.

    Equal words score 1; a changed, missing or added word costs 1.
    """
    places = np.arange(len(passage) + 1)
    numbers = {word: n for n, word in enumerate(dict.fromkeys(item))}
    text = np.array([numbers.get(word, -1) for word in passage])
    row, starts = np.zeros(len(places)), places.copy()
    best, first, last = 0.0, 0, 0
    for word in item:
        step = row[:-1] + np.where(text == numbers[word], 1.0, -1.0)
        above = row[1:] - 1
        new = np.concatenate([[0.0], np.maximum(np.maximum(step, above), 0)])
        begun = np.concatenate([[0], np.where(new[1:] == 0, places[1:], np.where(step >= above, starts[:-1], starts[1:]))])
        # Words that the passage adds: the best value to the left, less one for each word.
        reach = np.maximum.accumulate(new + places)
        origin = np.maximum.accumulate(np.where(new + places == reach, places, 0))
        row, starts = reach - places, begun[origin]
        row, starts = np.maximum(row, 0), np.where(row > 0, starts, places)
        at = int(row.argmax())
        if row[at] > best:
            best, first, last = float(row[at]), int(starts[at]), at
    return best / max(len(item), 1), first, last


def leaks_in(words: list[bytes], seeds: Seeds, least: float) -> list[dict]:
    """The best alignment of each item that the text holds a seed of, if it scores enough."""
    places: dict[int, set[int]] = defaultdict(set)  # item: where the text would start to copy it
    for length in seeds.lengths:
        grams = list(zip(*(words[n:] for n in range(length)), strict=False))
        if not seeds.index.keys().isdisjoint(grams):
            for at, gram in enumerate(grams):
                for item, start in seeds.index.get(gram, ()):
                    places[item].add(at - start)
    found = []
    for item, begins in places.items():
        own, done, best = seeds.items[item], -1, (0.0, 0, 0)
        slack = int((1 - least) * len(own)) + 2  # more words added or missing cost too much
        for begin in sorted(begins):
            if begin <= done:
                continue  # the last passage looked at reaches this place
            left = max(0, begin - slack)
            done = begin + slack
            passage = words[left : done + len(own) + slack]
            if sum(map(set(passage).__contains__, own)) / len(own) < least:
                continue
            score, first, last = align(own, passage)
            if score > best[0]:
                best = (score, left + first, left + last)
        if best[0] >= least:
            found.append({"item_id": item, "score": best[0], "first_word": best[1], "last_word": best[2]})
    return found


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE, name: str = "leaks"
) -> DataFrame:
    """``docs`` with an array of the test items that each whole text holds a copy of.

    Items are looked for in blocks of fixed size, each in one pass over the texts. Null or empty
    items match nothing; items of one or two words match wherever all of them stand.
    """
    added = []
    for number, items in enumerate(item_blocks(benchmark)):
        seeds = docs.sparkSession.sparkContext.broadcast(tuple(seeds_of(items)))
        added.append((f"{name} {number}", seeds))

    def search(seeds):
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            own = Seeds(*seeds.value)
            found = [leaks_in(words_of(text), own, least) for text in texts_of(batch, "text")]
            return [pa.array(found, pa.list_(LEAK_ARROW))]

        return compute

    for column, seeds in added:
        docs = with_columns(docs, [T.StructField(column, T.ArrayType(LEAK))], search(seeds))
    all_leaks = F.concat(F.array().cast(T.ArrayType(LEAK)), *(F.col(f"`{column}`") for column, _ in added))
    return docs.withColumn(name, all_leaks).drop(*(column for column, _ in added))


LEAK_ARROW = pa.struct(
    [("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]
)


def item_blocks(benchmark: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator()
    while block := {row["item_id"]: words_of(row["text"]) for row in islice(rows, BLOCK_ITEMS)}:
        yield {item: words for item, words in block.items() if words}


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and test item that it holds a copy of."""
    return (
        with_leaks(docs.select("doc_id", "text"), benchmark)
        .select("doc_id", F.explode("leaks").alias("leak"))
        .select("doc_id", "leak.*")
    )
