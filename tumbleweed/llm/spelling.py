"""Spelling variants: words of a corpus that differ from a much more frequent one by one letter.

Cut in half, two words that differ by one edit agree in one half. So a search matches either half of
a word exactly and extends across the other allowing one error. It runs over an FM-index of the
vocabulary, in which all words ending in a given string are one interval of suffix ranks; one index
of the words and one of the reversed words serve the two directions.

The vocabulary may be too large for one machine, so words are dealt to tasks by their halves: a word
meets all words that share either half, and tasks index a bounded number of words each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize

LETTER = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES = 10  # a form is so many times as frequent as its variant
INDEX_WORDS = 50_000  # indexed by one task, up to chance
END = 0  # symbol behind every word


class Index(NamedTuple):
    """An FM-index over distinct words that each end with ``END``.

    ``transform`` is the symbol before each suffix, in the order of the suffixes, and ``word`` the word
    that each suffix ends. ``steps`` holds symbol * size + rank of the transform, sorted: one search in
    it tells where the suffixes begin that have a symbol before those from some rank on.
    """

    steps: np.ndarray
    transform: np.ndarray
    word: np.ndarray
    size: int

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that have ``symbol`` before those of each interval, again as intervals."""
        first = symbol * self.size
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)

    def before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which symbols stand before the suffixes of each interval: (interval, symbol) pairs."""
        alphabet = np.unique(self.transform)
        width = high - low
        narrow, wide = np.flatnonzero(width <= len(alphabet)), np.flatnonzero(width > len(alphabet))
        interval, width = np.repeat(narrow, width[narrow]), width[narrow]
        within = np.arange(len(interval)) - np.repeat(np.cumsum(width) - width, width)
        base = int(alphabet[-1]) + 1
        pairs = np.unique(interval * base + self.transform[low[interval] + within])
        every = np.repeat(wide, len(alphabet)) * base + np.tile(alphabet, len(wide))
        pairs = np.concatenate([pairs, every])
        pairs = pairs[pairs % base != END]
        return pairs // base, pairs % base


def symbols_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, each followed by ``END``, and where each word starts."""
    symbols = np.frombuffer("".join(word + chr(END) for word in words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(word) + 1 for word in words])
    return symbols.astype(np.int64), np.cumsum(lengths) - lengths


def build_index(words: list[str]) -> Index:
    """Index of distinct words."""
    symbols, starts = symbols_of(words)
    size = len(symbols)
    lengths = np.diff(np.append(starts, size))
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(starts + lengths, lengths) - np.arange(size)  # symbols up to the word's end
    # Suffixes are ranked by their first symbol, then by twice as many each time. Equal ones stay in
    # the order of their words, as the intervals need it.
    rank, span = symbols, 1
    while span < lengths.max():
        further = np.where(left > span, np.roll(rank, -span) + 1, 0)
        _, rank = np.unique(rank * (max(size, rank.max()) + 2) + further, return_inverse=True)
        span *= 2
    order = np.argsort(rank, kind="stable")
    before = np.roll(symbols, 1)  # every word follows the END of another
    transform = before[order]
    return Index(np.sort(transform * size + np.arange(size)), transform, word[order], size)


def near_words(index: Index, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, indexed word) that end in the same ``exact`` symbols and differ by one edit before.

    All words advance together, from their ends. A search is a word, how many of its symbols are
    still to come, and the interval of the suffixes that fit so far.
    """
    symbols, starts = symbols_of(words)
    lengths = np.array([len(word) for word in words])

    def advance(search: np.ndarray) -> np.ndarray:
        """Match each search's next symbol; those that fit nowhere end."""
        word, left, low, high = search
        low, high = index.extend(symbols[starts[word] + left - 1], low, high)
        return np.stack([word, left - 1, low, high])[:, high > low]

    # The suffixes that consist of END alone come first, one for each indexed word.
    n_indexed = int((index.transform == END).sum())
    same = np.stack([np.arange(len(words)), lengths, np.zeros_like(lengths), np.full_like(lengths, n_indexed)])
    while (begun := lengths[same[0]] - same[1] < exact[same[0]]).any():
        same = np.hstack([same[:, ~begun], advance(same[:, begun])])

    changed = np.empty((4, 0), np.int64)  # searches that have had their error
    found = []
    while same.shape[1] or changed.shape[1]:
        done = changed[:, changed[1] == 0]
        low, high = index.extend(np.full(done.shape[1], END), done[2], done[3])
        whole = high > low  # the word begins here, so it ends the search
        found.append(np.stack([done[0][whole], index.word[index.steps[low[whole]] % index.size]]))
        changed = advance(changed[:, changed[1] > 0])

        at, symbol = index.before(same[2], same[3])
        word, left, low, high = same[:, at]
        low, high = index.extend(symbol, low, high)
        inserted = np.stack([word, left, low, high])
        replaced = np.stack([word, left - 1, low, high])
        replaced = replaced[:, (left > 0) & (symbol != symbols[starts[word] + left - 1])]
        same = same[:, same[1] > 0]
        deleted = same - np.array([[0], [1], [0], [0]])
        changed = np.hstack([changed, inserted, replaced, deleted])
        same = advance(same)
    pairs = np.unique(np.hstack(found), axis=1) if found else np.empty((2, 0), np.int64)
    return pairs[0], pairs[1]


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Every maximal run of at least ``least`` letters in the whole texts, as ``doc_id`` and ``word``
    with A to Z in lower case. Null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least},}}"), F.lit(0)))
    small = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", runs.alias("word")).withColumn("word", small)


def dealt(vocabulary: DataFrame) -> DataFrame:
    """Words dealt to groups so that near words share one, as ``backward``, ``part``, ``word``, ``n``
    and ``exact``: how many symbols at its end a word is searched by, null where it is indexed.

    Forward words are searched by their second half and reversed ones by their first. A word is indexed
    under the halves that words of its length, one less or one more are searched by. Halves that more
    than ``INDEX_WORDS`` words share are indexed in several parts, and searched in each.
    """
    both = vocabulary.select(
        "n", F.explode(F.create_map(F.lit(False), "word", F.lit(True), F.reverse("word"))).alias("backward", "word")
    )

    def half(length: Column) -> Column:
        return F.when(F.col("backward"), F.floor(length / 2)).otherwise(F.ceil(length / 2)).cast("int")

    length = F.length("word")
    ending = F.xxhash64("backward", F.expr("right(word, half)")).alias("ending")
    halves = F.array_distinct(F.array(half(length - 1), half(length), half(length + 1)))
    indexed = both.withColumn("half", F.explode(halves)).select("backward", "word", "n", ending)
    searched = both.withColumn("half", half(length)).select("backward", "word", "n", "half", ending)

    words = vocabulary.count()
    parts = max(-(-4 * words // INDEX_WORDS), 1)
    crowded = indexed.groupBy("ending").count().where(F.col("count") > INDEX_WORDS)
    blocks = crowded.select("ending", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("blocks"))

    def part(block: Column) -> Column:
        return F.pmod(F.xxhash64("ending", block), F.lit(parts)).cast("int").alias("part")

    several = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), several).cast("int")
    every = F.explode(F.sequence(F.lit(0), several - 1)).alias("block")
    kept = indexed.join(blocks, "ending", "left").select(
        "backward", part(own), "word", "n", F.lit(None).cast("int").alias("exact")
    )
    asked = searched.join(blocks, "ending", "left").select("*", every)
    return kept.unionByName(asked.select("backward", part(F.col("block")), "word", "n", F.col("half").alias("exact")))


def search_group(table: pa.Table) -> pa.Table:
    """Near words within one group of ``dealt``."""
    backward = table.column("backward")[0].as_py()
    rows = zip(*(table.column(name).to_pylist() for name in ("word", "n", "exact")), strict=True)
    counts, searches = {}, {}
    for word, n, exact in rows:
        if exact is None:
            counts[word] = n
        else:
            searches[word] = exact
    found, near = [], []
    if counts and searches:
        known, asked = list(counts), list(searches)
        a, b = near_words(build_index(known), asked, np.array(list(searches.values())))
        found, near = [asked[i] for i in a], [known[i] for i in b]
    turned = slice(None, None, -1 if backward else 1)
    return pa.table(
        {
            "word": pa.array([word[turned] for word in found], pa.string()),
            "near": pa.array([word[turned] for word in near], pa.string()),
            "near_n": pa.array([counts[word] for word in near], pa.int64()),
        }
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word of ``forms``.

    Each round doubles the distance covered, and a form is ten times as frequent as its variant, so
    a few rounds do.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(further, "root", "left"))
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return links


def group_variants(words: DataFrame) -> DataFrame:
    """Spelling variants among the words of a corpus, one row of ``words`` for each occurrence.

    Returns each distinct word of at least 7 letters that occurs at least twice, with its count ``n``
    and the number of words one edit away (``n_near``). ``form`` is the most frequent of these, the
    first in code-point order among equals, if it occurs ten times as often as the word; ``form_n`` is
    its count. ``root`` follows forms to the last, and is the word itself if it has none. Null words
    are none; an empty table gives no rows.
    """
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= LEAST_COUNT))
    groups = dealt(vocabulary).groupBy("backward", "part")
    # Both halves can tell the same pair.
    pairs = groups.applyInArrow(search_group, "word string, near string, near_n long").distinct()
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= TIMES * F.col("n")
    judged = vocabulary.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    )
    judged = materialize(judged)
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
