"""Text quality scores: kernel ridge regression on document statistics, with calibration.

Each text is described by a few statistics of its characters, words and lines. Random Fourier
features turn them into a vector whose dot products approximate a Gaussian kernel, so a linear fit
on those vectors acts like a kernel machine without comparing documents. The fit needs sums over
rows only: each partition adds up its part of the normal equations, and the sums are solved once.
Isotonic regression then maps raw scores to the share of good documents at that score.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.llm.arrow import texts_of, with_columns

FEATURES = 384  # random Fourier features
WIDTH = 0.15  # inverse squared width of the kernel, over standardised statistics
RIDGE = 1e-3
FIT_ROWS = 40_000  # labelled rows used at most; more don't change the fit visibly
FIT_PARTS = 24  # partial sums that reach the driver, each of FEATURES squared numbers
BINS = 4096  # scores are counted in so many steps before the isotonic fit

UPPER, LOWER, DIGIT, SPACE, MARK, JUNK, OTHER = range(7)


def byte_kinds() -> np.ndarray:
    """The kind of each byte. Marks are those of ordinary prose; bytes of letters outside ASCII
    count as lower case."""
    kinds = np.full(256, JUNK)
    kinds[128:] = LOWER
    kinds[ord("A") : ord("Z") + 1] = UPPER
    kinds[ord("a") : ord("z") + 1] = LOWER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[list(b" \t\r\n")] = SPACE
    kinds[list(b".,;:'\"()?-")] = MARK
    kinds[:32][kinds[:32] == JUNK] = OTHER
    return kinds


KINDS = byte_kinds()
CAPITALS = np.fromiter(map(str.isupper, map(chr, range(sys.maxunicode + 1))), bool)  # by code point


def most_capitals(text: str) -> float:
    """The largest share of capitals that any line of the text has."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    breaks = np.flatnonzero(letters == ord("\n"))
    starts, stops = np.append(0, breaks + 1), np.append(breaks, len(letters))
    before = np.append(0, np.cumsum(CAPITALS[letters]))
    return float(((before[stops] - before[starts]) / np.maximum(stops - starts, 1)).max())


def statistics(text: str) -> list[float]:
    """Statistics of one text. All are shares or logarithms, so length alone dominates none."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    kinds = np.bincount(KINDS, counts, 7) / max(len(raw), 1)
    used = counts[counts > 0] / max(len(raw), 1)
    words = text.split()
    n = max(len(words), 1)
    common = Counter(words)
    repeated = sum(map(str.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line]
    return [
        *kinds.tolist(),
        float(-(used * np.log(used)).sum()),
        math.log1p(len(words)),
        len(text) / n / 10,
        math.log1p(len(common)) / math.log1p(n + 1),
        max(common.values(), default=0) / n,
        repeated / n,
        math.log1p(repeated),
        len(set(lines)) / max(len(lines), 1),
        math.log1p(len(lines)) / 5,
        most_capitals(text),  # junk often fills a few lines of an otherwise good text
        math.log1p(kinds[JUNK] * len(raw)),
        counts[ord("!")] / n,
        counts[ord("|")] / n,
        math.log1p(kinds[UPPER] * len(raw)),
    ]


class Model(NamedTuple):
    """Everything a task needs to score texts."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # raw scores, increasing
    shares: np.ndarray  # share of good documents at each level

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier(rows, self.mean, self.scale, self.directions, self.phases) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.levels, self.shares)


def fourier(rows, mean, scale, directions, phases) -> np.ndarray:
    """Random Fourier features of rows of statistics, and a constant."""
    features = np.cos(np.clip((rows - mean) / scale, -8, 8) @ directions + phases)
    return np.hstack([features * math.sqrt(2 / len(phases)), np.ones((len(rows), 1))])


def fit(rows: DataFrame, seed: int = 7) -> Model:
    """Fit on ``rows`` with the columns ``stats`` (array of double) and ``label`` (0 or 1).

    Without any rows every text scores one half; with one label only, all get that label's score.
    """
    # Each statistic's mean and spread: sums over all rows, one row to the driver.
    size = len(statistics(""))
    moments = rows.agg(
        *(f(F.col("stats")[n]).alias(f"{k}{n}") for n in range(size) for k, f in (("m", F.avg), ("s", F.stddev_pop)))
    ).first()
    mean = np.array([moments[f"m{n}"] or 0.0 for n in range(size)])
    scale = np.array([moments[f"s{n}"] or 0.0 for n in range(size)])
    scale[scale < 1e-9] = 1.0
    random = np.random.default_rng(seed)
    directions = random.normal(0, math.sqrt(2 * WIDTH / size * 4), (size, FEATURES))
    phases = random.uniform(0, 2 * math.pi, FEATURES)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            stats, labels = columns_of(batch)
            features = fourier(stats, mean, scale, directions, phases)
            total += features.T @ np.hstack([features, labels[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = rows.coalesce(FIT_PARTS).mapInArrow(equations, "sums binary").toLocalIterator()
    sums = sum((np.frombuffer(part["sums"]) for part in parts), np.zeros((FEATURES + 1) * (FEATURES + 2)))
    sums = sums.reshape(FEATURES + 1, FEATURES + 2)
    count = max(sums[-1, -2], 1.0)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), sums[:, -1])
    flat = Model(mean, scale, directions, phases, weights, np.array([0.0]), np.array([0.5]))

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BINS))
        for batch in batches:
            stats, labels = columns_of(batch)
            at = np.clip(((flat.raw(stats) + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)
            found += [np.bincount(at, minlength=BINS), np.bincount(at, labels, BINS)]
        at = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[0][at]), pa.array(found[1][at])], ["bin", "n", "good"])

    bins = rows.mapInArrow(histogram, "bin long, n double, good double")
    known = bins.groupBy("bin").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).orderBy("bin").collect()
    if not known:
        return flat
    levels = np.array([(row["bin"] + 0.5) / BINS * 2 - 0.5 for row in known])
    return flat._replace(levels=levels, shares=isotonic([row["good"] for row in known], [row["n"] for row in known]))


def columns_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    stats = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)
    return stats, batch.column("label").to_numpy().astype(float)


def isotonic(good: list[float], count: list[float]) -> np.ndarray:
    """The non-decreasing shares closest to ``good / count``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count, strict=True):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(size), g / n) for g, n, size in blocks])


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from learning: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from the labelled documents that are not held out.

    At most about ``fit_rows`` of them are used, chosen by a hash of their id. Their labels are
    few and of fixed size, so they are sent to every task and only their documents are described.
    """
    usable = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    share = fit_rows / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(share, 1) * (1 << 20)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = described(texts).select("stats", "label").persist()
    try:
        return fit(rows)
    finally:
        rows.unpersist()


def described(df: DataFrame) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(statistics, texts_of(batch, "text")), pa.list_(pa.float64()))]

    return with_columns(df, [T.StructField("stats", T.ArrayType(T.DoubleType()))], compute)


def score(df: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``df`` with the quality score (0 to 1) of each whole text; null is the empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = np.array([statistics(text) for text in texts_of(batch, "text")])
        return [pa.array(Model(*shared.value).score(rows))]

    return with_columns(df, [T.StructField(name, T.DoubleType())], compute)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted label of every document."""
    return score(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
