"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tumbleweed.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@given(st.sets(st.text("abé", min_size=2, max_size=8), min_size=1, max_size=40))
def test_search_finds_every_word_with_one_edit_before_the_exact_end(words):
    words = sorted(words)
    exact = [len(word) // 2 for word in words]
    a, b = spelling.near_words(spelling.build_index(words), words, np.array(exact))
    want = {
        (word, other)
        for word, end in zip(words, exact, strict=True)
        for other in words
        if other.endswith(word[-end:]) and one_edit(word[:-end], other[:-end])
    }
    assert {(words[i], words[j]) for i, j in zip(a, b, strict=True)} == want


def compare(spark, counts: dict[str, int]) -> dict[str, tuple]:
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in kept if one_edit(word, other)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        form[word] = best if best and kept[best] >= 10 * kept[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n, len(near[w]), kept[form[w]] if form[w] else None) for w, n in kept.items()}
    assert got == want
    return got


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = {"analysis": 300, "analisis": 30, "analisi": 3, "analysys": 2, "anälysis": 2, "analysi": 30, "nalysis": 1}
    counts |= {"letters": 40, "lettres": 4, "aletters": 4, "letterss": 4, "bettersx": 40, "short": 50}
    counts |= {"x" * 3000: 20, "x" * 2999 + "y": 2}
    got = compare(spark, counts)
    assert got["analisi"][:2] == ("analisis", "analysis")  # the first of two equally frequent ones


def test_halves_that_many_words_share_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 8)
    rng = np.random.default_rng(5)
    words = Counter({"same" + "".join(rng.choice(list("abc"), 4)): int(rng.choice([2, 3, 40])) for _ in range(80)})
    compare(spark, words)


def test_runs_of_letters(spark):
    rows = [(1, "Überfluß1ABCDEFGhij-short ÀÉÎabcd×÷", 0), (None, None, 0), (2, "", 0)]
    runs = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word int"))
    assert sorted(r.word for r in runs.collect()) == sorted(["Überfluß", "abcdefghij", "ÀÉÎabcd×÷"])
    assert spelling.group_variants(runs.where("doc_id = 2").select("word")).count() == 0
