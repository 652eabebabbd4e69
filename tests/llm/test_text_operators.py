"""Operators on texts, compared with brute force or with the tokenizers' own libraries.

All texts and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tumbleweed.llm import decontamination, id_files, quality, repeats, secrets, sentencepiece_codec, simhash
from tumbleweed.llm import token_counts
from tumbleweed.llm.arrow import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "A rather long line about nothing in particular, number %d, that goes on. "
TEXTS = [
    None,
    "",
    "   ",
    "Hello, world! It's  two spaces",
    "Straße ΣΑΣ İstanbul é 漢字 😀\x1c▁ <|endoftext|> end\n\n",
    "a" * 3000,
    "".join(LONG % n for n in range(40)),
    "Intro. " + "".join(LONG % n for n in range(10, 30)) + " outro",
    "the same text",
    "the same text",
    "word " * 500,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", f"src{n % 3}", len(text or "")) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_equal_the_library_and_decode(spark, docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {row.doc_id: row for row in sentencepiece_codec.encode_documents(docs, model).collect()}
    assert len(found) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        assert found[n].ids == library.encode(text or "")
        assert found[n].round_trip == ("▁" not in (text or ""))


def test_token_counts_equal_the_library_in_any_chunks(docs):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    want = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    rows = token_counts.document_lengths(docs, definition).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == want
    assert [row.n_bytes for row in rows] == [len((text or "").encode()) for text in TEXTS]
    counter = token_counts.Counter(definition)
    assert [counter.count(text or "", chunk=5) for text in TEXTS[:5]] == want[:5]


def test_id_files_give_back_every_document(docs):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = id_files.encode_corpus(docs, tokenizer_file("byte_bpe_50k.json")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_remembered_words_have_the_ids_of_the_whole_text():
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    encoder = id_files.WordIds(tokenizer_file("byte_bpe_50k.json"))
    parts = ["a", "it's", "é", "漢", "!", "7", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x1f", "\xa0", "\u3000", "\x85", "😀"]
    drawn = np.random.default_rng(4).choice(parts, (400, 12))
    texts = ["".join(row) for row in drawn.tolist()]
    for some in (texts[:200], texts):
        ids = [np.frombuffer(found, "<u4").tolist() for found in encoder.encode_all(some)]
        assert ids == [library.encode(text, add_special_tokens=False).ids for text in some]


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    encoder = id_files.WordIds(tokenizer_file("byte_bpe_50k.json"))
    texts = ["A gate, a gate.\nGate! (gate) \"gate\"", "the gate; gate's *gate*\n\nGate \nGate", "gate<|endoftext|>gate,"]
    ids = [np.frombuffer(found, "<u4").tolist() for found in encoder.encode_all(texts)]
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]
    encoder.encode_all([" gate" + mark for mark in ".,;:!?)"])
    assert [word for word in encoder if word.startswith(" gate") and word != " gate's"] == [" gate"]


def test_elias_fano_selects_every_value():
    far = [*range(0, 70_000, 7), 9_000_000, *range(9_000_001, 9_000_900)]
    for values in ([0], [5, 5, 5, 900], [1 << 40], list(range(0, 70_000, 7)), far):
        coded = id_files.EliasFano.encode(np.array(values))
        assert coded.select(np.arange(len(values))).tolist() == values
        assert coded.select(np.array([len(values) - 1])).tolist() == values[-1:]


def test_repeated_strings_go_and_others_stay(docs):
    length = repeats.LENGTH
    data = [(text or "").encode() for text in TEXTS]
    counts = Counter(raw[n : n + length] for raw in data for n in range(len(raw) - length + 1))
    for row in repeats.remove_repeats(docs).collect():
        raw = data[row.doc_id]
        covered = np.zeros(len(raw), bool)
        for n in range(len(raw) - length + 1):
            if counts[raw[n : n + length]] > 1:
                covered[n : n + length] = True
        kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(raw), covered.sum())
        assert row.n_spans == len(repeats.ranges(covered))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_starts_of_repeated_strings_in_drawn_texts():
    """The texts are made up for the test; many have long periods of few letters."""
    rng = np.random.default_rng(7)
    for length in (9, 30, 206):
        block = rng.integers(97, 99, 2 * length, np.uint8).tobytes()
        parts = [block[:length], block[length // 2 :], b"ab" * length, b"a" * 9, b"b", b"\xff"]
        for _ in range(20):
            data = b"".join(parts[n] for n in rng.integers(0, len(parts), 12)) + b"\xff"
            found = repeats.repeated_starts(np.frombuffer(data, np.uint8), length)
            strings = [data[n : n + length] for n in range(len(data) - length + 1)]
            counts = Counter(strings)
            for n, string in enumerate(strings):
                if b"\xff" not in string:
                    assert found[n] == (counts[string] > 1)


def test_shared_bytes_are_searched_as_a_short_mark():
    """The texts are made up for the test."""
    rng = np.random.default_rng(8)
    first, second = (rng.integers(97, 123, repeats.GRAM, np.uint8).tobytes() for _ in range(2))
    texts = [b"left " + first + b" right", b"other " + first + first, b"left " + second + b" right"]
    hashes = [repeats.gram_hashes(np.frombuffer(g, np.uint8), *repeats.powers_up_to(len(g) + 1)) for g in (first, second)]
    least = [int(h.view(np.int64)[0]) for h in hashes]
    folded = repeats.fold_anchors(texts, [least[0], least[0], least[1]])
    marks = [repeats.MARK % 0, repeats.MARK % 1]
    assert folded == [b"left " + marks[0] + b" right", b"other " + marks[0] + first, b"left " + marks[1] + b" right"]


def test_wide_groups_are_compared_the_same_way(docs, monkeypatch):
    usual = sorted(repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "WIDE_GROUP", 0)
    assert sorted(repeats.remove_repeats(docs).collect()) == usual


def test_secret_spans_and_owners(spark):
    key, password = "AKIA" + "Q7" * 8, "0123456789abcdef01"
    texts = [f"é {key} and password = '{password}'", f"token=short {key}", key, None, "nothing"]
    rows = [(n, text, "en", f"src{n}", 0) for n, text in enumerate(texts)]
    found = {row.doc_id: row for row in secrets.scan_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[n].n_access for n in range(5)] == [1, 1, 1, 0, 0]
    assert (found[0].n_assign, found[0].n_hex) == (1, 1)
    assert f"example:2:{2 + len(key)}" in found[0].spans and "owned" in found[0].spans
    at = re.search("password", texts[0]).start()
    base = f"access:2:{2 + len(key)},assign:{at}:{len(texts[0]) - 1},hex:{at + 12}:{len(texts[0]) - 1}"
    assert found[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    clean = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[0] == "é [example secret] and password = '[secret]'"
    assert (clean[3], clean[4]) == (None, "nothing")


def test_simhash_classes_equal_brute_force(spark):
    random = np.random.default_rng(5)
    words = [f"w{n}" for n in range(50)]
    texts = [" ".join(random.choice(words, 120)) for _ in range(30)]
    texts += [f"{text} w{n}" for text in texts[:10] for n in range(4)] + [None, "", " \n"]
    rows = [(n, text, "en", "s", 0) for n, text in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    prints = [simhash.fingerprint(text or "", 3) & (1 << 64) - 1 for text in texts]
    assert [row.fingerprint for row in found] == [f"{value:016x}" for value in prints]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [
            min(classes[m] for m, other in enumerate(prints) if (value ^ other).bit_count() <= 3)
            for value in prints
        ]
    assert [row.component_id for row in found] == classes


def test_fingerprints_that_agree_on_many_bits_are_split_and_still_meet(spark):
    random = np.random.default_rng(3)
    # All agree on the upper 40 bits, so they share the keys of any first choice of those bits.
    values = np.unique(random.integers(0, 1 << 24, 1500) | 0x1234567890 << 24)
    values = np.unique(np.append(values, values[:200] ^ (1 << random.integers(0, 24, 200))))
    prints = spark.createDataFrame([(int(value),) for value in values], "simhash long")
    keys = simhash.meeting_keys(prints, 3, large=100)
    assert keys.groupBy("mask", "key").count().agg({"count": "max"}).first()[0] <= 100
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    met = {(row.mask, row.key, row.value) for row in keys.collect()}
    masks = {mask for mask, _, _ in met}
    assert len(near) >= 200
    for a, b in values[near].tolist():
        assert any((m, a & m, a) in met and (m, b & m, b) in met for m in masks if a & m == b & m)


def test_edited_benchmark_items_are_found(spark):
    item = [f"item{n}" for n in range(30)]
    edited = [word if n % 6 else "changed" for n, word in enumerate(item)]
    other = [f"other{n}" for n in range(60)]
    texts = [other + item + other, other + edited, other + item[:5] + other, [], ["item1"]]
    rows = [(n, " ".join(text).upper() or None, "en", "s", 0) for n, text in enumerate(texts)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 7), (1, 7)}
    exact = next(row for row in found if row.doc_id == 0)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 60, 90)


def test_edited_copies_of_an_item_that_is_everywhere_are_found(spark):
    item = [f"item{n}" for n in range(15)]
    edited = [word if n % 4 != 3 else "changed" for n, word in enumerate(item)]
    texts = [[f"word{n}x{k}" for k in range(45)] + (item if n % 3 == 0 else []) for n in range(30)]
    rows = [(n, " ".join(text), "en", "s", 0) for n, text in enumerate([*texts, texts[1] + edited])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {row.doc_id: row.score for row in found} == dict.fromkeys(range(0, 30, 3), 1.0) | {30: 0.6}


def test_quality_is_learned_from_labels_that_are_not_held_out(spark):
    good = "This is a plain sentence about ordinary things, and it ends. "
    rows = [(n, good * (1 + n % 5) if n % 2 else "BUY!! NOW!! " * (3 + n % 7), "en", "s", 0) for n in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(600)], "doc_id long, quality int, toxic int")
    scored = [row for row in quality.score_documents(docs, labels).collect() if row.doc_id < 600]
    held_out = [row for row in scored if row.held_out]
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in scored)
    assert np.mean([row.predicted == row.doc_id % 2 for row in held_out]) > 0.99
    assert quality.isotonic([1, 0, 1], [1, 1, 1]).tolist() == [0.5, 0.5, 1.0]


def test_capitals_of_the_worst_line_are_counted_whatever_its_length():
    in_step = ("A" + "b" * 375) * 64  # one capital in 376 letters
    lines = ["A" * 63, "A" * 64, "Ab" * 12_000, in_step, "b" * 300 + "\n" + "ÀÉbc" * 50 + "\n\n", ""]
    assert [quality.statistics(line)[16] for line in lines] == [1, 1, 0.5, 1 / 376, 0.5, 0]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        sentencepiece_codec.encode_documents(none, tokenizer_file("piece_bpe_32k.model")),
        token_counts.document_lengths(none, tokenizer_file("word_bpe_49k.json")),
        id_files.encode_corpus(none, tokenizer_file("byte_bpe_50k.json")),
        repeats.remove_repeats(none),
        secrets.scan_documents(none),
        secrets.redact(none),
        simhash.near_duplicates(none),
        decontamination.contaminated(none, items),
        quality.score_documents(none, labels),
    ]
    assert [result.count() for result in results] == [0] * len(results)
