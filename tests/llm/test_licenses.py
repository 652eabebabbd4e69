"""Licence scans against a plain search for the phrases."""

from __future__ import annotations

import re

from tumbleweed.llm import licenses

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = [
    None,
    "",
    "\n ,.",
    "Released under the MIT License.",
    "released UNDER the mit-license; MIT License! mit mit license",
    "Licensed under the Apache License, Version 2.0. This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "cc by nc, version 4.0: no notice. An apache, a license, the general public.",
    "submit license, MIT Licenseé, MIT License, K MIT License",
    f"{GRANT} and associated documentation files.",
    "the MIT License is mentioned",
    "under the terms of " * 3000 + "Apache License " * 2000,
]


def plain(text: str | None) -> tuple:
    small = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    hits = [
        (at, label)
        for label, phrase in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase)] == phrase
    ]
    places = [at for at, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return len(words), len(hits), min(places, default=None), max(places, default=None), labels


def test_names_equal_a_plain_search(spark):
    # Ids are null or repeated, and columns have the names that the scan uses itself.
    rows = [(None if n % 5 == 0 else n // 2, text, "x", n) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, row int")
    found = licenses.scan_documents(docs).collect()
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(got, key=str) == sorted(((i, *plain(text)) for i, text, _, _ in rows), key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)


def test_notices_need_their_key_phrase_and_most_rare_words(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in licenses.scan_documents(docs).collect()}
    assert labels[3] == "mit,mit-notice"
    assert labels[5] == "apache,apache-2.0,gpl,gpl-3.0"
    assert labels[6] == "cc-by-nc-4.0"
    assert labels[7] == ""
    assert labels[9] == "mit-notice"


def test_no_documents(spark):
    assert licenses.scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
