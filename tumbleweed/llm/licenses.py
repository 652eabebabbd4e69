"""Licence notices in texts, found through a positional index of rare words.

Every licence is known by templates: notices and grants as people write them. Their words are an
index that says where in which template each word stands. A text looks up only its rarest licence
words, rare meaning in few of the texts scanned. A template that fits a place has its words at the
same distances there, so all its postings agree on where it starts; a start is a find if the
template's key phrase, which no copy of the notice lacks, stands there word for word.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize


class Template(NamedTuple):
    """One way to state a licence. ``phrase`` is the part of ``text`` that no copy lacks."""

    label: str
    text: str
    phrase: str


# The bare names of the licences. Every mention counts, whatever stands around it.
NAMES = [
    Template("mit", "MIT License", "MIT License"),
    Template("apache", "Apache License", "Apache License"),
    Template("gpl", "General Public License", "General Public License"),
]
# Notices and grants. These need most of their rare words around the key phrase.
NOTICES = [
    Template("mit-notice", "Released under the MIT License", "MIT License"),
    Template("mit-notice", "Licensed under the MIT License", "MIT License"),
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "Permission is hereby granted, free of charge",
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Template(
        "gpl-3.0",
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License, version 3",
    ),
    Template(
        "gpl-2.0",
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License, version 2",
    ),
    Template(
        "gpl-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "GNU General Public License as published by",
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "GNU Lesser General Public License",
    ),
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "GNU Affero General Public License",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "Permission to use, copy, modify",
    ),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", "CC BY 4.0"),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
]
TEMPLATES = NAMES + NOTICES
LOOKUPS = 6  # rarest words that a text looks up for each template
SHARE = 0.5  # of the weight of a notice's rarest words must stand in place

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in text without capital A to Z
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> list[str]:
    """The words of a template, which are plain ASCII."""
    return re.findall(WORD, text.lower())


def phrase_start(template: Template) -> int:
    """Where the key phrase starts in the template, in words."""
    words, phrase = words_of(template.text), words_of(template.phrase)
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def read_words(docs: DataFrame) -> DataFrame:
    """Each text's number of words, its licence words, and the templates whose key words it has.

    Places of licence words are kept only for texts that have all key words of a template. The
    table is written, which fixes ``row``, so repeated or null ids stay apart.
    """
    vocabulary = sorted({word for template in TEMPLATES for word in words_of(template.text)})
    text = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL)
    split = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    known = split.withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary))))

    def possible(number: int) -> Column:
        needed = [F.array_contains("known", word) for word in sorted(set(words_of(TEMPLATES[number].phrase)))]
        return F.when(F.size("known") >= len(needed), all_of(needed)).otherwise(False)

    numbered = F.array(*(F.when(possible(n), n) for n in range(len(TEMPLATES))))
    asked = known.withColumn("templates", F.when(F.size("known") > 1, F.array_compact(numbered)))
    placed = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    places = F.when(F.size("templates") > 0, F.filter(placed, lambda x: x["word"].isin(vocabulary)))
    return materialize(
        asked.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "known",
            "templates",
            places.alias("places"),
        )
    )


def all_of(conditions: list[Column]) -> Column:
    every = F.lit(True)
    for condition in conditions:
        every = every & condition
    return every


def rarity(read: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the templates' words over all texts.

    The driver gets one row for each word of the templates, however many texts there are.
    """
    texts = read.count()
    held = read.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    counts = {word: n for word, n in held}
    words = {word for template in TEMPLATES for word in words_of(template.text)}
    return {word: math.log((texts + 1) / (counts.get(word, 0) + 1)) + 1e-9 for word in words}


def index(read: DataFrame) -> DataFrame:
    """For each template its words by falling rarity, with the places where they stand."""
    weights = rarity(read)
    rows = []
    for number, template in enumerate(TEMPLATES):
        words = words_of(template.text)
        start, length = phrase_start(template), len(words_of(template.phrase))
        ranked = sorted(set(words), key=lambda word: (-weights[word], word))
        postings = [
            (word, weights[word], [at for at, other in enumerate(words) if other == word]) for word in ranked
        ]
        total = sum(weight * len(places) for _, weight, places in postings[:LOOKUPS])
        rows.append((number, template.label, number < len(NAMES), start, length, total, postings))
    return read.sparkSession.createDataFrame(
        rows,
        "template int, label string, is_name boolean, start int, length int, total double, "
        "postings array<struct<word:string,weight:double,places:array<int>>>",
    )


def find_licenses(read: DataFrame) -> DataFrame:
    """Every place where a template's key phrase stands: ``row``, ``label``, ``is_name``, ``at`` (the
    phrase's first word, from 0) and ``share``, the weight of the template's rarest words in place.

    ``read`` comes from ``read_words``. Only texts with all key words of a template are looked at.
    """
    asked = read.where(F.size("templates") > 0).select(
        "row", "known", "places", F.explode("templates").alias("template")
    )
    # The index has one row for each template.
    met = asked.join(F.broadcast(index(read)), "template")
    own = F.filter("postings", lambda x: F.array_contains("known", x["word"]))
    rarest = F.transform(F.slice(own, 1, LOOKUPS), lambda x: x["word"])
    hits = met.withColumn("rarest", rarest).withColumn("place", F.explode("places"))
    posting = F.get(F.filter("postings", lambda x: x["word"] == F.col("place.word")), F.lit(0))
    # A word that is not in the template has no posting and goes here.
    stands = hits.withColumn("posting", posting).withColumn("within", F.explode("posting.places"))
    in_phrase = (F.col("within") >= F.col("start")) & (F.col("within") < F.col("start") + F.col("length"))
    looked_up = F.array_contains("rarest", F.col("place.word"))
    begin = F.col("place.at") - F.col("within")
    fits = (
        stands.where(in_phrase | looked_up)
        .groupBy("row", "template", "label", "is_name", "start", "length", "total", begin.alias("begin"))
        .agg(
            F.count_if(in_phrase).alias("in_phrase"),
            F.sum(F.when(looked_up, F.col("posting.weight")).otherwise(0.0)).alias("weight"),
        )
    )
    return fits.where("in_phrase = length").select(
        "row", "label", "is_name", (F.col("begin") + F.col("start")).alias("at"),
        F.least(F.col("weight") / F.col("total"), F.lit(1.0)).alias("share"),
    )


def scan_documents(docs: DataFrame) -> DataFrame:
    """Licences of every document, one row for each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where licences are named;
    ``labels`` adds the notices found. ``score`` is the largest share of a notice that stands in
    the text, from 0 (none) to 1. Null and empty texts have no words and no labels.
    """
    read = read_words(docs)
    named = F.col("is_name")
    found = find_licenses(read).groupBy("row").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("at"))).cast("long").alias("last_word"),
        F.collect_set(F.when(named, F.col("label"))).alias("names"),
        F.collect_set(F.when(named | (F.col("share") >= SHARE), F.col("label"))).alias("all"),
        F.max(F.when(~named, F.col("share"))).alias("score"),
    )

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return read.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        listed("names").alias("base_labels"),
        listed("all").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
