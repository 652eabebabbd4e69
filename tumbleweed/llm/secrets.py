"""Secrets in text, told apart by who holds them.

Patterns find candidates: assigned passwords and tokens, cloud access keys, long hexadecimal runs.
Documentation and tutorials are full of such strings that open nothing. Whether a value is live
shows in the corpus as a whole: an example is copied by many owners, a real credential stays with
one. So the hash of every candidate is counted by distinct owners and repositories.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm.arrow import quoted
from tumbleweed.session import materialize


class Kind(NamedTuple):
    """A kind of secret: its pattern, the group that holds the value, and the value's least length."""

    name: str
    pattern: str
    group: int
    least: int


# An assignment is matched with a value of any length and dropped if the value is short: a short
# one still uses up its text. In the other two a longer run can only start where the run starts,
# so the length is part of the pattern.
KINDS = [
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Kind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
]
OWNED, EXAMPLE = len(KINDS), len(KINDS) + 1
NAMES = [*(kind.name for kind in KINDS), "owned", "example"]
EXAMPLE_OWNERS = 3  # a value held by so many owners is a copied example
EXAMPLE_REPOSITORIES = 5  # and so is one found in so many repositories, whoever owns them

SPAN = "struct<start:int,end:int,kind:int,value_start:int,value_end:int,hash:string>"


def running_sums(values: Column) -> Column:
    """For each entry of an array the sum of it and all before.

    Each round adds the entry half a span further back and doubles the span, so an array of n entries
    is passed over log n times.
    """
    rounds = F.greatest(F.ceil(F.log2(F.size(values))), F.lit(1)).cast("int")

    def add(sums: Column, number: Column) -> Column:
        back = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), number).cast("int")), sums)
        return F.slice(F.zip_with(sums, back, lambda a, b: a + b), 1, F.size(sums))

    return F.aggregate(F.sequence(F.lit(0), rounds - 1), values, add)


def spans_of(text: Column, number: int) -> Column:
    """The secrets of one kind: positions in characters, the value's position, and its hash.

    Spark gives the matches of a pattern and the text between them, but no positions; those are
    running sums of both lengths.
    """
    kind = KINDS[number]
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    matched = F.concat(F.array(F.lit(0)), F.transform(hits, F.length))
    starts = running_sums(F.zip_with(between, matched, lambda a, b: a + b))  # and the end of the text
    placed = F.zip_with(
        hits, F.slice(starts, 1, F.size(hits)), lambda hit, start: F.struct(start.alias("start"), hit.alias("hit"))
    )

    def span(x: Column) -> Column:
        value = F.regexp_extract(x["hit"], kind.pattern, kind.group)
        end = x["start"] + F.length(x["hit"])
        return F.struct(  # a value always ends with its match
            x["start"].alias("start"), end.alias("end"), F.lit(number).alias("kind"),
            (end - F.length(value)).alias("value_start"), end.alias("value_end"), F.sha2(value, 256).alias("hash"),
        )

    found = F.transform(placed, span)
    kept = F.filter(found, lambda x: x["value_end"] - x["value_start"] >= kind.least)
    return F.when(F.size(hits) > 0, kept).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` with an array of the candidates of all kinds in each whole text (null: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn(name, F.concat(*(spans_of(text, n) for n in range(len(KINDS)))))


def ownership(found: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """For each candidate hash: distinct owners and repositories. A null owner is one owner.

    Repetitions within an owner's repository go first, inside the tasks that read them, so a value
    that a third of all documents hold is a few rows for each task.
    """
    held = found.select(
        F.explode("secrets.hash").alias("hash"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    )
    by_owner = held.distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def classify(found: DataFrame, key: str, owner: Column, repository: Column) -> DataFrame:
    """``key`` and ``marks`` of every row with candidates: each value's place and whether it is
    a copied example (``EXAMPLE``) or held by few owners (``OWNED``)."""
    counted = ownership(found, owner, repository)
    example = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    kinds = counted.select("hash", F.when(example, EXAMPLE).otherwise(OWNED).alias("kind"))
    values = found.select(key, F.explode("secrets").alias("s")).select(
        key, F.col("s.hash").alias("hash"), "s.value_start", "s.value_end"
    )
    mark = F.struct(F.col("value_start").alias("start"), F.col("value_end").alias("end"), "kind")
    return values.join(kinds, "hash").groupBy(key).agg(F.collect_set(mark).alias("marks"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind as listed, then end, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(
            ordered,
            lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]),
        ),
        ",",
    )


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the pattern spans.

    ``source`` is the owner, and a source's texts in one language are a repository. ``spans`` adds
    to the pattern spans where each value stands and whether it is ``owned`` or an ``example``.
    """
    found = find_secrets(docs.select("doc_id", "source", "lang", "text")).drop("text")
    # The table fixes a number for each row, so repeated or null ids stay apart.
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    marks = classify(found, "row", F.col("source"), F.struct("source", "lang"))
    base = F.transform("secrets", lambda s: F.struct(s["start"], s["end"], s["kind"]))
    none = F.array().cast("array<struct<start:int,end:int,kind:int>>")

    def count(number: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")

    return found.join(marks, "row", "left").select(
        "doc_id",
        *(count(n).alias(f"n_{kind.name}") for n, kind in enumerate(KINDS)),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.concat(base, F.coalesce("marks", none))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret's value replaced: ``[secret]``, or ``[example secret]`` for those
    that many owners copy. Other text stays; a column ``n_chars`` is brought up to date.

    Only rows with candidates are written and joined; the rest pass through.
    """
    own = "secrets", "marks", "row"
    clash = [name for name in docs.columns if name.lower() in own]
    kept = docs.select(*(F.col(quoted(c)).alias(f"own {c}" if c in clash else c) for c in docs.columns))
    text = F.coalesce(F.col("text"), F.lit(""))
    any_hit = F.lit(False)
    for kind in KINDS:
        any_hit = any_hit | text.rlike(kind.pattern)
    hit = materialize(find_secrets(kept.where(any_hit)).withColumn("row", F.monotonically_increasing_id()))
    marks = classify(hit, "row", F.col("source"), F.struct("source", "lang"))

    def cut(state: Column, mark: Column) -> Column:
        label = F.when(mark["kind"] == EXAMPLE, "[example secret]").otherwise("[secret]")
        fresh = mark["start"] >= state["at"]  # one that begins inside the last only extends it
        before = F.substring(F.col("text"), state["at"] + 1, mark["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], mark["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], before, label)).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    clean = F.when(F.col("marks").isNull(), F.col("text")).otherwise(
        F.aggregate(F.array_sort("marks"), begin, cut, rest)
    )
    changed = hit.join(marks, "row", "left").withColumn("text", clean)
    if "n_chars" in kept.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType))
    return kept.where(~any_hit).unionByName(changed.select(*map(quoted, kept.columns))).toDF(*docs.columns)
