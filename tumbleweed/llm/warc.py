"""WARC records and the fixity audit of their replicas.

Pages are written as WARC response records, laid out one after another in archives. To check that
two replicas of the archives are equal, every record is hashed where it lies, and the hashes are
joined into a Merkle tree over ordered offset ranges: a node's hash covers the positions, lengths
and hashes of everything in its range. Equal roots prove equal replicas. Otherwise only the
branches that differ are followed down to the corrupted records, so an audit of sound replicas
moves one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize

ARCHIVE_ROWS_BITS = 12  # an archive holds 4096 neighbouring rows of the table
ARCHIVES = 1 << 22
ARCHIVE_BITS = 40  # positions within an archive; the archive's number stands above them
LEAF_BITS = 20  # a leaf covers the records that start within one mebibyte
FANOUT_BITS = 11  # each further node covers 2048 of those below
SIDES = ("expected", "found")
CRAWLED = "1970-01-01T00:00:00Z"  # the date of records whose page has none


def record(url: Column, html: Column, crawled: Column) -> Column:
    """One WARC 1.0 response record as bytes. A null url or page is an empty one."""
    url, html = F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))
    name = F.regexp_replace(F.md5(F.concat_ws("\n", url, html)), r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), html)
    fields = [
        ("WARC-Type", F.lit("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), name, F.lit(">"))),
        ("WARC-Date", crawled),
        ("WARC-Target-URI", url),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")) for key, value in fields]
    return F.encode(F.concat(F.lit("WARC/1.0\r\n"), *lines, F.lit("\r\n"), body, F.lit("\r\n\r\n")), "UTF-8")


def write_records(pages: DataFrame) -> DataFrame:
    """Records of all pages with the place of each: ``position`` counts the bytes before it in its
    archive, below the archive's number.

    An archive holds runs of neighbouring rows, whatever their ids, so its size is bounded also if
    many pages share an id or have none. Only lengths are moved to find the places, not the records.
    """
    crawled = F.lit(CRAWLED)
    rows = pages.select("page_id", record(F.col("url"), F.col("html"), crawled).alias("content"))
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def placed(records: DataFrame) -> DataFrame:
    """``records`` (page_id, row, content) as an index: position, length, page_id, digest.

    Written as a table, so that later steps do not hash the records again.
    """
    archive = F.pmod(F.xxhash64(F.shiftright("row", ARCHIVE_ROWS_BITS)), F.lit(ARCHIVES))
    sizes = records.select(archive.alias("archive"), "page_id", "row", F.octet_length("content").alias("length"), F.sha2("content", 256).alias("digest"))
    before = F.expr("coalesce(sum(length) over (partition by archive order by row rows between unbounded preceding and 1 preceding), 0)")
    place = F.shiftleft(F.col("archive"), ARCHIVE_BITS) + before
    return materialize(sizes.select(place.alias("position"), "length", "page_id", "digest", "row"))


def trees(index: DataFrame, replica: DataFrame) -> list[DataFrame]:
    """The levels of both Merkle trees, from the leaves (hash ranges of records) to the roots.

    Each level has ``node`` and its hash in either tree (``expected``, ``found``), that of nothing
    where a tree lacks the node. It is written as a table; the next is read from it.
    """
    part = F.struct("position", "length", "digest")
    leaf = F.shiftright("position", LEAF_BITS).alias("node")
    nothing = F.lit(None).cast(index.select(part).schema[0].dataType)
    ours = index.select(leaf, part.alias("expected"), nothing.alias("found"))
    theirs = replica.select(leaf, nothing.alias("expected"), part.alias("found"))
    levels = [level(ours.unionByName(theirs))]
    for _ in range(LEAF_BITS, 63, FANOUT_BITS):
        parts = [F.struct("node", side).alias(side) for side in SIDES]
        levels.append(level(levels[-1].select(F.shiftright("node", FANOUT_BITS).alias("node"), *parts)))
    return levels


def level(parts: DataFrame) -> DataFrame:
    """Hash the parts of each node in their order. A node has few: at most those of one range."""

    def joined(side: str) -> Column:
        fields = parts.schema[side].dataType.names
        written = F.transform(F.array_sort(F.collect_list(side)), lambda part: F.concat_ws(":", *(part[name] for name in fields)))
        return F.sha2(F.array_join(written, ","), 256).alias(side)

    return materialize(parts.groupBy("node").agg(*map(joined, SIDES)))


def audit(index: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs: position, page_id, both digests, and what is wrong.

    Both tables have position, length, page_id and digest, one row for each record. ``problem`` is
    ``changed``, ``missing`` (not in the replica) or ``added`` (only there).
    """
    *lower, roots = trees(index, replica)
    suspects = roots.where("expected != found").select(F.col("node").alias("parent"))
    sound = suspects.isEmpty()  # then nothing below the roots is read
    for nodes in reversed(lower):
        under = nodes.withColumn("parent", F.shiftright("node", FANOUT_BITS)).join(suspects, "parent", "left_semi")
        suspects = under.where("expected != found").select(F.col("node").alias("parent"))
    below = F.shiftright("position", LEAF_BITS)
    sides = []
    for side, rows in zip(SIDES, (index, replica), strict=True):
        kept = rows.withColumn("parent", below).join(suspects, "parent", "left_semi")
        sides.append(kept.select("position", F.struct("page_id", "length", "digest").alias(side)))
    both = sides[0].join(sides[1], "position", "full")
    same = F.col("expected.digest").eqNullSafe(F.col("found.digest")) & F.col("expected.length").eqNullSafe(F.col("found.length"))
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return both.where(~same & F.lit(not sound)).select(
        F.shiftright("position", ARCHIVE_BITS).alias("archive"),
        F.col("position").bitwiseAND(F.lit((1 << ARCHIVE_BITS) - 1)).alias("offset"),
        F.coalesce("expected.page_id", "found.page_id").alias("page_id"),
        problem.alias("problem"),
        F.col("expected.digest").alias("expected"),
        F.col("found.digest").alias("found"),
    )
