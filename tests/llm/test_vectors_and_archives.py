"""Nearest neighbours against brute force, and the audit of made-up damaged archives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tumbleweed.llm import neighbours, warc


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 16))
    vectors[7] = vectors[11] = vectors[3]  # ties
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16), (1100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.sampled_queries(table).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    want = []
    for query in range(0, 300, 50):
        near = exact @ exact[query]
        order = sorted((-round(near[n], 12), n) for n in range(300) if n != query)[:5]
        want += [(query, rank, n) for rank, (_, n) in enumerate(order, 1)]
    assert [(row.query_id, row["rank"], row.vec_id) for row in found] == want


def test_audit_names_the_damaged_records_only(spark):
    pages = [(n, f"http://host/{n}", f"<p>{n}</p>" * (n % 50)) for n in range(9000)] + [(None, None, None)]
    records = warc.write_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    content = bytes(records.where("page_id = 7").first()["content"])
    assert content.startswith(b"WARC/1.0\r\nWARC-Type: response\r\n") and content.endswith(b"\r\n\r\n")
    index = warc.placed(records).drop("row")
    assert warc.audit(index, index).count() == 0
    changed = F.when(F.col("page_id") == 4500, "made-up damage").otherwise(F.col("digest"))
    replica = index.withColumn("digest", changed).where("page_id is null or page_id != 8000")
    found = {(row.page_id, row.problem) for row in warc.audit(index, replica).collect()}
    assert found == {(4500, "changed"), (8000, "missing")}
    assert {(r.page_id, r.problem) for r in warc.audit(replica, index).collect()} == {(4500, "changed"), (8000, "added")}
