"""Web archives as an exact round trip, and vector search against brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from strata.llm import nearest, warc
from tests.conftest import scratch_dir, spark


def test_archive_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb", "x" * 3_000_000]  # one page imitates a record
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/w")
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archive(spark, f"file://{scratch_dir}/w").collect()}
    assert {i: r.record_type for i, r in rows.items()} == {0: "response", 1: "response", 2: "revisit", 3: "revisit", 4: "response", 5: "response"}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert rows[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert rows[i].payload_length == len(raw)
        assert (rows[i].payload is None) if rows[i].record_type == "revisit" else bytes(rows[i].payload) == raw
    wanted = warc.read_archive(spark, f"file://{scratch_dir}/w", payloads="false").where("record_type = 'revisit' AND refers_to = '<urn:page:0>'")
    assert [r.record_id for r in wanted.collect()] == ["<urn:page:3>"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((40, 16))[rng.integers(0, 40, 1200)] + 0.4 * rng.standard_normal((1200, 16))
    vectors[7] = vectors[3]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = nearest.search(table, table.where("vec_id % 20 = 0 OR vec_id = 3"), 5).collect()
    norm, hits = np.linalg.norm(vectors, axis=1), 0
    asked = {r.query_id for r in rows}
    assert asked == {*range(0, 1200, 20), 3}
    for q in asked:
        cosine = vectors @ vectors[q] / norm / norm[q]
        cosine[q] = -9
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(asked)
    assert next(r.vec_id for r in rows if r.query_id == 3 and r.rank == 1) == 7
