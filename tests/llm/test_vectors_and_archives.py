"""Embedding links against brute force, components against a walk, archives by round trip; all rows are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from monthline.llm import embedding_dedup, graph, warc


def test_components(spark):
    edges = [(5, 3), (3, 9), (9, 1), (20, 21), (7, 7), (21, 20), *((100 + i, 101 + i) for i in range(40))]
    got = {r.node: r.component for r in graph.components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 3: 1, 5: 1, 9: 1, 20: 20, 21: 20, **{100 + i: 100 for i in range(41)}}


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    rows = [x + rng.normal(size=16) * 0.15 for x in base for _ in range(6)]
    rows = [x.tolist() for x in [*rows, rows[0], rows[0]]]
    n = len(rows)
    rows += [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0], []]
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()}
    unit = np.array(rows[:n], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, len(rows)))
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_recall_stays_level_in_large_tables():
    rng = np.random.default_rng(6)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.normal(size=(2, 1000, 64)))
    b -= (a * b).sum(1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * b / np.linalg.norm(b, axis=1)[:, None]
    for parts in (1, 2, 3, 4):
        x, y = (embedding_dedup.bucket_codes(v, parts, embedding_dedup.n_tables(parts)) for v in (a, b))
        assert np.mean([len(np.intersect1d(*pair)) > 0 for pair in zip(x, y)]) > 0.985


def test_archives(spark, tmp_path):
    pages = [(1, "http://a/ b", "x" * 150), (2, None, "x" * 150), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 20000)]
    frame = spark.createDataFrame([(*x, "extra") for x in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(frame, str(tmp_path / "archives"), segment=10_000)
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(rows) == len(pages)
    assert rows["<urn:page:2>"].type == "revisit" and rows["<urn:page:2>"].refers_to == "<urn:page:1>"
    for i, _, html in pages:
        if i != 2:
            assert rows[f"<urn:page:{i}>"].type == "response"
            assert bytes(rows[f"<urn:page:{i}>"].payload) == (html or "").encode()
            assert rows[f"<urn:page:{i}>"].digest == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()


def test_missing_segment_fails(spark):
    parts = [("r", "response", None, None, None, 1, 0, b"ab"), ("r:3", "continuation", None, None, "r", 3, 6, b"ef")]
    with pytest.raises(PySparkException):
        warc.reassembled(spark.createDataFrame(parts, warc.RECORD)).collect()


def test_chunked_framing():
    for payload in (b"", b"x", bytes(range(256)) * 300):
        assert warc.unchunked(warc.chunked(payload, 1000)) == payload
    assert warc.unchunked(b"3;a=b\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
