"""Document operators against plain Python, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from monthline.llm import jaccard_join, language_model, licenses, line_dedup, packing, quality, subwords, toxicity

SCHEMA = "doc_id long, text string, id string, row string, line string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([3, 15, 60, 400]))) for _ in range(60)]
    texts += [texts[3], texts[3] + " more", " ".join(texts[:30]), None, "", "\n\n", "one", "Zwei Wörter x", "  A shared line of text \n" + texts[1], "a SHARED line of text\n" + texts[2]]
    rows = [(i, x, "x", None, "y") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(x):
    return (x or "").encode().lower().split()


def test_line_dedup(docs, none):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, stats="stats").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    first, many = {}, set()
    for i in sorted(texts):
        for line in (texts[i] or "").encode().split(b"\n"):
            key = line.strip(line_dedup.STRIP).lower()
            if len(key.decode()) >= 10 and first.setdefault(key, i) != i:
                many.add(key)
    for i, x in texts.items():
        lines = (x or "").split("\n")
        left = [y for y in lines if (k := y.encode().strip(line_dedup.STRIP).lower()) not in many or first[k] == i]
        assert (got[i].text or "") == "\n".join(left)
        assert tuple(got[i].stats) == (len(lines), len(lines) - len(left))
    assert got[0].id == "x"
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_similar_groups(docs, none):
    sets = {r.doc_id: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(r.text)) else set() for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if _ > 3:
            break
    rows = jaccard_join.similar_groups(docs).collect()
    assert len(rows) == docs.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in rows)
    assert jaccard_join.similar_groups(none).count() == 0


def test_large_groups_are_cut_without_loss(spark, monkeypatch):
    rows = [(i, " ".join([*WORDS[: 40 + i], f"own{i}"])) for i in range(60)]
    frame = spark.createDataFrame([*rows, (99, "alone")], "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1000)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_groups(frame, width=5, percent=80).collect()} == {**dict.fromkeys(range(60), 0), 99: 99}


def test_one_row_of_each_group(spark):
    # Made-up copies: one changed word leaves 45 of 55 five-word shingles equal, and 49 of 55 three-word ones.
    base, other = WORDS[:54], " ".join(WORDS[100:160])
    near = " ".join([*base[:30], "changed", *base[31:]])
    rows = [(5, " ".join(base)), (3, near), (3, near), (None, near), (None, other), (None, other), (7, "alone"), (7, "another text")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, near), (None, other), (7, "alone"), (7, "another text")], key=str)


def test_search_finds_every_similar_set():
    rng = np.random.default_rng(3)
    base = rng.choice(1 << 40, 200, replace=False)
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0.01, 0.04, 0.2]), rng.integers(0, 1 << 40, 200), base)) for _ in range(80)]
    of = np.repeat(np.arange(80), [len(x) for x in sets])
    root = jaccard_join.linked(of, np.concatenate(sets).astype(np.uint64), np.array([len(x) for x in sets]), 90)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared):
                assert root[i] == root[j]


def test_quality(docs, none, spark):
    clean = "The house of the old man was by the river and it had a garden with trees that he liked to walk in. "
    rows = [(i, clean.replace("garden", f"garden{i}").replace("river", f"river{i}")) for i in range(40)] + [(90, " ".join(f"{w}$$$ ###{w}" for w in WORDS[:60]))]
    kept = {r.doc_id: r.quality.kept for r in quality.rate_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] for i in range(40)) and not kept[90]
    for r in quality.rate_quality(docs).collect():
        found = (r.text or "").encode().split()
        runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {j for i, x in enumerate(runs) if runs.count(x) > 1 for j in range(i, i + 5)} if len(runs) < 500 else None
        assert r.quality.n_words == len(found) and r.quality.word_chars == sum(len(x.decode()) for x in found)
        assert repeated is None or r.quality.n_repeat_words == len(repeated)
    assert quality.rate_quality(none).count() == 0


def test_packing(docs, none):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    tokenizer, docs = Tokenizer.from_str(definition), docs.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, definition, capacity=64).collect()
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and sum(sequences.values()) > 0.93 * 64 * len(sequences)
    assert packing.pack_documents(none, definition).count() == 0


def test_language_model(docs, none):
    model = language_model.train_model(docs)
    tokens = [[*words(r.text), None] for r in docs.collect()]
    every = [x for y in tokens for x in y]
    assert (model.n_tokens, model.n_words) == (len(every), len(set(every)))
    for r in language_model.score_texts(docs, model).collect():
        own = [*words(r.text), None]
        base = sum(np.log10((every.count(x) + 1) / (len(every) + len(set(every)) + 1)) for x in own) if len(own) < 50 else None
        assert r.language_model.n_known == len(own)
        assert base is None or abs(r.language_model.base_score - base) < 1e-9 * len(own)
        assert r.language_model.score <= 0
    empty = language_model.train_model(none)
    assert all(r.language_model.score <= 0 for r in language_model.score_texts(docs, empty).collect())


def test_elias_fano():
    values = np.sort(np.random.default_rng(1).integers(0, 99999, 3000))
    assert (language_model.EliasFano(*language_model.EliasFano.encode(values)).at(np.arange(3000)) == values).all()


def test_toxicity(docs, none, spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=80) + (["vilething"] * 3 if i % 4 == 0 else []) + rng.choices(WORDS, k=40)), int(i % 4 == 0)) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fitted(frame.where("doc_id < 350"), "doc_id", "text", "toxic")
    right = [(r.toxicity >= 0.7) == r.toxic for r in toxicity.score_toxicity(frame.where("doc_id >= 350"), weights).collect()]
    assert sum(right) > 0.95 * len(right)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, weights).collect())
    assert toxicity.score_toxicity(none, toxicity.fitted(none.selectExpr("*", "1 as toxic"), "doc_id", "text", "toxic")).count() == 0


def test_toxicity_of_a_window_depends_on_its_words_only():
    weights = toxicity.train(pa.array(["good words", "vile words"] * 20), np.array([0, 1] * 20), epochs=1)
    weights["embed"] = np.random.default_rng(1).normal(size=weights["embed"].shape).astype(np.float32)
    buckets, at = np.array([[5, 6, 7, 17], [5, 6, 8, 0]]), np.array([[0], [1]])
    alone = [toxicity.logits(buckets[i : i + 1], at[:1], weights)[0] for i in (0, 1)]
    assert np.allclose(toxicity.logits(buckets, at, weights), alone) and not np.isclose(*alone)


def test_subwords(docs):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    own, library = subwords.Subwords(model), SentencePieceProcessor(model_proto=model)
    for x in ["a", "  two  spaces ", "日本語 🎉 text", "x = {\n\n  y: 12345\t}"]:
        assert own.encode(x) == library.encode(x)
        assert all(own.decode(own.encode(x + "▁ ▁b", seed, 0.4)) == x + "▁ ▁b" for seed in range(5))
    long = "several reasonable words together make a difference"
    assert len({tuple(own.encode(long, seed, 0.3)) for seed in range(8)}) > 3
    assert all(r.subwords.lossless for r in subwords.encode_documents(docs, model).collect())
    # Every occurrence of a word varies on its own, long ones too, and so do equal texts of two documents.
    found = own.encode("\n".join(["considerations"] * 500), 1, 0.1)
    lines = " ".join(map(str, found)).split(f" {own.encode(chr(10))[-1]} ")
    assert len(set(lines)) > 8 and 0.9**14 < max(map(lines.count, lines)) / 500 < 0.9
    assert own.encode(long * 9, 1, 0.1, key=1) != own.encode(long * 9, 1, 0.1, key=2)


def test_licenses(docs, none, spark):
    notice = licenses.HEADERS["MIT permission"]
    changed = notice.replace("hereby ", "").replace("obtaining", "getting")
    rows = [(1, "some text before\n" + notice + " and after"), (2, "the the " + changed), (3, "permission is a license to do it"), (4, None)]
    got = {r.doc_id: r.licenses for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][0].name == "MIT permission" and got[1][0].coverage == 1 and got[1][0].first == 3
    assert got[2][0].name == "MIT permission" and 0.9 < got[2][0].coverage < 1
    assert got[3] == [] and got[4] == []
    assert licenses.find_notices(none).count() == 0 and licenses.find_notices(docs).count() == docs.count()


def test_every_occurrence_of_a_notice(spark):
    notice, filler = licenses.HEADERS["MIT permission"], " ".join(WORDS)
    changed = notice.replace("hereby ", "").replace("obtaining", "getting")
    rows = [(1, f"{filler} {notice} {notice} {filler} {changed} {filler}"), (2, f"{filler} free software license {filler} Released under the MIT License. {filler} the mit license, under a license")]
    got = {r.doc_id: r.licenses for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    n = len(notice.split())
    assert [(x.name, x.first) for x in got[1]] == [("MIT permission", 400), ("MIT permission", 400 + n), ("MIT permission", 800 + 2 * n)]
    assert [(x.name, x.coverage) for x in got[2]] == [("MIT", 1)]


def test_licenses_of_many_families(spark):
    texts = {x: y[0] for x, y in licenses.NOTICES.items()}
    rows = [(x, f"one two\n{y}\nthree four") for x, y in texts.items()]
    got = {r.name: r.licenses for r in licenses.find_notices(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert {x: (got[x][0].name, got[x][0].coverage) for x in texts} == {x: (x, 1) for x in texts}
    assert {"BSD-3-Clause text", "MPL-2.0 text", "LGPL-2.1 header", "AGPL-3.0", "ISC", "CC-BY-SA-4.0", "All rights reserved"} <= set(texts)


def test_jensen_shannon_distance():
    assert quality.js_distance(np.array([[1, 0], [5, 5]]), np.array([[0.0, 1.0], [0.5, 0.5]])).round(6).tolist() == [1, 0]


def test_digest_is_stable():
    assert line_dedup.digest(b"x") == hashlib.blake2b(b"x", digest_size=16).digest()
