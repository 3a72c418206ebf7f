"""Word runs, hard negatives and whole-document packing against plain Python, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from monthline.llm import hard_negatives, tokens, two_fit, word_runs
from monthline.llm.packing import tokenizer_definition


def plain_runs(words, least_words=6, least_copies=4):
    """Every maximal stretch by trying all periods."""
    found = {}
    for period in range(1, len(words) // least_copies + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least_words, least_copies * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_random_lists():
    rng = random.Random(3)
    for _ in range(500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(60))]
        unit = words[: rng.randrange(1, 4)]
        words = words[: rng.randrange(20)] + unit * rng.randrange(12) + words[rng.randrange(20) :]
        got = zip(*(x.tolist() for x in word_runs.runs(np.array(words, np.uint64), 6, 4)))
        assert sorted(got) == plain_runs(words)


def test_find_runs(spark):
    texts = ["", None, "one two", "a b " * 9, "x a  b\ta b\na b a b y", "no no no no no no No", "w " * 3000 + "end", "é ü " * 5 + "é"]
    rows = [(i, x, "kept") for i, x in enumerate([*texts, texts[3]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    got = {r.doc_id: r.repeats for r in word_runs.find_runs(frame).collect()}
    for i, x, _ in rows:
        words = [w for w in (x or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert word_runs.find_runs(frame.limit(0)).count() == 0


def test_run_digests(spark):
    frame = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, None)], "doc_id long, text string")
    one, two = word_runs.run_digests(frame).orderBy("doc_id").collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha(""))


def plain_negatives(rows, anchors):
    """All rows sorted for each anchor."""
    sound = {r[0]: (r[1], [int(np.floor(256 * x)) for x in r[2]]) for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])}
    out = []
    for a in sorted(anchors.intersection(sound)):
        score = {i: sum(x * y for x, y in zip(sound[a][1], v)) for i, (_, v) in sound.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and sound[i][0] == sound[a][0]][:5]:
            near = [i for i in order if sound[i][0] != sound[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(near[:5])]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"ROWS_A_SUBTREE": 40, "ROWS_TOGETHER": 60, "ANCHORS_TOGETHER": 7, "LEAF_ROWS": 10, "FANOUT": 4}])
def test_hard_negatives(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * rng.choice([0, 0.05, 0.5])).tolist() for i in range(400)]
    rows = [(i, int(rng.integers(3)), v, "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, vectors[0], "x"), (1010, 1, None, "x"), (1020, 1, [1.0, None], "x"), (1030, 1, [float("nan")] * 8, "x"), (1040, 2, [0.0] * 8, "x"), (1050, 0, [2.0, 1.0], "x"), (1060, 9, vectors[1], "x"), rows[20]]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, rank string")
    got = hard_negatives.mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0})
    if not limits:
        assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_word_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = [" ", "\n", "\t", "\xa0", "a", "Bc", "X's", "é", "é", "\x1f", "\x85", "12", "<|endoftext|>", "!?", "　", "ΑΣ", "don't"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000))]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = tokenizer_definition(name=name)
        want = [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
        assert list(tokens.encoder(definition)(pa.array(texts))) == want


def test_best_two_fit_replaces_the_smallest():
    left = np.zeros(10, int)
    left[[6, 1]] = [1, 2]  # 7 + 2 leave one; no pair fits the three that 7 leaves better than 2 does
    assert two_fit.filled_sequence(left.copy(), 10) == {7: 1, 2: 1}
    counts = np.zeros(20, int)
    counts[[10, 6, 4, 3]] = 1  # 11 + 7 leave two; 5 + 4 fill the nine that 7 leaves
    assert two_fit.filled_sequence(counts, 20) == {11: 1, 5: 1, 4: 1}


def test_pack_whole_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "beta,", "Gamma", "délta"], k=rng.choice([1, 9, 40, 200]))) for _ in range(200)] + [None, "", "x"]
    rows = [(i, x, "y") for i, x in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, length string")
    definition = tokenizer_definition(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = two_fit.pack_whole_documents(frame, definition, capacity=64).collect()
    tokenizer, of, sequences = Tokenizer.from_str(definition), defaultdict(list), defaultdict(list)
    for r in got:
        of[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    for i, x in enumerate(texts):
        ids = [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0]
        pieces = sorted(of[i], key=lambda r: (r.piece, r.sequence_id))[:: 2 if i == 2 else 1]
        assert [(r.piece, r.start) for r in pieces] == [(k, 64 * k) for k in range(-(-len(ids) // 64))]
        assert [t for r in pieces for t in r.ids] == ids
    for held in sequences.values():
        assert sorted(held)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(held), sorted(held)[1:])) and sum(n for _, n in held) <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1
    assert two_fit.pack_whole_documents(frame.limit(0), definition).count() == 0
