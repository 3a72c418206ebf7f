"""Score whole documents for toxicity with a bidirectional gated recurrent network over all overlapping windows.

A word enters by four learned vectors: of the word itself and of the characters
at its start (3 and 6 bytes) and end (3 bytes).  Attention pools the states of
a window; a document scores as its worst window does.  The network is trained
in numpy, inside one task, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.sources.tables import table_path

WINDOW, STRIDE = 32, 16
BUCKET_BITS = 15
WIDTH, HIDDEN, VIEWS = 6, 8, 4
Weights = dict[str, np.ndarray]


def word_buckets(part: text.Texts, found: text.Words) -> np.ndarray:
    """Rows of the embedding table for each word: the word, two beginnings and its end."""
    prefix = part.prefix_hashes(True)
    start, end = found.start, found.end
    views = [found.hash, *(text.range_hashes(prefix, start, np.minimum(start + n, end)) for n in (3, 6)), text.range_hashes(prefix, np.maximum(end - 3, start), end)]
    return np.stack([(x >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (i << BUCKET_BITS) for i, x in enumerate(views)], 1)


def windows(of: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (-1 beyond a text's end) and the text of each; every word is in one at least."""
    n = np.diff(of)
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // stride), 0) + 1, 0)
    doc = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    at = (of[doc] + number * stride)[:, None] + np.arange(WINDOW)
    return np.where(at < of[doc + 1][:, None], at, -1), doc


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_gru(gates: np.ndarray, own: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step; gates: steps x batch x 3H inputs."""
    h, states, trace = np.zeros((gates.shape[1], HIDDEN), np.float32), [], []
    for x in gates:
        past = h @ own
        rz = sigmoid(x[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        r, z = rz[:, :HIDDEN], rz[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * past[:, 2 * HIDDEN :])
        if keep:
            trace.append((h, r, z, new, past[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states.append(h)
    return np.stack(states), trace


def gru_gradient(d_states: np.ndarray, trace: list, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_gates, d_own, d = np.empty((*d_states.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(own), 0
    for t in range(len(trace) - 1, -1, -1):
        h, r, z, new, past = trace[t]
        d = d + d_states[t]
        d_new = d * (1 - z) * (1 - new * new)
        d_z, d_r = d * (h - new) * z * (1 - z), d_new * past * r * (1 - r)
        d_gates[t] = np.hstack([d_r, d_z, d_new])
        d_past = np.hstack([d_r, d_z, d_new * r])
        d_own += h.T @ d_past
        d = d * z + d_past @ own.T
    return d_gates, d_own


def pooled(states: np.ndarray, held: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logit of each window, the attention on each step and the pooled state."""
    score = np.where(held, states @ w["attend"], -1e9)
    share = np.exp(score - score.max(0))
    share /= share.sum(0)
    whole = (share[..., None] * states).sum(0)
    return whole @ w["out"] + w["bias"][0], share, whole


def logits(buckets: np.ndarray, at: np.ndarray, w: Weights, batch: int = 4096) -> np.ndarray:
    """The network's output for each window."""
    distinct, place = np.unique(buckets.astype(np.int64) @ (1 << BUCKET_BITS * np.arange(VIEWS)[::-1]), return_inverse=True)
    first = np.empty(len(distinct), np.int64)
    first[place] = np.arange(len(place))
    inputs = w["embed"][buckets[first]].reshape(len(first), -1)
    gates = [np.vstack([inputs @ w[f"in{d}"] + w[f"shift{d}"], w[f"shift{d}"][None]]) for d in (0, 1)]
    place, out = np.append(place, len(distinct)), []
    for i in range(0, len(at), batch):
        rows = place[at[i : i + batch]].T
        ahead, back = run_gru(gates[0][rows], w["own0"])[0], run_gru(gates[1][rows[::-1]], w["own1"])[0][::-1]
        out.append(pooled(np.concatenate([ahead, back], 2), (at[i : i + batch] >= 0).T, w)[0])
    return np.concatenate(out) if out else np.zeros(0)


def loss_gradient(buckets: np.ndarray, at: np.ndarray, label: np.ndarray, weight: np.ndarray, w: Weights) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Gradients of the weighted log loss: dense ones, and embedding rows with theirs."""
    held, rows = (at >= 0).T, buckets[at].transpose(1, 0, 2)
    inputs = w["embed"][rows].reshape(*rows.shape[:2], -1) * held[..., None]
    (ahead, trace0), (back, trace1) = (run_gru(x @ w[f"in{d}"] + w[f"shift{d}"], w[f"own{d}"], True) for d, x in ((0, inputs), (1, inputs[::-1])))
    states = np.concatenate([ahead, back[::-1]], 2)
    logit, share, whole = pooled(states, held, w)
    d = ((sigmoid(logit) - label) * weight / weight.sum()).astype(np.float32)
    d_whole = d[:, None] * w["out"]
    d_share = (states * d_whole).sum(2)
    d_score = share * (d_share - (share * d_share).sum(0))
    d_states = share[..., None] * d_whole + d_score[..., None] * w["attend"]
    grads = {"out": whole.T @ d, "bias": np.array([d.sum()]), "attend": (d_score[..., None] * states).sum((0, 1))}
    d_inputs = 0
    for k, x, trace, part in ((0, inputs, trace0, d_states[..., :HIDDEN]), (1, inputs[::-1], trace1, d_states[::-1, :, HIDDEN:])):
        d_gates, grads[f"own{k}"] = gru_gradient(part, trace, w[f"own{k}"])
        grads[f"in{k}"] = np.tensordot(x, d_gates, ((0, 1), (0, 1)))
        grads[f"shift{k}"] = d_gates.sum((0, 1))
        d_x = d_gates @ w[f"in{k}"].T
        d_inputs = d_inputs + (d_x if k == 0 else d_x[::-1])
    some = held.ravel()
    return grads, rows.reshape(-1, VIEWS)[some].ravel(), d_inputs.reshape(-1, WIDTH)[np.repeat(some, VIEWS)]


def train(texts: pa.Array, label: np.ndarray, epochs: int = 14, batch: int = 128, rate: float = 0.02, seed: int = 7) -> Weights:
    """Fit the network to document labels.

    At first every window of a toxic document counts as toxic; from the third
    epoch on only its worst window does, and clean documents add theirs.
    """
    rng = np.random.default_rng(seed)
    size, n_in = {"out": 2 * HIDDEN, "bias": 1, "attend": 2 * HIDDEN}, VIEWS * WIDTH
    w = {k: (rng.normal(size=n) * 0.3 * (k != "bias")).astype(np.float32) for k, n in size.items()}
    for d in (0, 1):
        w |= {f"in{d}": rng.normal(size=(n_in, 3 * HIDDEN)).astype(np.float32) * 0.3, f"own{d}": rng.normal(size=(HIDDEN, 3 * HIDDEN)).astype(np.float32) * 0.3, f"shift{d}": np.zeros(3 * HIDDEN, np.float32)}
    w["embed"] = rng.normal(size=(VIEWS << BUCKET_BITS, WIDTH)).astype(np.float32) * 0.05
    buckets, at, doc, base, words = [], [], [], 0, 0
    for part in text.chunks(texts):
        found = text.words(part)
        x, y = windows(found.of, WINDOW)
        buckets.append(word_buckets(part, found))
        at.append(np.where(x >= 0, x + words, -1))
        doc.append(y + base)
        base, words = base + len(part), words + len(found.start)
    if not words or label.min(initial=1) == label.max(initial=0):
        w["out"][:], w["bias"][:] = 0, -3 if not label.any() else 3
        return w
    buckets, at, doc = np.concatenate(buckets), np.concatenate(at), np.concatenate(doc)
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in w.items()}
    step = 0
    for epoch in range(epochs):
        toxic = label[doc] == 1
        use = rng.random(len(doc)) < np.where(toxic, 1.0, min(1.0, 3 * toxic.sum() / max(1, (~toxic).sum())))
        if epoch >= 2:
            order = np.lexsort((-logits(buckets, at, w), doc))
            top = order[np.unique(doc[order], return_index=True)[1]]
            use = (use & ~toxic) & (rng.random(len(doc)) < 0.15)
            use[top] = True
        rows = rng.permutation(np.flatnonzero(use))
        share = label[doc[rows]].mean()
        weight = np.where(label[doc] == 1, min(1 / max(share, 0.01), 3.0) if epoch < 2 else 1.0, 1.0)
        for i in range(0, len(rows), batch):
            own, step = rows[i : i + batch], step + 1
            grads, at_embed, d_embed = loss_gradient(buckets, at[own], label[doc[own]], weight[own], w)
            pace = rate * min(1, 2 * (1 - epoch / epochs)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            distinct, place = np.unique(at_embed, return_inverse=True)
            total = np.stack([np.bincount(place, d_embed[:, k], len(distinct)) for k in range(WIDTH)], 1)
            for k, g in [*grads.items(), ("embed", total)]:
                rows_of = distinct if k == "embed" else slice(None)
                m, v = moments[k]
                m[rows_of] = 0.9 * m[rows_of] + 0.1 * g
                v[rows_of] = 0.99 * v[rows_of] + 0.01 * g * g
                w[k][rows_of] -= pace * m[rows_of] / (np.sqrt(v[rows_of]) + 1e-6)
    return w


def fitted(labelled: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 4000) -> Weights:
    """Train on at most ``sample`` labelled documents, half of them toxic where there are as many."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and text is not null")
    ids = [rows.where(F.col("label") == x).select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample // 2).collect() for x in (0, 1)]  # at most ``sample``
    picked = rows.where(F.col("id").isin([r.id for x in ids for r in x]))  # so only these texts leave their place

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "id"])
        return pd.DataFrame({"weights": [pickle.dumps(train(pa.array(rows["text"], pa.string()), rows["label"].to_numpy()))]})

    found = picked.groupBy(F.lit("all")).applyInPandas(fit, "weights binary").first()
    return pickle.loads(found[0]) if found else train(pa.array([], pa.string()), np.zeros(0, int))


def score_toxicity(docs: DataFrame, weights: Weights, text_col: str = "text", column: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of each whole text's worst window; null texts and those without words score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for part in text.chunks(texts):
            found = text.words(part)
            at, doc = windows(found.of, STRIDE)
            if len(at):
                np.maximum.at(scores, doc + part.first, sigmoid(logits(word_buckets(part, found), at, shared.value).astype(float)))
        return pa.array(scores)

    return docs.withColumn(column, score(F.col(text_col).cast("string")))


def third(id_col: str) -> Column:
    """Remainder by 3 of the CRC-32 of an id's text, which splits documents into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that has seen the labels of two folds of three."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic")
    weights = fitted(docs.join(labels.where(third("doc_id") != 1), "doc_id"), "doc_id", "text", "toxic")
    return score_toxicity(docs, weights, column="score").select("doc_id", (third("doc_id") == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
