"""Score texts with a word-pair language model held in compact, memory-mapped trie levels.

Training counts are cut by word hash into shards.  A shard has its words (first
level), for each the place where its successors begin (a monotone sequence in
Elias-Fano code), and the successors in order (second level) with quantised
probabilities.  A pair is looked up by searching its word's own successors.
Tasks map the files and read only the pages they touch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.session import run_dir
from monthline.sources.tables import table_path

END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text, and for what precedes the first word
SHARD_BYTES = 24 * 1024 * 1024  # of text behind one shard
DISCOUNT = 0.75
LEVELS = 255 / 8.0  # quantisation steps for each power of ten, over eight of them


def quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-8)) * LEVELS), 0, 255).astype(np.uint8)


DEQUANTISED = 10 ** (-np.arange(256) / LEVELS)


class EliasFano:
    """A monotone sequence: low bits as they are, high bits in unary; ``at`` reads any places of it."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, shift: int):
        self.low, self.high, self.ones, self.shift = low, high, ones, shift

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        shift = min(15, max(0, int(values[-1] // len(values)).bit_length() - 1))
        places = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, bool)
        bits[places] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        return (values & ((1 << shift) - 1)).astype(np.uint16), high, np.cumsum(np.bitwise_count(high)).astype(np.uint32), shift

    def at(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right")
        rank = i - np.where(word > 0, self.ones[word - 1], 0)
        bits = np.unpackbits(self.high[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        place = (np.cumsum(bits, 1, dtype=np.uint8) <= rank[:, None]).sum(1)
        return ((word * 64 + place - i) << self.shift) | self.low[i]


def token_pairs(part: text.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the one before it, and the bounds of each text; a text ends with ``END``."""
    found = text.words(part)
    of = found.of + np.arange(len(found.of))
    tokens = np.full(len(found.hash) + len(part), END)
    tokens[np.arange(len(found.hash)) + found.text] = found.hash
    return np.concatenate([[END], tokens[:-1]]), tokens, of


def dealt_counts(shard_bits: int, held: int = 3_000_000):
    """Pair counts of each few million tokens, packed by the shard of the first word."""

    def pack(before: list[np.ndarray], tokens: list[np.ndarray]) -> pa.RecordBatch:
        words, place = np.unique(np.concatenate(before), return_inverse=True)
        pairs, n = np.unique((place.astype(np.uint64) << np.uint64(32)) | (np.concatenate(tokens) >> np.uint64(32)), return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32))
        shard = (words >> np.uint64(63 - shard_bits) >> np.uint64(1)).astype(np.int64)
        rows = []
        for i in np.unique(shard).tolist():
            a, b = np.searchsorted(shard, [i, i + 1])
            x, y = first[a], first[b]
            rows.append((i, words[a:b].tobytes(), np.diff(first[a : b + 1]).astype(np.uint32).tobytes(), pairs[x:y].astype(np.uint32).tobytes(), n[x:y].astype(np.uint32).tobytes()))
        return pa.record_batch([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))], ["shard", "words", "successors", "next", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, tokens, size = [], [], 0
        for batch in batches:
            for part in text.chunks(batch["text"]):
                x, y, _ = token_pairs(part)
                before.append(x)
                tokens.append(y)
                size += len(x)
                if size > held:
                    yield pack(before, tokens)
                    before, tokens, size = [], [], 0
        if size:
            yield pack(before, tokens)

    return scan


def shard_writer(folder: str):
    """Merge a shard's counts and write its trie levels to the shared folder."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        joined = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[column]])
        words, place = np.unique(np.repeat(joined("words", np.uint64), joined("successors", np.uint32)), return_inverse=True)
        pairs, where = np.unique((place.astype(np.uint64) << np.uint64(32)) | joined("next", np.uint32), return_inverse=True)
        n = np.bincount(where, joined("n", np.uint32), len(pairs))
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        total = np.bincount(owner, n, len(words))
        start = np.searchsorted(owner, np.arange(len(words) + 1))
        low, high, ones, shift = EliasFano.encode(start)
        levels = {
            "words": words, "counts": total.astype(np.int64), "backoff": quantised(DISCOUNT * np.diff(start) / total),
            "low": low, "high": high, "ones": ones, "shift": np.array([shift]), "next": pairs.astype(np.uint32), "share": quantised((n - DISCOUNT) / total[owner]),
        }
        shard = int(rows["shard"].iloc[0])
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for name, values in levels.items():  # a repeated task replaces whole files with equal ones
            part = f"{root}/.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(values.tobytes())
            store.move(part, f"{root}/{shard}-{name}")
        return pd.DataFrame({"shard": [shard], "n_words": [len(words)], "n_tokens": [int(total.sum())]})

    return build


class Trie:
    """The levels of all shards, mapped into memory when first used."""

    KINDS = {"words": np.uint64, "counts": np.int64, "backoff": np.uint8, "low": np.uint16, "high": np.uint64, "ones": np.uint32, "shift": np.int64, "next": np.uint32, "share": np.uint8}

    def __init__(self, folder: str, shard_bits: int, n_words: int, n_tokens: int):
        self.folder, self.shard_bits, self.n_words, self.n_tokens, self.shards = folder, shard_bits, n_words, n_tokens, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"shards": None}

    def open(self) -> dict[int, dict[str, np.ndarray]]:
        if self.shards is None:
            store, root = fs.FileSystem.from_uri(self.folder)
            local = isinstance(store, fs.LocalFileSystem)
            self.shards = {}
            for info in store.get_file_info(fs.FileSelector(root, allow_not_found=True)):
                shard, _, name = os.path.basename(info.path).partition("-")
                if name in self.KINDS:
                    data = np.memmap(info.path, self.KINDS[name], "r") if local else np.frombuffer(store.open_input_file(info.path).readall(), self.KINDS[name])
                    self.shards.setdefault(int(shard), {})[name] = data
        return self.shards

    def look_up(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each token, and the probability of each after the one before it."""
        words, place = np.unique(np.concatenate([before, tokens]), return_inverse=True)
        before, tokens = place[: len(before)], place[len(before) :]
        pairs, where = np.unique(before * len(words) + tokens, return_inverse=True)
        first, then = np.divmod(pairs, max(len(words), 1))
        counts, backoff, share = np.zeros(len(words), np.int64), np.ones(len(words)), np.zeros(len(pairs))
        shard = (words >> np.uint64(63 - self.shard_bits) >> np.uint64(1)).astype(np.int64)
        for i, levels in self.open().items():
            a, b = np.searchsorted(shard, [i, i + 1])
            if a == b:
                continue
            at = np.minimum(np.searchsorted(levels["words"], words[a:b]), len(levels["words"]) - 1)
            known = levels["words"][at] == words[a:b]
            counts[a:b] = np.where(known, levels["counts"][at], 0)
            backoff[a:b] = np.where(known, DEQUANTISED[levels["backoff"][at]], 1)
            x, y = np.searchsorted(first, [a, b])
            own = np.flatnonzero(known[first[x:y] - a]) + x
            node = at[first[own] - a]
            starts = EliasFano(levels["low"], levels["high"], levels["ones"], int(levels["shift"][0]))
            low, end, goal = starts.at(node), starts.at(node + 1), (words[then[own]] >> np.uint64(32)).astype(np.uint32)
            high = end.copy()
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (levels["next"][np.minimum(middle, len(levels["next"]) - 1)] < goal)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            low = np.minimum(low, end - 1)
            share[own] = np.where(levels["next"][low] == goal, DEQUANTISED[levels["share"][low]], 0)
        n, v = max(self.n_tokens, 1), self.n_words
        single = np.where(counts > 0, (counts - DISCOUNT) / n, DISCOUNT * v / n if v else 1.0)
        return counts[tokens], (share + backoff[first] * single[then])[where]


def train_model(docs: DataFrame, text_col: str = "text") -> Trie:
    """Count all words and word pairs of the documents and write the trie to the shared folder."""
    folder = f"{run_dir(docs.sparkSession, 'language-model')}/trie"
    folder = folder if "://" in folder else f"file://{folder}"
    source = docs.select(F.col(text_col).cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = int(size // SHARD_BYTES).bit_length()
    counts = source.mapInArrow(dealt_counts(shard_bits), "shard int, words binary, successors binary, next binary, n binary")
    built = counts.groupBy("shard").applyInPandas(shard_writer(folder), "shard int, n_words long, n_tokens long")
    n_words, n_tokens = built.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    return Trie(folder, shard_bits, n_words or 0, n_tokens or 0)


def score_texts(docs: DataFrame, model: Trie, text_col: str = "text", column: str = "language_model") -> DataFrame:
    """Add a struct of token counts, ``base_score`` (add-one word frequencies) and ``score``, both log10 probabilities.

    Words not met in training count as one event, so both scores are
    probabilities over the same events.  A null text is empty: its end alone.
    """

    @arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text.chunks(texts):
            before, tokens, of = token_pairs(part)
            counts, p = model.look_up(before, tokens)
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            rows.append([np.diff(of), *(np.add.reduceat(x, of[:-1]) for x in ((counts > 0).astype(np.int64), base, np.log10(p)))])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(column, score(F.col(text_col).cast("string")))


def fold(id_col: str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six folds of seven."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    model = train_model(docs.where(fold("doc_id", 7) != 2))
    scored = score_texts(docs, model, column="model")
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "model.n_tokens", "model.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "model.base_score", "model.score")
