"""SentencePiece BPE encoding with seeded merge-dropout, and its exact inverse."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from math import inf, log, log1p
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.sources.tables import table_path

SPACE = "▁"  # stands for a space inside pieces
CACHED = 500_000


def gaps(seed: int, key: int, dropout: float) -> Iterator[float]:
    """How many merges of a text are made before each one that is skipped, when each is skipped by chance."""
    draw = Random(f"{seed} {key}").random
    scale = log1p(-dropout) if dropout < 1 else -inf
    while True:
        yield int(log(1 - draw()) / scale) if dropout else inf


class Subwords:
    """A byte-fallback BPE model of the sentencepiece library, without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        self.bytes_of = [b"" if loaded.is_control(i) or loaded.is_unknown(i) else bytes([int(loaded.id_to_piece(i)[1:-1], 16)]) if loaded.is_byte(i) else loaded.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.fallback = {self.bytes_of[i][0]: i for i in ids if loaded.is_byte(i)}
        plain = [i for i in ids if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i))]
        self.ids = {loaded.id_to_piece(i): i for i in plain}
        self.rank = {x: -loaded.get_score(i) for x, i in self.ids.items()}
        self.known: dict[str | tuple, tuple[list[int], int]] = {}

    def merged(self, word: str, skipped: tuple[int, ...] = ()) -> tuple[list[int], int]:
        """Ids of one word, and how many merges came up: the best-ranked one on the agenda goes first, unless its number is skipped."""
        rank, ids, n, pieces = self.rank, self.ids, len(word), list(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[x], i, x) for i in range(n - 1) if (x := word[i : i + 2]) in rank]
        heapify(agenda)
        n_merges = 0
        while agenda:
            _, i, both = heappop(agenda)
            left, j = pieces[i], after[i]
            if not left or j >= n or left + pieces[j] != both:
                continue
            n_merges += 1
            if n_merges - 1 in skipped:
                continue
            pieces[i], pieces[j] = both, ""
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (x := both + pieces[j]) in rank:
                    heappush(agenda, (rank[x], i, x))
            if (j := before[i]) >= 0 and (x := pieces[j] + both) in rank:
                heappush(agenda, (rank[x], j, x))
        found = []
        for piece in pieces:
            if piece:
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self.fallback[b] for b in piece.encode()]
        return found, n_merges

    def encode(self, text: str, seed: int = 0, dropout: float = 0.0, key: int = 0) -> list[int]:
        """Ids of a text.  Pieces never reach over the end of a word, so words are merged on their own.

        With dropout, every merge of every occurrence of a word is skipped by a
        chance of its own, which follows from seed, ``key`` and place.  What a word
        becomes when given merges are skipped is remembered.
        """
        if not text:
            return []
        if len(self.known) > CACHED:
            self.known.clear()
        ids, known, skips = [], self.known, gaps(seed, key, dropout)
        left = next(skips)  # merges until the next skipped one
        for i, part in enumerate((" " + text).split(SPACE)):  # the character itself is spelled in bytes
            ids += [self.fallback[b] for b in SPACE.encode()] if i else []
            for word in re.findall(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", part.replace(" ", SPACE)):
                if (found := known.get(word)) is None:
                    found = known[word] = self.merged(word)
                if left >= found[1]:
                    left -= found[1]
                else:
                    skipped: tuple[int, ...] = ()
                    while left < found[1]:
                        skipped += (left,)
                        left += 1 + next(skips)
                        if (found := known.get((word, skipped))) is None:
                            found = self.merged(word, skipped)
                            if len(skipped) < 3:
                                known[word, skipped] = found
                    left -= found[1]
                ids += found[0]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, whatever merges were skipped."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


@lru_cache(1)
def loaded(model: bytes) -> Subwords:
    return Subwords(model)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text", column: str = "subwords", seed: int = 1, dropout: float = 0.1, id_col: str = "doc_id") -> DataFrame:
    """Add a struct of a text's ``ids`` and whether they decode to it (``lossless``); null texts have no ids.

    Which merges are skipped follows from the seed and the document's id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("ids array<int>, lossless boolean")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        subwords = loaded(shared.value)
        whole = [x or "" for x in texts.to_pylist()]
        found, same = [], []
        for x, key in zip(whole, keys.to_pylist()):
            ids = subwords.encode(x, seed, dropout, key)
            found.append(pa.array(ids, pa.int32()))
            same.append(subwords.decode(ids) == x)
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(same)], ["ids", "lossless"])

    return docs.withColumn(column, encode(F.col(text_col).cast("string"), F.xxhash64(id_col)))


def segmented_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document with one merge in ten skipped, and whether they decode to its text."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return encode_documents(docs, model).select("doc_id", F.size("subwords.ids").alias("n_tokens"), "subwords.*")
