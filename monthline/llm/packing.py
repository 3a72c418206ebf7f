"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

A document gives full sequences and one rest.  The histogram of rest lengths,
whose size the sequence length bounds, is all that the plan needs: a linear
program over packing patterns, new patterns priced by a knapsack dynamic
program, solutions rounded down and what is left over packed greedily.  Each
rest then finds its place from its rank among those of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm.graph import written
from monthline.session import run_dir
from monthline.sources.tables import table_path

GRAIN = 4
CACHED_WORDS = 300_000
RANKED_TOGETHER = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(1)
def encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to token ids (packed as little-endian 32-bit integers) by a tokenizer's JSON definition.

    A byte-level tokenizer never joins what a single space parts, so each word
    is encoded once, with the space before it, and remembered; when too many
    are, only those that came up again stay.  Texts with adjoining white space
    are encoded whole.  A Python process keeps its last encoder for later tasks.
    """
    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(definition), json.loads(definition)
    before = spec.get("pre_tokenizer") or {}
    by_word = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True) and not spec.get("normalizer")
    whole = re.compile(r"\s\s") if by_word else re.compile("")
    known: dict[str, bytes] = {}
    again: set[str] = set()
    token_bytes = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
    for token, i in tokenizer.get_vocab().items() if by_word else ():
        token_bytes[i] = len(token)  # one character stands for each byte
    ids_of = lambda texts: [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(words: list[str]) -> None:
        """Encode new words as one text and part its ids by the bytes that they stand for."""
        words = [" " + x for x in words]
        ids = ids_of(["".join(words)])[0]
        cuts = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum([len(x.encode()) for x in words])) + 1
        data, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * cuts).tolist()):
            known[word[1:]] = data[at:end]
            at = end

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CACHED_WORDS:
            kept = {x: known[x] for x in again} if len(again) < CACHED_WORDS // 2 else {}
            known.clear()
            known.update(kept)
            again.clear()
        odd = [i for i, x in enumerate(texts) if whole.search(x)]
        found = dict(zip(odd, (x.tobytes() for x in ids_of([texts[i] for i in odd]))))
        split = {i: x.split(" ") for i, x in enumerate(texts) if i not in found}
        words = set().union(*(x[1:] for x in split.values()))
        new = words.difference(known)
        again.update(words.difference(new))
        alone = [x for x in new if x[:1].isspace() or x[-1:].isspace() or not x]
        known.update(zip(alone, (x.tobytes() for x in ids_of([" " + x for x in alone]))))
        if plain := list(new.difference(alone)):
            learn(plain)
        for (i, x), first in zip(split.items(), ids_of([x[0] for x in split.values()])):
            found[i] = first.tobytes() + b"".join(map(known.__getitem__, x[1:]))
        return [found[i] for i in range(len(texts))]

    return encode


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..n within the capacity, and its counts (unbounded knapsack)."""
    n = len(values)
    best, taken, worth = np.zeros(capacity + 1), np.zeros(capacity + 1, int), values[::-1]
    for room in range(1, capacity + 1):
        k = min(room, n)
        gains = best[room - k : room] + worth[n - k :]
        i = int(gains.argmax())
        if gains[i] > best[room - 1] + 1e-12:
            best[room], taken[room] = gains[i], k - i
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(n, int), capacity
    while room > 0:
        if taken[room]:
            counts[taken[room] - 1] += 1
            room -= taken[room]
        else:
            room -= 1
    return best[capacity], counts


def filled_pattern(left: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence with the largest size left, filled up as far as the other sizes allow."""
    largest = int(np.flatnonzero(left > 0)[-1]) + 1
    pattern = np.zeros(capacity, int)
    pattern[largest - 1] = 1
    room = capacity - largest
    if room:
        values = np.where(left > 0, np.arange(1, capacity + 1) + 1e-4 * left / left.max(), 0)
        pattern[:room] += best_pattern(values[:room], room)[1]
    return pattern


def first_basis(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, patterns and uses of a greedy packing; each pattern uses up one size, so they form a basis."""
    left, sizes = counts.astype(float), np.flatnonzero(counts) + 1
    columns, use = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    while left.any():
        pattern = filled_pattern(left, capacity)
        held = np.flatnonzero(pattern)
        ratios = left[held] / pattern[held]
        out = held[ratios.argmin()]
        left[held] -= ratios.min() * pattern[held]
        left[out], left[left < 1e-9] = 0, 0
        i = np.searchsorted(sizes, out + 1)
        columns[:, i], use[i] = pattern[sizes - 1], ratios.min()
    for i in np.flatnonzero(~columns.any(0)):  # used up together with another size
        columns[i, i] = capacity // sizes[i]
    return sizes, columns, use


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination; calls no threaded routine, which may stall in a process that also runs a JVM."""
    n = len(matrix)
    work = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        pivot = i + int(np.abs(work[i:, i]).argmax())
        work[[i, pivot]] = work[[pivot, i]]
        work[i] /= work[i, i]
        factors = work[:, i].copy()
        factors[i] = 0
        work -= np.outer(factors, work[i])
    return work[:, n:]


def solve_patterns(counts: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns and fractional uses that hold all items in the fewest sequences, up to a share ``gap``.

    New patterns are priced at a mixture of the program's prices and those of
    the best lower bound so far, which keeps the prices from swinging.
    """
    sizes, columns, use = first_basis(counts, capacity)
    inverse, need = inverted(columns), counts[sizes - 1].astype(float)
    steady, bound = sizes / capacity, float(need @ sizes) / capacity
    for _ in range(len(sizes)):
        prices, weight = inverse.sum(0), 0.9
        while True:
            values = np.zeros(capacity)
            values[sizes - 1] = mixed = np.maximum(weight * steady + (1 - weight) * prices, 0)
            worth, pattern = best_pattern(values, capacity)
            if need @ mixed / worth > bound:
                bound, steady = float(need @ mixed / worth), mixed / worth
            column = pattern[sizes - 1].astype(float)
            better = column @ prices > 1 + 1e-7
            if better or not weight:
                break
            weight = weight / 2 if weight > 0.1 else 0
        if not better or use.sum() <= bound * (1 + gap):
            break
        step = inverse @ column
        ratios = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        use, entering = np.maximum(use - ratios[out] * step, 0), ratios[out]
        use[out] = entering
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out], columns[:, out] = pivot, column
    return sizes, columns, use


def plan_patterns(counts: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (how many items of each size 1..capacity) and how often to use each; they hold all items exactly."""
    plan, left = [], counts.copy()
    if left.any():
        sizes, columns, use = solve_patterns(counts, capacity, gap)
        for i in np.argsort(-use):
            pattern = np.zeros(capacity, int)
            pattern[sizes - 1] = columns[:, i].round().astype(int)
            held = pattern > 0
            times = min(int(use[i] + 1e-6), int((left[held] // pattern[held]).min()))
            if times > 0:
                plan.append((pattern, times))
                left -= times * pattern
    while left.any():
        pattern = np.minimum(filled_pattern(left, capacity), left)
        room = capacity - int(pattern @ np.arange(1, capacity + 1))
        while room and (fits := np.flatnonzero((left > pattern)[:room])).size:
            pattern[fits[-1]] += 1
            room -= int(fits[-1]) + 1
        plan.append((pattern, 1))
        left -= pattern
    return plan


def place_pieces(pieces: DataFrame, plan: Callable[[np.ndarray], list[tuple[np.ndarray, int]]], largest: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with the columns doc_id, start, length and size (1 to ``largest``).

    ``plan`` turns the number of pieces of each size into patterns (how many
    pieces of each size make a sequence) and how often to use each.
    """
    counts = np.zeros(largest, int)
    for size, n in pieces.groupBy("size").count().collect():  # one row per length at most
        counts[size - 1] = n
    first, filled = 0, [0] * len(counts)
    slots: list[list[tuple[int, int, int]]] = [[] for _ in counts]  # by size: first rank, pieces a sequence, first sequence
    for pattern, times in plan(counts):
        for i in np.flatnonzero(pattern).tolist():
            slots[i].append((filled[i], int(pattern[i]), first))
            filled[i] += times * int(pattern[i])
        first += times
    table = [np.array(x, np.int64).reshape(-1, 3) for x in slots]

    @arrow_udf("long")
    def sequence(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(), rank.to_numpy()
        found = np.empty(len(size), np.int64)
        for i in np.unique(size):
            own = size == i
            slot = table[i - 1][np.searchsorted(table[i - 1][:, 0], rank[own], "right") - 1]
            found[own] = slot[:, 2] + (rank[own] - slot[:, 0]) // slot[:, 1]
        return pa.array(found)

    # Ranks by size, from ranks within buckets of bounded size: no size is ever sorted in one task.
    buckets = int(counts.sum()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("size", "bucket").count().select("size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("doc_id", "start")) - 1
    placed = pieces.withColumn("rank", rank).join(bases, ["size", "bucket"]).withColumn("sequence_id", sequence("size", F.col("rank") + F.col("base")))
    in_order = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document and its place in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer; ``end_id`` closes every
    document.  Columns: ``doc_id``, ``start`` (tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and,
    if asked for, ``ids``.  A null text is an empty document, one token long.
    Only what fills whole sequences is cut off a document.  ``capacity`` must be
    a multiple of 4.
    """
    folder = run_dir(docs.sparkSession, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for doc, ids in zip(part["doc_id"].to_pylist(), encode([x or "" for x in part["text"].to_pylist()])):
                    ids += end
                    for i in range(0, len(ids), 4 * capacity):
                        piece = ids[i : i + 4 * capacity]
                        rows.append((doc, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *([np.frombuffer(piece, "<u4").astype(np.int32)] if with_ids else [])))
                yield pa.record_batch([pa.array(x, pa.list_(pa.int32()) if i == 5 else pa.int64()) for i, x in enumerate(zip(*rows))], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(rows[0])])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = written(source.mapInArrow(cut, PIECES + ", ids array<int>" * with_ids), f"{folder}/pieces").withColumn("size", F.ceil(F.col("length") / GRAIN).cast("int"))

    placed = place_pieces(pieces, lambda counts: plan_patterns(counts, len(counts)), capacity // GRAIN)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else []))


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")), tokenizer_definition(), with_ids=False)
