"""Pack whole tokenised documents into fixed-length sequences by the best-two-fit rule.

A sequence is filled greedily, largest documents first.  Then its smallest
document gives way to two unpacked ones, if these fill the room better.  Which
documents a sequence gets depends on lengths only, and the same choice repeats
until a length runs out; so the rule works on the histogram of lengths, and each
document finds its place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.graph import written
from monthline.llm.packing import place_pieces, tokenizer_definition
from monthline.llm.tokens import encoder
from monthline.session import run_dir
from monthline.sources.tables import table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_pair(left: np.ndarray, least: int, room: int) -> tuple[int, int] | None:
    """Two sizes among those left whose sum is the largest over ``least`` and within ``room``, the larger one first."""
    held = np.concatenate([[0], np.where(left > 0, np.arange(1, len(left) + 1), 0)])
    below = np.maximum.accumulate(held)
    small = np.flatnonzero(held[: room // 2 + 1])
    large = below[np.minimum(room - small, len(left))]
    twin = (large == small) & (left[small - 1] < 2)
    total = np.where((large >= small) & ~twin, small + large, 0)
    if not len(total) or total.max() <= least:
        return None
    i = int(total.argmax())
    return int(large[i]), int(small[i])


def filled_sequence(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Sizes and their numbers in the next sequence, given how many pieces of each size 1..capacity are left."""
    chosen: dict[int, int] = {}
    room = capacity
    while room and (fits := np.flatnonzero(left[:room])).size:
        size = int(fits[-1]) + 1
        n = min(int(left[size - 1]), room // size)
        chosen[size], room = n, room - n * size
        left[size - 1] -= n
    if room and sum(chosen.values()) > 1:
        smallest = min(chosen)
        if pair := best_pair(left, smallest, room + smallest):
            chosen[smallest] -= 1
            for size in pair:
                chosen[size] = chosen.get(size, 0) + 1
    return {size: n for size, n in chosen.items() if n}


def plan_sequences(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns (how many pieces of each size) and how often to use each; they hold all pieces exactly."""
    plan, left = [], counts.copy()
    while left.any():
        pattern = np.zeros(len(left), int)
        for size, n in filled_sequence(left.copy(), len(left)).items():
            pattern[size - 1] = n
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack_whole_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document and its place in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer; ``end_id`` closes every
    document.  A document is one piece unless it is longer than a sequence, when
    it is cut into full sequences and a rest.  Columns: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, if asked for, ``ids``.  A null text is an
    empty document, one token long.  Every input row is packed, repeated ones too;
    no rows give no pieces.  Other columns are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), int(end_id).to_bytes(4, "little")
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.list_(pa.int32())]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, rows = batch.slice(at, 1000), []
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"])):
                    ids += end
                    for i in range(0, len(ids), 4 * capacity):
                        piece = ids[i : i + 4 * capacity]
                        rows.append((doc, i // (4 * capacity), i // 4, len(piece) // 4, zlib.crc32(piece), *([np.frombuffer(piece, "<u4").astype(np.int32)] if with_ids else [])))
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = written(source.mapInArrow(cut, PIECES + ", ids array<int>" * with_ids), f"{run_dir(docs.sparkSession, 'two-fit')}/pieces")
    placed = place_pieces(pieces.withColumn("size", F.col("length").cast("int")), plan_sequences, capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else []))


def packed_whole_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens that keep documents whole."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return pack_whole_documents(docs, tokenizer_definition(name="word_bpe_49k.json"), with_ids=False)
