"""Remove lines that other documents hold as well, with two Bloom filters.

A first scan records which line hashes were seen once and which twice; a
second sends only lines that the twice-seen filter suspects to an exact count.
The filters have a fixed size, so what is broadcast never grows: with more
lines than they are meant for, more lines are merely suspected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.llm.graph import written
from monthline.session import run_dir
from monthline.sources.tables import table_path

FILTER_BITS = 27
BLOCK_BITS = 20
STRIP = b" \t\n\v\f\r"


def long_lines(texts: text.Texts, least: int) -> tuple[np.ndarray, ...]:
    """Stripped start and end, text number and hash of every line of ``least`` characters at least."""
    found = text.words(texts)
    start, end, of = text.lines(texts)
    first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end) - 1
    some = last >= first
    start, end, of = found.start[first[some]], found.end[last[some]], of[some]
    n_characters = text.characters(texts)
    some = n_characters[end] - n_characters[start] >= least
    start, end, of = start[some], end[some], of[some]
    return start, end, of, text.range_hashes(texts.prefix_hashes(True), start, end)


def filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter bits of each hash."""
    shift = np.uint64(64 - bits)
    return np.stack([hashes >> shift, (hashes << np.uint64(bits)) >> shift]).astype(np.int64)


def seen_places(least: int, bits: int):
    """Per task: which bits of the once-seen and the twice-seen filter its documents set, by block of the filters."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.zeros(0, np.uint64)]
            for part in text.chunks(batch["text"]):
                _, _, of, keys = long_lines(part, least)
                order = np.lexsort((keys, of))
                keys, of = keys[order], of[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
                hashes.append(keys[new])
            distinct, n = np.unique(np.concatenate(hashes), return_counts=True)
            once, twice = (np.unique(filter_places(x, bits)) for x in (distinct, distinct[n > 1]))
            blocks = np.unique(once >> BLOCK_BITS)
            cut = lambda x: [x[np.searchsorted(x, k << BLOCK_BITS) : np.searchsorted(x, (k + 1) << BLOCK_BITS)] for k in blocks.tolist()]
            packed = [[(x & ((1 << BLOCK_BITS) - 1)).astype(np.uint32).tobytes() for x in cut(y)] for y in (once, twice)]
            yield pa.record_batch([pa.array(blocks, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)], ["block", "once", "twice"])

    return scan


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the twice-seen filter: a bit is set twice if one task saw it twice or two tasks saw it once."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, once, twice in zip(*(x.to_pylist() for x in batch.columns)):
            seen, again = filters.setdefault(block, (np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)))
            places = np.frombuffer(once, np.uint32)
            again[places[seen[places]]] = True
            again[np.frombuffer(twice, np.uint32)] = True
            seen[places] = True
    for block, (_, again) in filters.items():
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], ["block", "bits"])


def digest(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, stats: str | None = None, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Keep a line that several documents hold only in the one with the smallest id.

    Lines are compared stripped of ASCII white space and with A-Z lower-cased;
    those under ``least`` characters always stay.  The kept document keeps all
    its copies of the line.  All columns return, ``text_col`` with what is left
    (null and empty texts as they are); ``stats`` names an added struct of
    ``n_lines`` (before) and ``n_dropped``.  Rows without an id, and equal rows,
    do not make a line repeated; rows of one id lose the same lines.

    ``filter_bits`` is the binary logarithm of a filter's size: about 16 bits a
    distinct line keep needless suspicions rare.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-dedup")
    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = source.select("text").mapInArrow(seen_places(least, filter_bits), "block int, once binary, twice binary").repartition("block").mapInArrow(merge_filters, "block int, bits binary")
    bits = np.zeros((1 << filter_bits) // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row["block"] << (BLOCK_BITS - 3)
        bits[at : at + (1 << (BLOCK_BITS - 3))] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            for part in text.chunks(batch["text"]):
                start, end, of, keys = long_lines(part, least)
                a, b = filter_places(keys, filter_bits)
                hit = np.flatnonzero((twice[a >> 3] << (a & 7).astype(np.uint8)) & (twice[b >> 3] << (b & 7).astype(np.uint8)) & 128)
                data = text.LOWER[part.data].tobytes()
                found = [digest(data[i:j]) for i, j in zip(start[hit].tolist(), end[hit].tolist())]
                yield pa.record_batch([batch["id"].take(pa.array(of[hit] + part.first)), pa.array(found, pa.binary())], ["id", "line"])

    id_type = docs.schema[id_col].dataType.simpleString()
    held = written(source.mapInArrow(suspects, f"id {id_type}, line binary"), f"{folder}/suspects")
    firsts = held.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    drops = held.join(firsts, "line").where("id > first").groupBy("id").agg(F.collect_set("line").alias("lines"))

    @arrow_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, before, gone = [], [], []
        for whole, drop in zip(texts, dropped):
            whole = whole.as_py()
            if drop.is_valid and whole is not None:
                drop, lines = set(drop.as_py()), whole.encode().split(b"\n")
                keys = [x.strip(STRIP).lower() for x in lines]
                left = [x for x, key in zip(lines, keys) if len(key) < least or digest(key) not in drop]
                before.append(len(lines))
                gone.append(len(lines) - len(left))
                whole = b"\n".join(left).decode()
            else:
                before.append((whole or "").count("\n") + 1)
                gone.append(0)
            kept.append(whole)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    rows = rows.join(drops, "id", "left").select("row", rest(F.col(f"row.{text_col}"), "lines").alias("rest"))
    columns = [F.col("rest.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != stats]
    return rows.select(*columns, *([F.struct("rest.n_lines", "rest.n_dropped").alias(stats)] if stats else []))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once repeated lines are gone: line counts and a digest of the text."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, stats="lines").select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
