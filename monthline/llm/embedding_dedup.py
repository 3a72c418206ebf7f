"""Find near-equal embeddings by cross-polytope hashing after fast Hadamard rotations.

A vector is turned by random signs and Hadamard transforms and hashed to its
largest coordinate and sign.  It lies in several buckets a table: the best one
and its closest runners-up.  Every pair that meets is verified in double
precision and counted in the first bucket the two share, so no list of pairs
is kept.  Buckets are cut into blocks of bounded size, each two of which meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import text
from monthline.llm.graph import components, forest, written
from monthline.session import run_dir
from monthline.sources.tables import table_path

TABLES, PROBES = 4, 4
BLOCK_ROWS = 1500


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def rotated(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    return x


def bucket_codes(vectors: np.ndarray, parts: int, tables: int = TABLES, probes: int = PROBES, seed: int = 11) -> np.ndarray:
    """For each vector its ``probes`` closest buckets in each table.

    A bucket joins ``parts`` cross-polytope hashes.  Its distance is the sum of
    what each chosen coordinate falls short of the largest one.
    """
    n, width = vectors.shape
    padded = np.zeros((n, 1 << max(0, width - 1).bit_length()))
    padded[:, :width] = vectors
    rng, codes, rows = np.random.default_rng(seed), [], np.arange(n)[:, None]
    for table in range(tables):
        code, lack = text.mix(np.full((n, 1), width * 64 + table, np.uint64)), np.zeros((n, 1))
        for _ in range(parts):
            turned = rotated(padded, rng)
            both = np.hstack([turned, -turned])
            best = np.argsort(-both, axis=1, kind="stable")[:, :probes]
            short = both[rows, best[:, :1]] - both[rows, best]
            code = text.mix(code[:, :, None] * np.uint64(31) + best[:, None, :].astype(np.uint64) + np.uint64(1)).reshape(n, -1)
            lack = (lack[:, :, None] + short[:, None, :]).reshape(n, -1)
            near = np.argsort(lack, axis=1, kind="stable")[:, :probes]
            code, lack = code[rows, near], lack[rows, near]
        codes.append(code)
    return np.sort(np.hstack(codes).view(np.int64), axis=1)


def n_tables(parts: int) -> int:
    """Tables that keep recall level: each joined hash beyond two halves the chance that near vectors meet in one table."""
    return int(np.ceil(TABLES * 2.25 ** max(0, parts - 2)))


def count_links(bucket: int, vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, cut: np.ndarray, both: bool, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each row to others that it first meets in this bucket, and edges that join linked rows.

    With ``both``, only rows of different cuts are compared: each cut has a block of its own.
    """
    n_links, a, b = np.zeros(len(vectors), np.int64), [], []
    for i in range(0, len(vectors), 64):
        near = vectors[i : i + 64] @ vectors.T >= least
        x, y = np.nonzero(near)
        x += i
        some = (x != y) & ((cut[x] != cut[y]) if both else True)
        x, y = x[some], y[some]
        earlier = (codes[x][:, :, None] == codes[y][:, None, :]) & (codes[x] < bucket)[:, :, None]
        first = ~earlier.any((1, 2))
        x, y = x[first], y[first]
        n_links += np.bincount(x, copies[y], len(vectors)).astype(np.int64)
        joined = forest(np.maximum(x, y), np.minimum(x, y))
        a.append(joined[0])
        b.append(joined[1])
    return n_links, *forest(np.concatenate(a), np.concatenate(b))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is ``least`` or more.  ``component_id`` is the
    smallest id reachable by links; ``kept`` marks the row that has it.  Vectors
    that are null, zero, or hold a null or non-finite component link with
    nothing, nor do vectors of different lengths.  Ids are unique integers.
    """
    folder = run_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("vector")).otherwise(F.lit(None)))
    distinct = rows.where("node is not null").groupBy("node").agg(F.min_by("vector", "id").alias("vector"), F.count("*").alias("copies"))
    distinct = written(distinct, f"{folder}/distinct")
    parts, room = 1, 8 * 128
    while distinct.count() > room:
        parts, room = parts + 1, room * 128
    tables = n_tables(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for _, same in table.groupby(table["vector"].map(len)):
                matrix = np.stack(same["vector"])
                matrix /= np.abs(matrix).max(1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                codes = bucket_codes(matrix, parts, tables)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({"node": same["node"], "copies": same["copies"], "vector": list(matrix), "codes": list(codes)}), preserve_index=False)

    dealt = written(distinct.mapInArrow(deal, "node long, copies long, vector array<double>, codes array<long>"), f"{folder}/dealt")
    spots = dealt.select("node", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = spots.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    cuts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    spots = spots.join(sizes, "bucket").withColumn("cuts", cuts).withColumn("cut", F.pmod(F.xxhash64("node"), "cuts").cast("int"))
    spots = spots.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    spots = spots.select("node", "bucket", "cut", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"), "cuts")
    n_blocks = dealt.count() * tables * PROBES // BLOCK_ROWS + 1
    block = F.when(F.col("cuts") > 1, F.xxhash64("bucket", "low", "high")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(n_blocks)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (bucket, low, high), own in block.groupby(["bucket", "low", "high"]):
            if len(own) > 1:
                node = own["node"].to_numpy()
                n, a, b = count_links(bucket, np.stack(own["vector"]), np.stack(own["codes"]), own["copies"].to_numpy(), own["cut"].to_numpy(), low != high, least)
                found += [pd.DataFrame({"node": node[n > 0], "n": n[n > 0]}, dtype="Int64"), pd.DataFrame({"a": node[a], "b": node[b]}, dtype="Int64")]
        empty = pd.DataFrame({"node": [], "n": [], "a": [], "b": []}, dtype="Int64")
        return pd.concat([empty, *found])[["node", "n", "a", "b"]]

    met = spots.withColumn("block", block).join(dealt, "node").groupBy("block").applyInPandas(compare, "node long, n long, a long, b long")
    met = written(met, f"{folder}/links")
    links = met.where("node is not null").groupBy("node").agg(F.sum("n").alias("n"))
    joined = components(vectors.sparkSession, met.where("a is not null").select("a", "b"))
    rows = rows.drop("vector").join(distinct.select("node", "copies"), "node", "left").join(links, "node", "left").join(joined, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    lowest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    component = F.coalesce("lowest", "id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))
    return rows.join(lowest, "component", "left").select(F.col("id").alias(id_col), n_links.alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_equal_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    return near_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
