"""Group documents whose word-shingle sets overlap, with no pair of documents missed.

1. Keys: a set is dealt into parts by hash, with more parts than two similar
   sets can have different shingles; so two similar sets have equal parts, and how
   many at least is known.  Documents with fewer parts that any others have are
   done: they cannot link.  The rest are candidates where they have an equal part.
2. Search: candidates meet in blocks of bounded size, and a T-occurrence search
   over inverted lists (short lists merged, long lists probed) finds the
   documents that share enough shingles with each one.

Equal sets are one node throughout, so thousands of copies cost one search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.llm.graph import components, forest, written
from monthline.session import run_dir
from monthline.sources.tables import table_path

SHARDS = 4096
KEYS_HELD = 2_000_000
BLOCK_SHINGLES = 3_000_000
FILTER_BITS = 27
SPARE = 4  # one part more for so many possible differences, so that a chance match does not make a candidate


def shingle_sets(texts: text.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order; a text of fewer words has all of them as one."""
    found = text.words(texts)
    n = np.diff(found.of)
    grams = text.ngram_hashes(found.hash, width)
    inside = found.text[: len(grams)] == found.text[width - 1 :] if len(grams) else np.zeros(0, bool)
    of, grams = found.text[: len(grams)][inside], grams[inside]
    short = np.flatnonzero((n > 0) & (n < width))
    single = [text.ngram_hashes(found.hash[found.of[i] : found.of[i + 1]], n[i])[0] for i in short]
    found = np.unique(text.packed(np.concatenate([of, short]), np.concatenate([grams, np.array(single, np.uint64)])))
    return (found >> np.uint64(text.HASH_BITS)).astype(np.int64), found & np.uint64((1 << text.HASH_BITS) - 1)


def signatures(of: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Set size and set hash of each of n texts."""
    total = np.zeros(n, np.uint64)
    np.add.at(total, of, text.mix(hashes))
    size = np.bincount(of, minlength=n)
    return size, text.mix(total + size.astype(np.uint64)).view(np.int64)


def size_levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each level and the most differences of a similar pair whose smaller set lies in it.

    Similar sets lie in one level or in neighbouring ones.
    """
    start = [1]
    while start[-1] <= largest:
        start.append(start[-1] * 100 // percent + 1)
    top = np.array(start[1:], np.int64) - 1
    return np.array(start[:-1]), (100 - percent) * (top + top * 100 // percent) // (100 + percent)


def part_keys(of: np.ndarray, hashes: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every part that can equal a part of a similar set, and how many of a text's parts must.

    Parts that are empty count for nothing, unless a text has so many of them that
    it may have no other part in common with a similar one.
    """
    starts, differences = size_levels(percent, int(size.max(initial=1)))
    n_parts = differences + differences // SPARE + 2
    own = np.searchsorted(starts, size, "right") - 1
    scrambled, texts, keys, least = text.mix(hashes), [], [], np.full(len(size), np.iinfo(np.int64).max)
    for level in (own, own - 1):
        some_level = (size > 0) & (level >= 0)
        k = np.where(some_level, n_parts[np.maximum(level, 0)], 0)
        base = np.concatenate([[0], np.cumsum(k)])
        some = k[of] > 0
        place = base[of[some]] + (hashes[some] % k[of[some]].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(base[-1], np.uint64), np.zeros(base[-1], bool)
        np.add.at(total, place, scrambled[some])
        filled[place] = True
        text_of = np.repeat(np.arange(len(size)), k)
        number = np.arange(base[-1]) - base[text_of]
        sure = k - differences[np.maximum(level, 0)] - np.bincount(text_of[~filled], minlength=len(size))
        least = np.where(some_level, np.minimum(least, np.maximum(sure, 1)), least)
        use = filled | (sure[text_of] < 1)
        keys.append(text.mix(total + text.mix((level[text_of] * 65536 + number + 1).astype(np.uint64)))[use])
        texts.append(text_of[use])
    return np.concatenate(texts), np.concatenate(keys), least


def dealt_keys(width: int, percent: int):
    """Per task: the part keys of its documents, packed by shard, and how many of a document's must be shared."""

    def pack(keys: list[np.ndarray], nodes: list[np.ndarray], texts: list[np.ndarray]) -> pa.RecordBatch:
        keys, nodes = np.concatenate(keys), np.concatenate(nodes)
        shard = (keys >> np.uint64(52)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        keys, nodes = keys[order], nodes[order]
        cut = np.searchsorted(shard[order], np.arange(SHARDS + 1))
        rows = [(int(i), keys[cut[i] : cut[i + 1]].tobytes(), nodes[cut[i] : cut[i + 1]].tobytes(), b"") for i in np.flatnonzero(np.diff(cut))]
        known = np.concatenate(texts, axis=1)
        rows.append((int(known[0, 0]) % SHARDS, b"", b"", known.tobytes()))
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["shard", "keys", "nodes", "least"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, texts, held = [], [], [], 0
        for batch in batches:
            for part in text.chunks(batch["text"]):
                of, hashes = shingle_sets(part, width)
                size, node = signatures(of, hashes, len(part))
                _, first = np.unique(node, return_index=True)
                once = np.zeros(len(part), bool)
                once[first] = True
                some = once[of]
                at, key, least = part_keys(of[some], hashes[some], np.where(once, size, 0), percent)
                keys.append(key)
                nodes.append(node[at])
                texts.append(np.stack([node[once], least[once]]))
                held += len(key)
                if held > KEYS_HELD:
                    yield pack(keys, nodes, texts)
                    keys, nodes, texts, held = [], [], [], 0
        if keys:
            yield pack(keys, nodes, texts)

    return scan


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents whose part another one has, each with the smallest of these; and how many parts a document must share."""
    keys, nodes, known = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
    for batch in batches:
        for k, n, x in zip(*(batch[c].to_pylist() for c in ("keys", "nodes", "least"))):
            keys.append(np.frombuffer(k, np.uint64))
            nodes.append(np.frombuffer(n, np.int64))
            known.append(np.frombuffer(x, np.int64).reshape(2, -1))
    keys, nodes, known = np.concatenate(keys), np.concatenate(nodes), np.concatenate(known, axis=1)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    order = order[(np.bincount(group) > 1)[group]] if len(keys) else order
    order = order[np.lexsort((nodes[order], keys[order]))]  # only what several documents have is put in order of them
    keys, nodes = keys[order], nodes[order]
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (nodes[1:] == nodes[:-1])  # equal documents of several tasks
    keys, nodes = keys[~again], nodes[~again]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(new) - 1
    some = (np.bincount(group) > 1)[group] if len(keys) else new
    hub = nodes[new][group]
    none = lambda n: pa.nulls(n, pa.int64())
    yield pa.record_batch([pa.array(nodes[some]), pa.array(hub[some]), none(int(some.sum()))], ["a", "b", "least"])
    yield pa.record_batch([pa.array(known[0]), none(known.shape[1]), pa.array(known[1])], ["a", "b", "least"])


class InvertedLists:
    """For each shingle, the documents that hold it, among those still looked for."""

    def __init__(self, of: np.ndarray, shingles: np.ndarray):
        order = np.lexsort((of, shingles))
        self.docs, shingles = of[order], shingles[order]
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        self.shingles, self.start = shingles[new], np.append(np.flatnonzero(new), len(shingles))

    def overlaps(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that share ``least`` shingles or more with the query, and how many they share.

        A document may owe up to L shingles to the L longest lists, so it is in
        ``least - L`` of the others at least: those are merged, and only what
        they bring forward is looked up in the long ones.
        """
        if not len(self.shingles):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(self.shingles, query)
        at = np.minimum(at, len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        start, length = self.start[at], self.start[at + 1] - self.start[at]
        if len(at) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_long = min(least - 1, int(least / (0.1 * np.log2(length.max() + 1) + 1)))
        order = np.argsort(length, kind="stable")
        short, long = np.split(order, [len(order) - n_long])
        ends = np.cumsum(length[short])
        merged = np.sort(self.docs[np.arange(ends[-1]) + np.repeat(start[short] - ends + length[short], length[short])])
        docs, shared = np.unique(merged, return_counts=True)
        some = shared >= least - n_long
        docs, shared = docs[some], shared[some]
        for i, n_left in zip(long, range(len(long) - 1, -1, -1)):
            if not len(docs):
                break
            held = self.docs[start[i] : start[i] + length[i]]
            place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            shared = shared + (held[place] == docs)
            some = shared >= least - n_left
            docs, shared = docs[some], shared[some]
        return docs, shared


def linked(of: np.ndarray, shingles: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, the first set of its connected component of similar sets.

    A search only looks for documents that no earlier one has reached, and the
    lists shrink as these become few, so a group of near copies costs about one
    search over all of them.
    """
    n = len(size)
    bounds = np.searchsorted(of, np.arange(n + 1))
    root, left = np.full(n, -1), n
    lists, built = InvertedLists(of, shingles), n
    for seed in range(n):
        if root[seed] >= 0 or not size[seed]:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            i = queue.pop()
            left -= 1
            if left < 0.7 * built:
                some = root[of] < 0
                lists, built = InvertedLists(of[some], shingles[some]), max(left, 1)
            docs, shared = lists.overlaps(shingles[bounds[i] : bounds[i + 1]], -(-percent * int(size[i]) // 100))
            near = docs[(root[docs] < 0) & (100 * shared >= percent * (size[docs] + size[i] - shared))]
            root[near] = seed
            queue.extend(near.tolist())
    return root


def possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``id`` may be one of ``ids``, found by a filter of fixed size, so that a join need not shuffle the others.

    With many more ids than a tenth of its bits, the filter lets more other rows pass.
    """
    place = f"pmod(xxhash64(id), {1 << FILTER_BITS})"
    words = ids.groupBy(F.expr(f"shiftright({place}, 6)").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @arrow_udf("boolean")
    def possible(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return rows.where(possible(F.expr(place)))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id reachable by links.  A text with fewer words is one shingle; one
    without words (or null) is linked with nothing.  Ids must not be null; rows
    of one id and one text count as one document with equal result rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard-join")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.chunks(batch["text"]):
                size, node = signatures(*shingle_sets(part, width), len(part))
                yield pa.record_batch([batch["id"].slice(part.first, len(part)), pa.array(size), pa.array(node)], ["id", "n_shingles", "node"])

    sets = written(source.mapInArrow(sizes, "id long, n_shingles long, node long"), f"{folder}/sets")
    keys = source.select("text").mapInArrow(dealt_keys(width, percent), "shard int, keys binary, nodes binary, least binary")
    shared = written(keys.repartition("shard").mapInArrow(shared_keys, "a long, b long, least long"), f"{folder}/shared")
    able = shared.groupBy("a").agg(F.count("b").alias("n"), F.max("least").alias("least")).where("n >= least").select("a")
    near = components(spark, shared.where("b is not null").join(able, "a", "left_semi").select("a", "b").distinct())
    near = near.join(able.withColumnRenamed("a", "node"), "node", "left_semi")

    # Blocks of candidates: many small groups share one.  A large group is cut by size, since similar sets lie in one
    # level or in neighbouring ones; what is still large is cut by hash, and each two of these cuts meet.
    members = sets.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n")).join(near, "node")
    weight = members.groupBy("component").agg(F.sum("n").alias("total"))
    members = written(members.join(weight, "component"), f"{folder}/members")
    candidates = possibly_among(source.where("id is not null"), members.select("id"))
    whole, largest = members.agg(F.sum("n"), F.max("n")).first()
    n_blocks = int((whole or 0) // BLOCK_SHINGLES + 1) * 2
    starts = F.array(*map(F.lit, size_levels(percent, largest or 1)[0].tolist()))
    large, own = F.col("total") * 2 > BLOCK_SHINGLES, F.size(F.filter(starts, lambda x: x <= F.col("n")))
    members = members.withColumn("own", own).withColumn("level", F.explode(F.when(large, F.array(own, own - 1)).otherwise(F.array(F.lit(-1)))))
    load = members.where(large).groupBy("component", "level").agg(F.sum("n").alias("load"), F.min("own").alias("least")).where("least = level").drop("least")
    members = members.join(F.broadcast(load), ["component", "level"], "left").where(~large | F.col("load").isNotNull())
    cuts = F.when(large, F.ceil(F.col("load") * 2 / BLOCK_SHINGLES)).otherwise(1).cast("int")
    members = members.withColumn("cut", F.pmod(F.xxhash64("node"), cuts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), cuts - 1)))
    block = F.when(large, F.concat_ws("-", "component", "level", F.least("cut", "other"), F.greatest("cut", "other"))).otherwise(F.pmod(F.xxhash64("component"), F.lit(n_blocks)).cast("string"))
    members = members.select("id", "node", block.alias("block"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node")
        of, shingles, size, base = [], [], [], 0
        for part in text.chunks(pa.array(block["text"], pa.string())):
            x, y = shingle_sets(part, width)
            of.append(x + base)
            shingles.append(y)
            size.append(np.bincount(x, minlength=len(part)))
            base += len(part)
        node = block["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[linked(np.concatenate(of), np.concatenate(shingles), np.concatenate(size), percent)]})

    links = candidates.join(members, "id").select("block", "node", "text").groupBy("block").applyInPandas(search, "a long, b long").where("a <> b")
    found = components(spark, links)
    grouped = sets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    result = grouped.join(lowest, "component", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return similar_groups(spark.read.parquet(table_path(base_dir, "documents")))
