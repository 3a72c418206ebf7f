"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products.  One more component gives all rows the same length, so
that a higher score is a shorter distance and a range of scores is a ring around
the anchor.  Rows lie in a tree: each row of a node goes to the nearest of its
split points, and each split point knows how near and how far the rows of every
other one are.  A ring that these ranges cannot reach skips that subtree.  The
first level spreads the rows over the cluster, the others are built where their
rows are, and leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.llm.graph import written
from monthline.session import run_dir

SUBTREES = 48
ROWS_A_SUBTREE = 5_000
ROWS_TOGETHER = 100_000
ANCHORS_TOGETHER = 20_000
FANOUT = 12
LEAF_ROWS = 400


def matrix(vectors: pd.Series, width: int, scale: float) -> np.ndarray:
    """Scaled components rounded down, shorter vectors padded with zeros."""
    if not len(vectors):
        return np.zeros((0, width))
    if (vectors.map(len) == width).all():
        found = np.stack(vectors).astype(float)
    else:
        found = np.zeros((len(vectors), width))
        for row, x in zip(found, vectors):
            row[: len(x)] = x
    return np.floor(scale * found)


def lifted(rows: np.ndarray, top: float) -> np.ndarray:
    """Rows with a last component that gives each of them the squared length ``top``."""
    return np.hstack([rows, np.sqrt(np.maximum(top - (rows**2).sum(1), 0))[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def split_points(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to n different rows, each the farthest from those chosen before."""
    chosen, far = [0], distances(rows, rows[:1])[:, 0]
    while len(chosen) < n and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def ranges(distance: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest distance from each of n split points (second axis) to the rows that each one owns (first axis)."""
    low, high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
    for i in np.unique(owner):
        low[i], high[i] = distance[owner == i].min(0), distance[owner == i].max(0)
    return low, high


def reached(distance: np.ndarray, near: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether rings from ``near`` to ``far`` can hold a row of a subtree.

    ``distance`` is that of each ring's centre to the split points, ``low`` and
    ``high`` are the subtree's ranges.
    """
    return ((distance - high <= far[:, None]) & (low - distance <= far[:, None]) & (distance + high >= near[:, None])).all(1)


@dataclass
class Node:
    """A leaf with its rows, or split points with a subtree and its ranges for each."""

    rows: np.ndarray
    points: np.ndarray | None = None
    children: list[tuple[Node, np.ndarray, np.ndarray]] = field(default_factory=list)


def tree(rows: np.ndarray, at: np.ndarray) -> Node:
    if len(at) <= LEAF_ROWS:
        return Node(at)
    points = split_points(rows[at[:: max(1, len(at) // (8 * FANOUT))]], FANOUT)
    distance = distances(rows[at], points)
    owner = distance.argmin(1)
    if (owner == owner[0]).all():  # nothing tells these rows apart
        return Node(at)
    low, high = ranges(distance, owner, len(points))
    return Node(at, points, [(tree(rows, at[owner == i]), low[i], high[i]) for i in np.unique(owner)])


@dataclass
class Search:
    """Rings around anchors, and the best rows found for each: higher scores first, then smaller ids."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    anchor_ids: np.ndarray
    anchor_labels: np.ndarray
    anchors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    top: float
    same: bool
    k: int

    def __post_init__(self) -> None:
        self.scores = np.full((len(self.anchors), self.k), -np.inf)
        self.found = np.zeros((len(self.anchors), self.k), np.int64)
        self.slack = 1e-6 * np.sqrt(self.top)
        self.length = (self.anchors**2).sum(1) + self.top
        self.centres = np.hstack([self.anchors, np.zeros((len(self.anchors), 1))])

    def radius(self, ring: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length[ring] - 2 * score, 0))

    def visit(self, node: Node, ring: np.ndarray) -> None:
        if node.points is None:
            for i in range(0, len(ring), 2048):
                for j in range(0, len(node.rows), 2048):
                    self.compare(node.rows[j : j + 2048], ring[i : i + 2048])
            return
        distance = distances(self.centres[ring], node.points)
        near = self.radius(ring, self.high[ring]) - self.slack
        for child, low, high in node.children:
            least = np.maximum(self.low[ring], self.scores[ring, -1])  # a ring with k rows found only looks for better ones
            if (some := reached(distance, near, self.radius(ring, least) + self.slack, low, high)).any():
                self.visit(child, ring[some])

    def compare(self, at: np.ndarray, ring: np.ndarray) -> None:
        scores = self.anchors[ring] @ self.rows[at].T
        same = self.anchor_labels[ring][:, None] == self.labels[at]
        fits = same & (self.anchor_ids[ring][:, None] != self.ids[at]) if self.same else ~same
        scores[~fits | (scores < self.low[ring][:, None]) | (scores > self.high[ring][:, None])] = -np.inf
        some = scores.max(1) > -np.inf
        ring, scores = ring[some], scores[some]
        best, found, every = [self.scores[ring]], [self.found[ring]], np.arange(len(ring))
        for _ in range(self.k):  # rows are in order of their ids, so the first of equal scores has the smallest
            place = scores.argmax(1)
            best.append(scores[every, place][:, None])
            found.append(self.ids[at][place][:, None])
            scores[every, place] = -np.inf
        best, found = np.hstack(best), np.hstack(found)
        order = np.lexsort((found, -best), axis=1)[:, : self.k]
        self.scores[ring], self.found[ring] = np.take_along_axis(best, order, 1), np.take_along_axis(found, order, 1)


@dataclass
class Index:
    """Rows dealt over the subtrees of a first set of split points."""

    rows: DataFrame
    sizes: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    width: int
    top: float
    scale: float

    def best(self, anchors: DataFrame, same: bool, k: int, home: bool = False) -> DataFrame:
        """The first k rows in each ring of each anchor: ``anchor``, ``ring``, ``rank``, ``id``, ``score``.

        ``anchors`` has id, label, vector and ``rings`` (key, low, high).  ``same``
        asks for other rows of the anchor's label, else for those of other labels.
        With ``home`` only some of the rows nearest to the anchor are searched.
        """
        points, low, high, width, top, scale, slack = self.points, self.low, self.high, self.width, self.top, self.scale, 1e-6 * np.sqrt(self.top)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = batch.to_pandas()
                centre = np.hstack([matrix(table["vector"], width, scale), np.zeros((len(table), 1))])
                distance, length = distances(centre, points), (centre**2).sum(1) + top
                near, far = (np.array([edge(x[key] for x in rings) for rings in table["rings"]], float) for key, edge in (("high", max), ("low", min)))
                near, far = np.sqrt(np.maximum(length - 2 * near, 0)) - slack, np.sqrt(np.maximum(length - 2 * far, 0)) + slack
                met = np.stack([reached(distance, near, far, low[i], high[i]) for i in range(len(points))], 1)
                if home:
                    met &= np.arange(len(points)) == distance.argmin(1)[:, None]
                at, subtree = np.nonzero(met)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(subtree.astype(np.int32))], [*batch.schema.names, "subtree"])

        kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in anchors.schema)
        routed = anchors.mapInArrow(route, kinds + ", subtree int")
        load = np.zeros(len(points), int)
        for subtree, n in routed.groupBy("subtree").count().collect():  # one row a subtree
            load[subtree] = n
        of_subtree = lambda values: F.array(*[F.lit(int(x)) for x in values])[F.col("subtree")]
        cuts, parts = of_subtree(-(-self.sizes // ROWS_TOGETHER)), of_subtree(-(-load // ANCHORS_TOGETHER))
        own_cut, own_part = (F.pmod(F.xxhash64("id"), n).cast("int") for n in (cuts, parts))
        every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
        asked = routed.withColumn("part", own_part).withColumn("cut", own_cut if home else every(cuts))
        held = self.rows.withColumn("cut", own_cut).withColumn("part", every(parts))

        def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            held = held.drop_duplicates("id").sort_values("id")
            rows, anchors = matrix(held["vector"], width, scale), matrix(asked["vector"], width, scale)
            of = np.repeat(np.arange(len(asked)), asked["rings"].map(len))
            key, least, most = (np.array([x[name] for rings in asked["rings"] for x in rings]) for name in ("key", "low", "high"))
            hunt = Search(held["id"].to_numpy(), held["label"].to_numpy(), rows, asked["id"].to_numpy()[of], asked["label"].to_numpy()[of], anchors[of], least.astype(float), most.astype(float), top, same, k)
            if len(held) and len(of):
                hunt.visit(tree(lifted(rows, top), np.arange(len(held))), np.arange(len(of)))
            ring, place = np.nonzero(hunt.scores > -np.inf)
            return pd.DataFrame({"anchor": hunt.anchor_ids[ring], "ring": key[ring] if len(key) else ring, "id": hunt.found[ring, place], "score": hunt.scores[ring, place].astype(np.int64)})

        block = ["subtree", "cut", "part"]
        found = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInPandas(search, "anchor long, ring long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor", "ring").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def tree_index(rows: DataFrame, folder: str, scale: float) -> Index:
    """Deal rows (id, label, vector) over subtrees.  Split points come from a sample of 8 rows for each; every row is dealt."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x * scale) + 1) * (F.abs(x * scale) + 1))
    n, width, top = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    width, top = width or 0, top or 0.0
    wanted = min(SUBTREES, n // ROWS_A_SUBTREE + 1)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(8 * wanted).select("vector").toPandas()["vector"]
    points = split_points(lifted(matrix(sample, width, scale), top), wanted) if n else np.zeros((1, width + 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = distances(lifted(matrix(batch["vector"].to_pandas(), width, scale), top), points).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(owner.astype(np.int32))], [*batch.schema.names, "subtree"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(lifted(matrix(batch["vector"].to_pandas(), width, scale), top), points)
            low, high = ranges(found, batch["subtree"].to_numpy(), len(points))
            at, point = np.nonzero(high > -np.inf)
            yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(point.astype(np.int32)), pa.array(low[at, point]), pa.array(high[at, point])], ["subtree", "point", "low", "high"])

    kind = rows.schema["vector"].dataType.simpleString()
    dealt = written(rows.mapInArrow(deal, f"id long, label long, vector {kind}, subtree int"), folder)
    low, high, sizes = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf), np.zeros(len(points), int)
    spans = dealt.select("vector", "subtree").mapInArrow(measure, "subtree int, point int, low double, high double")
    for subtree, point, a, b in spans.groupBy("subtree", "point").agg(F.min("low"), F.max("high")).collect():  # SUBTREES squared at most
        low[subtree, point], high[subtree, point] = a, b
    for subtree, size in dealt.groupBy("subtree").count().collect():  # one row a subtree
        sizes[subtree] = size
    return Index(dealt, sizes, points, low, high, width, top, scale)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the first rows of other labels that score nearly as high.

    ``anchors`` are rows of ``vectors``.  A score is the inner product with the
    anchor after each component was multiplied by ``scale`` and rounded down; so it
    is an exact integer, below 2**53.  Higher scores come first, then smaller ids.
    Positives are the anchor's first ``n_positives`` other rows of its label;
    negatives score from ``least_percent`` percent of the positive's score up to that
    score.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null label, a null vector or a null or non-finite component take no
    part.  Shorter vectors count as padded with zeros.  Repeated rows count once; ids
    are unique otherwise.  Anchors without positives or negatives give no rows.
    """
    folder = run_dir(vectors.sparkSession, "hard-negatives")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.col("label").isNotNull()
    named = lambda frame: frame.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(sound).withColumn("label", F.xxhash64("label"))
    index = tree_index(named(vectors), f"{folder}/rows", scale)
    anchors = named(anchors).dropDuplicates(["id"])
    ring = lambda key, low, high: F.struct(F.col(key).alias("key"), F.coalesce(low, F.lit(float("-inf"))).cast("double").alias("low"), high.cast("double").alias("high"))

    # The last of enough positives near the anchor bounds the search for better ones elsewhere.
    first = index.best(anchors.withColumn("rings", F.array(ring("id", F.lit(None), F.lit(float("inf"))))), True, n_positives, home=True)
    bound = first.where(F.col("rank") == n_positives).select(F.col("anchor").alias("id"), F.col("score").alias("bound"))
    bounded = anchors.join(written(bound, f"{folder}/bounds"), "id", "left").withColumn("rings", F.array(ring("id", F.col("bound"), F.lit(float("inf"))))).drop("bound")
    positives = written(index.best(bounded, True, n_positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")

    least = F.ceil(F.col("positive_score") * least_percent / 100)
    rings = positives.where("positive_score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(ring("positive_id", least, F.col("positive_score"))).alias("rings"))
    found = index.best(anchors.join(rings, "id"), False, n_negatives).withColumnsRenamed({"ring": "positive_id", "id": "negative_id", "score": "negative_score"})
    return found.join(positives, ["anchor", "positive_id"]).select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
