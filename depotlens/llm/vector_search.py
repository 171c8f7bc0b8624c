"""Nearest neighbours by inner product, with a forest of random-projection trees.

A tree halves the vectors level by level, at the median of their projections on a
random direction.  A query looks through all trees with one priority queue, in which
a branch costs the squared distances to the borders that lead to it, and visits the
cheapest leaves.  How many leaves reach the wanted recall is measured on the sample
that the trees are built from.  Leaves are joined with their visitors in blocks of
bounded size, where exact inner products rank the candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """``sample`` bounds the vectors that trees are built from, ``block`` the rows of a joined piece.

    ``recall`` is the share of true neighbours that the search must find within the sample;
    in the whole table neighbours are nearer, and more of them are found.
    """

    trees: int = 2
    levels: int = 7
    sample: int = 16_384
    leaf: int = 128
    recall: float = 0.95
    block: int = 16_384


class Forest:
    """Trees over a sample; directions are shared by a level's nodes, borders are each node's own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int, k: int, settings: ForestSettings):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = min(levels, vectors.shape[1])
        rng = np.random.Generator(np.random.PCG64(23))
        self.directions, self.borders = [], []
        for _ in range(settings.trees if self.levels else 1):
            axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], self.levels)))[0].T if self.levels else np.zeros((0, vectors.shape[1]))
            borders, node = np.zeros((1 << self.levels) - 1), np.zeros(len(vectors), np.int64)
            for axis in axes:
                along = vectors @ axis
                for n in np.unique(node):
                    borders[n] = np.median(along[node == n])
                node = 2 * node + 1 + (along > borders[node])
            self.directions.append(axes)
            self.borders.append(borders)
        self.visits, self.own_leaves = self.leaves, self.leaf_of(vectors)
        if self.levels:
            self.visits = self._enough_visits(settings.recall)

    @property
    def leaves(self) -> int:
        return len(self.directions) << self.levels

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree; leaves are numbered through all trees."""
        leaves = []
        for tree, (axes, borders) in enumerate(zip(self.directions, self.borders, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for axis in axes:
                node = 2 * node + 1 + (vectors @ axis > borders[node])
            leaves.append(node - (1 << self.levels) + 1 + (tree << self.levels))
        return np.stack(leaves, 1)

    def visited(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, the nearest first."""
        along = [(axes @ vector).tolist() for axes in self.directions]
        first = (1 << self.levels) - 1
        queue = [(0.0, tree, 0, 0) for tree in range(len(along))]
        while queue:
            cost, tree, level, node = heapq.heappop(queue)
            while level < self.levels:
                gap = along[tree][level] - float(self.borders[tree][node])
                near = 2 * node + 1 + (gap > 0)
                heapq.heappush(queue, (cost + gap * gap, tree, level + 1, 4 * node + 3 - near))
                level, node = level + 1, near
            yield node - first + (tree << self.levels)

    def _enough_visits(self, wanted: float) -> int:
        """Leaves to visit, so that queries from the sample find this share of their neighbours in it."""
        leaves = self.own_leaves
        queries = range(0, len(self.vectors), max(1, len(self.vectors) // 128))
        found = np.zeros(self.leaves + 1)
        for q in queries:
            scores = self.vectors @ self.vectors[q]
            scores[q] = -np.inf
            near = np.argsort(-scores)[: self.k]
            turn = np.empty(self.leaves, np.int64)
            turn[list(self.visited(self.vectors[q]))] = np.arange(self.leaves)
            np.add.at(found, turn[leaves[near]].min(1) + 1, 1 / len(near))
        return int(np.searchsorted(np.cumsum(found) / len(queries), wanted - 1e-9))

    def floors(self, ids: np.ndarray, vectors: np.ndarray, visited: list[list[int]]) -> np.ndarray:
        """A score that at least ``k`` vectors of the visited leaves reach, going by the sample."""
        if len(self.ids) <= self.k:
            return np.full(len(ids), -np.inf)
        scores = vectors @ self.vectors.T
        scores[ids[:, None] == self.ids] = -np.inf
        seen = np.zeros((len(ids), self.leaves), bool)
        for row, leaves in zip(seen, visited, strict=True):
            row[leaves] = True
        scores[~seen[:, self.own_leaves].any(2)] = -np.inf
        return -np.partition(-scores, self.k - 1, 1)[:, self.k - 1]


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without repeated rows, which would count as several neighbours."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    first = np.unique(np.column_stack((ids.astype(np.float64), vectors)), axis=0, return_index=True)[1]
    return ids[first], vectors[first]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, vector: str = "embedding", settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """The ``k`` nearest other vectors of each vector that the condition ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id.  Vectors that are null, zero, hold null or
    non-finite numbers, or are not of the most frequent length take no part.  Equal rows
    count once; other columns are ignored; an empty table gives an empty result.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks")).where(_usable(F.col("v")))
    lengths = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
    most = lengths.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == most.n)
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "v").limit(settings.sample).collect()
    levels = max(0, min(settings.levels, (most.rows // settings.leaf).bit_length() - 1, (len(rows) // 32).bit_length() - 1))
    forest = Forest(*_distinct(np.array([r.vec_id for r in rows]), np.array([r.v for r in rows])), levels, k, settings)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaf_of(_matrix(batch.column("v")))
                which = pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1]))
                yield pa.record_batch([pa.array(leaves.ravel()), *(batch.column(c).take(which) for c in ("vec_id", "v"))], ["leaf", "vec_id", "v"])

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                matrix, ids = _matrix(batch.column("v")), batch.column("vec_id").to_numpy()
                leaves = [[leaf for leaf, _ in zip(forest.visited(v), range(forest.visits), strict=False)] for v in matrix]
                which = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                floors = pa.array(forest.floors(ids, matrix, leaves))
                columns = [batch.column("vec_id"), batch.column("v"), floors]
                yield pa.record_batch([pa.array(np.concatenate(leaves)), *(c.take(which) for c in columns)], ["leaf", "query_id", "q", "floor"])

    held = usable.select("vec_id", "v").mapInArrow(placed, "leaf long, vec_id long, v array<double>")
    asked = usable.where("asks").select("vec_id", "v").mapInArrow(asking, "leaf long, query_id long, q array<double>, floor double")
    # Leaves and their visitors are cut into pieces, and every piece meets every other.
    sizes = {r.leaf: -(-r["count"] // settings.block) for r in held.groupBy("leaf").count().collect()}
    cuts = F.element_at(F.array(*[F.lit(sizes.get(i, 1)) for i in range(forest.leaves)]), F.col("leaf").cast("int") + 1)
    groups = -(-most.asking // settings.block) or 1
    held = held.withColumn("piece", F.pmod(F.xxhash64("vec_id"), cuts)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), cuts - 1)))

    def ranked(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and held.num_rows:
            asked, held = asked.combine_chunks(), held.combine_chunks()
            ids, matrix = _distinct(held.column("vec_id").to_numpy(), _matrix(held.column("v").combine_chunks()))
            for at in range(0, asked.num_rows, 256):
                part = asked.slice(at, 256).combine_chunks()
                found.append(_best(part.column("query_id").to_numpy(), _matrix(part.column("q").combine_chunks()), part.column("floor").to_numpy(), ids, matrix, k))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    keys = ("leaf", "piece", "part")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(ranked, FOUND).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(query_ids, queries, floors, ids, vectors, k):
    """The pairs of a block that may be among a query's k nearest, ties included, with exact scores."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        floors = np.maximum(floors, -np.partition(-scores, k - 1, 1)[:, k - 1])
    # Products of matrices round in their own ways; the margin here and the sums below undo that.
    floors = np.where(np.isfinite(floors), floors - 1e-9 * np.maximum(1, np.abs(floors)), -np.finfo(float).max)
    q, v = np.nonzero(scores >= floors[:, None])
    return query_ids[q], ids[v], (queries[q] * vectors[v]).sum(1)
