"""Nearest neighbours by largest inner product, in vantage-point trees per shard.

Inner products become distances by one more coordinate: with every vector lifted to the
same length, the nearest vector is the one with the largest product. Each shard of
vectors gets a tree: a node keeps the distances of its vectors to a vantage point and
splits them at the median. A search walks down for all queries together and skips a half
that the triangle inequality rules out. Multiplying the current search radius by
``reach`` tunes that: at 1 the search is exact, smaller values skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

NEAREST = 20
REACH = 0.9
LEAF = 512
#: Vectors in a shard, and queries that go through a shard's tree together.
SHARD_ROWS, QUERY_ROWS = 16384, 4096
#: More than the rounding error of a product.
SLACK = 1e-9


class VantageTree:
    """A vantage-point tree over the rows of ``points`` (lifted vectors)."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.order = np.arange(len(points))
        self.nodes: list[tuple] = []
        self._build(0, len(points), np.random.Generator(np.random.PCG64(3)))

    def _build(self, start: int, end: int, rng: np.random.Generator) -> int:
        own = len(self.nodes)
        self.nodes.append((start, end))
        rows = self.order[start:end]
        if end - start > self.leaf:
            vantage = self.points[rows[rng.integers(len(rows))]]
            far = np.linalg.norm(self.points[rows] - vantage, axis=1)
            ranked = np.argsort(far, kind="stable")
            far, middle = far[ranked], len(rows) // 2
            if far[0] < far[-1]:  # equal vectors stay together in one leaf
                self.order[start:end] = rows[ranked]
                inner = self._build(start, start + middle, rng)
                outer = self._build(start + middle, end, rng)
                self.nodes[own] = (vantage, (far[0], far[middle - 1], inner), (far[middle], far[-1], outer))
        return own

    def search(self, queries: np.ndarray, visit, radius: np.ndarray, reach: float) -> None:
        """Call ``visit(query rows, point rows)`` for every leaf that may hold a nearer point.

        ``radius`` holds each query's current search radius; ``visit`` lowers it.
        """
        def walk(node: int, rows: np.ndarray) -> None:
            entry = self.nodes[node]
            if len(entry) == 2:
                visit(rows, self.order[entry[0]:entry[1]])
                return
            vantage, *halves = entry
            away = np.linalg.norm(queries[rows] - vantage, axis=1)
            gaps = [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in halves]
            nearer_outer = away > (halves[0][1] + halves[1][0]) / 2
            for side, first in ((0, ~nearer_outer), (1, nearer_outer), (0, nearer_outer), (1, ~nearer_outer)):
                near = rows[first][gaps[side][first] <= reach * radius[rows[first]]]
                if len(near):
                    walk(halves[side][2], near)

        walk(0, np.arange(len(queries)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that are null, zero or hold no finite number."""
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & value.isNotNull() & fine & F.exists(value, lambda x: x != 0))


def _search_shard(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                  reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` of the shard: query numbers, ids and products."""
    length = np.sqrt((points ** 2).sum(1))
    top = length.max()
    tree = VantageTree(np.column_stack([points, np.sqrt(np.maximum(top ** 2 - length ** 2, 0))]))
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    own = (queries ** 2).sum(1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    radius = np.full(len(queries), np.inf)

    def visit(rows: np.ndarray, leaf: np.ndarray) -> None:
        rough = queries[rows] @ points[leaf].T
        rough[query_ids[rows][:, None] == ids[leaf][None]] = -np.inf
        floor = scores[rows, -1]
        if rough.shape[1] > k:
            floor = np.maximum(floor, np.partition(rough, -k, axis=1)[:, -k])
        for i in np.flatnonzero(rough.max(axis=1) >= floor - SLACK).tolist():
            row, new = rows[i], leaf[rough[i] >= max(floor[i] - SLACK, -1e300)]
            # A sum in fixed order gives equal vectors equal scores, so that the smaller ids win.
            value = np.append(scores[row], (points[new] * queries[row]).sum(1))
            names = np.append(found[row], ids[new])
            best = np.lexsort((names, -value))[:k]
            scores[row], found[row] = value[best], names[best]
        radius[rows] = np.sqrt(np.maximum(own[rows] + top ** 2 - 2 * scores[rows, -1], 0)) + SLACK

    tree.search(lifted, visit, radius, reach)
    query, place = np.nonzero(scores > -np.inf)
    return query, found[query, place], scores[query, place]


def _search(key: tuple, points: pa.Table, queries: pa.Table, k: int, reach: float) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(points) or not len(queries):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
    ids, asked = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    query, found, scores = _search_shard(_matrix(points["embedding"].combine_chunks()), ids,
                                         _matrix(queries["embedding"].combine_chunks()), asked, k, reach)
    return pa.table([asked[query], found, scores], names=names)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, reach: float = REACH) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    A query is never its own neighbour; ties go to the smaller id. Unusable vectors (see
    :func:`usable_vectors`) take no part; of rows that repeat an id one counts. All
    vectors have the same number of components. A task searches one shard of vectors for one
    block of queries, both of bounded size, and returns at most ``k`` rows a query.
    """
    points = usable_vectors(vectors).dropDuplicates(["vec_id"])
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    shards, blocks = (max(1, -(-frame.count() // size)) for frame, size in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)).cast("array<bigint>"))))

    keys = ["shard", "block"]
    found = (dealt(points, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(lambda key, left, right: _search(key, left, right, k, reach),
                           "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
