"""Approximate nearest neighbours by inner product.

Vectors are projected to a few dimensions with a Gaussian (2-stable) matrix, so that a
projected squared distance, divided by the true one, follows a chi-square distribution.
A kd-tree over the projections gives the neighbours of a query from near to far. Each is
verified on its original vector, until the chi-square distribution says that a closer
vector would, with the wanted confidence, have come up before.

For inner products, every vector gets one more component that brings it to the greatest
length of all; the nearest such vector then has the largest product. Equal vectors are
searched once. The index is dealt into shards of bounded size, and so are the queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.storage import stored

PROJECTED = 8
CONFIDENCE = 0.95
#: Vectors in one shard of the index, and queries in one block, about.
SHARD, BLOCK = 10_000, 50_000
BUCKET = 32

FOUND = "node long, vec_id long, score double"


def chi_square(x: np.ndarray, degrees: int = PROJECTED) -> np.ndarray:
    """The distribution function of the chi-square distribution for an even number of degrees."""
    half = np.minimum(x / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


class ProjectedTree:
    """A kd-tree over projected vectors that is searched from near to far."""

    def __init__(self, vectors: np.ndarray, ids: list[list[int]], longest: float, seed: int):
        self.vectors, self.ids, self.longest = vectors.astype(np.float64), ids, longest
        self.matrix = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTED))
        lengths = np.einsum("ij,ij->i", self.vectors, self.vectors)
        rest = np.sqrt(np.maximum(longest**2 - lengths, 0))
        points = self.vectors @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]
        self.buckets = self._split(points, np.arange(len(points)))
        self.low = np.array([points[b].min(axis=0) for b in self.buckets])
        self.high = np.array([points[b].max(axis=0) for b in self.buckets])

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        done, todo = [], [rows]
        while todo:
            rows = todo.pop()
            if len(rows) <= BUCKET:
                done.append(rows)
                continue
            part = points[rows]
            axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            order = np.argpartition(part[:, axis], len(rows) // 2)
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        return done

    def search(self, query: np.ndarray, k: int, confidence: float) -> list[tuple[float, int]]:
        """The ``k`` best ``(score, id)`` found, best first and ties to smaller ids."""
        query = query.astype(np.float64)
        length = np.sqrt(query @ query)
        point = query * (self.longest / length) @ self.matrix[:-1]
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = np.einsum("ij,ij->i", gaps, gaps)
        order = np.argsort(gaps, kind="stable")
        scores, rows, at, step = np.zeros(0), np.zeros(0, np.int64), 0, 4
        while at < len(order):
            if len(scores) >= k:
                # squared distance of the k-th best, in the lengthened vectors
                far = 2 * self.longest**2 - 2 * self.longest * scores[k - 1] / length
                if far <= 0 or chi_square(gaps[order[at]] / far) >= confidence:
                    break
            more = np.concatenate([self.buckets[b] for b in order[at:at + step]])
            at, step = at + step, min(2 * step, 32)
            scores, rows = np.concatenate([scores, self.vectors[more] @ query]), np.concatenate([rows, more])
            best = np.argsort(-scores, kind="stable")[:k]
            scores, rows = scores[best], rows[best]
        found = [(-s, i) for s, r in zip(scores.tolist(), rows, strict=True) for i in self.ids[r]]
        return [(-s, i) for s, i in sorted(found)[:k]]


def _search(dealt: DataFrame, k: int, longest: float, seed: int, confidence: float) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tree, vectors, ids = None, None, [], []
        for batch in batches:
            rows = []
            for part, is_query, node, vector, copies in zip(*batch.columns, strict=True):
                if part.as_py() != group:
                    group, tree, vectors, ids = part.as_py(), None, [], []
                if not is_query.as_py():
                    vectors.append(vector.values.to_numpy())
                    ids.append(copies.as_py())
                    continue
                if tree is None:
                    if not vectors:
                        continue
                    tree = ProjectedTree(np.stack(vectors), ids, longest, seed)
                rows += [(node.as_py(), i, s) for s, i in tree.search(vector.values.to_numpy(), k, confidence)]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, [pa.int64(), pa.int64(), pa.float64()], strict=True)], ["node", "vec_id", "score"])

    return (dealt.repartition("part").sortWithinPartitions("part", "is_query")
            .select("part", "is_query", "node", "vector", "ids").mapInArrow(search, FOUND))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = CONFIDENCE,
                       seed: int = 7) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; ``is_query`` may use any
    column. Nearness is the inner product in double precision, and ties go to smaller
    ids. Returns ``query_id, rank`` (from 1), ``vec_id, score``. Vectors that are null,
    empty or zero, or hold nulls or non-finite numbers, take no part, nor do vectors of
    another length than most. With fewer candidates, all are returned.
    """
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(sound & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (lengths["n"] if lengths else 0))

    # equal vectors are one node, named by its smallest id; k + 1 ids of it are enough for any query
    nodes = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    members = stored(rows.join(nodes, "vector").select("vec_id", "node", "is_query"), "vector-members")
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    first = (members.select("node", "vec_id", place.alias("place")).where(F.col("place") <= k + 1)
             .groupBy("node").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = members.where("is_query").select("node").distinct().withColumn("asked", F.lit(True))
    index = stored(rows.drop("is_query").withColumnRenamed("vec_id", "node").join(first, "node")
                   .join(asked, "node", "left"), "vector-index")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = index.agg(F.count(F.lit(1)).alias("n"), F.count("asked").alias("asked"), F.max(square).alias("longest")).first()
    shards, blocks = 1 + size["n"] // SHARD, 1 + size["asked"] // BLOCK

    def dealt(rows: DataFrame, query: bool) -> DataFrame:
        """Every vector for all blocks of queries, and every query for all shards."""
        own, count = F.pmod(F.xxhash64("node"), F.lit(blocks if query else shards)), shards if query else blocks
        other = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        part = F.col("other") * blocks + F.col("own") if query else F.col("own") * blocks + F.col("other")
        return (rows.withColumn("own", own).withColumn("other", other)
                .select(part.alias("part"), F.lit(query).alias("is_query"), "node", "vector",
                        (F.lit(None).cast("array<long>") if query else F.col("ids")).alias("ids")))

    found = _search(dealt(index, False).unionByName(dealt(index.where("asked"), True)), k + 1,
                    float(np.sqrt(size["longest"] or 0)), seed, confidence)
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    found = stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1), "vector-matches")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return (members.where("is_query").select(F.col("vec_id").alias("query_id"), "node").join(found, "node")
            .where("query_id != vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
