"""Nearest neighbours against a comparison with every vector."""
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiresight.llm.neighbours import chi_square, nearest_neighbours


def plain(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(v.astype(float) @ vectors[query].astype(float)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_chi_square():
    # tabulated quantiles for 8 degrees of freedom
    assert chi_square(np.array([0, 7.344, 15.507, 20.090])) == pytest.approx([0, 0.5, 0.95, 0.99], abs=1e-4)


def test_most_true_neighbours_are_found(spark, documents):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, np.float32) for r in table.collect()}
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [i for i in sorted(vectors) if i % 20 == 0]
    hits = 0
    for query, near in found.items():
        true = plain(vectors, query, 20)
        hits += len({i for i, _ in near} & {i for i, _ in true})
        assert all(s == pytest.approx(float(vectors[i].astype(float) @ vectors[query].astype(float)), abs=1e-12)
                   for i, s in near)
    assert hits >= 0.95 * 20 * len(found)


def test_copies_lengths_and_unsound_vectors(spark, documents):
    draw = np.random.default_rng(3)
    vectors = {i: (draw.standard_normal(6) * draw.uniform(0.1, 9)).astype(np.float32) for i in range(60)}
    vectors |= {i: vectors[7] for i in range(60, 130)}
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()] + [(200 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=4, confidence=1.0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert found == {q: [(i, round(s, 6)) for i, s in plain(vectors, q, 4)] for q in vectors if q % 5 == 0}


def test_few_or_no_vectors(spark, documents):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank")
    assert [(r.rank, r.vec_id, r.score) for r in found.collect()] == [(1, 1, 2.0), (2, 2, -1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
