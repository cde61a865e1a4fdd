"""The quality classifier on documents that it was not trained on."""
import os

import numpy as np
from pyspark.sql import functions as F

from hiresight.llm.quality_model import MEASURES, AttentionModel, held_out, score_quality, train_quality_model


def test_gradients_agree_with_differences():
    draw = np.random.default_rng(1)
    rows, starts, labels = draw.standard_normal((9, MEASURES)), np.array([0, 2, 3]), np.array([1.0, 0, 1])
    model = AttentionModel(2)

    def loss() -> float:
        score = model.predict(rows, starts)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model._gradients(rows, starts, labels).items():
        weight = model.weights[name]
        step = draw.standard_normal(weight.shape)
        model.weights[name] = weight + 1e-5 * step
        above = loss()
        model.weights[name] = weight - 1e-5 * step
        assert np.isclose((above - loss()) / 2e-5, np.sum(slope * step), atol=1e-7), name
        model.weights[name] = weight


def test_held_out_documents_are_told_apart(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    found = score_quality(docs, model).join(labels.where(held_out(F.col("doc_id"))), "doc_id").toPandas()
    right = (found["score"] >= 0.5) == (found["quality"] == 1)
    assert len(found) > 1000 and right.mean() > 0.97
    assert right[found["quality"] == 0].mean() > 0.9


def test_odd_texts_get_scores(documents):
    docs = documents([(1, None), (2, ""), (3, " \n"), (4, "x"), (4, "x"), (None, "é" * 1000)])
    scores = [r.score for r in score_quality(docs, AttentionModel()).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2]
    empty = documents([])
    assert score_quality(empty, train_quality_model(empty, empty.withColumn("quality", F.lit(1)))).count() == 0
