"""A document quality classifier that learns from labels of whole documents.

A document is a bag of passages. Every passage is encoded as a few measures of its
characters and words, and a small network learns, from document labels alone, which
passages matter: gated attention weighs the encoded passages, and the weighted sum is
scored. Training runs on a bounded sample of labelled documents; scoring reads every
passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a passage.
PASSAGE = 100
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 20_000
HIDDEN, ATTENTION = 12, 6
STEPS, BATCH, RATE = 1500, 256, 0.02

UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
SYMBOLS, STOPS = b"#*$%&<>^~=_+@{}[]\\", b".,;:!?"
MEASURES = 11


def encode_passages(text: bytes | None) -> np.ndarray:
    """One row of measures for each passage; a text without words is one passage of zeros."""
    words = (text or b"").split()
    rows = []
    for at in range(0, len(words), PASSAGE):
        part = words[at:at + PASSAGE]
        blob, n = b" ".join(part), len(part)
        size = len(blob)

        def share(characters: bytes, blob: bytes = blob, size: int = size) -> float:
            return (size - len(blob.translate(None, characters))) / size

        rows.append((
            1.0, share(UPPER), share(DIGITS), 5 * share(SYMBOLS), 5 * share(STOPS), 5 * blob.count(b"|") / n,
            blob.count(b"!!") / n, len(set(part)) / n, sum(map(bytes.__eq__, part, part[1:])) / n,
            size / n / 10, np.log1p(n) / 5))
    return np.array(rows or [(0.0,) * MEASURES], np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over passages, trained by gradient descent."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (MEASURES, HIDDEN), "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "weigh": (ATTENTION,), "score": (HIDDEN,), "bias": ()}
        self.weights = {k: draw.standard_normal(s) * 0.3 for k, s in shapes.items()}

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        w, bags = self.weights, np.diff(np.append(starts, len(rows)))
        code = np.tanh(rows @ w["encode"])
        value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
        raw = (value * gate) @ w["weigh"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), bags))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), bags)
        pooled = np.add.reduceat(attention[:, None] * code, starts)
        return bags, code, value, gate, attention, pooled, _sigmoid(pooled @ w["score"] + w["bias"])

    def predict(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A score for each bag of rows; ``starts`` has the first row of each."""
        return self._forward(rows, starts)[-1]

    def _gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bags, code, value, gate, attention, pooled, score = self._forward(rows, starts)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["score"], bags, axis=0)
        pull = (to_pooled * code).sum(axis=1)
        mean = np.add.reduceat(attention * pull, starts)
        to_raw = attention * (pull - np.repeat(mean, bags))
        to_value = to_raw[:, None] * w["weigh"] * gate * (1 - value**2)
        to_gate = to_raw[:, None] * w["weigh"] * value * gate * (1 - gate)
        to_code = attention[:, None] * to_pooled + to_value @ w["value"].T + to_gate @ w["gate"].T
        return {"encode": rows.T @ (to_code * (1 - code**2)), "value": code.T @ to_value, "gate": code.T @ to_gate,
                "weigh": (value * gate).T @ to_raw, "score": pooled.T @ error, "bias": error.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Fit the weights to labelled bags with Adam steps on random batches."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = draw.integers(len(bags), size=BATCH)
            part = [bags[i] for i in chosen]
            starts = np.cumsum([0] + [len(b) for b in part[:-1]])
            for k, g in self._gradients(np.concatenate(part), starts, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                self.weights[k] = self.weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> AttentionModel:
    """Fit a model on at most ``sample`` documents with a ``quality`` label of 0 or 1.

    The sample is the same for the same labels. Labels without a document, or null,
    are left out; without any label, the model stays as it was initialised.
    """
    # at most `sample` narrow rows
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_passages(t.as_py()).astype(np.float32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(coded, pa.binary())],
                                             ["doc_id", "quality", "passages"])

    coded = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("quality").cast("double").alias("quality"), "text")
             .mapInArrow(encode, "doc_id long, quality double, passages binary").toArrow().sort_by("doc_id"))
    bags = [np.frombuffer(b.as_buffer(), np.float32).reshape(-1, MEASURES).astype(np.float64)
            for b in coded.column("passages")]
    model = AttentionModel(seed)
    return model.fit(bags, coded.column("quality").to_numpy(), seed) if bags else model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only ``text`` is an input of the score; null and empty texts get that of no words.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bags = [encode_passages(t.as_py()) for t in batch.column("text")]
            starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.predict(np.concatenate(bags), starts))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
