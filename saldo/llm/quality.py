"""A text classifier with learned subword embeddings.

A document is the average of the vectors of its features: its words, its pairs
of successive words, and the three-byte pieces of its raw text, each hashed to a
row of an embedding table. A softmax layer turns the average into class
probabilities. Both layers are trained with stochastic gradient descent in
numpy. A pair is hashed by the difference of its words, so every immediate
repetition of a word is the same feature, whatever the word.

Training takes a bounded sample of labelled rows. The averages and the output
layer are linear, so the trained model is one number per table row, and scoring
needs one lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.textbytes import Slice, mix, slices, words

BUCKETS = 1 << 16  # rows of the embedding table for each kind of feature
SAMPLE_ROWS = 4000  # labelled documents used for training, at most
SAMPLE_CHARACTERS = 20_000  # longer documents are not taken as training rows
_TOGETHER, _TRAIN_BYTES = 256, 1 << 16  # texts and bytes whose features are made at once in training


@dataclass
class QualityModel:
    """Log-odds of the good class: a bias plus the mean weight of a text's features."""

    weights: np.ndarray
    bias: float


def features(part: Slice) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of each kind of feature, with the bounds of every text's features."""
    found = words(part)
    mask = np.uint64(BUCKETS - 1)
    h = found.hashes
    pairs = mix(h[1:] - h[:-1]) & mask
    data = part.data.astype(np.uint32)
    pieces = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    pieces = (pieces * np.uint32(2654435761)) >> np.uint32(16)

    def inside(bounds: np.ndarray, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that leave out the features reaching over the end of a text."""
        first = np.minimum(bounds[:-1], n)
        return first, np.maximum(np.minimum(bounds[1:] - width + 1, n), first)

    return [((h & mask).astype(np.int64), inside(found.bounds, 1, len(h))),
            (pairs.astype(np.int64) + BUCKETS, inside(found.bounds, 2, len(pairs))),
            (pieces.astype(np.int64) + 2 * BUCKETS, inside(part.bounds, 3, len(pieces)))]


def _shares(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of each text's features and the share of each; made anew on every pass, so that only texts are kept."""
    for first in range(0, len(texts), _TOGETHER):
        for part in slices(pa.array(texts[first: first + _TOGETHER], pa.string()), _TRAIN_BYTES):
            kinds = features(part)
            for row in range(part.rows):
                ids = np.concatenate([rows[lo[row]: hi[row]] for rows, (lo, hi) in kinds])
                rows, counts = np.unique(ids, return_counts=True)
                yield rows, (counts / max(len(ids), 1)).astype(np.float32)[:, None]


def train(texts: list[str], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.2, seed: int = 7) -> QualityModel:
    """Fit the embeddings and the output layer; classes weigh the same whatever their share of the rows."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / size, 1 / size, (3 * BUCKETS, size)).astype(np.float32)
    output = np.zeros((size + 1, 2), np.float32)
    if len(set(labels)) < 2:
        # Without two classes to tell apart, every text scores the share of good labels.
        share = min(max(float(np.mean(labels)) if len(labels) else 0.5, 0.001), 0.999)
        return QualityModel(np.zeros(3 * BUCKETS, np.float32), float(np.log(share / (1 - share))))
    truth = np.asarray(labels)
    weight = len(truth) / (2 * np.bincount(truth, minlength=2))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for i, (rows, share) in zip(order, _shares([texts[i] for i in order]), strict=True):
            if not len(rows):
                continue
            hidden = np.append((table[rows] * share).sum(axis=0), np.float32(1))
            logits = hidden @ output
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[truth[i]] -= 1
            error *= np.float32(weight[truth[i]] * step)
            back = output[:-1] @ error
            output[:-1] -= np.outer(hidden[:-1], error)
            output[-1] -= 0.1 * error
            # Scaled so that the average moves by the step, however many features share it.
            table[rows] -= share * (back / (share * share).sum())
    odds = output[:, 1] - output[:, 0]
    return QualityModel((table @ odds[:-1]).astype(np.float32), float(odds[-1]))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of the good class for each text; a text without features gets the model's bias."""
    scores = []
    for part in slices(texts):
        total, count = np.zeros(part.rows), np.zeros(part.rows)
        for rows, (lo, hi) in features(part):
            sums = np.concatenate([[0.0], np.cumsum(model.weights[rows], dtype=np.float64)])
            total += sums[hi] - sums[lo]
            count += hi - lo
        scores.append(1 / (1 + np.exp(-(model.bias + total / np.maximum(count, 1)))))
    return np.concatenate(scores) if scores else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Train on at most ``SAMPLE_ROWS`` documents of ``docs`` (doc_id, text) labelled in ``labels`` (doc_id, quality).

    The sample is the labelled rows whose identifiers hash lowest, so it does not
    depend on row order. ``usable`` may rule out rows of ``labels``. Null labels,
    null identifiers and documents with contradictory labels are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    sample = (known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
              .where("label = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select("doc_id", "label"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= SAMPLE_CHARACTERS)
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").limit(2 * SAMPLE_ROWS).collect())
    return train([r["text"] for r in rows], [int(r["label"]) for r in rows])


def quality_scores(docs: DataFrame, model: QualityModel, accept: float) -> DataFrame:
    """doc_id, score and predicted (1 from ``accept`` on) for every row of ``docs``; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= accept).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def accepted(docs: DataFrame, model: QualityModel, accept: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with all their columns and in one pass."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), shared.value) >= accept))

    return docs.mapInArrow(keep, docs.schema)
