"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

A text's features are hashes of its words, of pairs of neighbouring words, and
of runs of word shapes (letter case, marks at the end, repetition of the word
before), so that style is seen in words never met in training.  A score is
the sigmoid of a sparse dot product with the learned weights.

Updates follow McMahan et al. (2013): per-feature learning rates, and an L1
term that keeps weights of rare features at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch
from tripflow.llm.words import chunks, find_words, mix

BITS = 18
# Labelled documents used for fitting, at most; the smallest hashes of the ids
# are taken.  Scoring is never limited.
TRAINING_DOCUMENTS = 16_384
LEARNERS, EPOCHS, BATCH = 4, 3, 32
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 1.0


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of a run of texts; each text's values have length 1 together."""
    words = find_words(data, offsets)
    n, docs = len(words.start), words.docs
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    follows = np.zeros(n, bool)
    follows[1:] = words.doc[1:] == words.doc[:-1]
    letters = (data | 0x20) - 97 < 26
    upper = np.concatenate([[0], np.cumsum(letters & (data < 97))])
    marks = np.concatenate([[0], np.cumsum(~letters & (data < 128) & ((data < 48) | (data > 57)))])
    capitals = np.minimum(upper[words.end] - upper[words.start], 2)
    marked = np.minimum(marks[words.end] - marks[words.start], 3)
    again = np.zeros(n, bool)
    again[1:] = follows[1:] & (words.hash[1:] == words.hash[:-1])
    shape = mix((capitals + 4 * marked + 16 * again + 64 * (words.end - words.start <= 2)).astype(np.uint64) + np.uint64(1 << 40))
    found = [words.hash, shape]
    owners = [words.doc, words.doc]
    for h in (words.hash, shape):
        pairs = mix(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:])[follows[1:]]
        found.append(pairs)
        owners.append(words.doc[1:][follows[1:]])
    feature = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    packed, count = np.unique((np.concatenate(owners) << BITS) + feature, return_counts=True)
    doc, feature = packed >> BITS, packed & ((1 << BITS) - 1)
    value = np.sqrt(count)
    return doc, feature, value / np.sqrt(np.bincount(doc, weights=value**2, minlength=docs))[doc]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Ftrl:
    """Weights of a logistic regression, kept as FTRL sums; the last weight is the intercept."""

    def __init__(self):
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def update(self, doc: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray) -> None:
        """One step on a small batch of texts, of which ``doc`` numbers the rows of ``label``."""
        doc = np.concatenate([doc, np.arange(len(label))])
        feature = np.concatenate([feature, np.full(len(label), 1 << BITS)])
        value = np.concatenate([value, np.ones(len(label))])
        at, column = np.unique(feature, return_inverse=True)
        w = self.weights(at)
        error = sigmoid(np.bincount(doc, weights=w[column] * value, minlength=len(label))) - label
        gradient = np.bincount(column, weights=error[doc] * value)
        sigma = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += gradient - sigma * w
        self.n[at] += gradient**2


def fit(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` (0 or 1) of at most ``limit`` rows.

    ``labelled`` has ``doc_id``, ``text`` and ``label``; rows lacking any of
    them teach nothing.  The rows are dealt to a few learners whose weights are
    averaged.  Without any row all weights are 0 and every score is 0.5.
    """
    scratch = Scratch(labelled.sparkSession, "quality-fit")
    order = F.xxhash64("doc_id", F.lit(17))
    usable = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND label IN (0, 1)")
    chosen = usable.select("text", F.col("label").cast("double").alias("label"), order.alias("place"))
    dealt = chosen.withColumn("learner", F.pmod("place", F.lit(LEARNERS))).repartition(LEARNERS, "learner")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column(0)):
                doc, feature, value = hashed_features(data, offsets)
                bounds = np.searchsorted(doc, np.arange(len(offsets)))
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    rows.append((feature[a:b].astype(np.int32), value[a:b].astype(np.float32), label[first + k]))
        model, rng = Ftrl(), np.random.default_rng(0)
        for _ in range(EPOCHS):
            turn = rng.permutation(len(rows))
            for first in range(0, len(turn), BATCH):
                part = [rows[k] for k in turn[first : first + BATCH]]
                doc = np.repeat(np.arange(len(part)), [len(r[0]) for r in part])
                model.update(doc, np.concatenate([r[0] for r in part]), np.concatenate([r[1] for r in part]), np.array([r[2] for r in part]))
        if rows:
            w = model.weights()
            # The intercept is stored even at 0, so that no learner goes missing.
            at = np.append(np.flatnonzero(w[:-1]), 1 << BITS)
            learner = np.full(len(at), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays(
                [pa.array(learner), pa.array(at), pa.array(w[at]), pa.array(np.full(len(at), float(len(rows))))],
                ["learner", "feature", "weight", "rows"],
            )

    learned = scratch.keep(dealt.select("text", "label").mapInArrow(learn, "learner long, feature long, weight double, rows double"))
    total = learned.groupBy("feature").agg(F.sum(F.col("weight") * F.col("rows")).alias("weight")).toPandas()
    rows = learned.select("learner", "rows").distinct().agg(F.sum("rows")).first()[0]
    weights = np.zeros((1 << BITS) + 1)
    if rows:
        weights[total["feature"].to_numpy()] = total["weight"].to_numpy() / rows
    return weights


def training_rows(labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``limit`` labelled ids, chosen by hash so that the choice does not follow any order of the table."""
    return labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(limit)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have no features and get the score of the intercept alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                doc, feature, value = hashed_features(data, offsets)
                rows = len(offsets) - 1
                p = sigmoid(np.bincount(doc, weights=weights[feature] * value, minlength=rows) + weights[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
