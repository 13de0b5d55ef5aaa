"""Linear text classifiers over n-gram indicators scaled by naive Bayes log-count ratios.

Features are hashed.  Each indicator is multiplied by the log of how much more
often it occurs in one class than in the other, which puts most of the decision
into few strong features; a linear hinge-loss model on these scaled indicators
is then fitted by dual coordinate descent, and a logistic curve turns its
margin into a probability.

The model is fitted in the driver on at most ``documents`` labelled texts, half
of them of each class where there are enough.  The sample is drawn by a hash of
the id, so it is the same in every run.  Of rows that repeat an id, the first text
in alphabetical order is learned from.  Scoring runs over every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20  # hashed features: 2**20
SAMPLE = 8000
Features = Callable[[str], np.ndarray]


@dataclass
class LinearModel:
    """``weights`` per hashed feature, and the curve from margin to probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        """Probability of label 1 for a text with these hashed features, repeats allowed."""
        found = features[self.weights[features] != 0]
        margin = float(self.weights[np.unique(found)].sum())
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def constant_model(rate: float) -> LinearModel:
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    return LinearModel(np.zeros(1 << BITS, np.float32), 0.0, float(np.log(rate / (1 - rate))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, least: int, strength: float) -> np.ndarray:
    """Log ratio of each feature's share in class 1 to its share in class 0.

    It is 0 for features in fewer than ``least`` texts, and for those weaker
    than ``strength``: in a long text their sheer number would drown the rest.
    """
    counts = np.ones((2, 1 << BITS))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios[(counts.sum(axis=0) < least + 2) | (np.abs(ratios) < strength)] = 0
    return ratios


def hinge_dual_descent(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray,
                       cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the squared-hinge model over rows of feature numbers.

    Every row has one dual variable; each step solves for it exactly and keeps
    the weights in line.  ``values`` holds the value of each feature.
    """
    weights, bias = np.zeros_like(values), 0.0
    dual = np.zeros(len(rows))
    signs = np.where(labels == 1, 1.0, -1.0)
    norms = np.array([1 + (values[row] ** 2).sum() for row in rows]) + 0.5 / cost
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row = rows[i]
            gradient = signs[i] * ((weights[row] * values[row]).sum() + bias) - 1 + 0.5 / cost * dual[i]
            step = max(dual[i] - gradient / norms[i], 0.0) - dual[i]
            if step:
                dual[i] += step
                weights[row] += step * signs[i] * values[row]
                bias += step * signs[i]
    return weights, bias


def logistic_curve(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability of label 1 by margin, by Newton steps."""
    ones, zeros = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([margins, np.ones_like(margins)])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -50, 50)))
        gradient = x @ (importance * (p - target)) + [1e-3 * found[0], 0]
        curvature = (x * (importance * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        found = found - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(found[0], 1e-3)), float(found[1])


def fit(texts: list[str], labels: np.ndarray, rate: float, features: Features,
        least: int = 3, strength: float = 1.5, cost: float = 0.1, epochs: int = 10) -> LinearModel:
    """A model of label 1, which a share ``rate`` of all labelled texts carries.

    A fifth of the texts is kept out of the fit to set the probability curve.
    With one class only the model returns that class's rate for every text.
    """
    if len(set(labels.tolist())) < 2:
        return constant_model(rate)
    rows = [np.unique(features(text)).astype(np.int32) for text in texts]
    kept_out = np.arange(len(rows)) % 5 == 4
    chosen = np.flatnonzero(~kept_out)
    ratios = log_count_ratios([rows[i] for i in chosen], labels[chosen], least, strength)
    used = np.flatnonzero(ratios)
    place = np.zeros(1 << BITS, dtype=np.int32)
    place[used] = np.arange(len(used))
    rows = [place[row[ratios[row] != 0]] for row in rows]
    values = ratios[used]
    weights, bias = hinge_dual_descent([rows[i] for i in chosen], values, labels[chosen], cost, epochs)
    scaled = weights * values
    margins = np.array([scaled[row].sum() for row in rows]) + bias
    importance = np.where(labels == 1, rate / max(labels.mean(), 1e-9), (1 - rate) / max(1 - labels.mean(), 1e-9))
    if len(set(labels[kept_out].tolist())) < 2:
        kept_out[:] = True
    slope, shift = logistic_curve(margins[kept_out], labels[kept_out], importance[kept_out])
    full = np.zeros(1 << BITS, dtype=np.float32)
    full[used] = scaled
    return LinearModel(full, slope, shift + slope * bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str, features: Features,
                  documents: int = SAMPLE, **settings) -> LinearModel:
    """Fit on ``docs`` joined with ``labels`` (doc_id, ``label``); rows without a label are left out."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    if not total:
        return constant_model(0.0)
    sample = None
    for value in (0, 1):
        room = max(documents // 2, documents - counts.get(1 - value, 0))
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(room)
        sample = some if sample is None else sample.unionByName(some)
    # At most ``documents`` ids, so sending them to every task is bounded.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    found = sorted(rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect(), key=lambda row: row["doc_id"])
    return fit([r["text"] for r in found], np.array([r["label"] for r in found]),
               counts.get(1, 0) / total, features, **settings)


def score_texts(docs: DataFrame, model: LinearModel, features: Features) -> DataFrame:
    """``doc_id``, the ``score`` of every text and whether it is at least one half."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(features(text.as_py() or "")) for text in batch["text"]], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")
