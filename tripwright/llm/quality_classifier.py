"""Text quality classifier: a linear support vector machine on naive Bayes features.

A document is the set of its n-grams. Each n-gram present contributes its
class log-count ratio r = log((p / |p|) / (q / |q|)), where p and q count the
good and bad training documents holding it; documents are scaled to unit
length. A hinge-loss linear model is fitted to these features by dual
coordinate descent, one document at a time, and its margin is turned into a
probability on documents the model was not fitted to.

N-grams are taken over words and over word shapes (``Aa``, ``A!``, ``a%``), and
the share of repeated word triples is one indicator per tenth. Only the text
is looked at. Fitting uses a bounded sample of labelled documents; scoring
runs over all documents in Arrow batches with a weight table of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the hashed n-gram table.
FEATURES = 1 << 18

# Labelled documents used for fitting, at most.
TRAIN_DOCS = 6_000

_SHAPE = bytes(
    ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)
_RUN = re.compile(rb"(.)\1+")


def features(text: str | None) -> np.ndarray:
    """Hashed n-grams of one text, each once, in ascending order."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    shapes = _RUN.sub(rb"\1", raw.translate(_SHAPE)).split()
    w = np.fromiter(map(crc32, words), np.uint64, len(words))
    s = np.fromiter(map(crc32, shapes), np.uint64, len(shapes)) + np.uint64(1 << 33)
    step = np.uint64(0x9E3779B97F4A7C15)
    pairs, triples = w[:-1] * step + w[1:], (w[:-2] * step + w[1:-1]) * step + w[2:]
    again = 10 if not len(triples) else int(10 * (1 - len(np.unique(triples)) / len(triples)))
    grams = [w, pairs, s, s[:-1] * step + s[1:], np.array([(1 << 34) + again], np.uint64)]
    mixed = np.concatenate(grams) * step
    return np.unique((mixed >> np.uint64(46)).astype(np.int32))


@dataclass(frozen=True)
class QualityModel:
    """``score`` = logistic(slope * margin + offset), margin = sum(weight) / |ratio|."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        r = self.ratios[grams]
        return float(r @ self.weights[grams] / max(1e-9, np.sqrt(r @ r)))

    def score(self, grams: np.ndarray) -> float:
        return float(1.0 / (1.0 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))


def log_count_ratios(docs: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each n-gram's share among good and bad documents."""
    counts = np.ones((2, FEATURES))
    for grams, label in zip(docs, good, strict=True):
        counts[int(label), grams] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7
) -> np.ndarray:
    """Weights of the squared hinge loss; ``rows`` are (indices, values) of unit length.

    Each step solves one document's dual variable exactly; both classes get
    the same total cost. Stops early once no variable moves.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.array([np.mean(signs < 0), np.mean(signs > 0)])
    slack = 0.5 / (cost * 0.5 / np.maximum(share, 1e-9))[(signs > 0).astype(int)]
    weights, alpha, rng = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            gradient = signs[i] * (weights[at] @ x) - 1.0 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / (x @ x + slack[i]))
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * x
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins (Newton steps)."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0]))
    return float(beta[0]), float(beta[1])


def fit(docs: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fits on four fifths of the documents and calibrates on the rest.

    With fewer than two classes there is nothing to separate and every
    document scores the share of good labels (0.5 without any label).
    """
    if len(set(labels.tolist())) < 2:
        share = float(np.mean(labels)) if len(labels) else 0.5
        offset = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, offset)
    back = np.arange(len(docs)) % 5 == 4
    ratios = log_count_ratios([d for d, b in zip(docs, back, strict=True) if not b], labels[~back])
    rows = []
    for d in (d for d, b in zip(docs, back, strict=True) if not b):
        r = ratios[d]
        rows.append((d, r / max(1e-9, float(np.sqrt(r @ r)))))
    weights = dual_coordinate_descent(rows, labels[~back]).astype(np.float32)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    margins = np.array([model.margin(d) for d, b in zip(docs, back, strict=True) if b])
    return QualityModel(ratios, weights, *_calibrate(margins, labels[back]))


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", max_docs: int = TRAIN_DOCS
) -> QualityModel:
    """Fits to at most ``max_docs`` labelled documents, chosen by a hash of their ID.

    Rows of ``labels`` without an ID or label are ignored. The sample is small
    by its limit, so it is broadcast to the documents and only its n-grams
    come back to the driver.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_docs)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [features(t).tobytes() for t in batch["body"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "grams": grams})

    source = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("body"))
    sample = source.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select(F.col("_id").cast("string").alias("id"), "label", "body")
    rows = sorted(sample.mapInPandas(run, "id string, label int, grams binary").collect())
    return fit([np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["label"] for r in rows], int))


def score(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row, empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(features(t)) for t in batch["text"]]})

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInPandas(run, f"doc_id {kind}, score double")
