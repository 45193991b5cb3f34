"""Quality scores from logistic regression over hashed word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from estatelens.llm.terms import Sample, Terms, batches_of, telling_terms, labelled_sample, score_texts, sigmoid

TERMS = Terms(bits=20, order=2, marks=True, lower=False)


@dataclass
class LinearModel:
    """The score is a sparse dot product: each n-gram's count times its
    weight, over the root of the text's length, so that short and long texts compare."""

    terms: Terms
    weights: np.ndarray
    bias: float

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owners, ids = self.terms.of(data, offsets)
        n = len(offsets) - 1
        return sigmoid(self.bias + np.bincount(owners, self.weights[ids], n) / np.sqrt(np.maximum(np.bincount(owners, minlength=n), 1)))


def fit(sample: Sample, terms: Terms = TERMS, epochs: int = 8, alpha: float = 5.0, beta: float = 1.0, l1: float = 0.03,
        l2: float = 0.03, least: int = 5, sure: float = 4.0, seed: int = 1) -> LinearModel:
    """Follow-the-regularised-leader: each weight is the best one so far under its own penalties.

    ``z`` sums gradients less the moves made, ``n`` their squares; a weight whose
    ``z`` stays within ``l1`` is exactly 0. Number 0 is the bias, without ``l1``.
    """
    number, terms_of, at = telling_terms(sample, least, sure, terms.bits)
    size = int(number.max(initial=0)) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[0] = 0
    share = 1 / np.sqrt(np.maximum(np.diff(sample.at), 1))
    rng = np.random.default_rng(seed)
    for _ in range(epochs if len(sample.labels) else 0):
        for rows, places, own in batches_of(at, 32, rng):
            x = terms_of[places]
            slope = (sigmoid(w[0] + np.bincount(own, w[x], len(rows)) * share[rows]) - sample.labels[rows]) * sample.weights[rows]
            g = np.bincount(x, (slope * share[rows])[own], size)
            g[0] = slope.sum()
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            n += g * g
            w = np.where(np.abs(z) <= penalty, 0, (np.sign(z) * penalty - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return LinearModel(terms, np.where(number > 0, w[number], 0), float(w[0]))


def quality_scores(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), most: int = 8_000) -> DataFrame:
    """Score every document's whole text: 0 to 1, higher for likelier good.

    ``labels (doc_id, quality)`` marks some rows of ``learn_from (doc_id, text)``;
    the model learns from at most about ``most`` of them. Null and empty texts get
    the score of a text without known n-grams. Without any label every score is a
    half. A ``score`` column of the input is replaced.
    """
    return score_texts(docs, fit(labelled_sample(learn_from, labels, "quality", TERMS, most, repeats=True)), keep)
