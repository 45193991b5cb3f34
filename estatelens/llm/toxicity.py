"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import packed, unpacked
from estatelens.llm.terms import Sample, Terms, batches_of, telling_terms, distinct_terms, labelled_sample, score_texts, sigmoid

TERMS = Terms(bits=20, order=1)


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector for every known term; terms are present or not.

    The score adds, for each pair of terms in a text, the product of their
    vectors, so that words which are harmless alone can be toxic together.
    """

    terms: Terms
    number: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owners, ids = self.terms.of(data, offsets)
        numbers = self.number[ids]
        owners, numbers = distinct_terms(owners[numbers > 0], numbers[numbers > 0].astype(np.int64))
        return sigmoid(self.margins(owners, numbers, len(offsets) - 1))

    def margins(self, rows: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
        total = self.bias + np.bincount(rows, self.weights[numbers], n)
        for factor in self.vectors.T:
            each = factor[numbers]
            total += (np.bincount(rows, each, n) ** 2 - np.bincount(rows, each * each, n)) / 2
        return total


def fit(sample: Sample, terms: Terms = TERMS, factors: int = 4, epochs: int = 12, rate: float = 0.1, pace: float = 0.03, decay: float = 1e-4,
        calm: float = 3.0, least: int = 5, sure: float = 4.0, seed: int = 1) -> FactorizationMachine:
    """Learn by AdaGrad steps on the logistic loss over batches of rows.

    All terms in at least ``least`` rows get a vector, as a term that says nothing
    alone may say much beside another; ``calm`` holds vectors near zero unless many
    rows speak for them. Only terms that are associated with the label themselves
    get a weight.
    """
    number, terms_of, at = telling_terms(sample, least, 0.0, terms.bits)
    rng = np.random.default_rng(seed)
    size = int(number.max(initial=0)) + 1
    alone = np.zeros(size, bool)
    alone[number[telling_terms(sample, least, sure, terms.bits)[0] > 0]] = True
    model = FactorizationMachine(terms, number, 0.0, np.zeros(size), rng.normal(0, 0.01, (size, factors)))
    if not len(sample.labels):
        return model
    positive = np.average(sample.labels, weights=sample.weights)
    model.bias = float(np.log((positive + 1e-3) / (1 - positive + 1e-3)))
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, factors), 1e-2)
    # Steps touch the terms of their batch only, so a rare term is held the harder each time.
    batch = 128
    held = calm / (1 - (1 - np.bincount(terms_of, minlength=size).clip(1) / (len(sample.labels) + 1)).clip(0) ** batch)
    place = np.zeros(size, np.int64)
    for _ in range(epochs):
        for rows, places, own in batches_of(at, batch, rng):
            x = terms_of[places]
            slope = (sigmoid(model.margins(own, x, len(rows))) - sample.labels[rows]) * sample.weights[rows]
            model.bias -= rate * 0.1 * float(slope.mean())
            here = np.flatnonzero(np.bincount(x, minlength=size))
            place[here] = np.arange(len(here))
            x, each = place[x], slope[own]
            g = np.where(alone[here], np.bincount(x, each, len(here)) + decay * model.weights[here], 0)
            seen_w[here] += g * g
            vectors, steps = model.vectors[here], np.zeros((len(here), factors))
            for f in range(factors):
                v = vectors[:, f]
                rest = np.bincount(own, v[x], len(rows))[own] - v[x]
                steps[:, f] = np.bincount(x, each * rest, len(here)) + held[here] * v
            seen_v[here] += steps * steps
            model.vectors[here] -= pace * steps / np.sqrt(seen_v[here])
            model.weights[here] -= rate * g / np.sqrt(seen_w[here])
    return model


def without_toxic(docs: DataFrame, labels: DataFrame, most: int = 16_000) -> DataFrame:
    """The rows of ``docs`` that score below a half, all columns kept.

    Texts without a word stay, and so does everything if no label is known. Of ``docs``
    ``doc_id, text`` are read.
    """
    sample = labelled_sample(docs, labels, "toxic", TERMS, most)
    if not len(sample.labels):
        return docs
    scored = score_texts(packed(docs, F.col("text")), fit(sample), ("row", "text"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return scored.where(wordless | (F.col("score") < 0.5)).select(*unpacked(docs))


def toxicity_scores(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), most: int = 16_000) -> DataFrame:
    """Score every document's whole text: 0 to 1, higher for likelier toxic.

    ``labels (doc_id, toxic)`` marks some rows of ``learn_from (doc_id, text)``;
    the model learns from at most about ``most`` of them. Null and empty texts get
    the score of a text without known words. Without any label every score is a
    half. A ``score`` column of the input is replaced.
    """
    return score_texts(docs, fit(labelled_sample(learn_from, labels, "toxic", TERMS, most)), keep)
