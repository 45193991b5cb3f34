"""Hashed terms of texts, and bounded samples of labelled documents to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from estatelens.llm.frames import others
from estatelens.llm.textbytes import LOWER, SPACE, mix, pieces, prefix_hash, span_hash, text_bytes

#: 0 for blanks, 1 for ASCII letters and digits and all bytes of other characters, 2 for marks.
KIND = np.full(256, 2, np.uint8)
KIND[SPACE] = 0
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


#: Bytes of a text from which on it is less likely to be in a sample.
LONG = 1 << 16


@dataclass(frozen=True)
class Terms:
    """How a text becomes hashed terms.

    A word is a run of letters and digits. With ``marks``, runs of other
    characters count as words too. ``order`` is the length of the longest word
    n-gram; in n-grams of two or more, a word equal to the one before is written
    as a repeat. ``bits`` is the size of the hash space.
    """

    bits: int = 20
    order: int = 1
    marks: bool = False
    lower: bool = True

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order, and each text's first word."""
        kind = KIND[data]
        if not self.marks:
            kind = kind & 1
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        full = kind[starts] > 0 if len(data) else np.zeros(0, bool)
        starts, ends = starts[full], ends[full]
        hashes = span_hash(prefix_hash(LOWER[data] if self.lower else data), starts, ends)
        return hashes, np.searchsorted(starts, offsets)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and term id of every term occurrence."""
        words, first = self.words(data, offsets)
        own = np.repeat(np.arange(len(first) - 1), np.diff(first))
        owners, ids = [own], [words]
        grams = words
        for n in range(2, self.order + 1):
            follows = words[n - 1 :].copy()
            follows[follows == words[n - 2 : -1]] = np.uint64(1)
            within = own[n - 1 :] == own[: len(own) - n + 1]
            grams = mix(grams[: len(follows)] * np.uint64(0xD6E8FEB86659FD93) + follows)
            owners.append(own[: len(follows)][within])
            ids.append(grams[within])
        return np.concatenate(owners), (np.concatenate(ids) >> np.uint64(64 - self.bits)).astype(np.int64)


def distinct_terms(owners: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text."""
    both = np.unique((owners << 32) | ids)
    return both >> 32, both & 0xFFFFFFFF


@dataclass
class Sample:
    """Labelled documents as rows of terms; ``at`` has each row's first term."""

    terms: np.ndarray
    at: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, terms: Terms, most: int, repeats: bool = False, seed: int = 7
) -> Sample:
    """Terms, once for each text or with ``repeats``, of at most about ``most`` labelled documents, half of them of either label.

    Documents are chosen by a hash of their id, and weighted so that each label
    counts as in the whole table. Of texts longer than ``LONG`` bytes the fewer are
    taken the longer they are, each with the more weight, so that the sample is
    bounded in bytes too. Rows without id or label are left out; of an id
    with several labels the largest holds. Only the chosen ids, whose number is
    bounded, are broadcast, and only hashed terms reach the driver.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {k: min(1.0, most / 2 / n) for k, n in count.items()}
    pick = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    chosen = known.where((pick < share.get(0, 0.0)) & (F.col("label") == 0) | (pick < share.get(1, 0.0)) & (F.col("label") == 1))
    longer = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)) / LONG, F.lit(1.0))
    again = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 20)) / float(1 << 20)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(again * longer < 1).select("label", "text", longer.alias("longer"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                owners, ids = terms.of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if repeats:
                    order = np.argsort(owners, kind="stable")
                    owners, ids = owners[order], ids[order]
                else:
                    owners, ids = distinct_terms(owners, ids)
                cuts = np.searchsorted(owners, np.arange(b - a + 1))
                found += [ids[i:j].astype(np.int32).tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], names=["label", "longer", "terms"])

    rows = texts.mapInArrow(run, "label int, longer double, terms binary").toArrow()
    found = [np.frombuffer(t, np.int32) for t in rows["terms"].to_pylist()]
    order = sorted(range(len(found)), key=lambda i: (len(found[i]), found[i].tobytes()))  # as tasks may end in any order
    found = [found[i] for i in order]
    y = rows["label"].to_numpy()[order].astype(np.float32) if len(found) else np.zeros(0, np.float32)
    longer = rows["longer"].to_numpy()[order] if len(found) else np.zeros(0)
    weights = (np.where(y == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0)) * longer).astype(np.float32)
    at = np.append(0, np.cumsum([len(t) for t in found])).astype(np.int64)
    return Sample(np.concatenate([*found, np.zeros(0, np.int32)]), at, y, weights / (weights.mean() if len(y) else 1))


def telling_terms(sample: Sample, least: int, sure: float, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the terms worth learning from 1; drop the others.

    These are in at least ``least`` rows, whose labels differ from the whole
    sample's by ``sure`` standard deviations or more. Among many thousand rare
    terms, chance alone would otherwise give some of them weight.

    Returns the number by term id (0: dropped), and the sample's remaining terms
    with each row's first.
    """
    share = sample.labels.mean() if len(sample.labels) else 0.5
    rows, above = np.zeros(1 << bits, np.int64), np.zeros(1 << bits)
    for a in range(0, len(sample.labels), 512):  # a few rows at a time: what is counted takes far more room than the sample
        cuts = sample.at[a : a + 513]
        owners, once = distinct_terms(np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), sample.terms[cuts[0] : cuts[-1]].astype(np.int64))
        np.add.at(rows, once, 1)
        np.add.at(above, once, sample.labels[a + owners])
    above -= rows * share
    telling = (rows >= least) & (np.abs(above) >= sure * np.sqrt(rows * share * (1 - share)))
    number = np.where(telling, np.cumsum(telling), 0).astype(np.int32)
    numbers = number[sample.terms]
    left = np.append(0, np.cumsum(numbers > 0))
    return number, numbers[numbers > 0], left[sample.at]


def batches_of(at: np.ndarray, size: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in random order, ``size`` at a time: row numbers, places of their terms, row of each."""
    order = rng.permutation(len(at) - 1)
    for k in range(0, len(order), size):
        rows = order[k : k + size]
        n = at[rows + 1] - at[rows]
        ends = np.cumsum(n)
        places = np.arange(ends[-1]) + np.repeat(at[rows] - (ends - n), n)
        yield rows, places, np.repeat(np.arange(len(rows)), n)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(docs: DataFrame, scorer: Callable[[np.ndarray, np.ndarray], np.ndarray], keep: tuple[str, ...]) -> DataFrame:
    """Add ``score`` to the ``keep`` columns: ``scorer`` of the bytes and offsets of some texts."""
    kept = docs.select(*others(docs.select(*keep), ("score",)))
    columns = [c.lower() for c in kept.columns]
    width = len(columns)
    narrow = kept if "text" in columns else docs.select(*kept.columns, "text")
    place = columns.index("text") if "text" in columns else width
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(place))
            scores = [
                shared.value(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)
            ]
            column = pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], column], names=schema.names)

    return narrow.mapInArrow(run, schema)
