"""Benchmark items in a corpus, found by meaning space first and word order second.

Passages of documents and benchmark items become TF-IDF vectors, projected to the
leading singular vectors of the benchmark. Passages near an item there are compared
with it word by word: a leak has most of the item's words in their order, or many
of them together with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.terms import Terms, distinct_terms
from estatelens.llm.frames import without_texts
from estatelens.llm.textbytes import pieces, text_bytes

TERMS = Terms(bits=18)
TOPICS = 48
#: Items held by a task at once; more are searched for in turns.
ITEMS = 20_000
#: Places in the table of an item's words; a prime, so that few of them share one.
SLOTS = 2039


@dataclass(frozen=True)
class Leak:
    """What counts as a leak.

    ``near`` is the least cosine of a candidate. ``order`` is the share of the
    item's words that must occur in order, ``paraphrase`` the lower share that
    is enough if at least ``answer_share`` of the last ``answer`` words are there.
    """

    near: float = 0.6
    order: float = 0.8
    paraphrase: float = 0.6
    answer: int = 5
    answer_share: float = 0.8


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each hashed term occurs, over all documents; last, their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << TERMS.bits) + 1, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            total[-1] += len(batch)
            for a, b in pieces(offsets):
                owners, ids = TERMS.of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                total[:-1] += np.bincount(distinct_terms(owners, ids)[1], minlength=1 << TERMS.bits)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((1 << TERMS.bits) + 1, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


def item_terms(benchmark: DataFrame) -> DataFrame:
    """The terms of every item, repeats included, as ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ids = TERMS.of(*text_bytes(batch.column(0)))
            cuts = np.searchsorted(owners, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids))], names=["terms"])

    return benchmark.select("text").mapInArrow(run, "terms array<long>")


def singular_vectors(
    passages: DataFrame, idf: np.ndarray, topics: int = TOPICS, rounds: int = 3, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors of the TF-IDF matrix of ``passages (terms)``, each over its singular value.

    They come from randomised subspace iteration. In each round tasks multiply their rows with a thin matrix and back, Spark
    adds the products term by term, and only that thin matrix is made
    orthogonal on the driver. Returns the number of each term that occurs, from 1
    (0: none), and the vectors by that number.
    """
    known = passages.select(F.explode("terms").alias("term")).distinct().orderBy("term").toArrow()["term"].to_numpy()
    number = np.zeros(len(idf), np.int32)
    number[known] = np.arange(1, len(known) + 1)
    basis = np.random.default_rng(seed).normal(size=(len(known), topics)).astype(np.float32)
    columns = [f"v{i}" for i in range(topics)]
    context = passages.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast((basis, idf[known], number))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            basis, idf, number = shared.value
            for batch in batches:
                lists = batch.column(0)
                terms, n = number[lists.flatten().to_numpy()] - 1, lists.value_lengths().to_numpy()
                own = np.repeat(np.arange(len(n)), n)
                norm = np.sqrt(np.bincount(own, idf[terms] ** 2, len(n)))
                weight = idf[terms] / np.maximum(norm, 1e-9)[own]
                found, which = np.unique(terms, return_inverse=True)
                product = []
                for k in range(basis.shape[1]):
                    rows = np.bincount(own, weight * basis[terms, k], len(n))
                    product.append(pa.array(np.bincount(which, weight * rows[own], len(found))))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *product], names=["term", *columns])

        schema = "term long, " + ", ".join(f"{c} double" for c in columns)
        rows = passages.mapInArrow(run, schema).groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("term").toArrow()
        basis = np.zeros_like(basis)
        if len(rows):
            q, r = np.linalg.qr(np.stack([rows[c].to_numpy() for c in columns], 1))
            basis[rows["term"].to_numpy(), : q.shape[1]] = q
    if not basis.any() or not len(rows):
        return number, np.zeros((len(known) + 1, topics), np.float32)
    # The last product is Q R, nearly the squared singular values times the basis before it.
    turn, squares, _ = np.linalg.svd(r)
    real = squares > 1e-4 * squares[0]
    vectors = basis[:, : len(turn)] @ (turn[:, real] / np.sqrt(squares[real]))
    return number, np.concatenate([np.zeros((1, vectors.shape[1])), vectors]).astype(np.float32)


def common_in_order(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word in the item."""
    every = (1 << size) - 1
    row = every
    for word in words:
        match = places.get(word, 0)
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & every
    return size - row.bit_count()


class Search:
    """Items as vectors in topic space and as words, and the search for them in texts."""

    def __init__(self, ids: list, texts: pa.Array, number: np.ndarray, vectors: np.ndarray, idf: np.ndarray, leak: Leak):
        data, offsets = text_bytes(texts)
        words, first = TERMS.words(data, offsets)
        known = np.flatnonzero(number)
        self.number, self.vectors = number, vectors.copy()
        self.vectors[number[known]] *= idf[known, None]
        self.leak = leak
        self.words = [words[a:b].tolist() for a, b in zip(first, first[1:], strict=False)]
        keep = [i for i, w in enumerate(self.words) if w]
        self.ids, self.words = [ids[i] for i in keep], [self.words[i] for i in keep]
        self.places: list[dict[int, int]] = []
        for item in self.words:
            places: dict[int, int] = {}
            for k, word in enumerate(item):
                places[word] = places.get(word, 0) | 1 << k
            self.places.append(places)
        # Which words an item may have, by their hash.
        self.slots = np.zeros((len(self.words), SLOTS), bool)
        for row, item in zip(self.slots, self.words, strict=True):
            row[np.array(item, np.uint64) % np.uint64(SLOTS)] = True
        # Items of about one length are looked for in passages of that length.
        self.length = np.array([len(w) for w in self.words], int)
        size = np.maximum(np.rint(1.5 ** np.rint(np.log(np.maximum(self.length, 1)) / np.log(1.5))), 1).astype(int)
        rows = [self.unit(self.vectors[number[self.terms(np.array(w, np.uint64))]].sum(0, keepdims=True)) for w in self.words]
        self.by_size = {int(s): (np.flatnonzero(size == s), np.concatenate([rows[i] for i in np.flatnonzero(size == s)])) for s in np.unique(size)}

    @staticmethod
    def terms(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - TERMS.bits)).astype(np.int64)

    @staticmethod
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)

    def candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first and last word of passages near an item, and their cosine."""
        terms = self.number[self.terms(words)]
        known = np.append(0, np.cumsum(terms > 0))
        slots = (words % np.uint64(SLOTS)).astype(np.int64)
        sums = np.zeros((self.vectors.shape[1], len(terms) + 1))
        for row, factor in zip(sums, np.ascontiguousarray(self.vectors.T), strict=True):
            np.cumsum(factor[terms], out=row[1:])
        for size, (items, vectors) in self.by_size.items():
            step = max(size // 4, 1)
            n = np.where(np.diff(first) > 0, np.maximum(np.diff(first) - size + step - 1, 0) // step + 1, 0)
            ends = np.cumsum(n)
            own = np.repeat(np.arange(len(n)), n)
            start = first[own] + (np.arange(ends[-1] if len(ends) else 0) - (ends - n)[own]) * step
            stop = np.minimum(start + size, first[own + 1])
            # What is compared must have as many words of items, and of the item itself, as a leak has in order.
            length = self.length[items]
            least, room = self.leak.paraphrase * length, length // 2 + 1
            begin, end = np.maximum(start - room.max(), first[own]), np.minimum(stop + room.max(), first[own + 1])
            hopeful = known[end] - known[begin] >= least.min()
            own, start, stop = own[hopeful], start[hopeful], stop[hopeful]
            for k in range(0, len(start), 1 << 12):
                a, b, text = (x[k : k + (1 << 12)] for x in (start, stop, own))
                near = self.unit((sums[:, b] - sums[:, a]).T.astype(np.float32)) @ vectors.T
                i, j = np.nonzero(near >= self.leak.near)
                begin, end = np.maximum(a[i] - room[j], first[text[i]]), np.minimum(b[i] + room[j], first[text[i] + 1])
                enough = known[end] - known[begin] >= least[j]
                i, j, begin, n = i[enough], j[enough], begin[enough], (end - begin)[enough]
                if not len(i):
                    continue
                ends = np.cumsum(n)
                places = np.arange(ends[-1]) + np.repeat(begin - (ends - n), n)
                there = self.slots.ravel()[np.repeat(items[j] * SLOTS, n) + slots[places]]
                enough = np.add.reduceat(there, ends - n, dtype=np.int64) >= least[j]
                for i, j in zip(i[enough], j[enough], strict=True):
                    yield int(text[i]), int(items[j]), int(a[i]), int(b[i]), float(near[i, j])

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, float, bool]]:
        """For each text and item found in it: cosine, share of words in order, and whether the answer is there."""
        words, first = TERMS.words(data, offsets)
        found: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for text, item, a, b, near in self.candidates(words, first):
            if found.get((text, item), (0, 0.0))[1] == 1:
                continue
            own = self.words[item]
            room = len(own) // 2 + 1
            passage = words[max(a - room, first[text]) : min(b + room, first[text + 1])].tolist()
            order = common_in_order(self.places[item], len(own), passage) / len(own)
            if order < self.leak.paraphrase:
                continue
            tail = own[-self.leak.answer :]
            answered = len(set(tail) & set(passage)) >= self.leak.answer_share * len(set(tail))
            if order >= self.leak.order or answered:
                found[text, item] = max(found.get((text, item), (0.0, 0.0, False)), (near, order, answered), key=lambda x: x[1])
        return found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, leak: Leak = Leak()) -> DataFrame:
    """Documents that hold a benchmark item, whole or reworded: one row for each pair.

    ``benchmark`` has ``item_id, text``. Returns ``doc_id, text_hash`` (``xxhash64``
    of the text), ``item_id``, ``cosine``, ``in_order`` (share of the item's words
    found in order) and ``answered``. Word statistics cover all documents, the
    singular vectors all items, so that the space tells these apart, and the
    search every passage of every text. Items are held by tasks ``ITEMS`` at a
    time. Null and empty texts and items match nothing.
    """
    spark = docs.sparkSession
    frequency = document_frequencies(docs)
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)).astype(np.float32) + np.float32(0.1)
    turns = max(-(-benchmark.count() // ITEMS), 1)
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns))
    number, vectors = singular_vectors(item_terms(benchmark), idf)
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, text_hash long, item_id {kinds[1]}, cosine double, in_order double, answered boolean"
    names = ["doc_id", "text_hash", "item_id", "cosine", "in_order", "answered"]

    def found(block: int) -> DataFrame:
        items = benchmark.where(turn == block).select("item_id", "text").toArrow().combine_chunks()
        texts = items["text"].combine_chunks() if len(items) else pa.array([], pa.string())
        shared = spark.sparkContext.broadcast(Search(items["item_id"].to_pylist(), texts, number, vectors, idf, leak))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = shared.value
            for batch in batches:
                data, offsets = text_bytes(batch.column(2))
                rows = []
                for a, b in pieces(offsets, 1 << 19):
                    part = search.leaks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    rows += [(a + text, search.ids[item], *values) for (text, item), values in part.items()]
                which, *columns = zip(*rows, strict=True) if rows else [[]] * 5
                own = [batch.column(i).take(pa.array(which, pa.int64())) for i in range(2)]
                kinds = [batch.schema.field(0).type if not items else items.schema.field("item_id").type, pa.float64(), pa.float64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

        return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(found, range(turns)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, leak: Leak = Leak()) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept."""
    return without_texts(docs, benchmark_overlap(docs, benchmark, leak).select("doc_id", "text_hash").distinct())
