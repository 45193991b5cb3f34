"""Language identification, word first, backing off to character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import others, unused
from estatelens.llm.terms import KIND
from estatelens.llm.textbytes import LOWER, pieces, prefix_hash, span_hash, text_bytes
from estatelens.session import bounded_broadcast

#: Characters in the n-grams tried for a word that is not known, longest first.
BACKOFF = (4, 3, 2, 1)
UNKNOWN = "und"


class Words:
    """The distinct words of some texts: hash, place, count, and which word each occurrence is."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        inside = (KIND[data] == 1) & ~((data >= 48) & (data <= 57))
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        full = inside[edges[:-1]] if len(data) else np.zeros(0, bool)
        starts, ends = edges[:-1][full], edges[1:][full]
        self.sums = prefix_hash(data)
        self.own = np.searchsorted(offsets, starts, side="right") - 1
        hashes = span_hash(self.sums, starts, ends)
        self.hashes, first, self.which, self.counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        self.starts, self.ends = starts[first], ends[first]
        self.chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All runs of ``n`` characters in the given words: their word, and their hash."""
        a, b = np.searchsorted(self.chars, self.starts[words]), np.searchsorted(self.chars, self.ends[words])
        runs = np.maximum(b - a - n + 1, 0)
        ends = np.cumsum(runs)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(a - (ends - runs), runs)
        return np.repeat(np.arange(len(words)), runs), span_hash(self.sums, self.chars[at], self.chars[at + n])


@dataclass
class LanguageModel:
    """Sorted hashes and, for each language, log frequencies: of words (level 0) and of n-grams."""

    languages: list[str]
    levels: dict[int, tuple[np.ndarray, np.ndarray]]

    def find(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, rates = self.levels[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((0, len(self.languages)))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, rates[at[known]]

    def word_scores(self, words: Words) -> np.ndarray:
        """Log frequency of each distinct word, or the mean over its longest known n-grams."""
        scores = np.zeros((len(words.hashes), len(self.languages)))
        known, scores[known] = (found := self.find(0, words.hashes))[0], found[1]
        left = np.flatnonzero(~known)
        for n in BACKOFF:
            own, hashes = words.grams(left, n)
            known, rates = self.find(n, hashes)
            own = own[known]
            count = np.bincount(own, minlength=len(left))
            for k in range(len(self.languages)):
                scores[left, k] = np.bincount(own, rates[:, k], len(left)) / np.maximum(count, 1)
            left = left[count == 0]
        return scores

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        words = Words(data, offsets)
        each = self.word_scores(words)
        n = len(offsets) - 1
        total = np.stack([np.bincount(words.own, each[words.which, k], n) for k in range(len(self.languages))], 1)
        total = np.exp(total - total.max(1, keepdims=True))
        return total.argmax(1), total.max(1) / total.sum(1)


def language_counts(docs: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """Counts ``(lang, level, gram, n)`` over about ``most`` documents of each language at most."""
    named = docs.select("doc_id", "lang", "text").where("lang is not null")
    sizes = bounded_broadcast(named.groupBy(F.col("lang").alias("of")).count())
    pick = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
    chosen = named.join(sizes, F.col("lang") == F.col("of")).where(pick * F.col("count") < F.lit(most << 20)).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                data, offsets = text_bytes(batch.column(1).filter(pa.array(codes == code)))
                for a, b in pieces(offsets):
                    words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    found = [(0, words.hashes, words.counts)]
                    for n in BACKOFF:
                        own, hashes = words.grams(np.arange(len(words.hashes)), n)
                        keys, which = np.unique(hashes, return_inverse=True)
                        found.append((n, keys, np.bincount(which, words.counts[own], len(keys)).astype(np.int64)))
                    for level, keys, counts in found:
                        columns = [pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), level, np.int32)),
                                   pa.array(keys.view(np.int64)), pa.array(counts)]
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "level", "gram", "n"])

    return chosen.mapInArrow(run, "lang string, level int, gram long, n long").groupBy("lang", "level", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, most: int = 1_500, least: int = 3) -> LanguageModel:
    """Learn from about ``most`` documents ``(doc_id, text, lang)`` of each language at most.

    Words and n-grams found fewer than ``least`` times in a language are left
    out. The counts that reach the driver are bounded by the sample.
    """
    rows = language_counts(docs, most).where(F.col("n") >= least).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    code = np.searchsorted(languages, rows["lang"].to_pylist()) if languages else np.zeros(0, int)
    level, gram, n = rows["level"].to_numpy(), rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    levels = {}
    for k in (0, *BACKOFF):
        own = level == k
        keys, which = np.unique(gram[own], return_inverse=True)
        counts = np.full((len(keys), len(languages)), 0.5)
        counts[which, code[own]] += n[own]
        levels[k] = keys, np.log(counts / counts.sum(0)) if len(keys) else counts
    return LanguageModel(languages, levels)


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to the ``keep`` columns.

    Words are runs of letters. A known word counts by its frequency in each
    language, another by those of its longest known character n-grams. Null texts,
    texts without a letter and all texts under an empty model get ``und`` with
    score 0. Of equally likely languages the first by name is taken. Result names
    replace columns of the input.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    text = unused(docs, "text")
    narrow = docs.select(*others(docs.select(*keep), ("lang_pred", "score")), F.when(letters, F.col("text")).alias(text))
    schema = narrow.drop(text).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            data, offsets = text_bytes(texts)
            for a, b in pieces(offsets) if len(names) > 1 else ():
                best[a:b], score[a:b] = shared.value(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            none = texts.is_null().to_numpy(zero_copy_only=False)
            best[none], score[none] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)], names=schema.names)

    return narrow.mapInArrow(run, schema)
