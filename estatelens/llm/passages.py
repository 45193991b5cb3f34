"""Passages of many words that occur more than once, found length by length.

Short windows of words are compared first. Only places where one occurs again are
looked at with windows of twice the length, and so on up to the length asked for, so
that the long comparison covers the few places that can still match. Below the full
length one short window, that of smallest hash, stands for each full one; equal full
windows choose the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import packed, stored, unpacked
from estatelens.llm.textbytes import pieces, span_hash, prefix_hash, text_bytes, word_hashes

#: Words in the longest windows to begin with; half the length asked for if that is no more.
FIRST = 18
_HIGH = np.uint64(0xFFFFFFFF00000000)


def lengths(words: int) -> list[int]:
    """Window lengths up to ``words``, each at most twice the one before."""
    found = [words]
    while found[0] > FIRST:
        found.insert(0, (found[0] + 1) // 2)
    return found


class Windows:
    """All windows of ``words`` words within each of some texts: text ``own`` and first word ``since``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: int):
        hashes, first = word_hashes(data, offsets, lower=False)
        own = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.words = words
        self.at = np.flatnonzero(own[words - 1 :] == own[: max(len(own) - words + 1, 0)])
        self.own = own[self.at]
        self.first = first
        self.sums = prefix_hash(hashes)

    @property
    def since(self) -> np.ndarray:
        return self.at - self.first[self.own]

    def keep(self, which: np.ndarray) -> None:
        self.at, self.own = self.at[which], self.own[which]

    def hashes(self) -> np.ndarray:
        return span_hash(self.sums, self.at, self.at + self.words)

    def stand_ins(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window the place, within its text, and the hash of its smallest window of ``length`` words."""
        if not len(self.at):
            return self.at, self.at.astype(np.uint64)
        places = np.arange(len(self.sums) - length)
        hashes = span_hash(self.sums, places, places + length)
        least = (hashes & _HIGH) | places.astype(np.uint64)
        reach, width = 1, self.words - length + 1
        while reach < width:
            more = min(reach, width - reach)
            least = np.minimum(least[:-more], least[more:])
            reach += more
        place = (least[self.at] & ~_HIGH).astype(np.int64)
        return place - self.first[self.own], hashes[place]


def _still_open(windows: Windows, known: pa.Array, length: int) -> None:
    """Leave the windows whose stand-in of ``length`` words is among its text's ``known`` places."""
    place, _ = windows.stand_ins(length)
    owner = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy())
    wanted = (owner << 32) | known.flatten().to_numpy().astype(np.int64)
    windows.keep(np.isin((windows.own << 32) | place, wanted))


def repeated_places(texts: DataFrame, words: int, length: int, before: int | None) -> DataFrame:
    """``text_hash, places`` of the windows of ``length`` words that occur more than once.

    ``texts`` has ``text_hash, text`` and, if there was a length ``before``, the
    ``places`` found with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                windows = Windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                if before:
                    _still_open(windows, batch.column(2).slice(a, b - a), before)
                place, gram = windows.stand_ins(length)
                new = np.append(True, (place[1:] != place[:-1]) | (windows.own[1:] != windows.own[:-1]))[: len(place)]
                texts_of = batch.column(0).to_numpy()[a:b][windows.own[new]]
                yield pa.RecordBatch.from_arrays([pa.array(texts_of), pa.array(place[new].astype(np.int32)), pa.array(gram[new].view(np.int64))],
                                                 names=["text_hash", "place", "gram"])

    found = texts.mapInArrow(run, "text_hash long, place int, gram long")
    # Stored, so that Spark can split a very common one in the join.
    often = stored(found.groupBy(F.col("gram").alias("again")).agg(F.count("*").alias("n")).where("n > 1").select("again"), "repeated-grams")
    # Copies of a text meet here, by their common windows, so each place leaves once.
    return found.join(often, F.col("gram") == F.col("again"), "left_semi").groupBy("text_hash").agg(F.collect_set("place").alias("places"))


def repeated_stretches(texts: DataFrame, words: int, before: int | None) -> DataFrame:
    """``text_hash, since, upto`` in words of all stretches made of windows that occur more than once.

    Windows that meet their like among the texts at hand are settled there; one of
    them goes along with those left open to meet the like from other tasks.
    """
    names = ["text_hash", "since", "upto", "window"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                windows = Windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                if before:
                    _still_open(windows, batch.column(2).slice(a, b - a), before)
                known, which, n = np.unique(windows.hashes(), return_inverse=True, return_counts=True)
                twice = n[which] > 1
                own, since = windows.own, windows.since
                i = np.flatnonzero(twice)
                new = np.append(True, (own[i][1:] != own[i][:-1]) | (since[i][1:] > since[i][:-1] + words))[: len(i)]
                last = np.append(new[1:], True)[: len(i)]
                left, met = np.flatnonzero(~twice), known[n > 1]
                texts_of, none = batch.column(0).to_numpy()[a:b], np.full(len(met), -1)
                hashes = np.concatenate([np.zeros(new.sum(), np.uint64), known[which[left]], met]).view(np.int64)
                columns = (
                    np.concatenate([texts_of[own[i[new]]], texts_of[own[left]], none]),
                    np.concatenate([since[i[new]], since[left], none]).astype(np.int32),
                    np.concatenate([since[i[last]] + words, since[left] + words, none]).astype(np.int32),
                )
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(hashes, mask=np.arange(len(hashes)) < new.sum())], names=names)

    found = stored(texts.mapInArrow(run, "text_hash long, since int, upto int, window long"), "repeated-words")
    open_ = found.where("window is not null")
    again = open_.groupBy(F.col("window").alias("again")).agg(F.count("*").alias("n")).where("n > 1")
    late = open_.where("since >= 0").join(again, F.col("window") == F.col("again"), "left_semi")
    return found.where("window is null").unionByName(late).select("text_hash", "since", "upto")


def without_repeated_words(docs: DataFrame, words: int = 35) -> DataFrame:
    """Cut out of every text all words in passages of ``words`` words that begin elsewhere too.

    Elsewhere is any other place, in the same text or another; passages do not cross
    texts, all their occurrences go, and they are judged on the texts as given. Words
    are runs of anything but blanks and are compared exactly.

    Returns the columns of ``docs`` but for ``text``, and ``n_words``, ``n_removed`` and
    ``kept``, the words that stay joined by single spaces. A null text has no words.
    Result names replace columns of the input.
    """
    rows = packed(docs, F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    texts, before = rows.select("text_hash", "text"), None
    *shorter, _ = lengths(words)
    for length in shorter:
        places = repeated_places(texts, words, length, before).withColumnRenamed("text_hash", "of")
        texts = rows.join(places, F.col("text_hash") == F.col("of")).select("text_hash", "text", "places")
        before = length
    stretches = repeated_stretches(texts, words, before)
    spans = stretches.groupBy(F.col("text_hash").alias("of")).agg(F.collect_set(F.struct("since", "upto")).alias("spans"))
    joined = rows.join(spans, F.col("text_hash") == F.col("of"), "left").select("row", "text", "spans")
    schema = rows.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                found = (text.as_py() or "").encode().split()
                n = len(found)
                if spans.is_valid:
                    cut = np.zeros(n + 1, np.int32)
                    np.add.at(cut, spans.values.field(0).to_numpy(), 1)
                    np.add.at(cut, spans.values.field(1).to_numpy(), -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(cut[:-1]) == 0)]
                sizes.append(n)
                gone.append(n - len(found))
                kept.append(b" ".join(found))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema).select(*unpacked(docs, ("text", "n_words", "n_removed", "kept")), "n_words", "n_removed", "kept")
