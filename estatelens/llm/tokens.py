"""Token counts of whole texts under a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import others, unused
from estatelens.llm.textbytes import SPACE, pieces, prefix_hash, span_hash, text_bytes

#: Bytes handed to the tokenizer at once.
BATCH_BYTES = 1 << 18
#: Pieces whose lengths a worker remembers.
KNOWN_PIECES = 1 << 21


class PieceLengths:
    """Token counts of text pieces, by 64-bit hash, under one tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def encode(self, texts: Iterator[bytes]) -> list[int]:
        """Lengths only, encoded in batches of about equal bytes."""
        out: list[int] = []
        batch: list[str] = []
        held = 0
        for text in texts:
            batch.append(text.decode())
            held += len(text)
            if held >= BATCH_BYTES:
                out += map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, held = [], 0
        return out + list(map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)))

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        counts = np.zeros(len(keys), np.int64)
        counts[known] = self.counts[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            counts[new] = self.encode(data[a:b].tobytes() for a, b in spans)
            if len(self.keys) + len(new) > KNOWN_PIECES:
                self.keys, self.counts, at = self.keys[:0], self.counts[:0], np.zeros(len(keys), np.int64)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.counts = np.insert(self.counts, at[new], counts[new])
        return counts[which]


@lru_cache(maxsize=2)
def piece_lengths(path: str) -> PieceLengths:
    """The worker's counter for a tokenizer file; it lives on from task to task."""
    return PieceLengths(path)


def safe_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and at blanks that follow something else.

    A byte-level pre-tokenizer begins a token at each of these places, whatever
    stands before. After a character that may be a wide blank there is no cut.
    """
    start = np.zeros(len(data), bool)
    if len(data) > 1:
        before = data[:-1]
        start[1:] = SPACE[data[1:]] & (before > 32)
        wide = np.flatnonzero(start[1:] & (before >= 0x80))
        doubtful = (data[np.maximum(wide - 1, 0)] == 0xC2) | np.isin(data[np.maximum(wide - 2, 0)], (0xE1, 0xE2, 0xE3))
        start[wide[doubtful] + 1] = False
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def token_counts(texts: pa.Array, lengths: PieceLengths) -> np.ndarray:
    data, offsets = text_bytes(texts)
    totals = np.zeros(len(texts), np.int64)
    for first, last in pieces(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts = safe_starts(part, at)
        if not len(starts):
            continue
        ends = np.append(starts[1:], len(part))
        counts = lengths.of(part, starts, ends, span_hash(prefix_hash(part), starts, ends))
        sums = np.append(0, np.cumsum(counts))
        totals[first:last] = np.diff(sums[np.searchsorted(starts, at)])
    return totals


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to the ``keep`` columns of every row.

    Texts are cut at blanks where a token begins anyway, so the tokens of the
    pieces are together those of the text. Each distinct piece is encoded once,
    in batches of about equal bytes, and only lengths leave the tokenizer; memory
    is bounded by a batch of rows and ``KNOWN_PIECES``. No tokens are added at
    either end; special strings inside a text are handled as the tokenizer does
    by default. A null text counts as empty, with no tokens. ``tokenizer_path``
    must be readable on every executor and use a byte-level pre-tokenizer.
    """
    name = unused(docs, text)
    narrow = docs.select(*others(docs.select(*keep), ("n_bytes", "n_tokens")), F.col(text).alias(name))
    schema = narrow.drop(name).schema.add("n_bytes", "long").add("n_tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = piece_lengths(tokenizer_path)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array(token_counts(texts, lengths))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], size, counts], names=schema.names)

    return narrow.mapInArrow(run, schema)
