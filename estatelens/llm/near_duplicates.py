"""Near-duplicate documents: MinHash bands, odd sketches, and a check on full sets.

Texts are compared by their sets of word shingles. Equal sets are one node, so
copies cost no comparisons. MinHash samples in bands propose pairs of nodes. More
samples, folded into a bitmap by parity, tell high similarities apart: the
number of bits in which two bitmaps differ grows with the samples that differ.
Pairs that pass are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from estatelens.llm.components import components
from estatelens.llm.frames import stored, without_texts
from estatelens.llm.textbytes import mix, pieces, shingle_hashes, text_bytes, word_hashes

#: Bands of MinHash samples. A pair of similarity 0.75 shares none with probability (1 - 0.75^4)^30, about 1 in 90,000.
BANDS, ROWS = 30, 4
#: MinHash samples folded into a sketch, and its length in 64-bit words.
SAMPLES, SKETCH = 512, 32
#: How far below the threshold an estimate may lie, over four times its standard error there.
MARGIN = 0.09
#: Each number turns the order of nodes into another one, and gives each band one hub.
HUB_ORDERS = (0, -1, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
#: Pairs confirmed in one cell.
CELL = 20_000
#: Rows of either side that are compared at once.
BLOCK = 1024

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SKETCH_NAMES = [f"s{i}" for i in range(SKETCH)]


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets are alike from ``percent`` % of their union in common."""

    words: int = 5
    percent: int = 75

    def sets(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of each text, sorted, and each text's first."""
        hashes, at = shingle_hashes(*word_hashes(data, offsets), self.words)
        each = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:], strict=False)]
        return np.concatenate([*each, hashes[:0]]), np.append(0, np.cumsum([len(x) for x in each])).astype(np.int64)

    def one(self, text: str | None) -> np.ndarray:
        """The set of a single text."""
        raw = np.frombuffer((text or "").encode(), np.uint8)
        return self.sets(raw, np.array([0, len(raw)]))[0]

    def cached(self, texts: np.ndarray) -> Callable[[int], np.ndarray]:
        """The set of the text at a place, made when it is first asked for."""
        known: dict[int, np.ndarray] = {}

        def at(i: int) -> np.ndarray:
            if i not in known:
                known[i] = self.one(texts[i])
            return known[i]

        return at

    def alike(self, p: np.ndarray, q: np.ndarray) -> bool:
        if 100 * min(len(p), len(q)) < self.percent * max(len(p), len(q)):
            return False
        both = np.sort(np.concatenate([p, q]), kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= self.percent * (len(p) + len(q) - common)


class Joined:
    """Components joined so far; the smallest of each group stands for it."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)

    def links(self) -> np.ndarray:
        return np.array([(x, self.root(x)) for x in self.parent], np.int64).reshape(-1, 2)


def minhash(sets: np.ndarray, at: np.ndarray, samples: int) -> np.ndarray:
    """Samples of non-empty sets, a row for each."""
    return np.stack([np.minimum.reduceat(sets * f, at[:-1]) for f in _FACTORS[:samples]], 1)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which each sample has flipped one bit."""
    bits = SKETCH * 64
    slot = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(bits)
    rows = np.arange(len(samples))[:, None] * bits
    odd = np.bincount((rows + slot.astype(np.int64)).ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(bool).reshape(len(samples), bits), axis=1).view(np.uint64)


def most_differing_bits(percent: int) -> int:
    """Bits in which sketches may differ for a pair to be worth a check."""
    changed = 2 * SAMPLES * (1 - percent / 100 + MARGIN)
    bits = SKETCH * 64
    return int(bits / 2 * (1 - (1 - 2 / bits) ** changed))


def set_bands(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, text_hash, n, node, bands`` of every row; ``node`` is equal for equal sets, null for empty ones."""
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    names = ["doc_id", "text_hash", "n", "node", "bands"]
    schema = narrow.drop("text").schema.add("n", "long").add("node", "long").add("bands", ArrayType(LongType()))

    def part(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        sets, at = like.sets(data, offsets)
        n = np.diff(at)
        full = np.flatnonzero(n)
        node, bands = np.zeros(len(n), np.uint64), np.zeros((len(n), BANDS), np.uint64)
        if len(full):
            cuts = np.append(at[:-1][full], at[-1])
            node[full] = mix(np.add.reduceat(mix(sets), cuts[:-1]) + mix(np.bitwise_xor.reduceat(sets, cuts[:-1])))
            samples = minhash(sets, cuts, BANDS * ROWS)
            key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(full), 0)
            for r in range(ROWS):
                key = mix(key * np.uint64(0xD6E8FEB86659FD93) + samples[:, r::ROWS])
            bands[full] = key
        return n, node, bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            data, offsets = text_bytes(batch.column(2))
            parts = [part(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)]
            n, node, bands = (np.concatenate(x) for x in zip(*parts, strict=True))
            none = pa.array(n == 0)
            keys = pa.ListArray.from_arrays(
                pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())
            )
            nodes = pa.array(node.view(np.int64), mask=none.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), nodes, keys], names=names)

    return narrow.mapInArrow(run, schema)


def sketched(texts: DataFrame, like: Similarity) -> DataFrame:
    """``node, n`` and the odd sketch ``s0 ...`` of every row of ``texts (node, text)``."""

    def part(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets, at = like.sets(data, offsets)
        return np.diff(at), odd_sketch(minhash(sets, at, SAMPLES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data, offsets = text_bytes(batch.column(1))
                parts = [part(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)]
                n, sketch = (np.concatenate(x) for x in zip(*parts, strict=True))
                words = [pa.array(np.ascontiguousarray(column).view(np.int64)) for column in sketch.T]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *words], names=["node", "n", *_SKETCH_NAMES])

    return texts.select("node", "text").mapInArrow(run, ", ".join(f"{c} long" for c in ("node", "n", *_SKETCH_NAMES)))


def _differing(a: str, b: str) -> Column:
    total = F.lit(0)
    for s in _SKETCH_NAMES:
        total = total + F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}")))
    return total


def star_pairs(members: DataFrame, nodes: DataFrame, like: Similarity) -> DataFrame:
    """For each node the most similar of a few hubs in each of its bands.

    A band's hubs are its smallest node in each of several orders, so that a
    large group of copies is joined without comparing all of them.
    """
    hubs = [F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in HUB_ORDERS]
    hubs = members.groupBy("band").agg(F.array_distinct(F.array(*hubs)).alias("hubs"))
    pairs = members.join(hubs, "band").select(F.col("node").alias("a"), F.explode("hubs").alias("b")).where("a <> b").distinct()
    bits = F.struct(*_SKETCH_NAMES)
    left, right = nodes.select(F.col("node").alias("a"), bits.alias("x")), nodes.select(F.col("node").alias("b"), bits.alias("y"))
    seen = pairs.join(left, "a").join(right, "b").withColumn("bits", _differing("x", "y"))
    near = seen.where(F.col("bits") <= most_differing_bits(like.percent)).groupBy("a").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("bits", "b"))), 1, len(HUB_ORDERS)).alias("best")
    )
    return near.select("a", F.explode("best").alias("x")).select(
        "a", "x.b", F.col("a").alias("of_a"), F.col("x.b").alias("of_b"), "x.bits"
    )


def other_links(members: DataFrame, nodes: DataFrame, sketches: DataFrame, texts: DataFrame, linked: DataFrame, like: Similarity) -> DataFrame:
    """Links ``a, b`` between components that similar members of one band join.

    In each band the members outside its largest component meet all members, in
    blocks of bounded size. Pairs with similar sketches are compared there, on full
    shingle sets, in the first band that they share; those whose components the block
    has joined already are passed over. Each component leaves a block with one link
    at most, however many similar pairs it has.
    """
    placed = members.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = (
        sizes.groupBy("band")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
        .where(F.col("all") > F.col("most"))
        .select("band", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("few"), F.ceil(F.col("all") / BLOCK).alias("many"))
    )
    details = sketches.join(nodes.select("node", "bands"), "node").join(texts, "node")
    rows = placed.join(bands, "band").join(details, "node")
    deal = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    spread = lambda parts: F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int")))
    outside = F.col("component") != F.col("main")
    sides = rows.where(outside).select("*", deal("few").alias("i"), spread("many").alias("j"), F.lit(0).alias("side")).unionByName(
        rows.select("*", spread("few").alias("i"), deal("many").alias("j"), F.lit(1).alias("side"))
    )
    columns = ["band", "i", "j", "side", "node", "component", outside.alias("outside"), "n", *_SKETCH_NAMES, "bands", "text"]
    limit = most_differing_bits(like.percent)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        few, all_ = block[block.side == 0], block[block.side == 1]
        groups = Joined()
        if len(few) and len(all_):
            x, y = few[_SKETCH_NAMES].to_numpy().view(np.uint64), all_[_SKETCH_NAMES].to_numpy().view(np.uint64)
            bits = np.zeros((len(x), len(y)), np.int32)
            for k in range(SKETCH):
                bits += np.bitwise_count(x[:, k, None] ^ y[None, :, k])
            n, m = few.n.to_numpy()[:, None], all_.n.to_numpy()[None, :]
            fits = (bits <= limit) & (100 * np.minimum(n, m) >= like.percent * np.maximum(n, m))
            of_x, of_y = few.component.to_numpy(), all_.component.to_numpy()
            fits &= of_x[:, None] != of_y[None, :]
            # Two members outside the largest component meet twice.
            fits &= ~all_.outside.to_numpy()[None, :] | (few.node.to_numpy()[:, None] < all_.node.to_numpy()[None, :])
            i, j = np.nonzero(fits)
            if len(i):
                in_x, in_y = np.stack(few.bands.to_numpy()), np.stack(all_.bands.to_numpy())
                new = np.zeros(len(i), bool)
                for k in range(0, len(i), 1 << 16):
                    part = slice(k, k + (1 << 16))
                    shared = in_x[i[part]] == in_y[j[part]]
                    new[part] = in_x[i[part], shared.argmax(1)] == block.band.iloc[0]
                i, j = i[new], j[new]
                order = np.argsort(bits[i, j], kind="stable")
                left, right = like.cached(few.text.to_numpy()), like.cached(all_.text.to_numpy())
                for a, b in zip(i[order].tolist(), j[order].tolist(), strict=True):
                    if groups.root(of_x[a]) != groups.root(of_y[b]) and like.alike(left(a), right(b)):
                        groups.join(of_x[a], of_y[b])
        return pd.DataFrame(groups.links(), columns=["a", "b"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None
        for frame in frames:
            keys = frame[["band", "i", "j"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(frame)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if held and tuple(keys[a]) != last:
                    yield compare(pd.concat(held, ignore_index=True))
                    held = []
                held.append(frame.iloc[a:b])
                last = tuple(keys[a])
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    blocks = sides.select(*columns).repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return blocks.mapInPandas(run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Links ``a, b`` between components, joining them as all alike ``pairs (a, b, of_a, of_b, bits)`` would.

    Pairs are dealt over a grid by both ends, so that each cell gets a text once
    for all its pairs. There the likeliest are compared first, on full shingle
    sets, and those whose components are joined already are passed over. A cell
    links every component that it joined to the smallest of its group.
    """
    parts = max(math.ceil(math.sqrt(pairs.count() / CELL)), 1)
    at = lambda end: F.pmod(F.xxhash64(end), F.lit(parts)).cast("int")
    dealt = pairs.select(at("a").alias("i"), at("b").alias("j"), "a", "b", "of_a", "of_b", "bits")
    ends = dealt.select("i", "j", F.explode(F.array("a", "b")).alias("node")).distinct().join(texts, "node")
    none = F.lit(None).cast("long")
    rows = ends.select("i", "j", F.lit(-1).alias("bits"), F.col("node").alias("a"), none.alias("b"), none.alias("of_a"), none.alias("of_b"), "text").unionByName(
        dealt.withColumn("text", F.lit(None).cast("string"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets, groups = None, {}, Joined()

        def links() -> pa.RecordBatch:
            ends = groups.links()
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            for i, j, bits, a, b, of_a, of_b, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (i, j) != cell:
                    yield links()
                    cell, sets, groups = (i, j), {}, Joined()
                if bits < 0:
                    sets[a] = like.one(text)
                    continue
                if groups.root(of_a) != groups.root(of_b) and like.alike(sets[a], sets[b]):
                    groups.join(of_a, of_b)
        yield links()

    order = ["i", "j", "bits"]
    return rows.repartition("i", "j").sortWithinPartitions(*order).select(*order, "a", "b", "of_a", "of_b", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Returns ``doc_id, text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept`` (true for the one
    that stands for its group) for every row of ``docs (doc_id, text)``.

    A text of fewer words than a shingle has one shingle, its whole sequence; null
    texts and texts without words have none and are groups of their own. A null
    id is larger than all others. Rows equal in id and text are told apart by
    nothing, so all of them are kept or none.

    Candidates are searched in two passes: first each node against the smallest
    ones in its bands, which joins large groups of copies in one step, then what
    is left between components. All state lies in shared storage.
    """
    sets = stored(set_bands(docs, like), "set-bands")
    full = sets.where("node is not null")
    # The smallest id stands for its set; its text is the one that is compared.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = full.groupBy("node").agg(F.min_by(F.struct("doc_id", "text_hash", "n", "bands"), order).alias("first"))
    nodes = stored(first.select("node", "first.*"), "distinct-sets")
    every = nodes.select("node", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    members = stored(every.join(shared, "band"), "band-members")
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id", "text_hash"), "node")
    texts = stored(
        docs.select(F.col("doc_id").alias("id"), "text")
        .join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash")))
        .select("node", "text")
        .dropDuplicates(["node"]),
        "compared-texts",
    )
    sketches = stored(sketched(texts, like), "odd-sketches")
    stars = stored(star_pairs(members, sketches, like), "star-pairs")
    links = stored(confirmed(stars, texts, like), "near-links")
    linked = stored(components(links), "near-components")
    linked = components(links.unionByName(other_links(members, nodes, sketches, texts, linked, like)))

    grouped = nodes.select("node", "doc_id").join(linked, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = grouped.join(lowest, "component").select("node", "component_id")
    result = sets.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "node").join(placed, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "text_hash", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def one_of_each(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, all columns kept."""
    gone = near_duplicates(docs, like).where("not kept").select("doc_id", "text_hash").distinct()
    return without_texts(docs, gone)
