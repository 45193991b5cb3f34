"""Passages that occur more than once anywhere, found with a sparse suffix array.

Suffixes are taken at anchors: in every window of ``LENGTH`` bytes, the place
whose next ``GRAM`` bytes have the smallest hash. Equal windows have their anchor
at the same place, so only suffixes of equal leading bytes can belong to equal
windows. These are range-partitioned by their leading bytes, sorted within each
range by multikey quicksort, and neighbours give the common lengths from which
all repeated windows follow. Groups too large for one block are dealt over
several; what a block leaves open is compared across blocks by window.

Passages can also be asked for by their number of words, however few bytes these
have. Windows of so many words are compared by hash, and only those whose anchor,
a sequence of ``WORD_GRAM`` words, occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from estatelens.llm.frames import packed, stored, unpacked
from estatelens.llm.textbytes import mix, pieces, prefix_hash, span_hash, text_bytes, word_bounds

#: Bytes in the shortest repeated passage, and in the part that anchors are chosen by.
LENGTH, GRAM = 400, 40
#: Suffixes of equal leading bytes that are compared in one block.
BLOCK = 2000
#: Windows of one text that are looked at together; bounds the memory for a very long text.
STRETCH = 1 << 22
#: Words in the shortest repeated passage that counts however few bytes it has.
PASSAGE_WORDS = 51
#: Words in the part of a window of words that anchors are chosen by.
WORD_GRAM = 8
#: Bits of the filter that tells tasks which anchors of words occur more than once.
FILTER_BITS = 26
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of windows with the same anchor: first window, anchor, and hash at the anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64)
    sums = prefix_hash(data)
    places = np.arange(len(data) - GRAM + 1)
    hashes = span_hash(sums, places, places + GRAM)
    least = (hashes & ~_PLACE) | places.astype(np.uint64)
    reach = 1
    while 2 * reach <= LENGTH - GRAM + 1:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    more = LENGTH - GRAM + 1 - reach
    least = np.minimum(least[: len(least) - more], least[more:])
    at = (least & _PLACE).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, np.minimum(offsets[1:][long] - LENGTH + 1, len(at)), -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = valid.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    return first, at[first], hashes[at[first]]


def anchor_table(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_bytes`` and, along each text, ``grams``, anchors ``at`` and first windows ``since``."""
    names = ["doc_id", "text_hash", "n_bytes", "grams", "at", "since"]
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            found, counts = [], []
            for a, b in pieces(offsets):
                start, stop = offsets[a], offsets[b]
                own = np.zeros(b - a, np.int64)
                for k in range(start, stop, STRETCH):  # more than once for one very long text only
                    end = min(stop, k + STRETCH + LENGTH - 1)
                    cuts = np.clip(offsets[a : b + 1], k, end) - k
                    first, at, grams = anchors(data[k:end], cuts)
                    which = np.searchsorted(cuts, first, side="right") - 1
                    found.append((grams, at + k - offsets[a:b][which], first + k - offsets[a:b][which]))
                    own += np.bincount(which, minlength=b - a)
                counts.append(own)
            grams, at, since = (np.concatenate([np.zeros(0, np.int64), *(x[i].view(np.int64) for x in found)]) for i in range(3))
            cuts = pa.array(np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (grams, at.astype(np.int32), since.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(offsets)), *lists], names=names)

    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(run, f"doc_id {kind}, text_hash long, n_bytes long, grams array<long>, at array<int>, since array<int>")


def suffix_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per wanted anchor: the bytes of all its windows, and where the suffix begins in them."""
    texts = docs.select(F.col("doc_id").alias("_id"), "text").join(
        wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            lists = batch.column(2)
            each = lists.flatten()
            own = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            gram, at, since, upto, deal = (each.field(i).to_numpy() for i in range(5))
            raw = memoryview(data)
            starts, ends = offsets[own] + since, offsets[own] + upto + LENGTH
            windows = [bytes(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            lead = [bytes(raw[a : a + 8]) for a in (offsets[own] + at).tolist()]
            hashes = batch.column(1).to_numpy()[own]
            columns = [pa.array(lead, pa.binary()), pa.array(gram), pa.array(deal), pa.array(hashes), pa.array(since),
                       pa.array((at - since).astype(np.int32)), pa.array(windows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["lead", "gram", "deal", "text_hash", "since", "anchor", "bytes"])

    return texts.select("text", "text_hash", "anchors").mapInArrow(
        run, "lead binary, gram long, deal int, text_hash long, since int, anchor int, bytes binary"
    )


def multikey_sort(group: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings within groups, eight bytes as one character at a time.

    Only strings that are still equal go on to the next character. Returns the
    order, and what each string has in common with the one before it: -1 at the
    start of a group.
    """
    order = np.argsort(group, kind="stable")
    common = np.zeros(len(order), np.int64)
    part = np.append(True, group[order][1:] != group[order][:-1]) if len(order) else np.zeros(0, bool)
    common[part] = -1
    open_ = np.arange(len(order))
    segment = np.cumsum(part)
    for depth in range(keys.shape[1]):
        alone = part & np.append(part[1:], True)
        open_ = open_[~alone[open_]]
        if not len(open_):
            break
        here = keys[order[open_], depth]
        turn = np.lexsort((here, segment[open_]))
        order[open_] = order[open_][turn]
        here = here[turn]
        differ = np.zeros(len(open_), bool)
        differ[1:] = here[1:] != here[:-1]
        differ &= ~part[open_]
        i = np.flatnonzero(differ)
        unlike = here[i] ^ here[i - 1]
        zeros = np.zeros(len(i), np.int64)
        for byte in range(7):
            zeros += unlike >> np.uint64(56 - 8 * byte) == 0
        common[open_[i]] = depth * 8 + zeros
        part[open_[i]] = True
        segment = np.cumsum(part)
    common[~part] = keys.shape[1] * 8
    if len(order):
        shorter = np.minimum(lengths[order], lengths[np.append(order[0], order[:-1])])
        common = np.where(common < 0, -1, np.minimum(common, shorter))
    return order, common


def repeated_windows(group: np.ndarray, data: np.ndarray, offsets: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of each row: is it also a window of another row of its group?

    Windows that begin ``o`` bytes before their anchor are equal if those bytes
    are, and the suffixes have the other ``LENGTH - o`` in common. Returns the
    flags, row by row, each row's first, and the running hash sums of the data.
    """
    starts = offsets[:-1] + anchor
    lengths = offsets[1:] - starts
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    keys = padded[starts[:, None] + np.arange(LENGTH)]
    keys[np.arange(LENGTH) >= lengths[:, None]] = 0
    order, common = multikey_sort(group, keys.view(">u8").astype(np.uint64), lengths)
    sums = prefix_hash(data)
    windows = np.diff(offsets) - LENGTH + 1
    at = np.append(0, np.cumsum(windows))
    flags = np.zeros(at[-1], bool)
    place, first = anchor[order], at[:-1][order]
    ends = starts[order]
    for o in range(int(anchor.max(initial=0)) + 1):
        which = np.flatnonzero((place >= o) & (place - o < windows[order]))
        if len(which) < 2:
            continue
        alike = np.cumsum(common < LENGTH - o)[which].astype(np.uint64)
        both = mix(alike * np.uint64(0xD6E8FEB86659FD93) + span_hash(sums, ends[which] - o, ends[which]))
        turn = np.argsort(both)
        same = both[turn][1:] == both[turn][:-1]
        twice = np.append(same, False) | np.append(False, same)
        rows = which[turn[twice]]
        flags[first[rows] + place[rows] - o] = True
    return flags, at, sums


def compare_blocks(suffixes: DataFrame) -> DataFrame:
    """Repeated stretches ``text_hash, since, upto`` of windows; of dealt groups also single windows left open.

    Open windows have their hash in ``window``; of those repeated within the
    block one goes along, without a text, for other blocks to meet.
    """
    names = ["text_hash", "since", "upto", "window"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        sizes = pa.compute.binary_length(rows["bytes"]).to_numpy()
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
        texts, since, deal = (rows[c].to_numpy() for c in ("text_hash", "since", "deal"))
        group = mix(rows["gram"].to_numpy().view(np.uint64) + deal.astype(np.uint64))
        flags, at, sums = repeated_windows(group, data, offsets, rows["anchor"].to_numpy().astype(np.int64))
        edge = np.append(False, flags).astype(np.int8)
        edge = np.diff(np.append(edge, 0))
        cut = np.zeros(len(flags) + 1, bool)
        cut[at] = True
        begins = np.flatnonzero(flags & ((edge[:-1] == 1) | cut[:-1]))
        stops = np.flatnonzero(flags & ((edge[1:] == -1) | cut[1:])) + 1
        own = np.searchsorted(at, begins, side="right") - 1
        shift = since[own] - at[own]
        found = [(texts[own], begins + shift, stops + shift, np.zeros(len(own), np.int64), np.zeros(len(own), bool))]
        if (deal >= 0).any():
            rows_of = np.repeat(np.arange(len(texts)), np.diff(at))
            place = np.flatnonzero(deal[rows_of] >= 0)
            own = rows_of[place]
            start = offsets[own] + place - at[own]
            window = span_hash(sums, start, start + LENGTH).view(np.int64)
            known = np.unique(window[flags[place]])
            left = ~flags[place]
            begin = (place - at[own] + since[own])[left]
            found.append((texts[own][left], begin, begin + 1, window[left], np.ones(left.sum(), bool)))
            none = np.full(len(known), -1)
            found.append((none, none, none, known, np.ones(len(known), bool)))
        texts, begin, end, window, open_ = (np.concatenate(x) for x in zip(*found, strict=True))
        columns = [pa.array(texts), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(window, mask=~open_)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            gram, deal = rows["gram"].to_numpy(), rows["deal"].to_numpy()
            cuts = [0, *(np.flatnonzero((gram[1:] != gram[:-1]) | (deal[1:] != deal[:-1])) + 1).tolist()]
            begin = 0
            for end in cuts[1:]:  # whole groups, about a block at a time; the last may go on
                if end - begin >= BLOCK:
                    yield compare(rows.slice(begin, end - begin))
                    begin = end
            held = rows.slice(begin)
        if held is not None and len(held):
            yield compare(held)

    ordered = suffixes.repartitionByRange("lead", "gram", "deal").sortWithinPartitions("lead", "gram", "deal")
    return ordered.select("gram", "deal", "text_hash", "since", "anchor", "bytes").mapInArrow(
        run, "text_hash long, since int, upto int, window long"
    )


def repeated_spans(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``text_hash, spans``: all stretches of repeated bytes, and of ``words`` repeated words, of each text that has any, unmerged.

    Of each span, ``by_words`` tells which of both it is.
    """
    table = stored(anchor_table(docs), "anchors")
    copies = table.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("n_bytes").alias("n_bytes"))
    whole = copies.where((F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)).select(
        "text_hash", F.lit(0).alias("since"), F.col("n_bytes").cast("int").alias("upto")
    )
    texts = table.join(copies.select(F.col("text_hash").alias("_hash"), "first_id"), (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    upto = F.expr("transform(since, (x, k) -> coalesce(get(since, k + 1), int(n_bytes) - 399) - 1)")
    each = (
        texts.dropDuplicates(["text_hash"])
        .select("doc_id", "text_hash", F.explode(F.arrays_zip("grams", "at", "since", upto.alias("upto"))).alias("x"))
        .select("doc_id", "text_hash", "x.*")
    )
    # A run of windows ends before the next begins, and at the text's last window.
    # Stored, so that Spark can split a very common one in the join.
    often = stored(each.groupBy(F.col("grams").alias("gram")).agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    deals = F.ceil(F.col("n") / BLOCK)
    deal = F.when(deals > 1, F.pmod(F.xxhash64("text_hash", "at"), deals)).otherwise(-1).cast("int")
    wanted = (
        each.join(often, F.col("grams") == F.col("gram"))
        .groupBy("text_hash")
        .agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("gram", "at", "since", "upto", deal.alias("deal"))).alias("anchors"))
    )
    found = settled(stored(compare_blocks(suffix_rows(docs, wanted)), "repeated-windows"))
    stretches = found.withColumn("upto", F.col("upto") + LENGTH - 1).unionByName(whole).withColumn("by_words", F.lit(False))
    if words:
        stretches = stretches.unionByName(repeated_words(docs, words).withColumn("by_words", F.lit(True)))
    return stretches.groupBy("text_hash").agg(F.collect_list(F.struct("since", "upto", "by_words")).alias("spans"))


def settled(found: DataFrame) -> DataFrame:
    """``text_hash, since, upto`` of the repeated stretches in ``found``, and of its open windows that met another."""
    open_ = found.where("window is not null")
    again = open_.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    late = open_.where("since >= 0").join(again, "window", "left_semi")
    return found.where("window is null").unionByName(late).select("text_hash", "since", "upto")


def word_windows(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """All windows of ``words`` words: text, first and last byte, hash, and place and hash of the anchor."""
    starts, ends, first = word_bounds(data, offsets)
    gram = min(WORD_GRAM, words)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.flatnonzero(own[words - 1 :] == own[: max(len(own) - words + 1, 0)])
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none, none.astype(np.uint64)
    sums = prefix_hash(span_hash(prefix_hash(data), starts, ends))
    places = np.arange(len(own) - gram + 1)
    hashes = span_hash(sums, places, places + gram)
    least = (hashes & ~_PLACE) | (places.astype(np.uint64) & _PLACE)
    reach, width = 1, words - gram + 1
    while reach < width:
        more = min(reach, width - reach)
        least = np.minimum(least[:-more], least[more:])
        reach += more
    anchor = at + ((least[at] & _PLACE).astype(np.int64) - at) % (1 << 24)
    return own[at], starts[at], ends[at + words - 1], span_hash(sums, at, at + words), anchor, hashes[anchor]


def repeated_words(docs: DataFrame, words: int) -> DataFrame:
    """``text_hash, since, upto`` of all stretches of ``words`` words or more that occur elsewhere too.

    Blanks between the words may differ. A first pass counts the anchors, a second
    compares the windows at repeated ones: within a piece of the table at once, so
    that a very common passage leaves few rows, and then across pieces, where all
    rows are shuffled once: by window, or by text and place if already settled.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in pieces(offsets):
                *_, anchor, gram = word_windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                new = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
                yield pa.RecordBatch.from_arrays([pa.array(gram[new].view(np.int64))], names=["gram"])

    often = docs.select("text").mapInArrow(grams, "gram long").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    slot = often.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot"))
    rows = slot.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                begin = offsets[a]
                own, since, upto, window, _, gram = word_windows(data[begin : offsets[b]], offsets[a : b + 1] - begin, words)
                slot = gram >> np.uint64(64 - FILTER_BITS)
                wanted = (shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
                own, since, upto, window = (x[wanted] for x in (own, since, upto, window))
                known, which, n = np.unique(window, return_inverse=True, return_counts=True)
                twice = n[which] > 1
                # Repeated windows that overlap or touch become one stretch; the others stay open.
                i = np.flatnonzero(twice)
                new = np.append(True, (own[i][1:] != own[i][:-1]) | (since[i][1:] > upto[i][:-1]))[: len(i)]
                last = np.append(new[1:], True)[: len(i)]
                left, met = np.flatnonzero(~twice), known[n > 1]
                none = np.full(len(met), -1)
                texts = batch.column(0).to_numpy()[a:b]
                shift = offsets[a:b] - begin
                sure = pa.array(np.arange(new.sum() + len(left) + len(met)) < new.sum())
                place = since[i[new]] - shift[own[i[new]]]
                spread = mix(texts[own[i[new]]].view(np.uint64) + mix(place.astype(np.uint64)))
                columns = [
                    np.concatenate([texts[own[i[new]]], texts[own[left]], none]),
                    np.concatenate([place, since[left] - shift[own[left]], none]).astype(np.int32),
                    np.concatenate([upto[i[last]] - shift[own[i[last]]], upto[left] - shift[own[left]], none]).astype(np.int32),
                    np.concatenate([spread, window[left], met]).view(np.int64),
                ]
                once = np.append(np.unique(spread, return_index=True)[1], np.arange(len(spread), len(sure)))
                rows = pa.RecordBatch.from_arrays([*map(pa.array, columns), sure], names=["text_hash", "since", "upto", "window", "sure"])
                yield rows.take(pa.array(once))

    narrow = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    found = narrow.mapInArrow(compare, "text_hash long, since int, upto int, window long, sure boolean")
    counted = found.withColumn("n", F.count("*").over(Window.partitionBy("window")))
    return counted.where("since >= 0 and (sure or n > 1)").select("text_hash", "since", "upto")


def merged(begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The union of stretches as the fewest, in order."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > reach[:-1])[: len(begin)]
    return list(zip(begin[new].tolist(), reach[np.append(new[1:], True)[: len(begin)]].tolist(), strict=True))


def without_repeats(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), words: int | None = None, characters: bool = False, cut_words: bool = True
) -> DataFrame:
    """Cut out of every text all bytes in passages of ``LENGTH`` bytes that occur elsewhere too.

    With ``words``, passages of that many words go as well, however short; without
    ``cut_words`` these stay, and are only listed in ``word_spans``.

    Elsewhere is any other place, in the same text or another; passages do not
    cross texts, and all their occurrences go. Returns the ``keep`` columns, the
    merged ``spans`` (array of ``start, end`` in bytes) that went, the merged
    ``word_spans`` of passages of ``words`` words, and the remaining bytes
    ``kept``, which may end within a character where a passage did; with
    ``characters``, what is left of such characters goes too. A null text is
    empty. Result names replace columns of the input.
    """
    spans = repeated_spans(docs, words).select(F.col("text_hash").alias("of"), "spans")
    kept = docs.select(*keep)
    rows = packed(docs, F.xxhash64("text").alias("text_hash"), "text", keep=kept)
    joined = rows.join(spans, F.col("text_hash") == F.col("of"), "left").select("row", "text", "spans")
    pair = StructType().add("start", "integer").add("end", "integer")
    schema = rows.select("row").schema.add("spans", ArrayType(pair)).add("word_spans", ArrayType(pair)).add("kept", "binary")
    arrow_pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, worded, left = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                raw = (text.as_py() or "").encode()
                runs, word_runs = [], []
                if found.is_valid:
                    begin, end, by_words = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    gone = ~by_words | cut_words
                    runs, word_runs = merged(begin[gone], end[gone]), merged(begin[by_words], end[by_words])
                    cuts = [0, *(x for run in runs for x in run), len(raw)]
                    parts = (raw[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                    raw = b"".join(part.decode(errors="ignore").encode() if characters else part for part in parts)
                lists.append([{"start": a, "end": b} for a, b in runs])
                worded.append([{"start": a, "end": b} for a, b in word_runs])
                left.append(raw)
            columns = [batch.column(0), *(pa.array(x, pa.list_(arrow_pair)) for x in (lists, worded)), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    results = ("spans", "word_spans", "kept")
    return joined.mapInArrow(run, schema).select(*unpacked(kept, results), *results)


def cut_texts(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with their texts cut by ``without_repeats``, and ``n_chars`` to match.

    Characters that a cut would halve go whole. Texts without any repeat stay as
    they are; a text of which no word is left is dropped.
    """
    rows = packed(docs, "doc_id", "text")
    cut = without_repeats(rows, keep=("row", "text"), words=words, characters=True)
    changed, left = F.size("spans") > 0, F.col("kept").cast("string")
    new = {"text": left, "n_chars": F.char_length(left).cast("long")}
    columns = [F.when(changed, new[c]).otherwise(old).alias(c) if c in new else old for c, old in zip(docs.columns, unpacked(docs), strict=True)]
    return cut.where(~changed | left.rlike(r"[^\x20\x09-\x0D]")).select(*columns)
