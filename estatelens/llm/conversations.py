"""Cheapest repair of conversations whose turns are missing, repeated, empty or mislabelled.

A conversation is a sequence of symbols, one for each turn: its role and its fault.
What all edits of some turns cost is a small matrix over the states in which a
conversation can be, with the edits themselves beside each cost. Matrices of
neighbouring turns multiply, taking sums of costs and the least of all ways. Pairs of
symbols that are frequent across conversations become rules of a grammar, whose
matrix is computed once for all conversations that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("s", "u", "a")
NEXT_ROLE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
#: States: at the start, after a system, a user and an assistant turn. A conversation may end in the first and last.
STATES, ENDS = range(4), (0, 3)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
#: Times that a pair of symbols must occur among the conversations at hand to become a rule.
LEAST = 8
#: Turns of whole conversations that share a grammar.
TOGETHER = 1 << 17


class Rope:
    """Edits of two neighbouring stretches, joined only when they are read."""

    __slots__ = ("parts", "read")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.parts: tuple | None = (left, right)
        self.read = ""

    def __str__(self) -> str:
        if self.parts:
            found, open_ = [], [self]
            while open_:
                part = open_.pop()
                if isinstance(part, Rope) and part.parts:
                    open_ += (part.parts[1], part.parts[0])
                else:
                    found.append(part if isinstance(part, str) else part.read)
            self.read, self.parts = "".join(found), None
        return self.read


Way = tuple[int, Rope | str]
Matrix = dict[tuple[int, int], Way]


def cheaper(a: Way | None, b: Way) -> Way:
    """The way of lower cost, of equal ones that whose edits come first."""
    if a is None or b[0] < a[0]:
        return b
    return b if b[0] == a[0] and str(b[1]) < str(a[1]) else a


def times(a: Matrix, b: Matrix) -> Matrix:
    """All edits of one stretch followed by all of the next.

    Ways of equal cost and with equal ends never begin with one another, as an extra
    edit costs something; so the first of each part gives the first of the whole.
    """
    out: Matrix = {}
    for (start, between), (cost, edits) in a.items():
        for end in STATES:
            if more := b.get((between, end)):
                both = cost + more[0]
                known = out.get((start, end))
                if known is None or both <= known[0]:
                    joined = Rope(edits, more[1]) if edits and more[1] else edits or more[1]
                    out[start, end] = cheaper(known, (both, joined))
    return out


def _after(state: int, role: str) -> int | None:
    return {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}.get((state, role))


def _inserts() -> Matrix:
    out: Matrix = {}
    for start in STATES:
        state, cost, edits = start, 0, ""
        while (start, state) not in out:
            out[start, state] = cost, edits
            state, cost, edits = _after(state, NEXT_ROLE[state][0]), cost + INSERT, edits + "I"
    return out


INSERTS = _inserts()


def turn_matrix(symbol: int) -> Matrix:
    """What can be done about one turn, with turns inserted before it."""
    role, fault = (*ROLES, "")[symbol // 4], symbol % 4
    own: Matrix = {(state, state): (DELETE, "D") for state in STATES}
    if fault in (SOUND, TRUNCATED):
        extra = CUT if fault == TRUNCATED else 0
        for state in STATES:
            for edit, to, cost in (("R", _after(state, NEXT_ROLE[state][0]), REROLE), ("K", _after(state, role), KEEP)):
                if to is not None:
                    own[state, to] = cheaper(own.get((state, to)), (cost + extra, edit))
    return times(INSERTS, own)


TURNS = [turn_matrix(symbol) for symbol in range(16)]


def grammar(symbols: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol, again and again.

    Conversations are divided by -1. Returns the shorter sequence and the pairs that
    symbols from 16 on stand for.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        width = 16 + len(rules)
        left, right = symbols[:-1], symbols[1:]
        pairs = np.where((left >= 0) & (right >= 0), left * width + right, width * width)
        counts = np.bincount(pairs, minlength=width * width + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < least:
            break
        at = np.flatnonzero(pairs == best)
        run = np.append(True, np.diff(at) > 1)  # of three equal symbols only two make a pair
        at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = width
        symbols = np.delete(symbols, at + 1)
        rules.append((best // width, best % width))
    return symbols, rules


def cheapest_edits(sequences: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of symbols."""
    if not sequences:
        return []
    marked = [part for s in sequences for part in (s.astype(np.int64), np.array([-1]))]
    symbols, rules = grammar(np.concatenate(marked))
    matrices = list(TURNS)
    for left, right in rules:
        matrices.append(times(matrices[left], matrices[right]))
    known: dict[bytes, tuple[int, str]] = {}
    found = []
    ends = np.flatnonzero(symbols < 0)
    for begin, end in zip(np.append(0, ends[:-1] + 1), ends, strict=True):
        key = symbols[begin:end].tobytes()
        if key not in known:
            level = [matrices[s] for s in symbols[begin:end]] + [INSERTS]
            while len(level) > 1:
                level = [times(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
            cost, edits = reduce(cheaper, (level[0][0, end] for end in ENDS if (0, end) in level[0]), None)
            known[key] = cost, str(edits)
        found.append(known[key])
    return found


def damaged(rows: DataFrame) -> DataFrame:
    """Conversations with faults put in on purpose, by a checksum of id and turn.

    Of twenty rows one is dropped, one is emptied, one loses its sentence ends, one is
    repeated and one becomes the user's. Returns ``conv_id, turn, role, text, dropped``;
    dropped rows stay in the table so that their conversation does.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    fault = F.crc32(F.concat(blank("conv_id"), F.lit(":"), blank("turn")).cast("binary")) % 20
    text = F.when(fault == 1, "").when(fault == 2, F.regexp_replace(blank("text"), "[.!?]", "")).otherwise(blank("text"))
    role = F.when(fault == 4, "user").otherwise(blank("role"))
    copies = F.when(fault == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), (fault == 0).alias("dropped"), F.explode(copies).alias("copy")).drop("copy")


def _facts(rows: DataFrame) -> DataFrame:
    """Rows as their order within the conversation, a symbol for their role, and their fault but for repeats."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    return rows.select("conv_id", "turn", _digest().alias("digest"), "dropped", role.alias("role"), fault.alias("fault"))


def _digest() -> Column:
    return F.unhex(F.md5(F.concat_ws("\x00", "role", "text").cast("binary")))


def _changes(ids: pa.Array) -> list[int]:
    """Where a run of equal ids begins, and the end; nulls are equal."""
    if len(ids) < 2:
        return [0, len(ids)]
    one, other = ids.slice(1), ids.slice(0, len(ids) - 1)
    unlike = pc.fill_null(pc.not_equal(one, other), False).to_numpy(zero_copy_only=False)
    unlike |= one.is_null().to_numpy(zero_copy_only=False) != other.is_null().to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(unlike) + 1).tolist(), len(ids)]


def find_repairs(rows: DataFrame) -> DataFrame:
    """Faults of each conversation of ``rows (conv_id, turn, role, text, dropped)``, and its cheapest repair.

    Only a byte for each turn is held while a conversation goes by, no more than its
    list of edits takes in the result.
    """
    by = ["conv_id", "turn", "digest", "earlier"]
    facts = _facts(rows).repartition("conv_id")
    # Of equal turns the first is the original; partitions by conversation need no further shuffle.
    earlier = F.sum(F.when(~F.col("dropped"), 1).otherwise(0)).over(
        Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    )
    fault = F.when((F.col("fault") != BLANK) & (F.col("earlier") > 0), DUPLICATE).otherwise(F.col("fault"))
    symbol = F.when(F.col("dropped"), -1).otherwise(F.col("role") * 4 + fault).cast("int")
    ordered = facts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).withColumn("symbol", symbol).sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in by)).select("conv_id", F.col("turn").cast("long"), "symbol")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = ordered.select("conv_id").schema
    for name in names:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string")

    def counts(symbols: np.ndarray, turns: np.ndarray) -> list[int]:
        each = np.bincount(symbols % 4, minlength=4)
        role = symbols // 4
        legal = (role[1:] == 1) & (role[:-1] != 1) & (role[:-1] != 3) | (role[1:] == 2) & (role[:-1] == 1)
        gaps = int(turns[-1]) - int(turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
        return [gaps, *each[[BLANK, DUPLICATE, TRUNCATED]].tolist(), int((~legal).sum())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, facts_of, sequences, symbols, turns = [], [], [], [], []

        def close() -> None:
            sequences.append(np.concatenate(symbols))
            facts_of.append(counts(sequences[-1], np.concatenate(turns)))
            symbols.clear()
            turns.clear()

        def solved() -> pa.RecordBatch:
            repairs = cheapest_edits(sequences)
            columns = [pa.concat_arrays(ids), *(pa.array([f[i] for f in facts_of], pa.int64()) for i in range(5)),
                       pa.array([r[0] for r in repairs], pa.int64()), pa.array([r[1] for r in repairs], pa.string())]
            for held in (ids, facts_of, sequences):
                held.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            if not len(batch):
                continue
            cuts = _changes(batch.column(0))
            turn, symbol = batch.column(1), batch.column(2).to_numpy()
            known = turn.is_valid().to_numpy(zero_copy_only=False) & (symbol >= 0)
            turn = pc.fill_null(turn, 0).to_numpy()
            for a, b in zip(cuts, cuts[1:], strict=False):
                own = batch.column(0).slice(a, 1)
                if symbols and (a or not own.equals(ids[-1])):
                    close()
                    if sum(map(len, sequences)) + len(sequences) >= TOGETHER:
                        yield solved()
                if not symbols:
                    ids.append(own)
                symbols.append(symbol[a:b][symbol[a:b] >= 0].astype(np.int8))
                turns.append(turn[a:b][known[a:b]])
        if symbols:
            close()
            yield solved()

    return ordered.mapInArrow(run, schema)


def repaired(rows: DataFrame) -> DataFrame:
    """Repair every conversation of ``rows (conv_id, turn, role, text, dropped)`` at the least cost.

    A sound conversation is empty or has a system turn at most, then user and assistant
    turns in pairs. Turns can be kept (K), given to the role that is due (R, costs 2), deleted
    (D, 3) and inserted without text (I, 2). Blank and repeated turns must be deleted; one
    that ends without a sentence end costs 1 more unless it is deleted. Of repairs that
    cost the same the one whose ``audit``, the string of edits, comes first is taken.

    Returns for each ``conv_id`` its ``gaps`` in turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` neighbours, ``cost``, ``audit`` and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines. Turns go by number,
    nulls first; equal numbers by a digest of their content. Dropped rows are no turns;
    a conversation without any needs no repair. A null id is a conversation of its own.
    Other columns of the input play no part.
    """
    found = find_repairs(rows)
    facts = F.struct(*found.columns[1:]).alias("facts")
    none = F.lit(None)
    turns = rows.where(~F.col("dropped")).select("conv_id", none.cast(found.select(facts).schema[0].dataType).alias("facts"), "turn", _digest().alias("digest"), "role", "text")
    heads = found.select("conv_id", facts, *(none.cast(turns.schema[c].dataType).alias(c) for c in turns.columns[2:]))
    # A conversation's repair goes ahead of its turns, which then need not be held.
    order = [F.col("conv_id").asc_nulls_first(), F.col("facts").isNull(), *(F.col(c).asc_nulls_first() for c in ("turn", "digest"))]
    stream = heads.unionByName(turns).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "facts", "role", "text")
    schema = found.schema.add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, place, state, lines, digest = "", 0, 0, 0, sha256()
        heads, digests = [], []

        def write(role: str, text: str) -> None:
            nonlocal lines, state
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
            state = _after(state, role[:1])

        def insert() -> None:
            nonlocal place
            while audit[place : place + 1] == "I":
                write(NEXT_ROLE[state], "")
                place += 1

        for batch in batches:
            is_head = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for i, head in enumerate(is_head.tolist()):
                if head:
                    if heads:
                        insert()
                        digests.append(digest.hexdigest())
                    heads.append(batch.slice(i, 1).select([0, 1]))
                    audit, place, state, lines, digest = batch.column(1)[i]["audit"].as_py(), 0, 0, 0, sha256()
                    continue
                insert()
                edit = audit[place]
                place += 1
                if edit != "D":
                    write(roles[i] if edit == "K" else NEXT_ROLE[state], texts[i])
            if digests:
                yield result(heads[:-1], digests)
                heads, digests = heads[-1:], []
        if heads:
            insert()
            yield result(heads, [digest.hexdigest()])

    def result(heads: list[pa.RecordBatch], digests: list[str]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(heads).combine_chunks().to_batches()[0]
        return pa.RecordBatch.from_arrays([rows.column(0), *rows.column(1).flatten(), pa.array(digests)], names=schema.names)

    return stream.mapInArrow(run, schema)
