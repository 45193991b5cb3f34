"""Conversation repair against a plain search over all edits; all turns are made up for the test."""

import hashlib
import random
import re
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_damage(rows):
    out = []
    for conv, turn, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        fault = zlib.crc32(f"{conv}:{' ' if turn is None else turn}".encode()) % 20
        if fault == 1:
            text = ""
        if fault == 2:
            text = re.sub("[.!?]", "", text)
        if fault == 4:
            role = "user"
        out += [(conv, turn, role, text)] * (0 if fault == 0 else 2 if fault == 3 else 1)
    return out


def plain_repair(turns):
    """The result for one conversation's ``(turn, role, text)`` in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        sign = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not sign else "duplicate" if (role, text) in seen else "" if sign[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserts=0):
        """Least cost and edits from turn ``i`` on, after a turn of role ``last``."""
        due = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            cost, edits = best(i, due, inserts + 1)
            ways.append((cost + 2, "I" + edits))
        if i < len(turns):
            role, fault = turns[i][1][:1], faults[i]
            cost, edits = best(i + 1, last)
            ways.append((cost + 3, "D" + edits))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                cost, edits = best(i + 1, due)
                ways.append((cost + 2 + extra, "R" + edits))
                if role and role in follow[last]:
                    cost, edits = best(i + 1, role)
                    ways.append((cost + extra, "K" + edits))
        return min(ways, default=(10**9, ""))

    for i in reversed(range(len(turns))):  # short calls only, however long the conversation
        for last in follow:
            best(i, last)
    cost, audit = best(0, "")
    lines, i, last = [], 0, ""
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(f"{role}:")
        else:
            if edit != "D":
                lines.append(f"{turns[i][1] if edit == 'K' else role}:{turns[i][2]}")
            i += 1
        last = lines[-1][0] if edit != "D" else last
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    counts = (faults.count(x) for x in ("blank", "duplicate", "truncated"))
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def plain_result(rows):
    found = {conv: [] for conv, *_ in rows}
    for conv, *turn in plain_damage(rows):
        found[conv].append(tuple(turn))
    return {c: plain_repair(sorted(t, key=lambda x: (x[0] is not None, x[0]))) for c, t in found.items()}


def made_up(rng, conversations_, most):
    texts = ["Yes.", "No!", "", " \n", "and then", "Why?", None, "é ", "a. ", "b.\x85"]
    rows = []
    for conv in range(conversations_):
        for turn in sorted(rng.sample(range(most * 2), rng.randrange(1, most))):
            role = rng.choices(["system", "user", "assistant", "tool", None, ""], [1, 6, 6, 1, 1, 1])[0]
            rows.append((conv, turn, role, rng.choice(texts) if rng.random() < 0.4 else f"turn {rng.randrange(99)}."))
    return rows


def collected(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("together", [1 << 17, 40])
def test_repairs_equal_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(conversations, "TOGETHER", together)
    monkeypatch.setattr(conversations, "LEAST", 2)
    rng = random.Random(together)
    rows = made_up(rng, 300, 9) + [(1000, t, "user" if t % 3 else "assistant", f"line {t % 150}.") for t in range(400)]
    rows += [(1001, None, "user", "No number."), (1001, 3, "assistant", "Yes.")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collected(conversations.repaired(conversations.damaged(docs))) == plain_result(rows)


def test_grammar_spells_its_sequence():
    rng = np.random.default_rng(3)
    symbols = np.where(rng.random(3000) < 0.1, -1, rng.integers(4, 8, 3000))
    short, rules = conversations.grammar(symbols, 3)
    spell = lambda s: [s] if s < 16 else [x for part in rules[s - 16] for x in spell(part)]
    assert [x for s in short.tolist() for x in spell(s)] == symbols.tolist()
    assert rules and len(short) < 2000


def test_conversation_without_turns_left(spark):
    gone = next(i for i in range(1000) if zlib.crc32(f"{i}:0".encode()) % 20 == 0)
    found = collected(conversations.repaired(conversations.damaged(spark.createDataFrame([(gone, 0, "user", "Hi.")], SCHEMA))))
    assert found == {gone: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_nulls_repeated_rows_other_columns_and_empty_table(spark):
    rows = [(None, None, None, None)] * 3 + [(None, 1, "user", "Hi.")] + [(5, 2, "user", "One."), (5, 2, "user", "Two."), (5, 2, "user", "Two.")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"facts": F.lit("x"), "digest": F.lit(1), "symbol": F.lit(1), "cost": F.lit(2)})
    found = collected(conversations.repaired(conversations.damaged(docs)))
    assert set(found) == {None, 5}
    assert all(None not in facts for facts in found.values())
    assert conversations.repaired(conversations.damaged(docs.limit(0))).collect() == []
