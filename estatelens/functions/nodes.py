"""Column helpers over the ``nodes`` array produced by ``select_elements``.

Nodes are in document order, so "first" is position 1 and "inside" is a
``node_id`` range test. All helpers build native higher-order expressions.

Every helper references each of its inputs exactly once. A value needed
several times is bound to a lambda variable with :func:`let`. This matters
because the optimizer inlines column aliases when it pushes filters down; an
input referenced twice by every layer would double the expression per layer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import ustrip


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value`` (referenced once)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def select(nodes: Column, sel: str) -> Column:
    """All nodes matched by selector ``sel``."""
    return F.filter(nodes, lambda n: n["sel"] == F.lit(sel))


def inside(nodes: Column, sel: str, parent: Column) -> Column:
    """Nodes matched by ``sel`` that are descendants of ``parent``; NULL when
    the parent is NULL."""
    return let(
        parent,
        lambda p: F.when(
            p.isNotNull(),
            F.filter(
                nodes,
                lambda n: (n["sel"] == F.lit(sel))
                & (n["node_id"] > p["node_id"])
                & (n["node_id"] <= p["end_id"]),
            ),
        ),
    )


def descendants(nodes: Column, parent: Column) -> Column:
    """All nodes inside ``parent`` (any selector); NULL when the parent is NULL.

    Scoping later lookups to this smaller array keeps them from scanning the
    whole page again and again."""
    return let(
        parent,
        lambda p: F.when(
            p.isNotNull(),
            F.filter(nodes, lambda n: (n["node_id"] > p["node_id"]) & (n["node_id"] <= p["end_id"])),
        ),
    )


def count_inside(nodes: Column, sel: str, parent: Column) -> Column:
    """Number of ``sel`` nodes inside ``parent`` (NULL parent gives NULL)."""
    return F.size(inside(nodes, sel, parent))


def first(arr: Column) -> Column:
    """First element of an array, NULL when empty or NULL."""
    return F.try_element_at(arr, F.lit(1))


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def first_of(nodes: Column, sel: str, parent: Column | None = None) -> Column:
    """First node matched by ``sel`` (within ``parent`` when given)."""
    if parent is None:
        return first(select(nodes, sel))
    return first(inside(nodes, sel, parent))


def text(node: Column) -> Column:
    """The element's full text: its text nodes concatenated (NULL node gives NULL)."""
    return F.array_join(node["texts"], "")


def strings(node: Column) -> Column:
    """The element's non-blank text nodes, each stripped of Unicode whitespace."""
    return F.filter(F.transform(node["texts"], ustrip), lambda s: s != F.lit(""))


def attr(node: Column, name: str) -> Column:
    return node["attrs"].getItem(name)


def last_wins(entries: Column, key: str) -> Column:
    """Entries of an array of structs, keeping only the last entry per ``key``."""
    return let(
        entries,
        lambda z: F.filter(
            z,
            lambda e, i: ~F.exists(F.slice(z, i + 2, F.size(z) + 1), lambda o: o[key] == e[key]),
        ),
    )


def pair_by_position(labels: Column, values: Column) -> Column:
    """Pair two arrays by position; the longer one is cut.

    When a label repeats, only its last pair is kept, in the position of that
    last pair. Returns ``array<struct<label, value>>``; NULL if either is NULL.
    Labels must not be NULL.
    """
    zipped = F.arrays_zip(labels.alias("label"), values.alias("value"))
    cut = F.filter(zipped, lambda e: e["label"].isNotNull() & e["value"].isNotNull())
    return last_wins(cut, "label")
