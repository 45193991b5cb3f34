"""Per-page HTML tokenising helper that runs inside Spark tasks.

This is the only Python that touches page bodies. It walks one document with
the standard library's ``html.parser``, repairs malformed markup with a small
fixed rule set, and returns the elements that match any of the requested
selectors, numbered in document order. All further scoping, pairing and text
work happens in Spark on the returned arrays (see ``estatelens.functions.nodes``).

Numbering: every element gets ``node_id`` (pre-order position) and ``end_id``
(the largest ``node_id`` among its descendants, or its own id when it has
none). Element ``c`` lies inside element ``p`` exactly when
``p.node_id < c.node_id <= p.end_id``.

Repair rules:
  * void elements (``br``, ``img`` ...) never open;
  * a new ``p`` or a block-level start tag closes an open ``p``; a new ``li``
    closes an open ``li``;
  * an end tag closes the nearest open element of that name together with
    everything opened after it; an end tag with no open match is ignored;
  * everything still open is closed at the end of input;
  * character references are decoded in text and attribute values;
  * the contents of ``script``, ``style`` and comments contribute no text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
# Start tags that implicitly close an open paragraph.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul"
    ).split()
)
# Elements that stop the search for an open ``p`` to close.
P_SCOPE_STOP = frozenset("button table td th html object marquee applet caption template".split())
LI_SCOPE_STOP = frozenset("ul ol".split()) | P_SCOPE_STOP


@dataclass(frozen=True)
class Selector:
    """One element selector.

    ``cls`` follows the usual scraping-library rule: a single word matches any
    class token, a value containing spaces must equal the whole class
    attribute. ``cls_prefix`` matches when some class token starts with it, and
    ``cls_search`` is a regular expression searched in the whole class
    attribute. ``attr`` requires the attribute to be present and, when
    ``attr_value`` is given, equal to it.
    """

    tag: str | None = None
    id: str | None = None
    cls: str | None = None
    cls_prefix: str | None = None
    cls_search: str | None = None
    attr: str | None = None
    attr_value: str | None = None

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        if self.cls is not None or self.cls_prefix is not None or self.cls_search is not None:
            raw = attrs.get("class")
            if raw is None:
                return False
            tokens = raw.split()
            if self.cls is not None and raw != self.cls and self.cls not in tokens:
                return False
            if self.cls_prefix is not None and not any(t.startswith(self.cls_prefix) for t in tokens):
                return False
            if self.cls_search is not None and re.search(self.cls_search, raw) is None:
                return False
        if self.attr is not None:
            if self.attr not in attrs:
                return False
            if self.attr_value is not None and attrs[self.attr] != self.attr_value:
                return False
        return True


class _Collector(HTMLParser):
    """Builds the element tree from tags and texts, and keeps the selected elements."""

    def __init__(self, matching: Callable[[str, dict[str, str]], tuple[str, ...]]):
        super().__init__(convert_charrefs=True)
        self.matching = matching
        self.stack: list[tuple] = []  # (tag, node_id, first_text_index, matched_entries)
        self.texts: list[str] = []
        self.out: list[dict] = []
        self.next_id = 0
        self.raw_depth = 0
        self.open_p = 0
        self.last_was_text = False

    # -- tree maintenance -------------------------------------------------
    def _close_top(self) -> None:
        tag, node_id, first_text, entries = self.stack.pop()
        if tag in RAW_TEXT_TAGS:
            self.raw_depth -= 1
        elif tag == "p":
            self.open_p -= 1
        if entries:
            end_id = self.next_id - 1
            texts = self.texts[first_text:]
            for entry in entries:
                entry["end_id"] = end_id
                entry["texts"] = texts

    def _close_open(self, name: str, stops: frozenset) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag == name:
                while len(self.stack) > i:
                    self._close_top()
                return
            if tag in stops:
                return

    def open(self, tag: str, attrs: dict[str, str], names: tuple[str, ...]) -> None:
        """Open an element that the selectors ``names`` match, after closing what it ends."""
        self.last_was_text = False
        if self.open_p and (tag == "p" or tag in CLOSES_P):
            self._close_open("p", P_SCOPE_STOP)
        elif tag == "li":
            self._close_open("li", LI_SCOPE_STOP)
        node_id = self.next_id
        self.next_id += 1
        if tag in VOID_TAGS:
            self.out.extend(
                {"sel": name, "node_id": node_id, "end_id": node_id, "tag": tag, "attrs": attrs, "texts": []} for name in names
            )
            return
        entries = [
            {"sel": name, "node_id": node_id, "end_id": node_id, "tag": tag, "attrs": attrs, "texts": []} for name in names
        ]
        self.out.extend(entries)
        self.stack.append((tag, node_id, len(self.texts), entries))
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        elif tag == "p":
            self.open_p += 1

    # -- parser callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        first = _first_values(attrs)
        self.open(tag, first, self.matching(tag, first))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        self.last_was_text = False
        if tag in VOID_TAGS:
            return
        self._close_open(tag, frozenset())

    def handle_data(self, data):
        if self.raw_depth > 0 or not data:
            return
        if self.last_was_text:
            self.texts[-1] += data
        else:
            self.texts.append(data)
            self.last_was_text = True

    def handle_comment(self, data):
        self.last_was_text = False

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close_top()
        return self.out


def _first_values(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    """Attributes as a dict; the first of a repeated one counts, and one without a value is empty."""
    first: dict[str, str] = {}
    for k, v in attrs:
        if k not in first:
            first[k] = "" if v is None else v
    return first


class _TagReader(HTMLParser):
    """Reads the attributes of single start tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.attrs: dict[str, str] = {}

    def handle_starttag(self, tag, attrs):
        self.attrs = _first_values(attrs)

    def read(self, tag: str) -> dict[str, str]:
        self.reset()
        self.feed(tag)
        return self.attrs


_TAGS = re.compile("(<[^<>]*>)")
_START = re.compile(r"""<([a-zA-Z][a-zA-Z0-9]*)(?:[ \t\r\n]+[a-zA-Z][a-zA-Z0-9_:-]*(?:="[^"<>]*"|='[^'<>]*')?)*[ \t\r\n]*(/?)>""")
_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)[ \t\r\n]*>")
# Versions of the parser differ in whether these may contain elements.
_TEXT_ONLY = frozenset(["title", "textarea"])
_UNSETTLED = frozenset("iframe noembed noframes plaintext xmp".split())
# Distinct tags remembered by one reader; pages repeat most of theirs.
_KNOWN_TAGS = 20_000


class PageReader:
    """Selects elements from many documents with the same selectors.

    Documents whose tags are all plainly written are split at their tags, which is several
    times faster; any other document goes through ``html.parser``. Both build the same tree.
    """

    def __init__(self, selectors: dict[str, Selector]):
        # Selectors indexed by tag name; those without a tag apply to all.
        self.by_tag: dict[str | None, list[tuple[str, Selector]]] = {}
        for name, sel in selectors.items():
            self.by_tag.setdefault(sel.tag, []).append((name, sel))
        self.any_tag = self.by_tag.pop(None, [])
        self.tags = _TagReader()
        self.known: dict[str, tuple] = {}

    def matching(self, tag: str, attrs: dict[str, str]) -> tuple[str, ...]:
        """Names of the selectors that match an element."""
        return tuple(name for name, sel in self.by_tag.get(tag, []) + self.any_tag if sel.matches(tag, attrs))

    def _read_tag(self, text: str) -> tuple | None:
        """``(name, attributes, matching selectors)`` of a start tag, ``(name, None, ())`` of an
        end tag, ``None`` if it isn't plainly written."""
        if start := _START.fullmatch(text):
            tag = start[1].lower()
            if tag in _UNSETTLED or (start[2] and tag not in VOID_TAGS):
                return None
            attrs = self.tags.read(text) if tag in self.by_tag or self.any_tag else {}
            found = (tag, attrs, self.matching(tag, attrs))
        elif end := _END.fullmatch(text):
            found = (end[1].lower(), None, ())
        else:
            return None
        if len(self.known) >= _KNOWN_TAGS:
            self.known.clear()
        self.known[text] = found
        return found

    def _select_plain(self, html: str) -> list[dict] | None:
        """The selected elements, or ``None`` if some markup isn't plainly written."""
        page = _Collector(self.matching)
        known, texts = self.known, page.texts
        parts = _TAGS.split(html)
        first = 2 if parts[0] == "" and len(parts) > 1 and parts[1].lower() == "<!doctype html>" else 0
        until = None  # the element of text only that is open
        for at in range(first, len(parts) - 1, 2):
            text, written = parts[at], parts[at + 1]
            if until in RAW_TEXT_TAGS:
                if written.lower() != f"</{until}>":
                    if "<!" in text or "<!" in written or until in written.lower():
                        return None
                    continue
            elif text:
                if "<" in text:
                    return None
                texts.append(unescape(text) if "&" in text else text)
            found = known.get(written) or self._read_tag(written)
            if found is None:
                return None
            tag, attrs, names = found
            if attrs is None:
                if until and tag != until:
                    return None
                until = None
                page.handle_endtag(tag)
            else:
                if until:
                    return None
                page.open(tag, attrs, names)
                if tag in RAW_TEXT_TAGS or tag in _TEXT_ONLY:
                    until = tag
        if until or "<" in parts[-1]:
            return None
        if parts[-1]:
            texts.append(unescape(parts[-1]))
        return page.finish()

    def select(self, html: str | None) -> list[dict] | None:
        """The selected elements of one document, as :func:`select_nodes` gives them."""
        if html is None:
            return None
        found = self._select_plain(html)
        if found is None:
            page = _Collector(self.matching)
            page.feed(html)
            found = page.finish()
        return found


def select_nodes(html: str | None, selectors: dict[str, Selector]) -> list[dict] | None:
    """Return the matched elements of one document, in document order.

    Each element is a dict with ``sel`` (selector name), ``node_id``,
    ``end_id``, ``tag``, ``attrs`` and ``texts`` (its descendant text nodes in
    order, unstripped). An element matching several selectors appears once per
    selector. ``None`` input gives ``None``.
    """
    return PageReader(selectors).select(html)
