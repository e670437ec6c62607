"""A lightweight HTML tree builder that infers omitted tags, as browsers do."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Set
from itertools import count
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre search section summary table
    xmp""".split()
).union(HEADINGS, LISTS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}

# Scope boundaries: the search for an open element stops at these tags.
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"option", "optgroup"}, _INLINE_SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# Unterminated markup extends to the end of the page, so a match never backtracks.
_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z) )
           | (?P<end>/?) (?P<name>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | [!?/][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")


class Element(NamedTuple):
    name: str
    attributes: dict[str, str]
    children: list[Element | str]


def parse_html(page: str) -> Element:
    """Parse any string into an element tree in linear time, decoding character references."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        builder.add_text(_decode_char_refs(page[pos : markup.start()]))
        pos = markup.end()
        name = (markup["name"] or "").lower()
        if markup["end"]:
            builder.end(name)
        elif name:
            is_open = builder.start(name, markup["attributes"])
            if is_open and name in _RAW_TEXT_TAGS:
                raw_text = page[
                    pos : (pos := _RAW_TEXT_END[name].search(page, pos).start())
                ]
                builder.add_text(
                    _decode_char_refs(raw_text) if name == "textarea" else raw_text
                )
    builder.add_text(_decode_char_refs(page[pos:]))
    return builder.root


class _TreeBuilder:
    """Builds the tree, tracking open elements by IDs that increase from the root inwards.

    Block elements use a separate stack because they can stay open after an enclosing inline element
    closes. IDs are also indexed by tag name, so lookup cost is independent of nesting depth.
    """

    def __init__(self) -> None:
        self.root = self._current = Element("", {}, [])
        self._blocks, self._others = [(0, self.root)], [(0, self.root)]
        self._by_name: dict[str, list[int]] = defaultdict(list)
        self._numbers = count(1)

    def add_text(self, text: str) -> None:
        if text:
            self._current.children.append(text)

    def start(self, name: str, attributes: str = "") -> bool:
        """Add an element for a start tag and return whether it stays open."""
        # Pages often leave <head> unclosed. Skip it, as its contents are hidden by tag name anyway.
        if name == "head":
            return False
        while name in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[name]):
            pass
        if name in BLOCKS:
            self._close({"p"}, _SCOPE)
        if name in CELLS and self._current.name in ROW_GROUPS | {"table"}:
            self.start("tr")

        matches = reversed(_ATTRIBUTE.findall(attributes))
        element = Element(
            name, {key.lower(): "".join(value) for key, *value in matches}, []
        )
        self._current.children.append(element)
        self_closing = attributes.endswith("/") and (
            name in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        )
        if name in _VOID_TAGS or self_closing:
            return False
        node_id, self._current = next(self._numbers), element
        (self._blocks if name in BLOCKS else self._others).append((node_id, element))
        self._by_name[name].append(node_id)
        return True

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br")
        elif name == "p":
            if not self._close({"p"}, _SCOPE):
                self._current.children.append(Element("p", {}, []))
        elif name == "template":
            self._close({name}, frozenset())
        elif name in _TABLE_PARTS or name == "table":
            self._close({name}, _TABLE_SCOPE)
        elif name == "li":
            self._close({name}, _SCOPE | LISTS)
        elif name not in ("body", "html"):
            self._close(
                HEADINGS if name in HEADINGS else {name},
                _SCOPE,
                name not in _INLINE_SCOPE,
            )

    def _close(
        self, names: Set[str], scope: Set[str], keep_blocks: bool = False
    ) -> bool:
        """Close the innermost open element matching `names`; return False if none is in scope."""
        node_id = self._innermost(names)
        if not node_id or (
            self._current.name not in names and node_id < self._innermost(scope)
        ):
            return False
        # In <b><p>one</b> two</p>, the paragraph stays open after </b>.
        for stack in [self._others] if keep_blocks else [self._others, self._blocks]:
            while stack[-1][0] >= node_id:
                self._by_name[stack.pop()[1].name].pop()
        _, self._current = max(
            self._blocks[-1], self._others[-1], key=lambda entry: entry[0]
        )
        return True

    def _innermost(self, names: Set[str]) -> int:
        """Return the ID of the innermost open element matching `names`, or 0 if there is none."""
        return max(
            (ids[-1] for name in names if (ids := self._by_name.get(name))), default=0
        )


def _decode_char_refs(text: str) -> str:
    # Replace oversized references first: Python refuses to parse integers with thousands of digits.
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )
