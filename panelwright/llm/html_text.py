"""Extract visible text from HTML, laid out as in a text-mode browser."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable
from panelwright.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)
from panelwright.llm.list_markers import ListMarkers

# Wider cells overflow and misalign their own row instead of adding padding to every other row.
MAX_COLUMN_WIDTH = 60
# Tables with a taller cell or a nested table are treated as layout tables; their cells are stacked.
MAX_CELL_LINES = 5
# The HTML standard clamps colspan to this value.
MAX_COLSPAN = 1000
# Caps indentation: deeper items keep their lines and markers but are not indented further.
MAX_DEPTH = 100

# Elements whose content a browser hides or replaces.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe noembed noframes noscript rp script style template
    title video""".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_CSS_DECLARATION = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([\w-]+)")
_INTEGER = re.compile(r"\s*+(-?[0-9]{1,9})")

# Renderers yield nested steps to `_run_trampoline`, so deep nesting can't overflow Python's stack.
_Steps = Iterator["_Steps"]


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's visible `text` without a shuffle; see `html_to_text`.

    Null or empty pages, and pages with no visible content, produce an empty string. Any other
    string is parsed as HTML, even if malformed. Duplicate rows are rendered independently.
    """

    @F.arrow_udf("string")
    def render(column: pa.Array) -> pa.Array:
        return pa.array([html_to_text(page.as_py()) for page in column], pa.string())

    source = AliasedTable(pages)
    return source.restore(
        source.rows.withColumn("text", render(source.text(html))), "text"
    )


def html_to_text(page: str) -> str:
    """Return all visible text in a page, including navigation and footers.

    Scripts, comments and content hidden by the `hidden` attribute or an inline style are omitted;
    stylesheets aren't applied. Whitespace is collapsed except in preformatted text. Blocks start on
    a new line, and blank lines separate paragraphs, headings, lists and tables. List items get
    bullets or numbers and hanging indents. Table cells are padded into columns.
    """
    canvas = _Canvas()
    html = (
        page.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    _run_trampoline(_render_children(parse_html(html), canvas, _Style()))
    return "\n".join(canvas.finish())


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    align: str = "left"
    markers: ListMarkers | None = None


class _Canvas:
    """A line buffer for rendered text, written from top to bottom."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._margins: list[str] = []
        self._gap = False
        self._top = 0

    def write(self, text: str, *, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        text, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if text:
            if self._gap and self._lines[-1]:
                self._lines.append("")
            margins = self._margins[-MAX_DEPTH:]
            self._lines.append("".join(margins) + text)
            # A list marker is shown on its item's first line only.
            self._margins[-MAX_DEPTH:] = [" " * len(margin) for margin in margins]
            self._gap = False
        elif len(self._lines) > self._top:
            self._lines.append("")

    def end_block(self, *, gap: bool) -> None:
        if self._line:
            self.break_line()
        self._gap |= gap and len(self._lines) > self._top

    def indent(self, margin: str) -> None:
        self._margins.append(margin)

    def outdent(self) -> None:
        self._margins.pop()

    @contextmanager
    def trimmed(self) -> Iterator[None]:
        """Strip leading and trailing blank lines from the text written in this context."""
        previous_top, self._top = self._top, len(self._lines)
        yield
        self.finish()
        self._top = previous_top

    def finish(self) -> list[str]:
        self.end_block(gap=False)
        while len(self._lines) > self._top and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _compute_style(element: Element, parent_style: _Style) -> tuple[str, _Style]:
    """Return the element's display mode (`none`, `inline` or `block`) and computed style."""
    tag, attrs = element.name, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or (tag == "dialog" and "open" not in attrs)
    ):
        return "none", parent_style
    display = "block" if tag in _LINE_BREAK_TAGS else "inline"
    style = (
        parent_style._replace(preformatted=True)
        if tag in _PREFORMATTED_TAGS
        else parent_style
    )
    if "align" in attrs and tag != "table":
        style = style._replace(align=attrs["align"].lower())
    for css_property, value in _CSS_DECLARATION.findall(attrs.get("style", "").lower()):
        if css_property == "display":
            is_inline = value.startswith("inline") or value == "contents"
            display = "none" if value == "none" else "inline" if is_inline else "block"
        elif css_property == "visibility" and value != "inherit":
            style = style._replace(visible=value not in ("hidden", "collapse"))
        elif css_property == "white-space":
            style = style._replace(preformatted=value.startswith("pre"))
        elif css_property == "text-align":
            style = style._replace(align=value)
    return display, style


def _run_trampoline(steps: _Steps) -> None:
    stack = [steps]
    while stack:
        if nested_steps := next(stack[-1], None):
            stack.append(nested_steps)
        else:
            stack.pop()


def _render_children(element: Element, canvas: _Canvas, style: _Style) -> _Steps:
    for i, child in enumerate(element.children):
        if i == 0 and element.name in _PREFORMATTED_TAGS and isinstance(child, str):
            child = child.removeprefix("\n")
        yield _render_node(child, canvas, style)


def _render_node(node: Element | str, canvas: _Canvas, parent_style: _Style) -> _Steps:
    if isinstance(node, str):
        if parent_style.visible:
            canvas.write(node, preformatted=parent_style.preformatted)
        return
    display, style = _compute_style(node, parent_style)
    if display == "none":
        return
    if node.name == "br":
        canvas.break_line()
    elif display == "inline":
        yield _render_children(node, canvas, style)
    else:
        yield _render_block(node, canvas, style)


def _render_block(element: Element, canvas: _Canvas, style: _Style) -> _Steps:
    tag = element.name
    gap = tag in _BLANK_LINE_TAGS and not (tag in LISTS and style.markers)
    if tag in LISTS:
        style = style._replace(markers=_build_list_markers(element))
    canvas.end_block(gap=gap)
    if tag == "li":
        markers = style.markers or ListMarkers()
        canvas.indent(
            markers.take(_parse_int_attribute(element, "value", markers.number))
        )
    elif tag in _INDENTED_TAGS:
        canvas.indent("  ")
    yield (_render_table if tag == "table" else _render_children)(
        element, canvas, style
    )
    canvas.end_block(gap=gap)
    if tag == "li" or tag in _INDENTED_TAGS:
        canvas.outdent()


def _build_list_markers(element: Element) -> ListMarkers:
    if element.name != "ol":
        return ListMarkers()
    start, step = (
        (_count_visible_items(element), -1)
        if "reversed" in element.attributes
        else (1, 1)
    )
    return ListMarkers(
        element.attributes.get("type", "1"),
        _parse_int_attribute(element, "start", start),
        step,
    )


def _count_visible_items(element: Element) -> int:
    """Count a list's displayed items, descending into wrapper elements but not nested lists."""
    count, stack = 0, list(element.children)
    while stack:
        node = stack.pop()
        if (
            isinstance(node, str)
            or node.name in LISTS
            or _compute_style(node, _Style())[0] == "none"
        ):
            continue
        count += node.name == "li"
        stack += node.children
    return count


class _Cell(NamedTuple):
    columns: range
    lines: list[str]
    align: str


class _Grid:
    """Assigns columns to table cells, skipping those occupied by rowspans from earlier rows."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[range, Element, _Style]]] = []
        self._column = 0
        self.end_spans()

    def end_spans(self) -> None:
        # (start column, exclusive end column, last row) for each cell that spans multiple rows.
        self._tall: list[tuple[int, int, float]] = []
        self._ahead: list[tuple[int, int, float]] = []

    def add_row(self) -> None:
        self.rows.append([])
        self._tall = sorted(span for span in self._tall if span[2] >= len(self.rows))
        self._ahead, self._column = self._tall[::-1], 0

    def add_cell(self, cell: Element, style: _Style) -> None:
        start = self._column
        while self._ahead and self._ahead[-1][0] <= start:
            start = max(start, self._ahead.pop()[1])
        self._column = start + min(
            max(_parse_int_attribute(cell, "colspan"), 1), MAX_COLSPAN
        )
        # A rowspan of 0 extends to the end of the row group.
        if (rowspan := _parse_int_attribute(cell, "rowspan") or math.inf) > 1:
            self._tall.append((start, self._column, len(self.rows) + rowspan - 1))
        self.rows[-1].append(
            (range(start, self._column), cell, style._replace(markers=None))
        )


def _render_table(table: Element, canvas: _Canvas, style: _Style) -> _Steps:
    """Render captions and any content outside cells first, then the rows."""
    grid = _Grid()
    yield _layout_table_parts(table, {"tr"}, grid, canvas, style._replace(align="left"))
    canvas.end_block(gap=False)
    if _contains_table(table):
        # Render in place to avoid copying a nested table's lines once per enclosing table.
        for _, cell, cell_style in (entry for row in grid.rows for entry in row):
            with canvas.trimmed():
                yield _render_children(cell, canvas, cell_style)
            canvas.end_block(gap=True)
        return

    rows = []
    for row in grid.rows:
        rows.append([])
        for columns, cell, cell_style in row:
            cell_canvas = _Canvas()
            yield _render_children(cell, cell_canvas, cell_style)
            rows[-1].append(_Cell(columns, cell_canvas.finish(), cell_style.align))
    cells = [cell for row in rows for cell in row]
    is_layout_table = any(len(cell.lines) > MAX_CELL_LINES for cell in cells)
    for lines in (
        [cell.lines for cell in cells]
        if is_layout_table
        else [_format_table_rows(rows)]
    ):
        canvas.write("\n".join(lines), preformatted=True)
        canvas.end_block(gap=True)


def _layout_table_parts(
    element: Element,
    tags: frozenset[str] | set[str],
    grid: _Grid,
    canvas: _Canvas,
    parent_style: _Style,
) -> _Steps:
    """Add an element's displayed rows or cells to the grid, descending into wrapper elements.

    Other content is rendered directly. Rowspans never cross row group boundaries.
    """
    if element.name in ROW_GROUPS:
        grid.end_spans()
    for child in element.children:
        if isinstance(child, str) or child.name in ("caption", "table", "br"):
            yield _render_node(child, canvas, parent_style)
            continue
        display, style = _compute_style(child, parent_style)
        if display == "none":
            continue
        if child.name not in tags:
            yield _layout_table_parts(child, tags, grid, canvas, style)
            if display == "block":
                canvas.end_block(gap=False)
        elif child.name == "tr":
            grid.add_row()
            yield _layout_table_parts(child, CELLS, grid, canvas, style)
        else:
            grid.add_cell(child, style)
    if element.name in ROW_GROUPS:
        grid.end_spans()


def _contains_table(element: Element) -> bool:
    stack = [element]
    while stack:
        children = [
            child for child in stack.pop().children if not isinstance(child, str)
        ]
        if any(child.name == "table" for child in children):
            return True
        stack += children
    return False


def _format_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: len(cell.columns)
    )
    # Track widths only between cell boundaries, so a large colspan adds no extra cost.
    bounds = sorted(
        {bound for cell in cells for bound in (cell.columns.start, cell.columns.stop)}
    )
    bound_indices = {bound: i for i, bound in enumerate(bounds)}
    widths = [0] * len(bounds)
    for columns, lines, _ in cells:
        if lines:
            start = bound_indices[columns.start]
            stop = bound_indices[columns.stop]
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
            )
            widths[stop - 1] += max(required_width - sum(widths[start:stop]), 0)
    edges = dict(zip(bounds, accumulate(widths, initial=0)))

    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            parts, cursor = [], 0
            for columns, lines, align in row:
                if line_index < len(lines):
                    width = _display_width(lines[line_index])
                    slack = max(
                        edges[columns.stop]
                        - edges[columns.start]
                        - _COLUMN_GAP
                        - width,
                        0,
                    )
                    align_offset = {"right": slack, "center": slack // 2}.get(align, 0)
                    start = edges[columns.start] + align_offset
                    padding = max(start - cursor, _COLUMN_GAP if parts else 0)
                    parts += [" " * padding, lines[line_index]]
                    cursor += padding + width
            yield "".join(parts)


def _display_width(text: str) -> int:
    """Return the monospace width: wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
