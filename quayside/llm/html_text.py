"""Extract all visible text from HTML pages, formatted as a text browser would render it.

Paragraphs and headings are separated by a blank line, and other block elements start a new line.
List items get a marker and a hanging indent, table cells are padded to align columns, and
preformatted text keeps its whitespace. Boilerplate removal is left to downstream filters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import apply_text_udf
from quayside.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_page,
)

# Wider cells are not truncated, but are ignored when computing a column's padding.
MAX_COLUMN_WIDTH = 40

_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"p", "blockquote", "pre", "table", "dl", "figure", "hr"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"tr", "caption", "option", "textarea"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_COLUMN_GAP = "  "
_MAX_SPAN = 50


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``title`` and visible ``text``, overwriting both if present.

    ``text`` is empty for null pages and pages with no visible content; ``title`` is null if absent.
    Truncated pages keep all text up to the truncation point, and there is no limit on page length
    or nesting depth. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> Iterable[tuple[str | None, str]]:
        return map(render_page, html_batch.to_pylist())

    rendered = apply_text_udf(render_batch, "struct<title string, text string>", "html")
    return (
        pages.drop("title", "text")
        .select("*", F.inline(F.array(rendered)))
        .drop("html")
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    title, root = parse_page(html)
    return title, "\n".join(_render_lines(root.children))


class _LineBuilder:
    """Builds output lines, buffering inline text until a block element or line break flushes it."""

    def __init__(self, is_in_list: bool = False):
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._wants_gap = False
        self._is_in_list = is_in_list
        self._next_number: int | None = None

    def add(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                self._wants_gap = not self.end_line()
            elif node.tag in _LINE_BREAK_TAGS:
                self._add_block(node)
            else:
                self.add(node.children)

    def end_line(self) -> bool:
        """Flush the buffered inline text and return whether a line was written."""
        line = "".join(self._inline)
        self._inline.clear()
        if "  " in line or not line.isprintable():
            line = _COLLAPSIBLE_WHITESPACE.sub(" ", line)
        if line := line.strip(" "):
            self._write([line])
        return bool(line)

    def _add_block(self, block: Element) -> None:
        needs_blank_line = block.tag in _BLANK_LINE_TAGS and not (
            self._is_in_list and block.tag in LIST_TAGS
        )
        self.end_line()
        self._wants_gap |= needs_blank_line
        if block.tag in PREFORMATTED_TAGS:
            self._write(
                "".join(_iter_preformatted_text(block))
                .lstrip("\n")
                .rstrip()
                .splitlines()
            )
        elif block.tag == "table":
            self._write(_render_table(block))
        elif block.tag == "li":
            self._add_item(block)
        elif block.tag in LIST_TAGS:
            outer_next_number = self._next_number
            self._next_number = (
                _parse_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            self.add(block.children)
            self._next_number = outer_next_number
        elif block.tag in ("blockquote", "dd"):
            self._write(_apply_hanging_indent("  ", _render_lines(block.children)))
        else:
            self.add(block.children)
        self.end_line()
        self._wants_gap |= needs_blank_line

    def _add_item(self, item: Element) -> None:
        marker = "- "
        if self._next_number is not None:
            number = _parse_int_attribute(item, "value", self._next_number)
            marker, self._next_number = f"{number}. ", number + 1
        self._write(
            _apply_hanging_indent(marker, _render_lines(item.children, is_in_list=True))
        )

    def _write(self, lines: list[str]) -> None:
        if lines:
            self.lines += ["", *lines] if self._wants_gap and self.lines else lines
            self._wants_gap = False


def _render_lines(
    nodes: Iterable[Element | str], is_in_list: bool = False
) -> list[str]:
    builder = _LineBuilder(is_in_list)
    builder.add(nodes)
    builder.end_line()
    return builder.lines


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _iter_preformatted_text(element: Element) -> Iterator[str]:
    for node in element.children:
        if isinstance(node, str):
            yield node
        else:
            yield from _iter_preformatted_text(node)
            if node.tag == "br" or node.tag in _LINE_BREAK_TAGS:
                yield "\n"


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_table(table: Element) -> list[str]:
    """Render a table's caption and other non-cell content, then its rows with aligned columns."""
    other_nodes: list[Element | str] = []
    rows = [
        list(_parts(row, CELL_TAGS, other_nodes))
        for row in _parts(table, {"tr"}, other_nodes)
    ]
    grid = [
        line
        for row in _layout_table_cells(rows)
        for line in zip_longest(*row, fillvalue="")
    ]
    widths: dict[int, int] = {}
    for line in grid:
        for column, cell in enumerate(line):
            if widths.setdefault(column, 0) < len(cell) <= MAX_COLUMN_WIDTH:
                widths[column] = len(cell)
    padded = (
        [cell.ljust(widths[column]) for column, cell in enumerate(line)]
        for line in grid
    )
    return _render_lines(other_nodes) + [
        _COLUMN_GAP.join(filter(None, line)).rstrip(" ") for line in padded
    ]


def _parts(
    parent: Element, tags: set[str], other_nodes: list[Element | str]
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, appending everything else to ``other_nodes``."""
    for node in parent.children:
        if isinstance(node, Element) and node.tag in tags:
            yield node
        elif isinstance(node, Element) and node.tag in ROW_GROUP_TAGS:
            yield from _parts(node, tags, other_nodes)
        else:
            other_nodes.append(node)


def _layout_table_cells(rows: list[list[Element]]) -> Iterator[list[list[str]]]:
    """Yield each row's rendered lines by column, leaving slots covered by a spanning cell empty."""
    rowspan_ends: dict[int, int] = {}
    for row_index, cells in enumerate(rows):
        columns: list[list[str]] = []
        for cell in cells:
            while rowspan_ends.get(len(columns), 0) > row_index:
                columns.append([])
            colspan = min(max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN)
            rowspan = min(_parse_int_attribute(cell, "rowspan", 1), _MAX_SPAN)
            for column in range(len(columns), len(columns) + colspan):
                rowspan_ends[column] = row_index + rowspan
            columns += [_render_lines(cell.children), *[[]] * (colspan - 1)]
        yield columns
