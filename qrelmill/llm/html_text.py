"""Extracts the visible text of HTML pages, preserving their layout.

Paragraphs are separated by a blank line and other blocks by a line break. List items are indented and prefixed
with a bullet or number, and table cells are padded into aligned columns. No boilerplate removal is applied.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    TreeBuilder,
)
from qrelmill.llm.tables import read_corpus_table
from qrelmill.llm.words import slice_bounds

_PREFORMATTED_TAGS = ("listing", "pre", "textarea", "xmp")
_INDENTED_TAGS = ("blockquote", "dd")
_COLLAPSIBLE_SPACE = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")

_COLUMN_GAP = 2
# Wider cells shift only the rest of their own row, so that one long cell cannot add padding to every other row.
_MAX_ALIGNED_CELL_WIDTH = 80
_MAX_PADDING_WIDTH = 400
# Each list item, quote or table indents all of its lines, so the output would grow quadratically with nesting depth.
# Beyond this depth, items and quotes are not indented further, and only the innermost tables are padded.
_MAX_INDENT_DEPTH = 100

_RENDERED_PAGE_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add `title` and visible `text` columns, extracted from each page's full `html`.

    Malformed HTML is accepted. Null or empty HTML yields empty text, and a page without a title element gets
    a null title. Rows are processed without a shuffle, and duplicates are preserved.
    """

    @F.arrow_udf("title string, text string")
    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_bounds(batch):
                yield pa.array(
                    [render_page(html or "") for html in batch[start:stop].to_pylist()],
                    _RENDERED_PAGE_TYPE,
                )

    rendered_df = pages_df.drop("title", "text").select(
        F.struct("*").alias("row"), render_batches("html").alias("rendered")
    )
    return rendered_df.select("row.*", "rendered.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title and visible text."""
    pages_df = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id",
        "url",
        "title",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and rendered text of one page."""
    tree = TreeBuilder(html)
    return tree.title, "\n".join(_render_nodes(tree.root.children, 0))


@dataclass
class _Numbering:
    """Generates the item markers for one list. A `step` of 0 produces bullets."""

    step: int = 0
    next: int = 1

    @classmethod
    def of(cls, list_element: Element) -> "_Numbering":
        if list_element.tag != "ol":
            return cls()
        if "reversed" not in list_element.attributes:
            return cls(1, _parse_int_attribute(list_element, "start", 1))
        count = sum(
            isinstance(item, Element) and item.tag == "li"
            for item in list_element.children
        )
        return cls(-1, _parse_int_attribute(list_element, "start", count))

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return f"{number}. " if self.step else "- "


class _LineBuilder:
    """Accumulates output lines. Spacing is deferred until more text is added, so that adjacent margins collapse."""

    def __init__(self, depth: int):
        self.lines: list[str] = []
        self._shifts = depth
        self._owed_markers: list[str] = []
        self._line: list[str] = []
        self._owes_space = self._owes_blank_line = False

    def add(
        self,
        nodes: list[Element | str],
        numbering: _Numbering | None,
        preformatted: bool,
    ) -> None:
        stack = [self._walk(nodes, numbering, preformatted)]
        while stack:
            if child_walk := next(stack[-1], None):
                stack.append(child_walk)
            else:
                stack.pop()

    def end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self._end_line()
        self._owes_blank_line |= has_margin

    def _walk(
        self,
        nodes: list[Element | str],
        numbering: _Numbering | None,
        preformatted: bool,
    ) -> Iterator[Iterator]:
        """Render the nodes, yielding child traversals for the caller to run first. This avoids the recursion limit."""
        for node in nodes:
            if isinstance(node, str):
                self._add_verbatim(node) if preformatted else self._add_words(node)
            elif node.tag == "br":
                self._end_line()
            elif (
                node.tag in BLOCK_TAGS or node.tag in CELL_TAGS or node.tag == "option"
            ):
                has_margin = node.tag in PARAGRAPH_TAGS and not (
                    node.tag in LIST_TAGS and numbering
                )
                self.end_block(has_margin)
                yield from self._walk_block(
                    node, numbering, preformatted or node.tag in _PREFORMATTED_TAGS
                )
                self.end_block(has_margin)
            else:
                yield self._walk(
                    node.children,
                    numbering,
                    preformatted or node.tag in _PREFORMATTED_TAGS,
                )

    def _walk_block(
        self, block: Element, numbering: _Numbering | None, preformatted: bool
    ) -> Iterator[Iterator]:
        can_indent = self._shifts < _MAX_INDENT_DEPTH
        if block.tag == "table" and (can_indent or not block.holds_table):
            self._add_lines(_render_table(block, self._shifts + 1))
        elif block.tag == "table":
            yield self._walk(_flatten_table(block), None, False)
        elif can_indent and (block.tag == "li" or block.tag in _INDENTED_TAGS):
            marker = (
                (numbering or _Numbering()).marker(block) if block.tag == "li" else "  "
            )
            lines = _render_nodes(
                block.children, self._shifts + 1, numbering, preformatted
            )
            self._add_lines(
                [
                    line and (" " * len(marker) if i else marker) + line
                    for i, line in enumerate(lines)
                ]
            )
        elif block.tag == "li":
            self._owed_markers.append((numbering or _Numbering()).marker(block))
            yield self._walk(block.children, numbering, preformatted)
            self.end_block()
            del self._owed_markers[-1:]
        else:
            yield self._walk(
                block.children,
                _Numbering.of(block) if block.tag in LIST_TAGS else numbering,
                preformatted,
            )

    def _add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_SPACE.sub(" ", text)
        self._owes_space |= text[0] == " "
        self._add_piece(text.strip(" "))
        self._owes_space |= text[-1] == " "

    def _add_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self._end_line()
            self._add_piece(line)

    def _add_piece(self, fragment: str) -> None:
        if fragment:
            self._line += (
                (" ", fragment) if self._owes_space and self._line else (fragment,)
            )
            self._owes_space = False

    def _end_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(" \t"), []
        if line or self.lines:
            self._add_lines([line])

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._owes_blank_line and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            if self._owed_markers and lines[0]:
                markers, self._owed_markers = "".join(self._owed_markers), []
                indent = " " * min(len(markers), _MAX_PADDING_WIDTH)
                lines = [
                    markers + lines[0],
                    *(line and indent + line for line in lines[1:]),
                ]
            self.lines += lines
            self._owes_blank_line = False


@dataclass
class _Cell:
    column: int
    span: int
    lines: list[str]


def _render_nodes(
    nodes: list[Element | str],
    depth: int,
    numbering: _Numbering | None = None,
    preformatted: bool = False,
) -> list[str]:
    builder = _LineBuilder(depth)
    builder.add(nodes, numbering, preformatted)
    builder.end_block()
    while builder.lines and not builder.lines[-1]:
        builder.lines.pop()
    return builder.lines


def _render_table(table: Element, depth: int) -> list[str]:
    """Render the caption and any other non-cell content, followed by the rows."""
    non_cell_nodes: list[Element | str] = []
    rows = _place_cells(list(_iter_table_rows(table, non_cell_nodes)), depth)
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        required_width = (
            min(max(map(_width, cell.lines)), _MAX_ALIGNED_CELL_WIDTH) + _COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            required_width - sum(widths[cell.column : cell.column + cell.span]), 0
        )
    offsets = list(accumulate(widths, initial=0))
    return _render_nodes(non_cell_nodes, depth) + [
        line for row in rows for line in _render_row(row, offsets)
    ]


def _flatten_table(table: Element) -> list[Element | str]:
    """Return the table's non-cell content, followed by one block of space-separated cells per row."""
    non_cell_nodes: list[Element | str] = []
    rows = [
        [node for cell in row for node in (*cell.children, " ")]
        for row in _iter_table_rows(table, non_cell_nodes)
    ]
    return non_cell_nodes + [Element("div", children=row) for row in rows]


def _iter_table_rows(
    table: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells in order, appending any content outside a cell to `non_cell_nodes`."""
    stack = [(iter(table.children), [])]
    while stack:
        children, cells = stack[-1]
        for child in children:
            tag = child.tag if isinstance(child, Element) else None
            if tag in CELL_TAGS:
                cells.append(child)
            elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
                stack.append((iter(child.children), []))
                break
            else:
                non_cell_nodes.append(child)
        else:
            stack.pop()
            if cells:
                yield cells


def _place_cells(rows: list[list[Element]], depth: int) -> list[list[_Cell]]:
    """Return each row's non-empty cells, each assigned to the next column not occupied by a rowspan from above."""
    max_columns = max(map(len, rows), default=0)
    placed_rows, next_free_row = [], {}
    for row_idx, row in enumerate(rows):
        column, visible_cells = 0, []
        for cell in row:
            while column < max_columns and next_free_row.get(column, 0) > row_idx:
                column += 1
            colspan = max(
                min(_parse_int_attribute(cell, "colspan", 1), max_columns - column), 1
            )
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
                )
            if lines := _render_nodes(cell.children, depth):
                visible_cells.append(_Cell(column, colspan, lines))
            column += colspan
        placed_rows.append(visible_cells)
    return placed_rows


def _render_row(row: list[_Cell], offsets: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    fragments = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for i, line in enumerate(cell.lines):
            if line:
                padding = max(
                    min(offsets[cell.column] - line_widths[i], _MAX_PADDING_WIDTH),
                    _COLUMN_GAP if line_widths[i] else 0,
                )
                fragments[i] += (" " * padding, line)
                line_widths[i] += padding + _width(line)
    return ["".join(line) for line in fragments]


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    raw_value = element.attributes.get(attribute)
    return (
        int(match[0])
        if raw_value and (match := re.match(r"-?[0-9]{1,9}", raw_value.strip()))
        else default
    )
