"""Render an element tree as plain text with block spacing, lists and aligned tables."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from tagtally.llm.html.tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    SECTIONS,
    SPACED_BLOCKS,
    Element,
)

BULLET = "- "
INDENT = "  "
COLUMN_GAP = 2

_NEW_LINE, _BLANK_LINE = 1, 2
_COLLAPSIBLE = re.compile(r"  +")
_SHORT_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_WORD = re.compile(r" *+[^ ]+")

# A generator that yields subtasks, each completed before it resumes. See ``_run_trampoline``.
_Work = Iterator["_Work"]


class Spacing(NamedTuple):
    """Limits on the whitespace added by layout. None of them drops, splits or joins words.

    A cell with other cells to its right wraps at ``column_width``. Padding between cells is capped
    at ``widest_gap``. Beyond ``deepest_nesting`` levels of list items, quotes and cells, items are
    not indented further and each cell starts a new line. Without these limits, the output could
    grow quadratically with the page size.
    """

    column_width: int = 80
    widest_gap: int = 1000
    deepest_nesting: int = 32


class _Context(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    spacing: Spacing
    nesting: int = 0
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    # In an ordered list, a mutable counter shared by its items that holds the next number.
    numbering: list[int] | None = None

    def nested(self) -> "_Context":
        return self._replace(nesting=self.nesting + 1)

    def styled(self, element: Element) -> "_Context":
        context = (
            self._replace(preformatted=True) if element.tag in PREFORMATTED else self
        )
        if (visibility := element.style.get("visibility")) in (
            "visible",
            "hidden",
            "collapse",
        ):
            context = context._replace(visible=visibility == "visible")
        if white_space := element.style.get("white-space"):
            context = context._replace(
                preformatted=white_space.startswith(("pre", "break"))
            )
        return context


def render(root: Element, spacing: Spacing = Spacing()) -> str:
    flow = _TextFlow()
    _run_trampoline(flow.add_nodes(root.children, _Context(spacing)))
    return "\n".join(flow.finish())


def _run_trampoline(task: _Work) -> None:
    """Run nested generators on an explicit stack so deep pages can't hit the recursion limit."""
    stack = [task]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)


class _TextFlow:
    """Line buffer for one box. Collapsing margins and markers are deferred until text follows."""

    def __init__(self):
        self.lines: list[str] = []
        self._open_line: list[str] = []
        self._owed = 0
        self._markers: list[str] = []

    def finish(self) -> list[str]:
        self.separate(_NEW_LINE)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def separate(self, margin: int) -> None:
        if self._open_line:
            line = "".join(self._open_line).replace("\xa0", " ").rstrip()
            self._open_line.clear()
            self._add_lines([line] if line else [])
        self._owed = max(self._owed, margin)

    def add_nodes(self, nodes: list[Element | str], context: _Context) -> _Work:
        for node in nodes:
            if isinstance(node, Element):
                yield self._add_element(node, context.styled(node))
            elif context.visible:
                self._add_text(node.replace("\xad", ""), context.preformatted)
            elif node:
                self._add_text(" ", preformatted=False)

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._owed == _BLANK_LINE and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            if self._markers and lines[0]:
                lines[0] = "".join([*self._markers, lines[0]])
                self._markers.clear()
            self.lines += lines
            self._owed = 0

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._open_line.append(line)
                self._break_line()
        else:
            text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            text = _COLLAPSIBLE.sub(" ", text) if "  " in text else text
            if not self._open_line or self._open_line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._open_line.append(text)

    def _break_line(self) -> None:
        n_lines = len(self.lines)
        self.separate(_NEW_LINE)
        if n_lines and len(self.lines) == n_lines:
            self._add_lines([""])

    def _add_element(self, element: Element, context: _Context) -> _Work:
        tag = element.tag
        margin = _margin(element, context)
        if tag == "br":
            self._break_line()
            return
        if not margin:
            yield from self.add_nodes(element.children, context)
            return
        self.separate(margin)
        can_nest = context.nesting < context.spacing.deepest_nesting
        if tag in LISTS:
            numbering = (
                [_parse_int_attribute(element, "start", 1)] if tag == "ol" else None
            )
            list_context = context._replace(in_list=True, numbering=numbering)
            yield from self.add_nodes(element.children, list_context)
        elif tag in ("li", "dd", "blockquote") and can_nest:
            marker = _list_marker(element, context) if tag == "li" else INDENT
            box = _TextFlow()
            yield from box.add_nodes(element.children, context.nested())
            self._add_lines(_apply_hanging_indent(marker, box.finish()))
        elif tag == "li":
            self._markers.append(_list_marker(element, context))
            yield from self.add_nodes(element.children, context)
            self.separate(margin)
            del self._markers[-1:]
        elif tag == "table" and can_nest:
            yield from self._add_table(element, context)
        else:
            yield from self.add_nodes(element.children, context)
        self.separate(margin)

    def _add_table(self, table: Element, context: _Context) -> _Work:
        """Render a table, placing captions and any other content outside cells above the rows."""
        row_groups: dict[str, list[list[list[_Cell]]]] = {
            "thead": [],
            "tbody": [[]],
            "tfoot": [],
        }

        def collect_rows(
            parent: Element, context: _Context, rows: list[list[_Cell]]
        ) -> _Work:
            for node in parent.children:
                tag = node.tag if isinstance(node, Element) else None
                if tag in SECTIONS and parent is table:
                    row_groups[tag] += [[], []]
                    yield collect_rows(node, context.styled(node), row_groups[tag][-2])
                    rows = row_groups["tbody"][-1]
                elif tag == "tr" and parent.tag != "tr":
                    rows.append([])
                    yield collect_rows(node, context.styled(node), rows)
                elif tag in CELLS and parent.tag == "tr":
                    box = _TextFlow()
                    yield box.add_nodes(node.children, context.styled(node).nested())
                    spans = (
                        max(_parse_int_attribute(node, span, 1), 1)
                        for span in ("colspan", "rowspan")
                    )
                    rows[-1].append(_Cell(box.finish(), *spans))
                else:
                    yield self.add_nodes([node], context)

        yield collect_rows(table, context, row_groups["tbody"][-1])
        self.separate(_NEW_LINE)
        placed_rows = [
            row
            for groups in row_groups.values()
            for rows in groups
            for row in _place_cells(rows)
        ]
        wrapped_rows = [
            _wrap_cells(row, context.spacing.column_width) for row in placed_rows
        ]
        self._add_lines(list(_align_rows(wrapped_rows, context.spacing)))


def _margin(element: Element, context: _Context) -> int:
    """Return the element's vertical margin, or 0 if it is inline."""
    display = element.style.get("display", "")
    if display.startswith("inline") and element.tag != "table":
        return 0
    if element.tag in SPACED_BLOCKS and not (context.in_list and element.tag in LISTS):
        return _BLANK_LINE
    return (
        _NEW_LINE
        if element.tag in BLOCKS or display in ("block", "flex", "grid")
        else 0
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _SHORT_NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_marker(item: Element, context: _Context) -> str:
    if context.numbering is None:
        return BULLET
    number = _parse_int_attribute(item, "value", context.numbering[0])
    context.numbering[0] = number + 1
    return f"{number}. "


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [line and (indent if i else marker) + line for i, line in enumerate(lines)]


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int
    column: int = 0


def _place_cells(rows: list[list[_Cell]]) -> Iterator[list[_Cell]]:
    """Assign each cell a start column, skipping columns occupied by rowspans from earlier rows.

    Occupied columns are stored as the sorted edges of merged intervals, so any number of them can
    be skipped in one step. A colspan is truncated at the next occupied column.
    """
    edges: list[int] = []
    expiring_edges: defaultdict[int, list[int]] = defaultdict(list)

    def toggle_edges(columns: list[int]) -> None:
        for edge in columns:
            index = bisect_left(edges, edge)
            if edges[index : index + 1] == [edge]:
                del edges[index]
            else:
                edges.insert(index, edge)

    for row_index, cells in enumerate(rows):
        toggle_edges(expiring_edges.pop(row_index, []))
        column, placed_cells = 0, []
        for cell in cells:
            if (index := bisect_right(edges, column)) % 2:
                column, index = edges[index], index + 1
            end = min([column + cell.columns, *edges[index : index + 1]])
            placed_cells.append(cell._replace(column=column, columns=end - column))
            if cell.rows > 1:
                toggle_edges([column, end])
                expiring_edges[row_index + cell.rows] += [column, end]
            column = end
        yield placed_cells


def _wrap_cells(cells: list[_Cell], width: int) -> list[_Cell]:
    """Wrap cells to ``width``, except the last non-empty cell, which can't overlap another."""
    last_column = max((cell.column for cell in cells if cell.lines), default=0)
    return [
        (
            cell._replace(
                lines=[part for line in cell.lines for part in _wrap(line, width)]
            )
            if cell.column < last_column
            else cell
        )
        for cell in cells
    ]


def _wrap(line: str, width: int) -> list[str]:
    if _display_width(line) <= width:
        return [line]
    parts, current_width = [""], 0
    for word in _WORD.findall(line):
        if current_width and current_width + _display_width(word) > width:
            parts.append("")
            word, current_width = word.lstrip(" "), 0
        parts[-1] += word
        current_width += _display_width(word)
    return parts


def _align_rows(rows: list[list[_Cell]], spacing: Spacing) -> Iterator[str]:
    """Yield aligned table lines, offsetting each column past all cells that end before it.

    If a word overflows its column, the rest of the row continues on the next line.
    """
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cells in rows:
        for cell in cells:
            cells_by_end_column.setdefault(cell.column + cell.columns, []).append(cell)
    offsets, offset = {0: 0}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            if cell.lines:
                width = min(max(map(_display_width, cell.lines)), spacing.column_width)
                offset = max(offset, offsets[cell.column] + width + COLUMN_GAP)
        offsets[column] = offset

    for cells in rows:
        line_index = 0
        while cells := [cell for cell in cells if line_index < len(cell.lines)]:
            parts, width = [], 0
            for cell in cells:
                if text := cell.lines[line_index]:
                    if parts and width + COLUMN_GAP > offsets[cell.column]:
                        yield "".join(parts)
                        parts, width = [], 0
                    padding = min(
                        offsets[cell.column] - width,
                        max(spacing.widest_gap, COLUMN_GAP),
                    )
                    parts += [" " * padding, text]
                    width += padding + _display_width(text)
            yield "".join(parts)
            line_index += 1


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in ("W", "F") else 1
        for c in text
    )
