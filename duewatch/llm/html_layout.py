"""Render an HTML element tree as plain text, preserving its visible content and layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

from duewatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    tag_set,
)

# Tags that default browser style sheets hide, render preformatted, or give a vertical margin.
HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("option textarea")
BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")
UNLABELLED_INPUT_TYPES = tag_set(
    "checkbox color file hidden image password radio range"
)

BULLET, INDENT, COLUMN_GAP = "- ", "  ", 2
# Wider cells overflow their column, so a single long cell cannot add padding to every row.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 1000

COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
INTEGER_PATTERN = re.compile(r"\s*([-+]?[0-9]{1,9})")

Style = dict[str, str]


def render_visible_text(root: Element) -> str:
    """Render a page as text, with blocks on separate lines, list markers and aligned tables."""
    buffer = _LineBuffer()
    _LayoutRenderer(_collect_style_rules(root)).content(root, buffer, _LayoutContext())
    return "\n".join(buffer.finish())


@dataclass(frozen=True)
class _LayoutContext:
    """Inherited layout state. ``numbers`` holds the counter of the enclosing ordered list."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: list[int] | None = None


class _TableCell(NamedTuple):
    first_column: int
    next_column: int
    lines: list[str]


class _LineBuffer:
    """Accumulates output lines, collapsing whitespace and margins as a browser does."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._words: list[str] = []
        self._space = self._margin = False

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._append(line)
                self.end_line()
            self._append(remainder)
        elif text := COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text):
            self._space |= text[0] == " "
            self._append(text.strip(" "))
            self._space = text[-1] == " "

    def end_line(self) -> None:
        self.add_lines(
            ["".join(self._words).replace("\xa0", " ").replace("\xad", "").rstrip()]
        )
        self._words, self._space = [], False

    def part(self, margin: bool = False) -> None:
        """Start a new line, preceded by a blank line if ``margin`` is set."""
        if self._words:
            self.end_line()
        self._margin |= margin

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            if self._margin and line and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or self._lines:
                self._lines.append(line)
                self._margin = False

    def finish(self) -> list[str]:
        self.part()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _append(self, text: str) -> None:
        if text:
            self._words.append(" " + text if self._space and self._words else text)
            self._space = False


@dataclass(frozen=True)
class _LayoutRenderer:
    rules: dict[str, Style]

    def content(
        self, element: Element, buffer: _LineBuffer, context: _LayoutContext
    ) -> None:
        for child in _get_visible_children(element):
            if isinstance(child, Element):
                self._element(child, buffer, context)
            elif context.visible:
                buffer.write(child, context.preformatted)

    def _element(
        self, element: Element, buffer: _LineBuffer, parent_context: _LayoutContext
    ) -> None:
        tag = element.tag
        display, context = self._resolve(element, parent_context)
        if display == "none":
            return
        if tag == "br":
            buffer.end_line()
        elif tag != "table" and display not in BLOCK_DISPLAYS:
            self.content(element, buffer, context)
        else:
            has_margin = tag in MARGIN_TAGS and not (
                tag in LIST_TAGS and parent_context.in_list
            )
            buffer.part(has_margin)
            if tag == "table":
                buffer.add_lines(self._table(element, context))
            elif tag in ("blockquote", "dd", "li"):
                prefix = _next_list_marker(element, context) if tag == "li" else INDENT
                buffer.add_lines(
                    _apply_hanging_indent(prefix, self._lines(element, context))
                )
            elif tag in LIST_TAGS:
                list_context = replace(
                    context, in_list=True, numbers=_init_list_counter(element)
                )
                self.content(element, buffer, list_context)
            else:
                self.content(element, buffer, context)
            buffer.part(has_margin)

    def _resolve(
        self, element: Element, context: _LayoutContext
    ) -> tuple[str, _LayoutContext]:
        """Return an element's ``display`` and child context, applying rules in increasing precedence."""
        tag, attributes = element.tag, element.attributes
        if tag in HIDDEN_TAGS:
            return "none", context
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {
            "display": (
                "none"
                if is_hidden
                else "block" if tag in LINE_BREAKING_TAGS else "inline"
            )
        }
        if tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        class_selectors = ("." + name for name in attributes.get("class", "").split())
        selectors = (
            ["", *class_selectors, "#" + attributes.get("id", "")]
            if attributes
            else [""]
        )
        for selector in selectors:
            style |= self.rules.get(selector, {}) | self.rules.get(tag + selector, {})
        style |= _parse_css_declarations(attributes.get("style", ""))

        if style.get("visibility") in ("collapse", "hidden", "visible"):
            context = replace(context, visible=style["visibility"] == "visible")
        if "white-space" in style:
            context = replace(
                context, preformatted=style["white-space"].startswith("pre")
            )
        return style["display"], context

    def _shown(
        self, parent: Element, tags: frozenset[str], parent_context: _LayoutContext
    ) -> Iterator[tuple[Element, _LayoutContext]]:
        for element in parent.elements(tags):
            display, context = self._resolve(element, parent_context)
            if display != "none":
                yield element, context

    def _lines(self, element: Element, context: _LayoutContext) -> list[str]:
        buffer = _LineBuffer()
        self.content(element, buffer, context)
        return buffer.finish()

    def _table(self, table: Element, context: _LayoutContext) -> list[str]:
        rows: list[list[_TableCell]] = []
        for group, group_context in self._shown(table, ROW_GROUP_TAGS, context):
            rowspan_ends: dict[int, int] = {}
            for row, row_context in self._shown(group, tag_set("tr"), group_context):
                cells, column = [], 0
                for cell, cell_context in self._shown(row, CELL_TAGS, row_context):
                    first_column = next(
                        i for i in count(column) if rowspan_ends.get(i, 0) <= len(rows)
                    )
                    column = first_column + min(
                        max(_parse_int_attribute(cell, "colspan", 1), 1),
                        MAX_COLUMN_SPAN,
                    )
                    if (
                        rowspan := _parse_int_attribute(cell, "rowspan", 1)
                        or len(group.children)
                    ) > 1:
                        rowspan_ends |= dict.fromkeys(
                            range(first_column, column), len(rows) + rowspan
                        )
                    cells.append(
                        _TableCell(
                            first_column, column, self._lines(cell, cell_context)
                        )
                    )
                rows.append([cell for cell in cells if cell.lines])
        captions = self._shown(table, tag_set("caption"), context)
        return [
            line for caption in captions for line in self._lines(*caption)
        ] + _align_columns(rows)


def _align_columns(rows: list[list[_TableCell]]) -> list[str]:
    """Format rows as aligned lines, starting each column after the widest preceding cell."""
    cells = [cell for row in rows for cell in row]
    cells_by_end_column: dict[int, list[_TableCell]] = {
        cell.first_column: [] for cell in cells
    }
    for cell in cells:
        cells_by_end_column.setdefault(cell.next_column, []).append(cell)
    column_offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, column_offsets[cell.first_column] + width + COLUMN_GAP)
        column_offsets[column] = offset

    lines = []
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for line_idx, line in enumerate(cell.lines):
                min_padding = COLUMN_GAP if line_widths[line_idx] else 0
                padding = max(
                    column_offsets[cell.first_column] - line_widths[line_idx],
                    min_padding,
                )
                line_parts[line_idx].append(" " * padding + line)
                line_widths[line_idx] += padding + _display_width(line)
        lines += ["".join(line).rstrip() for line in line_parts]
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "FW")
        for character in base_characters
    )


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return the content to render, special-casing closed details, inputs and preformatted text."""
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        return list(element.elements({"summary"}))[:1]
    if (
        tag == "input"
        and attributes.get("type", "").lower() not in UNLABELLED_INPUT_TYPES
    ):
        return [f" {attributes.get('value', '')} "]
    if tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _init_list_counter(list_element: Element) -> list[int] | None:
    """Return ``[next number, step]`` for an ordered list, or None for any other list."""
    if list_element.tag != "ol":
        return None
    if "reversed" in list_element.attributes:
        return [
            _parse_int_attribute(
                list_element, "start", len(list(list_element.elements({"li"})))
            ),
            -1,
        ]
    return [_parse_int_attribute(list_element, "start", 1), 1]


def _next_list_marker(item: Element, context: _LayoutContext) -> str:
    if context.numbers is None:
        return BULLET
    number = _parse_int_attribute(item, "value", context.numbers[0])
    context.numbers[0] = number + context.numbers[1]
    return f"{number}. "


def _apply_hanging_indent(prefix: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(prefix) if i else prefix) + line
        for i, line in enumerate(lines)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _parse_css_declarations(css: str) -> Style:
    declarations = (
        part.lower().partition(":") for part in css.split(";") if ":" in part
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _collect_style_rules(root: Element) -> dict[str, Style]:
    """Collect the unconditional rules from the page's embedded style sheets, keyed by selector."""
    rules: dict[str, Style] = {}
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag not in HIDDEN_TAGS:
            stack += reversed(list(element.elements()))
        elif element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            parts = re.split(
                "([{}])", CSS_COMMENT_PATTERN.sub("", "".join(element.children))
            )
            depth, selectors = 0, ""
            for text, brace in zip(parts[::2], parts[1::2]):
                if brace == "{" and not depth:
                    selectors = text.rpartition(";")[2]
                elif brace == "}" and depth == 1 and "@" not in selectors:
                    declarations = _parse_css_declarations(text)
                    for selector in filter(None, map(str.strip, selectors.split(","))):
                        rules.setdefault(selector, {}).update(declarations)
                depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules
