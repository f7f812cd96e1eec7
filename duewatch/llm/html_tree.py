"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a space-separated string."""
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li listing main nav p pre search section summary"
    " table xmp"
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
# Skipped during parsing: these tags have no text of their own and do not affect layout.
TRANSPARENT_TAGS = tag_set("colgroup head html")

# Scope boundaries that limit how far up the stack an explicit or implied end tag can match.
SCOPE_TAGS = CELL_TAGS | tag_set("button caption object table template")
TABLE_SCOPE_TAGS = tag_set("table template")
LIST_ITEM_SCOPE_TAGS = (BLOCK_TAGS | SCOPE_TAGS) - tag_set("address div p")
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS | SCOPE_TAGS),
    "li": ({"li"}, LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, BLOCK_TAGS | SCOPE_TAGS),
    "tr": (tag_set("caption tr"), TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), BLOCK_TAGS | SCOPE_TAGS)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS | SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (ROW_GROUP_TAGS | {"caption"}, TABLE_SCOPE_TAGS)
    ),
}
# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 200

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Numeric character references this long are invalid and can exceed Python's int parsing limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and children (text nodes and nested elements)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def elements(self, tags: Collection[str] | None = None) -> Iterator[Element]:
        """Iterate over child elements, optionally filtered by tag name."""
        child_elements = (
            child for child in self.children if isinstance(child, Element)
        )
        return (child for child in child_elements if tags is None or child.tag in tags)


def parse_html(page: str) -> Element:
    """Parse possibly malformed HTML into an element tree, dropping comments and declarations."""
    open_elements, position = _OpenElementStack(), 0
    while match := MARKUP_PATTERN.search(page, position):
        open_elements.add_text(_unescape(page[position : match.start()]))
        position = match.end()
        tag = (match["name"] or "").lower()
        if not tag or tag in TRANSPARENT_TAGS:
            continue
        if match["end"]:
            open_elements.end(tag)
            continue
        attribute_matches = reversed(ATTRIBUTE_PATTERN.findall(match["attributes"]))
        attributes = {
            name.lower(): _unescape("".join(value))
            for name, *value in attribute_matches
        }
        element = open_elements.start(
            Element(tag, attributes), match["attributes"].endswith("/")
        )
        if tag in RAW_TEXT_TAGS:
            content = page[
                position : RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            ]
            element.children.append(
                _unescape(content) if tag in ("textarea", "title") else content
            )
            position += len(content)
    open_elements.add_text(_unescape(page[position:]))
    return open_elements.stack[0]


def _unescape(text: str) -> str:
    return (
        html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self) -> None:
        self.stack = [Element("html")]

    def add_text(self, text: str) -> None:
        if text and not (self.stack[-1].tag in TABLE_STRUCTURE_TAGS and text.isspace()):
            self._insert(text)

    def start(self, element: Element, self_closing: bool = False) -> Element:
        tag = element.tag
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in TABLE_PART_TAGS and self._find({"table"}, TABLE_SCOPE_TAGS):
            del self.stack[self._find(TABLE_STRUCTURE_TAGS, ()) + 1 :]
            if tag in CELL_TAGS and self.stack[-1].tag != "tr":
                self.start(Element("tr"))
            elif tag == "tr" and self.stack[-1].tag == "table":
                self.start(Element("tbody"))
            self.stack[-1].children.append(element)
        else:
            del self.stack[MAX_DEPTH:]
            self._insert(element)
        is_self_closing_foreign = self_closing and (
            tag in ("math", "svg") or self._find(("math", "svg"), BLOCK_TAGS)
        )
        if not (tag in VOID_TAGS or tag in RAW_TEXT_TAGS or is_self_closing_foreign):
            self.stack.append(element)
        return element

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, SCOPE_TAGS)):
            self.start(Element(tag))
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, TABLE_SCOPE_TAGS)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS)
        elif tag != "body" and (depth := self._find({tag}, SCOPE_TAGS)):
            # A misnested inline end tag does not close the block elements opened inside it.
            self.stack[depth:] = [
                element for element in self.stack[depth:] if element.tag in BLOCK_TAGS
            ]

    def _insert(self, node: Element | str) -> None:
        """Append to the current element, moving non-cell content before its table (foster parenting)."""
        if self.stack[-1].tag in TABLE_STRUCTURE_TAGS and (
            depth := self._find({"table"}, TABLE_SCOPE_TAGS)
        ):
            while self.stack[depth - 1].tag in TABLE_STRUCTURE_TAGS:
                depth -= 1
            self.stack[depth - 1].children.insert(-1, node)
        else:
            self.stack[-1].children.append(node)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost match, or 0 if a scope boundary or the root comes first."""
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth].tag
            if tag in tags or tag in boundary_tags:
                return depth if tag in tags else 0
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            del self.stack[depth:]
