"""Parse arbitrary HTML into an element tree, including the tags that browsers imply.

Implements the WHATWG parsing rules that determine text placement and visibility. Parsing runs in
linear time, supports any nesting depth, and never fails on malformed input.
Formatting elements closed by a block are not reopened after it, which at worst exposes text that a
browser would hide.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

from tagtally.llm.html.style_sheets import StyleSheets


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
SECTIONS = _tag_set("thead tbody tfoot")
CELLS = _tag_set("td th")
# SPACED_BLOCKS have a margin, rendered as a blank line. BLOCKS are all elements that start a line.
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("blockquote dl figure hr p table")
)
BLOCKS = (
    SPACED_BLOCKS
    | SECTIONS
    | CELLS
    | _tag_set(
        """address article aside caption center dd details dialog div dt fieldset figcaption footer
    form header hgroup legend li main nav optgroup option search section summary tr"""
    )
)

_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED = _RAW_TEXT - PREFORMATTED | _tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
# Unlike other inline elements, these close at their end tag even if a nested block is still open.
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
# These only wrap content, and are implied when omitted.
_STRUCTURAL = _tag_set("body colgroup head html")
_TABLE_PARTS = SECTIONS | CELLS | _tag_set("caption tr")
_ENDS_PARAGRAPH = BLOCKS - _tag_set("legend optgroup option textarea")

# Scope boundaries: a tag inside one of these cannot close an element outside it.
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("caption object")
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_ITEM_SCOPE = _SCOPE | LISTS

# Maps a start tag to the tags it implicitly closes (besides a paragraph) and their scope.
_IMPLIED_ENDS = {
    "li": (["li"], _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], _SCOPE | {"dl"})),
    **dict.fromkeys(["option", "optgroup"], (["option"], _SCOPE)),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], _SCOPE | {"ruby"})),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_LONG_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


class Element:
    """An HTML element with its attributes, text-related inline styles, and children.

    ``ends_early`` marks a misnested formatting element whose end tag is inside a descendant.
    ``holds_an_end`` marks every element that encloses such an end tag.
    """

    __slots__ = ("tag", "attributes", "style", "children", "ends_early", "holds_an_end")

    def __init__(self, tag: str, attribute_text: str = ""):
        self.tag = tag
        self.attributes: dict[str, str] = {}
        self.style: dict[str, str] = {}
        self.children: list[Element | str] = []
        self.ends_early = self.holds_an_end = False
        if attribute_text:
            for name, *values in _ATTRIBUTE.findall(attribute_text):
                self.attributes.setdefault(name.lower(), "".join(values))
            self.style = dict(
                _DECLARATION.findall(self.attributes.get("style", "").lower())
            )

    @property
    def is_displayed(self) -> bool:
        return not (
            self.tag in _NON_RENDERED
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or (self.tag == "dialog" and "open" not in self.attributes)
        )


class _EndMarker(NamedTuple):
    """Marks the position in the tree where an element stops hiding or styling its content."""

    element: Element


def parse(html: str) -> tuple[Element, str | None]:
    """Return the tree of displayed content and the page title, or None if there is no title."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder = _TreeBuilder()
    title = None
    sheets = []
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        closing_slash, tag, attribute_text = markup.groups()
        if tag is None or (tag := tag.lower()) in _STRUCTURAL:
            continue
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, attribute_text) and tag in _RAW_TEXT:
            end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                html, position
            )
            content = html[position : end_tag.start()]
            position = end_tag.start()
            if tag == "title" and title is None and not builder.is_open("svg"):
                title = " ".join(_decode_entities(content).split())
            elif tag == "style" and not builder.is_open("template"):
                sheets.append(
                    _wrap_in_media_query(content, Element(tag, attribute_text))
                )
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
    builder.add_text(_decode_entities(html[position:]))
    root = builder.finish()
    styles = StyleSheets(sheets)
    if styles.hiding or root.holds_an_end:
        _finalize_tree(root, styles)
    return root, title


def _wrap_in_media_query(sheet: str, style_element: Element) -> str:
    media = style_element.attributes.get("media", "").strip().lower()
    return sheet if media in ("", "all", "screen") else f"@media {media} {{{sheet}}}"


def _finalize_tree(root: Element, styles: StyleSheets) -> None:
    """Remove content hidden by style sheets, and apply misnested formatting only up to its end tag.

    The latter displays the same content as the WHATWG adoption agency algorithm, without
    reparenting blocks for each tag.
    """
    hiding_elements: set[Element] = set()
    active_styles: dict[Element, dict[str, str]] = {}
    stack = [(Element("body"), root)]
    while stack:
        parent, node = stack.pop()
        if isinstance(node, _EndMarker):
            hiding_elements.discard(node.element)
            active_styles.pop(node.element, None)
            continue
        is_element = isinstance(node, Element)
        is_hidden = is_element and _is_hidden(node, styles)
        if is_element and node.holds_an_end:
            if is_hidden:
                hiding_elements.add(node)
                node.children.append(_EndMarker(node))
                node.tag, node.style = "span", {}
            elif node.ends_early and node.style:
                active_styles[node], node.style = node.style | {"display": "inline"}, {}
        elif is_hidden or hiding_elements:
            continue
        elif active_styles and parent.holds_an_end:
            parent.children.append(parent := Element("span"))
            parent.style = next(reversed(active_styles.values()))
        parent.children.append(node)
        if is_element:
            stack += [(node, child) for child in reversed(node.children)]
            node.children = []


def _is_hidden(element: Element, styles: StyleSheets) -> bool:
    """Return whether the element is hidden. Inline styles override style sheets."""
    hidden_by_css = "display" not in element.style and styles.hides(
        element.tag, element.attributes
    )
    return hidden_by_css or not element.is_displayed


def _decode_entities(text: str) -> str:
    """Decode character references, truncating numeric ones to stay within Python's digit limit."""
    if "&#" in text:
        text = _LONG_REFERENCE.sub(r"&#0\1", text)
    return unescape(text)


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexed by tag to avoid linear searches."""

    def __init__(self):
        self._stack = [Element("body")]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def finish(self) -> Element:
        self._pop_to(1)
        return self._stack[0]

    def is_open(self, tag: str) -> bool:
        return bool(self._depths[tag])

    def add_text(self, text: str) -> None:
        self._stack[-1].children.append(text)

    def start(self, tag: str, attribute_text: str) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in _TABLE_PARTS:
            if not self.is_open("table"):
                return False
            self._prepare_table_for(tag)
        elif tag in _ENDS_PARAGRAPH:
            self._close(["p"], _PARAGRAPH_SCOPE)
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        elif tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._pop_to(len(self._stack) - 1)
        elif tag == "a":
            self.end("a")
        self._push(Element(tag, attribute_text))
        self_closing = attribute_text.endswith("/") and self._innermost(["svg", "math"])
        if tag in _VOID or self_closing:
            self._pop_to(len(self._stack) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if self._stack[-1].tag == tag:
            self._pop_to(len(self._stack) - 1)
        elif tag in ("br", "p"):
            if not self._close([tag], _PARAGRAPH_SCOPE):
                self._stack[-1].children.append(Element(tag))
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close([tag], () if tag == "template" else _TABLE_SCOPE)
        elif (
            tag in BLOCKS
            or tag in _NON_RENDERED
            or tag in ("button", "object", "select")
        ):
            scope = _ITEM_SCOPE if tag == "li" else _SCOPE
            self._close(HEADINGS if tag in HEADINGS else [tag], scope)
        elif (depth := self._innermost([tag])) > self._block_depths[-1]:
            self._pop_to(depth)
        elif tag in _FORMATTING and depth > self._innermost(_SCOPE):
            self._pop_to(self._block_depths[-1] + 1)
            self._depths[tag].pop()
            self._stack[depth].ends_early = self._stack[-1].holds_an_end = True
            self._stack[-1].children.append(_EndMarker(self._stack[depth]))

    def _prepare_table_for(self, tag: str) -> None:
        """Close open elements inside the table part's parent, and open a row if a cell needs one."""
        parent_tags = _TABLE_SCOPE
        if tag == "tr" or tag in CELLS:
            parent_tags = parent_tags | SECTIONS | ({"tr"} - {tag})
        self._pop_to(self._innermost(parent_tags) + 1)
        if tag in CELLS and self._stack[-1].tag != "tr":
            self._push(Element("tr"))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth >= self._innermost(scope)
        if in_scope:
            self._pop_to(depth)
        return in_scope

    def _push(self, element: Element) -> None:
        depth = len(self._stack)
        self._stack[-1].children.append(element)
        self._stack.append(element)
        self._depths[element.tag].append(depth)
        if element.tag in BLOCKS:
            self._block_depths.append(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].ends_early:
            element = self._stack.pop()
            if not element.ends_early:
                self._depths[element.tag].pop()
            if element.tag in BLOCKS:
                self._block_depths.pop()
            if element.holds_an_end:
                self._stack[-1].holds_an_end = True
            elif not element.is_displayed:
                self._stack[-1].children.pop()
