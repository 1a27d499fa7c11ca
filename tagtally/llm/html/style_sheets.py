"""Conservatively detect elements hidden by a page's embedded style sheets.

Only unconditional rules with a simple selector can hide an element: a tag, a class, an id, or a tag
with a class or id. An element stays visible if another rule might show it, so ambiguous text is
kept. This avoids resolving the CSS cascade and takes one set lookup per selector that could match
the element.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\([^)]*+\)?")
_BRACE = re.compile(r"([{}])")
_DISPLAY = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([a-z-]+)", re.IGNORECASE)
_PLAIN_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_NAME = re.compile(r"[.#]?[\w-]+")


class StyleSheets:
    """An index of the selectors in ``display`` rules that hide or show elements."""

    def __init__(self, sheets: Iterable[str]):
        self.hiding: set[str] = set()
        self._showing: set[str] = set()
        for sheet in sheets:
            for selector, is_visible, is_nested in _display_rules(sheet):
                self._add(selector, is_visible, is_nested)

    def hides(self, tag: str, attributes: Mapping[str, str]) -> bool:
        qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
        qualifiers += [f"#{name}" for name in attributes.get("id", "").split()]
        selectors = {tag, *qualifiers, *(tag + qualifier for qualifier in qualifiers)}
        return not selectors.isdisjoint(self.hiding) and selectors.isdisjoint(
            self._showing
        )

    def _add(self, selector: str, is_visible: bool, is_nested: bool) -> None:
        simple_match = _PLAIN_SELECTOR.fullmatch(selector)
        if is_visible and simple_match and not simple_match[2]:
            # A type selector has lower specificity than any class or id selector.
            self.hiding.discard(selector.lower())
        elif is_visible:
            names = _NAME.findall(selector)
            self._showing.update(
                name if name[0] in ".#" else name.lower() for name in names
            )
        elif simple_match and not is_nested:
            self.hiding.add(simple_match[1].lower() + (simple_match[2] or ""))


def _display_rules(sheet: str) -> Iterator[tuple[str, bool, bool]]:
    """Yield ``(selector, is_visible, is_nested)`` for each selector whose rule sets ``display``."""
    *parts, _ = _BRACE.split(_COMMENT_OR_STRING.sub("", sheet) + "}")
    open_rules: list[tuple[str, list[str]]] = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if open_rules:
            open_rules[-1][1].extend(_DISPLAY.findall(text))
        if brace == "{":
            open_rules.append((text.rpartition(";")[2], []))
        elif open_rules:
            selectors, display_values = open_rules.pop()
            if display_values:
                is_visible = display_values[-1].lower() != "none"
                for selector in _ARGUMENTS.sub("()", selectors).split(","):
                    yield selector.strip(), is_visible, bool(open_rules)
