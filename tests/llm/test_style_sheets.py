"""Tests for removing text hidden by embedded style sheets. All pages are synthetic."""

import pytest

from tagtally.llm.html.layout import render
from tagtally.llm.html.tree import parse

BODY = "<p class='tab on'>a</p><p class=tab>b</p><div id=x>c <b>d</b></div>"


def render_visible_text(html: str) -> str:
    return "".join(render(parse(html)[0]).split())


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        (".tab { color: red; DISPLAY : None !important }", "cd"),
        ("@import 'x;y'; #x, P.on {display:none}", "b"),
        ("b{display:none", "abc"),
        (".TAB, div.tab {display:none}", "abcd"),
        ("/* p{display:none} */ b{content:'};p{display:none}'}", "abcd"),
        (".on{display:none} p{display:block}", "bcd"),
        ("p{display:none} p{display:block}", "abcd"),
        (".tab{display:none} body > .on{display:block}", "acd"),
        (".tab{display:none} @media (min-width: 1px) { .tab{display:flex} }", "abcd"),
        ("@media print { p{display:none} } b{display:none}", "abc"),
        ("p::after, nav p, i:not(a, p, u) {display:none}", "abcd"),
    ],
)
def test_removes_only_unambiguously_hidden_text(sheet, expected):
    assert render_visible_text(f"<style>{sheet}</style>{BODY}") == expected
    assert render_visible_text(f"{BODY}<style media=screen>{sheet}</style>") == expected


@pytest.mark.parametrize(
    "head",
    ["<style media=print>%s</style>", "<!-- <style>%s</style> -->"]
    + [
        f"<{tag}><style>%s</style></{tag}>"
        for tag in ("noscript", "template", "script")
    ],
)
def test_ignores_style_sheets_not_applied_on_screen(head):
    assert render_visible_text(head % "p{display:none}" + BODY) == "abcd"


def test_inline_style_overrides_style_sheets():
    assert (
        render_visible_text(
            "<style>p{display:none}</style><p style='display:block'>a<p>b"
        )
        == "a"
    )


@pytest.mark.parametrize(
    "junk", ["{", "}", "(", "/*", "'", " ", ".a,", "a{display:none}"]
)
def test_handles_large_malformed_style_sheets(junk):
    assert (
        render_visible_text(f"<style>{junk * 100_000}i{{display:none}}</style>{BODY}")
        == "abcd"
    )
