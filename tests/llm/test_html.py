"""Tests for extracting visible text from synthetic HTML pages."""

import re
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtally.llm.html.layout import Spacing, render
from tagtally.llm.html.tree import parse
from tagtally.llm.queries import page_texts

PAGES = {
    "inline": ("<p> One <b>bo</b>ld\n\t<i> word </i>.</p>", "One bold word ."),
    "blocks": (
        "<h1>A</h1><div>b</div><div><div>c</div></div><p>d</p><p></p>e",
        "A\n\nb\nc\n\nd\n\ne",
    ),
    "breaks": (
        "<br>a<br>b<br><br>c</br>d<br><p>e<hr>f<br><br>",
        "a\nb\n\nc\nd\n\ne\n\nf",
    ),
    "open paragraphs": ("<p hidden><b>a<p>b<div>c</div></p>d", "b\n\nc\n\nd"),
    "references": (
        "1 &lt; 2 < 3 &amp x&nbsp;y &#x1F41F; &am so&shy;ft",
        "1 < 2 < 3 & x y 🐟 &am soft",
    ),
    "huge reference": (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    "preformatted": ("a<pre>\n  x  y\n\n z</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "never shown": (
        """<head><title>T</title><style>p{}</style><script>s = "</p><p>no"</SCRIPT ></head>
        <!-- <p>no --><template><p>no</template><noscript>no</noscript><dialog>no</dialog>yes
        <svg><title>no</title><desc/><text>too</text></svg>""",
        "yes too",
    ),
    "hidden by attribute or style": (
        """<div hidden><div>no</div>no</div>
        <a title="a > b" style='color: red; DISPLAY : none'>no</a>
        <span style=visibility:hidden>no<b style="visibility: visible">yes</b></span>
        <img hidden><i data-note="hidden">too</i>""",
        "yes too",
    ),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=3>f</ol><li>g</ul>h",
        "- a\n- b\n  9. c\n     d\n  10. e\n  3. f\n- g\n\nh",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>q",
        "a\n  b\nc\n  d\n\n  q",
    ),
    "table": (
        "<table><caption>Catch<tfoot><td>all<td>1207</tfoot><tr><th>species<th>n<tr><td>鮭<td>7",
        "Catch\nspecies  n\n鮭       7\nall      1207",
    ),
    "spans": (
        "<table><tr><td rowspan=2>year<td colspan=2>both of them<td>z<tr><td>a<td>b<br>c<td>d",
        "year  both of them  z\n      a  b          d\n         c",
    ),
    "nested table and stray text": (
        "<table>above<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table><td>g",
        "above\na  b   c  f\n   dd  e\n\ng",
    ),
    "misnested": ("<b><p>a</b>b</p></div></li>c<h2>d</h3>e", "ab\n\nc\n\nd\n\ne"),
    "misnested and hidden": (
        "<a hidden href=x><div>menu</a></div><p>Article text</p>",
        "Article text",
    ),
    "misnested and styled": (
        """<style>.x{display:none}</style><b class=x>no<div>no<p><i>no</b>a</p>b</div>
        <u style=visibility:hidden><p>no<s style=visibility:visible>c</s></u> d</p>
        <em><div hidden>no</em>no</div>e""",
        "a\n\nb\n\nc d\n\ne",
    ),
    "cut off": ("<p>seen<a href='never", "seen"),
}


def text_of(html: str) -> str:
    return render(parse(html)[0])


@pytest.mark.parametrize("name", PAGES)
def test_page_renders_expected_text(name):
    html, expected = PAGES[name]
    assert text_of(html) == expected


TAGS = "p div b a ul ol li dl dd table caption thead tr td th pre h1 br select option".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
SPANNING_CELLS = ["<td colspan=3>", "<td rowspan=3>", "<td rowspan=2 colspan=2>"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(MARKUP + SPANNING_CELLS * 3 + ["<table>", "<tr>"] * 3),
        min_size=20,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", text_of(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x ",
        "<ul><li>x",
        "<table><td>x",
        "<p><button></i>x ",
        "x<td colspan=9>",
    ],
)
def test_deep_and_long_pages_preserve_text_with_bounded_output_size(unit):
    text = text_of("<table>" + unit * 10_000)
    assert text.count("x") == 10_000 and len(text) < 200 * 10_000


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<section><b>"])
@pytest.mark.parametrize(
    "name", ["blocks", "hidden by attribute or style", "lists", "spans"]
)
def test_rendering_is_independent_of_nesting_depth(opening, name):
    html, expected = PAGES[name]
    styled_prefix = "<style>.x{display:none}</style><p class=x>no</p>"
    assert text_of(opening * 10_000 + styled_prefix + html) == expected


def test_list_items_keep_markers_and_line_breaks_beyond_max_nesting():
    html = "<ol><li>a<ol><li>b<ul><li></li><li><ol start=7><li>c</ol></ul><li><table><td>d<td>e"
    assert render(parse(html)[0], Spacing(deepest_nesting=1)) == (
        "1. a\n   1. b\n   - 7. c\n\n   2. d\n   e"
    )


def test_long_cells_wrap_within_their_column():
    html = "<table><td>one two three<td>x<tr><td>unbreakable<td>y<tr><td>z<td>the last may run on"
    assert render(parse(html)[0], Spacing(column_width=8)).split("\n") == [
        "one two   x",
        "three",
        "unbreakable",
        "          y",
        "z         the last may run on",
    ]


def test_many_active_rowspans_are_skipped_efficiently():
    html = "<table><tr>" + "<td rowspan=99999>x" * 8000 + "<tr><td>y" * 8000
    start_time = time.process_time()
    assert text_of(html).count("y") == 8000
    assert time.process_time() - start_time < 4


def random_element(rng: Random, depth: int, visible: bool) -> tuple[str, str]:
    """Return random HTML and its visible text, with | for a line break and || for a blank line."""
    if depth == 0 or rng.random() < 0.2:
        word = f"w{rng.randrange(1000)} "
        return word, word if visible else " "
    tag, separator = rng.choice(
        [("span", ""), ("b", ""), ("div", " | "), ("figure", " || ")]
    )
    styles = ["style=visibility:hidden", "style=visibility:visible"]
    attribute = rng.choice(
        [""] * 6 + styles + ["hidden", "class=x", "style=display:none"]
    )
    visible = attribute == styles[1] if attribute in styles else visible
    children = [
        random_element(rng, depth - 1, visible) for _ in range(rng.randint(1, 4))
    ]
    html, text = map("".join, zip(*children))
    is_displayed = attribute in ["", *styles]
    return f"<{tag} {attribute}>{html}</{tag}>", (
        separator + text + separator if is_displayed else ""
    )


def test_random_pages_match_reference_renderer():
    def collapse_separators(match: re.Match) -> str:
        return "\n\n" if "||" in match[0] else "\n" if "|" in match[0] else " "

    for seed in range(300):
        html, visible_text = random_element(Random(seed), 5, visible=True)
        expected = re.sub("[ |]+", collapse_separators, visible_text).strip()
        assert text_of(f"{html}<style>.x {{display: none}}</style>") == expected


def test_one_long_cell_does_not_pad_every_row():
    assert (
        len(text_of(f"<table><td>{'x' * 50_000}<td>y" + "<tr><td>a<td>b" * 1000))
        < 150_000
    )


def test_sample_pages_keep_text_and_drop_scripts_styles_and_markup(spark, sample_dir):
    for page in page_texts(spark, sample_dir).collect():
        assert page.text.startswith("- ") and "©" in page.text.splitlines()[-1]
        assert page.title in " ".join(page.text.split())
        assert not re.search(r"track\(|margin:|<p>|<!--", page.text)
