"""Extract text from a DataFrame of HTML pages."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tagtally.llm.batches import map_texts, to_python_strings
from tagtally.llm.html.layout import Spacing, render
from tagtally.llm.html.tree import parse


def extract_text(pages: DataFrame, spacing: Spacing = Spacing()) -> DataFrame:
    """Return ``page_id``, ``url``, ``title`` and visible ``text`` for pages of any size and depth.

    Visibility is determined by tags, the ``hidden`` attribute, inline styles and simple rules in
    embedded style sheets. Linked style sheets are not fetched, and scripts are not run. Malformed
    or truncated markup is parsed as a browser would parse it.

    Null or empty HTML produces empty text and a null title. Each input row produces one output row,
    including duplicates and rows with a null id or url. Other columns are ignored, and an empty
    input produces no rows.
    """
    rendered = pages.select(
        "page_id", "url", extract_page_text("html", spacing).alias("page")
    )
    return rendered.select("page_id", "url", "page.*")


def extract_page_text(html: Column | str, spacing: Spacing = Spacing()) -> Column:
    """Return a struct column with the page's ``title`` and ``text``."""
    return map_texts(html, partial(_render_pages, spacing), "title string, text string")


def _render_pages(spacing: Spacing, pages: pa.Array) -> pa.Array:
    rendered = [
        (title, render(root, spacing))
        for root, title in map(parse, to_python_strings(pages))
    ]
    return pa.array(
        rendered, pa.struct([("title", pa.string()), ("text", pa.string())])
    )
