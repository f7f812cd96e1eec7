"""Extract visible text from HTML pages. Parsing is row-wise, so no shuffle is needed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from duewatch.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from duewatch.llm.html_layout import render_visible_text
from duewatch.llm.html_tree import parse_html


def render_page(page: str) -> str:
    """Return all text a browser would display for a page, including navigation and footers.

    Paragraphs and headings are separated by blank lines, list items are marked and indented, and
    table cells are aligned in columns. Scripts, metadata and closed or ``hidden`` elements are
    omitted, as is content hidden by ``display`` or ``visibility`` in inline styles or in embedded
    tag, class or id rules. External style sheets and complex selectors are not supported.
    """
    normalized = page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    return render_visible_text(parse_html(normalized.replace("\0", "")))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, using :func:`render_page`.

    Null or empty pages produce an empty string. Long, deeply nested or malformed markup is accepted,
    and invalid UTF-8 bytes become replacement characters. Duplicate rows are preserved.
    """

    def render_batch(values: pa.Array) -> pa.Array:
        texts = (
            render_page(value.as_py().decode(errors="replace")) for value in values
        )
        return pa.array(texts, pa.string(), size=len(values))

    text = arrow_udf(render_batch, "string")(text_or_empty(column).cast("binary"))
    return unwrap_rows(wrap_rows(pages, text.alias("text")), {"text": col("text")})
