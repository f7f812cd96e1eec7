"""Test HTML text extraction. All pages here, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import queries
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.html_extraction import extract_text, render_page
from tests.llm.corpora import add_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_dicts, get_sample_data_dir

HTML_CASES = {
    "margins": (
        "<h1>Top</h1><p>one<p>two<div>a</div><div>b</div>",
        "Top\n\none\n\ntwo\n\na\nb",
    ),
    "spaces": ("<p> a \n <b> b</b>c <i></i> d&nbsp;&nbsp;e </p>", "a bc d  e"),
    "breaks": ("a<br>b<br/><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
    "pre": ("<pre>\n a  b\r\n\n c</pre>d", " a  b\n\n c\n\nd"),
    "references": (
        "&lt;p&gt; &amp;amp; &#233;&#x4e2d; &copy 1 < 2",
        "<p> &amp; é中 © 1 < 2",
    ),
    "head left open": (
        "<!DOCTYPE html><head><title>a<b></title><meta x><p>text",
        "text",
    ),
    "raw text": (
        "<script>s='</p>no'</SCRIPT >a<!-- <p>no -->b<style>x{}</style><!-->c",
        "abc",
    ),
    "quoted bracket": ("<a href='x>y' title=\"it's\" id=a>link</a><p class=", "link"),
    "hidden": ("<p hidden>a<p>b<span style='DISPLAY: none !important'>c</span>d", "bd"),
    "visibility": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>",
        "b",
    ),
    "style sheet": (
        "<style>/* } */ .ad, #x { display:none } @media print { p { display:none } }"
        " i.ad { display:block }</style><p class='big ad'>a<p id=x>b<p>c<i class=ad>d</i>",
        "c\nd",
    ),
    "closed": (
        "<details><summary>a</summary>b</details><dialog>c</dialog><template>d",
        "a",
    ),
    "forms": (
        "<input type=hidden value=a><input value=b><select><option>c<option>d",
        "b\nc\nd",
    ),
    "lists": (
        "<ol start=9><li>a<br>b<ul><li>c<li>d</ul><li hidden>x<li>e<li value=3>f</ol>g",
        "9. a\n   b\n   - c\n   - d\n10. e\n3. f\n\ng",
    ),
    "countdown": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>Stock<tr><th>Item<th>Count<tr><td>漢字語<td>7<tr><td><td>12</table>",
        "Stock\nItem    Count\n漢字語  7\n        12",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>c<td>d<td>e</table>",
        "a  wide cell  z\n   b  d       e\n   c",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e",
        "a  b  c  e\n   d",
    ),
    "stray in table": (
        "<table>a<tr><td>b</td><p>c<tr hidden><td>x</table>",
        "a\n\nc\n\nb",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d</div></p>e", "a\n\nbc\n\nd\n\ne"),
    "after the end": ("<body><svg><defs/><text>a</text></svg></body></html> b", "a b"),
}
TAGS = "a b blockquote br caption dd div h1 li ol p pre table tbody td tr ul".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TAG_SOUP_STRATEGY = st.lists(st.sampled_from([None] * 9 + MARKUP), min_size=10)


@pytest.mark.parametrize("case", HTML_CASES)
def test_renders_visible_text(case):
    page, expected = HTML_CASES[case]
    assert render_page(page) == expected


@settings(max_examples=1000, deadline=None)
@given(TAG_SOUP_STRATEGY)
def test_tag_soup_does_not_drop_or_duplicate_text(parts):
    page = "".join(part or f"w{n}w" for n, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+w", render_page(page))) == sorted(
        re.findall(r"w\d+w", page)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<blockquote>x",
        "x<td colspan=99999>",
        "x< ",
    ],
)
def test_renders_deeply_nested_and_long_pages_without_truncation(unit):
    assert render_page(f"&#{'9' * 5000};" + unit * 5000).count("x") == 5000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pages = [None, "", "<p>a", "<p>a", "<p>" + "long " * 200_000]
    df = make_df(
        spark,
        "page_id bigint, html string, Text string",
        [(None, p, "") for p in pages],
    )
    actual = collect_dicts(extract_text(add_conflicting_columns(df)))
    assert sorted(len(row["text"]) for row in actual) == [0, 0, 1, 1, 999_999]
    assert {row["row"] for row in actual} == {"mine"}
    assert extract_text(df.limit(0)).count() == 0


def test_extracts_all_body_text_from_sample_pages_without_shuffle(spark):
    data_dir = get_sample_data_dir("sf0.01")
    texts = queries.page_texts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(texts)
    non_visible_pattern = r"<(title|script|style|noscript)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    for row in collect_dicts(
        texts.join(read_corpus_table(spark, data_dir, "pages"), ["page_id", "url"])
    ):
        stripped = html.unescape(
            re.sub(non_visible_pattern, "", row["html"], flags=re.DOTALL)
        )
        assert re.sub(r"[\s-]", "", row["text"]) == re.sub(r"[\s-]", "", stripped)
