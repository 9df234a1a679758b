"""Tests for HTML text extraction. The pages in this file are synthetic, and many are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qrelmill.llm.html_text import extract_text, page_texts, render_page
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, read_rows, add_conflicting_columns

LAYOUT_CASES = {
    "one <b>bold</b>ly \n <i> spaced </i> line": "one boldly spaced line",
    "<h1>Head</h1><p>One<p>Two<br>lines<div>Block</div><div>Next</div>": "Head\n\nOne\n\nTwo\nlines\n\nBlock\nNext",
    "<div><div><p></p>a</div></div><br><br><hr><p>b</p><br>": "a\n\n\nb",
    "a</p>b</br>c": "a\n\nb\nc",
    "<h1>Open<h2>Next</h3>text": "Open\n\nNext\n\ntext",
    "<pre>\n  if a &lt; b:\r\n\n\tpass\n</pre>after": "  if a < b:\n\n\tpass\n\nafter",
    "1 < 2 &amp;&nbsp;&#x41;&copy <3": "1 < 2 & A© <3",
    "<a title='a > b' href=x>link</a>": "link",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>after": "- a\n  - b\n  - c\n    d\n- e\n\nafter",
    "<ol start=9><li>a<li>b<br>c<li value=3>d<li hidden>no<li>e</ol>": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>Term<dd>Meaning<dt>Next</dl><blockquote><p>a<p>b</blockquote>": "Term\n  Meaning\nNext\n\n  a\n\n  b",
    "<table><caption>T<tr><th>Name<th>N<tbody><tr><td>Al<td>12</table>": "T\nName  N\nAl    12",
    "<table><td>a<br>bbb<td>c<tr><td><td>d</table>": "a    c\nbbb\n     d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell</table>": "a  b  c\n   wide cell",
    "<table><tr><td>漢字<td>x<tr><td>e\u0301<td>y</table>": "漢字  x\ne\u0301     y",
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>": "stray\na  b  c",
    "<td>no<td>table": "no table",
    "<b><p>mis</b>nested</p>after": "misnested\n\nafter",
    "<select><option>a<option>b</select>": "a\nb",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p{}</style><script>if (a<b) '</p>no'</script></head>yes",
    "<!DOCTYPE html><!-- <p>no --><?no?>yes<!-- no",
    "<p hidden>no<p>yes",
    "<ul><li style='DISPLAY : none'>no<b>no</ul>yes",
    "<div style='visibility:hidden'>no <span style='visibility: visible'>yes</span></div>",
    "<style>/* b{display:none} */ .ad, p#x {display:none} @media print {b{display:none}}</style>"
    "<i class='big ad'>no</i><p id=x>no</p><b>yes</b>",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><video>no</video>yes",
    "<details>no<summary>yes</summary><p>no</details>",
    "<svg><title/><desc>no</desc></svg><img alt=no hidden><span aria-hidden=true>yes</span>",
    "<div>" * 3000 + "<span hidden><b>no</b></span>yes",
    "yes<script>no",
]
PATHOLOGICAL_FRAGMENTS = [
    "<div>x",
    "<ul><li>x",
    "<table><td>x",
    "<td colspan=999 rowspan=9>x",
    "</i>x<b>",
    "< x",
]
TAGS = "p div li ul ol td tr table tbody caption b a pre h1 dd dl br option blockquote form".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render_page(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("wrapper", ["<div>", "<font>", "<form>"])
@pytest.mark.parametrize("depth", [100, 3000])
def test_layout_is_unaffected_by_unclosed_wrapper_tags(wrapper, depth):
    assert {
        page: render_page(wrapper * depth + page)[1] for page in LAYOUT_CASES
    } == LAYOUT_CASES


@pytest.mark.parametrize(
    "opening",
    ["<table><td>" * 300, "<table>" + "<form>" * 3000],
    ids=["tables", "forms"],
)
def test_deep_nesting_in_tables_preserves_list_markers_columns_and_whitespace(opening):
    page = "<ol><li>a<li><li>b</ol><table><td>long<td>c<tr><td>d<td>e</table><pre>f   g</pre>"
    assert render_page(opening + page)[1] == "1. a\n3. b\n\nlong  c\nd     e\n\nf   g"


def test_deeply_nested_list_preserves_all_markers():
    assert [line.strip() for line in render_page("<ul><li>x" * 300)[1].split("\n")] == [
        "- x"
    ] * 300


@pytest.mark.parametrize(
    "page", HIDDEN_CONTENT_CASES, ids=range(len(HIDDEN_CONTENT_CASES))
)
def test_renders_only_visible_text(page):
    assert render_page(page)[1] == "yes"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40),
    st.sampled_from([0, 95]),
)
def test_malformed_html_renders_each_visible_word_exactly_once(tags, depth):
    page = "<div>" * depth + "".join(
        f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize("unit", PATHOLOGICAL_FRAGMENTS)
def test_pathological_pages_render_in_linear_time_and_space(unit):
    start_time = time.process_time()
    text = render_page("<table>" + unit * 20_000)[1]
    assert text.count("x") == 20_000 and len(text) < 20_000 * 250
    assert time.process_time() - start_time < 10


def test_sample_pages_preserve_all_visible_words_in_order(spark, sample_dir):
    texts = dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
    for page_id, _, page in read_rows(sample_dir, "pages"):
        body = re.sub(r"(?s)<head>.*</head>|</?[ab]\b[^>]*>", "", page).replace(
            "<li>", " - "
        )
        assert (
            texts[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, None, ""),
        *[(2, "url", "<title> A\n&amp; B </title>text")] * 2,
    ]
    pages_df = add_conflicting_columns(
        make_dataframe(spark, "pages", rows), "row rendered text title"
    )
    expected = [
        (None, None, "", "row"),
        (1, None, "", "row"),
        *[(2, "A & B", "text", "row")] * 2,
    ]
    assert_same_rows(
        extract_text(pages_df).select("page_id", "title", "text", "row"), expected
    )
    assert extract_text(make_dataframe(spark, "pages", [])).collect() == []
