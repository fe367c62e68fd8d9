"""Test HTML rendering against expected text and check that malformed pages lose no words."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.html_text import extract_text, render_page
from quayside.llm.queries import extract_page_texts
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, frame, collect_rows

PAGES_SCHEMA = "page_id bigint, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>A</h2>b<p>c  \n <b>d</b>e<p>f<div>g</div><div>h",
            "A\n\nb\n\nc de\n\nf\n\ng\nh",
        ),
        ("a<br>b<br><br><br>c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        ("<b>1<p>2</b>3</p>4", "1\n\n23\n\n4"),
        ("1 < 2 &amp;&lt;p&gt; &copy &#x41;&nbsp;b", "1 < 2 &<p> © A b"),
        (
            "<a title='x > y' href=it's>link</a><!-- <p>no --> <?php ?>end<a href=\"cut",
            "link end",
        ),
        ("<head><style>p{}</style><script>a='</p>'</SCRIPT><meta x>shown", "shown"),
        (
            "<p hidden>a<p>b<i style='color:red; DISPLAY: none'>c</i><template>d</template>e",
            "be",
        ),
        (
            "<ul><li hidden>a<li>b</ul><dialog>c</dialog><span hidden><p>d</span>e",
            "- b\n\ne",
        ),
        (
            "<svg><title>a</title><path hidden/><text>b</text></svg><script>never closed",
            "b",
        ),
        (
            "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li>e<li value=1>f</ol>g",
            "9. a\n   - b\n     c\n   - d\n10. e\n1. f\n\ng",
        ),
        (
            "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
            "a\n  b\nc\n\n  d\n\n  e",
        ),
        ("a<pre>\n  x &lt; <b>y</b>\r\n\n\tz</pre>b", "a\n\n  x < y\n\n\tz\n\nb"),
        (
            "<table><caption>Stock<thead><th>Item<th>n<tbody><tr><td>Blue pen<td>3<tr><td><td>12",
            "Stock\nItem      n\nBlue pen  3\n          12",
        ),
        (
            "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>dd<td>e<br>f<td>g</table>h",
            "a  b      c\n   dd  e  g\n       f\n\nh",
        ),
        (
            "<table>x<tr><td><table><td>a<td>b</table><td>c</table><td>d",
            "x\na  b  c\n\nd",
        ),
    ],
)
def test_layout(page, text):
    assert render_page(page) == (None, text)


@pytest.mark.parametrize(
    ("sheet", "body", "words"),
    [
        (
            "",
            "<p style='visibility:hidden'>a <b style='visibility:visible'>b</b><i>c</i>",
            "b",
        ),
        ("", "<p style='display:none'>a <b style='display:inline'>b</b><p>c", "c"),
        ("", "<p style='display:none; display:block'>a", "a"),
        ("", "<p style='display:none !important; display:block'>a<p>b", "b"),
        (
            ".x, #y, NAV {display: none}",
            "<p class='w x'>a<p id=y>b<nav>c</nav><p class=X>d",
            "d",
        ),
        ("b.x {display:none}", "<b class=x>a</b> <i class=x>b</i>", "b"),
        (".x {display:none} p {display:block}", "<p class=x>a<p>b", "b"),
        (".x {display:none} .y {display:block}", "<p class='y x'>a<p class=x>b", "a"),
        ("#y {display:none}", "<p id=y style='display:block'>a", "a"),
        ("p {display:none!important}", "<p style='display:block'>a</p>b", "b"),
        (
            ".x {display:none} div > .y.x {display:block}",
            "<div><p class='x y'>a<p class=x>b",
            "a",
        ),
        ("nav p, p:hover, p[lang], p::after {display:none}", "<p>a", "a"),
        ("@media print {p {display:none}} i {display:none}", "<p>a <i>b</i>", "a"),
        ("p {display:none} @media (min-width: 9em) {p {display:block}}", "<p>a", "a"),
        (
            "@import 'x'; /* p{display:none} */ i {content:'}'; display:none",
            "<p>a <i>b</i>",
            "a",
        ),
        ("", "<style media=print>p {display:none}</style><p>a", "a"),
        ("", "<template><style>p {display:none}</style></template><p>a", "a"),
    ],
)
def test_drops_text_only_when_css_definitely_hides_it(sheet, body, words):
    assert render_page(f"<style>{sheet}</style>{body}")[1].split() == words.split()


@pytest.mark.parametrize(
    "unit", ["{", "}", "/*", "'", "a,", "[", ":a(", "; ", "b{display:block}"]
)
def test_pathological_stylesheets_render_in_linear_time(unit):
    start_time = time.process_time()
    page = f"<style>{unit * 30_000}{{display:block}}</style>" + "<b>w</b>" * 30_000
    assert render_page(page)[1] == "w" * 30_000
    assert time.process_time() - start_time < 20


TAGS = "p div b a li ul ol dl dd h1 table tr td th tbody caption pre br hr blockquote".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_arbitrary_nesting_never_drops_or_duplicates_visible_text(tags):
    page = "".join(
        f"{prefix}{tag}>w{index}w" for index, (prefix, tag) in enumerate(tags)
    )
    rendered_indices = re.findall(r"w(\d+)w", render_page(page)[1])
    assert sorted(map(int, rendered_indices)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<b>w ",
        "<ul><li>w",
        "<table><td>w",
        "w</i>",
        "<td colspan=999>w",
        "w < ",
    ],
)
def test_pathological_pages_render_all_text_in_linear_time(unit):
    start_time = time.process_time()
    text = render_page("<table>" + unit * 30_000)[1]
    assert text.count("w") == 30_000 and len(text) < 30_000 * 200
    assert time.process_time() - start_time < 20


def test_extract_page_texts(spark, corpus_dir):
    text_by_page_id = dict(
        collect_rows(extract_page_texts(spark, corpus_dir)["page_id", "text"])
    )
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    assert len(text_by_page_id) == len(pages)
    for page in pages:
        body = page["html"].partition("<body>")[2].replace("<li>", " - ")
        expected_text = html.unescape(re.sub("<[^>]+>?", " ", body))
        assert text_by_page_id[page["page_id"]].split() == expected_text.split()


def test_handles_edge_case_rows(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp;\nB</title>"),
        (4, "é"),
        (4, "é"),
        (5, long_text),
    ]
    result_df = extract_text(with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)))
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A & B", ""),
        *[(4, None, "é")] * 2,
    ]
    assert_rows_equal(
        result_df["page_id", "title", "text"], [*expected, (5, None, long_text.strip())]
    )
    assert_rows_equal(extract_text(frame(spark, [], PAGES_SCHEMA)), [])
