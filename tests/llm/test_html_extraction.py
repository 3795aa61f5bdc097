"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.html_extraction import extract_main_text
from cartcast.llm.html_tree import parse_page
from cartcast.llm.page_importance import MIN_IMPORTANCE, get_main_text
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = '<|>|</|"|=|!|--|&|#x9|;| |p|li|div|td|h1|script|article|a'.split("|")


def alone(markup: str) -> str:
    return get_main_text(parse_page(markup, 0), {}, MIN_IMPORTANCE)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<P> a\n <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p>1 < 2", "a bc &lt; é d\n1 < 2"),
        ('<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p a=">">z', "z"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>a<p>b</p>c</div></div></p>d", "a\nb\nc\nd"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<p>a</p><div id="cookieNotice">n</div><p hidden>h<div class="comments"><p>c',
            "a",
        ),
        (
            "<div><a href=a>Home</a> <a href=b>Us</a></div>Do see <a href=x>it</a>",
            "Do see it",
        ),
        (
            "<p>teaser<article><header><h1>t</h1></header><p><a href=x>a</a></article>",
            "t\na",
        ),
        (
            "<form class=with-sidebar><h1>title</h1><p>a</p><div class=sidebar>s</div>",
            "title\na",
        ),
        ('<p>a<div class="comments"><article>c</article></div>', "a"),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_extracts_single_page_text_from_markup(markup, text):
    assert alone(markup) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    assert all(
        line == " ".join(line.split()) for line in alone("".join(fragments)).split("\n")
    )


def test_style_tree_removes_boilerplate_without_semantic_markup(spark):
    def build_page(page_id: int, tagline: str) -> str:
        tip = ["Drink water", "Sleep well"][page_id % 2]
        article_html = (
            f"<h2>{generate_text(4, page_id)}</h2><p>{generate_text(40, -page_id)}"
        )
        return f"<div>{tagline}</div><div>{article_html}</div><div>{tip}</div>"

    def build_article_text(page_id: int) -> str:
        return f"{generate_text(4, page_id)}\n{generate_text(40, -page_id)}"

    rows = [
        (i, f"https://One.example/{i}", build_page(i, "All the news"))
        for i in range(1, 21)
    ]
    rows += [(21, "https://two.example/", build_page(21, "All the news"))]
    texts = dict(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .drop("url")
        .collect()
    )
    assert texts.pop(21) == f"All the news\n{build_article_text(21)}\nSleep well"
    assert texts == {i: build_article_text(i) for i in range(1, 21)}


def test_removes_boilerplate_inside_article_but_keeps_repeated_heading(spark):
    template = '<article><h2>Summary</h2><p>{}</p><div class="x9">Tell a friend</div></article>'
    rows = [
        (i, "http://one.example/", template.format(generate_text(30, i)))
        for i in range(5)
    ]
    texts = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).drop("url")
    assert_same_rows(texts, [(i, f"Summary\n{generate_text(30, i)}") for i in range(5)])


def test_handles_edge_case_rows(spark, tiny_tasks):
    long_text = generate_text(200_000, "long")
    cases = [
        *[(1, "http://copies.example/", "<p>the only page", "the only page")] * 6,
        (None, None, "<div>no host</div><p>a", "no host\na"),
        (None, "no url", "<div>no host</div><p>b", "no host\nb"),
        (2, "http://odd.example/", None, ""),
        (3, "http://odd.example/", "", ""),
        (4, "http://odd.example/", "<div>" * 3000 + long_text, long_text),
        (5, "http://odd.example/", "&#" + "9" * 5000 + ";", "�"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(extract_main_text(pages), [(*case[:2], case[3]) for case in cases])
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()
