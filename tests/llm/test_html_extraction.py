"""Tests that templates are inferred per host and only the article text is extracted. All pages are synthetic."""

import html
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import create_df, read_table_rows, prose
from tests.support.compare import assert_rows_equal
from tillroll.llm.html_extraction import extract_main_text, extract_page_text
from tillroll.llm.html_pages import Page
from tillroll.llm.html_templates import nest_classes
from tillroll.llm.queries import page_texts


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_non_semantic_page(page_id, paragraphs, comment_words):
    """Build a page with no semantic tags or class names, and with boilerplate and an ad inside the article."""
    body = (
        "".join(f"<p>{text}</p>" for text in paragraphs)
        + f"<div>{prose(f'advert {page_id % 3}', 12)}</div>"
    )
    return f"""<div><div>Welcome to our site, where you are always welcome.</div><div>{prose(-page_id, 6)}</div></div>
    <div><div><div class="k">Filed by the desk</div>{body}<p>Reprinting needs our permission.</p></div>
    <div><p>{prose(page_id + 0.5, comment_words)}</p></div></div><div>Made with care. Page {page_id}</div>"""


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain &amp; simple", "plain & simple"),
        ("<p>a <b>b</b>c\n d<br>e<p>1 < 2 &#233;&nbsp;x</p>", "a bc d e\n\n1 < 2 é x"),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<nav>menu</nav><article><h1>H</h1><div class='top-ad'>buy</div><p>one<form>q</form></article>",
            "H\n\none",
        ),
        (
            "<div class=has-sidebar><p>one</p><div id=userComments><p>two</div></div>",
            "one",
        ),
        (
            "<form><main><p>all in a <a href=x>form</a><button>go</button></main></form>",
            "all in a form",
        ),
        (
            "<div><section><p>a long first part</p></section><section><p>b</p></section></div>",
            "a long first part\n\nb",
        ),
        (
            "<ul><li>one<li><a href=x>menu</a><li>two</ul><p hidden>no<p>three",
            "one\n\ntwo\n\nthree",
        ),
        ("<div>" * 5000 + "deep</span></i></table>", "deep"),
        ("<p>cut off <a href='x", "cut off"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(markup, expected):
    assert extract_page_text(Page(markup), {}, set()) == expected


def test_nested_classes_require_consistent_order_and_single_parent_gap():
    classes = {1: 10, 2: 10, 3: 30, 4: 40, 5: 50, 6: 50}
    sequence = [1, 4, ~4, 2, 3, ~3, 3, ~3, ~2, 4, ~4, 5, ~5, 6, ~6, 6, ~6, 5, ~5, ~1]
    nested = nest_classes(sequence, classes)
    assert {
        class_id: parent
        for class_id, (parent, shape) in nested.items()
        if shape is not None
    } == {10: None, 30: 10}


def test_extracts_articles_from_sample_dataset(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    rows = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(
        page_texts(spark, medium_dir),
        [
            (*row[:2], extract_article(row[2]), len(extract_article(row[2])))
            for row in rows
        ],
    )


def test_inferred_template_extracts_article_from_non_semantic_markup(
    spark, as_if_large
):
    articles = [
        prose(page_id, 30 if page_id == 0 else 100 + 25 * page_id).split("\n")
        for page_id in range(8)
    ]
    rows = [
        (n, f"https://a.test/{n}", make_non_semantic_page(n, text, 9 if n else 200))
        for n, text in enumerate(articles)
    ]
    assert "permission" in extract_page_text(Page(rows[1][2]), {}, set())
    expected = [
        (*row[:2], "\n\n".join(article)) for row, article in zip(rows, articles)
    ]
    assert_rows_equal(extract_main_text(create_pages_df(spark, rows)), expected)


def test_handles_edge_cases(spark):
    long_text = prose("long", 200_000)
    cases = [
        (1, "http://a.test/1", None, ""),
        (2, "http://a.test/2", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "not a url", "<p>no id", "no id"),
        (
            4,
            "http://a.test/4",
            "<p>" + long_text.replace("\n", "<p>"),
            long_text.replace("\n", "\n\n"),
        ),
        *[(5, "http://copies.test/", "<div><p>same page</p></div>", "same page")] * 6,
        *[
            (
                n,
                "http://b.test/",
                f"<nav>{n}</nav><article><p>mirrored</article>",
                "mirrored",
            )
            for n in range(10, 16)
        ],
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:3] for case in cases])
    )
    assert_rows_equal(extracted_df, [(*case[:2], case[3]) for case in cases])


def test_handles_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
