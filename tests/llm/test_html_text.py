"""All pages here, and the comments on them, are made up for the tests."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from botsieve.llm import queries
from botsieve.llm.html_text import LineBlockConfig, with_main_text
from botsieve.llm.markup import Line
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tests.traffic import assert_rows

main_text = LineBlockConfig().main_text

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title {FIRST} Short. {SECOND} End."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 12)}</a>' for n in range(30)
)


def test_query_extracts_article_from_every_page(spark, medium_dir):
    expected = []
    for page_id, url, source in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = source[source.index("<article") : source.index("</article>")]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_text(spark, medium_dir), expected)


def test_text_density_finds_article_without_semantic_markup():
    def wrap_in_divs(content):
        return f"<div><div>{content}</div></div>"

    blocks = [
        "Site name",
        f"<ul>{LINKS_HTML}</ul>",
        "Buy now!",
        ARTICLE_HTML,
        generate_text(3, 25),
        "All rights kept",
    ]
    assert main_text("".join(map(wrap_in_divs, blocks))) == ARTICLE_TEXT


def test_excludes_sibling_blocks_without_splitting_article_at_inline_ad():
    article = ARTICLE_HTML.replace(
        "<p>End", "<div class=adSlot><div><p>Buy now!</p></div></div><p>End"
    )
    assert (
        main_text(f"<div>Site name</div><div>{article}</div><div>Imprint</div>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("element", ["article", "main"])
def test_prefers_semantic_elements_over_longer_unmarked_text(element):
    assert (
        main_text(f"<{element}><p>Brief.</p></{element}><div>{FIRST}</div>") == "Brief."
    )


def test_keeps_all_sections_of_main_element_regardless_of_length():
    sections = ["Opening.", generate_text(6, 400), FIRST, "End."]
    body = "".join(f"<section><p>{section}</p></section>" for section in sections)
    page = f"<div>Site name</div><main>{body}<aside>Buy now!</aside></main><div>{SECOND}</div>"
    assert main_text(page) == " ".join(sections)


def test_long_paragraph_does_not_exclude_shorter_ones_on_unmarked_page():
    blocks = ["Site name", generate_text(6, 4000), FIRST, "Imprint"]
    assert main_text(
        "".join(f"<div><p>{block}</p></div>" for block in blocks)
    ) == " ".join(blocks[1:3])


def test_ignores_teaser_articles():
    assert (
        main_text(f"<div>{ARTICLE_HTML}</div>" + "<article>Read this too</article>" * 2)
        == ARTICLE_TEXT
    )


def test_spans_start_at_density_rise_and_end_at_drop():
    lengths = [30, 0, 0, 0, 9, 300, 0, 0, 200, 4, 0, 0, 0, 60, 0, 0, 0, 280]
    lines = [Line("x", length) for length in lengths]
    assert LineBlockConfig().distribution(lines)[:7] == [30, 30, 30, 0, 9, 309, 309]
    assert LineBlockConfig().spans(lines) == [(4, 10), (17, 18)]


@pytest.mark.parametrize(
    "furniture",
    [
        "<header>{}</header><nav>{}</nav>",
        "<aside><article><h1>{}</h1></article></aside><footer><p>{}</footer>",
        '<div class="box cookie-notice"><div>{}</div>{}</div>',
        "<section id=comments><article><p>{}</p></article><form>{}</form></section>",
        "<div hidden>{}</div><p style='display: none'>{}</p>",
        '<SCRIPT>a = "</p>{}"</SCRIPT><style>/* {} */</style>',
        "<!-- <p>{}</p> --><div role='complementary'>{}</div>",
    ],
)
def test_removes_marked_boilerplate_regardless_of_length(furniture):
    boilerplate = furniture.format(generate_text(4, 300), generate_text(5, 300))
    assert (
        main_text(
            f"<body>{boilerplate}<article>{ARTICLE_HTML}</article>{boilerplate}</body>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x4E2D;&copy &amp;lt;</p>", "a&b <p> é中© &lt;"),
        ("<p> in<b>li</b>ne \n\t text<br>next<p>block", "inline text next block"),
        ('<p title="a > b">1 < 2 and 3 > 2</p>', "1 < 2 and 3 > 2"),
        (
            "<article><header><h1>T</h1></header>a<div class=ad>no</div>b</article>",
            "T a b",
        ),
        ("<article><p><a href=x>only a link</a></p></article>", "only a link"),
        (
            '<form><div class="has-sidebar"><main><p>wrapped</p></main></div></form>',
            "wrapped",
        ),
        (
            "<nav><a href=x>menu<article><h1>T</h1><p>unclosed</p></article>",
            "T unclosed",
        ),
        (
            "<div class=header>site</div><p class='headline shadow address'>kept</p>",
            "kept",
        ),
        ("<p>cut</p><script>var a = '", "cut"),
        ("<p>cut</p><a href='", "cut"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        (f"<ul>{LINKS_HTML}</ul>", ""),
        ("no markup", "no markup"),
    ],
)
def test_extracts_text_from_small_pages(source, text):
    assert main_text(source) == text


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;ap", "<!--", "-->", "<nav>", "</nav>", "<script"])
    )
)
def test_normalizes_whitespace_in_malformed_html(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, ARTICLE_HTML * 2000),
    ]
    rows += [(5, "<div>" * 50_000 + "deep" + "</b>" * 50_000), (6, "<a " * 50_000)]
    pages_df = make_documents_df(spark, rows).selectExpr("*", "text AS html")
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE_TEXT),
        (3, ARTICLE_TEXT),
        (3, ARTICLE_TEXT),
    ]
    expected += [(4, " ".join([ARTICLE_TEXT] * 2000)), (5, "deep"), (6, "")]
    assert_rows(with_main_text(pages_df).select("doc_id", "text"), expected)
    assert_rows(with_main_text(pages_df.filter("doc_id = 99")), [])
