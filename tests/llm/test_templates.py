"""Tests for template-based article extraction. The pages and hosts are synthetic."""

import html
import re

import pytest

from offerpath.llm import queries
from offerpath.llm.markup import tokenize_page
from offerpath.llm.templates import extract_articles, extract_main_text, nest_classes
from tests.llm.corpus import load_fixture_rows, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, get_tables_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article(page_id: int) -> list[str]:
    shared_quote = ["A line that most authors quote."] * (page_id % 4 > 0)
    return [
        generate_text(page_id, 5),
        *(generate_text(page_id * 10 + i, 60) for i in range(1 + page_id % 3)),
        *shared_quote,
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page with no semantic markup, so its article can only be found by comparing pages."""
    title, *paragraphs = make_article(page_id)
    comments_html = (
        f"<div class=e><p>{generate_text(-page_id, 400 if page_id == 3 else 6)}</div>"
    )
    return (
        f"<body class=post-{page_id}><div class=a><a href=/>Home</a> <a href=/{page_id}>{page_id}</a></div>"
        f"<div class=b><div class=c><h2>{title}</h2><p>Reading time: short"
        + "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        + "<div class=d>Tell your friends</div>" * (page_id % 5 > 0)
        + f"</div>{comments_html}</div><div class=f>{generate_text(0, 300)}</div>"
    )


def test_template_extracts_article_without_semantic_markup(spark):
    rows = [
        (page_id, f"https://u@News.example:80/{page_id}", make_unmarked_page(page_id))
        for page_id in range(1, 31)
    ]
    result_df = extract_articles(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).repartition(3)
    )
    assert_rows(
        result_df,
        [(page_id, url, "\n".join(make_article(page_id))) for page_id, url, _ in rows],
    )


def test_learns_separate_template_per_host_layout(spark):
    def make_page(page_id: int, layout: str) -> str:
        page = make_unmarked_page(page_id).replace(
            "<div class=", f"<div class={layout}"
        )
        return page.replace("<div", "<div class=wrapper><div", 1)

    layouts_by_host = {
        "even": sorted("xyz" * 10),
        "uneven": "x" * 30 + "y" * 10 + "z" * 10,
    }
    rows = [
        (page_id, f"https://{host}.example/{page_id}", make_page(page_id, layout))
        for host, layouts in layouts_by_host.items()
        for page_id, layout in zip(
            (page_id for page_id in range(1, 99) if page_id % 5), layouts
        )
    ]
    result_df = extract_articles(create_df(spark, PAGES_SCHEMA, rows))
    assert_rows(
        result_df,
        [(page_id, url, "\n".join(make_article(page_id))) for page_id, url, _ in rows],
    )


def test_falls_back_to_single_page_scoring_when_template_lacks_containers():
    template = dict.fromkeys(
        (token.name for token in tokenize_page("<html><body>")), 1000
    )
    page = "<html><body><div><a href=/>Home</a></div><article><p>The story.</article><div>Bye</div>"
    assert extract_main_text(tokenize_page(page), template) == "The story."


def test_preserves_text_for_edge_case_pages_duplicates_and_small_hosts(spark):
    def make_page(text: str) -> str:
        return f"<nav>Home</nav><article><p>{text}</p></article><footer>Bye</footer>"

    long_text = generate_text(1, 200_000)
    cases = [
        *[(1, "http://copies.example/a", make_page("Same"), "Same")] * 6,
        (2, "http://copies.example/b", None, ""),
        (3, None, make_page("No address"), "No address"),
        (None, "not an address", "", ""),
        (4, "http://alone.example", make_page(long_text), long_text),
        (5, "http://deep.example", "<div>" * 3000 + "Deep", "Deep"),
    ]
    result_df = extract_articles(
        create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in cases])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#x41;&eacute; </p><p> </p><P>1 < 2",
            "a bc &lt; Aé\n1 < 2",
        ),
        (
            '<script>x="</p>"</SCRIPT><!-- <p>no --><p title="a>b">yes<br>more<!-- open',
            "yes\nmore",
        ),
        (
            "<title>t</title><style>p{}</style><ul><li>one<li>two</ul></i></div>",
            "one\ntwo",
        ),
        (
            "<p>a <button>Buy <b>now</b></button><span class='ad'>ad</span>b<svg/> c",
            "a b c",
        ),
        (
            "<header>x</header><article><header><h1>T</h1></header><p>a<form>f</form>",
            "T\na",
        ),
        (
            "<div class=has-sidebar><p>a<div id=comments><article>b</article></div></div>",
            "a",
        ),
        ("<div class='cookie-notice'>x</div><p hidden>y<p>a<aside>z</aside>", "a"),
        (
            "<h1>Title</h1><div><p>A much longer body.</div><p>x",
            "Title\nA much longer body.\nx",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><p class=", "a\nb\nc"),
    ],
)
def test_extracts_main_text_without_template(page, text):
    assert extract_main_text(tokenize_page(page), {}) == text


@pytest.mark.parametrize(
    "body", ["<div>{}</div>", "<section>{}</section>", "<table><td>{}</table>"]
)
def test_preserves_sibling_paragraphs_of_article_body(spark, body):
    def make_text_blocks(page_id: int) -> list[str]:
        return [
            generate_text(page_id * 10 + i, n_words)
            for i, n_words in enumerate((4, 15, 200, 15))
        ]

    article = f"<div class=b><h2>{{}}</h2><p>{{}}</p>{body}<p>{{}}</div>"
    page = f"<body><div class=a><a href=/>Home</a></div>{article}<div class=c><p>{{}}</div>"
    urls = enumerate(["http://alone.example", *["http://news.example"] * 6], 1)
    rows = [
        (
            page_id,
            url,
            page.format(*make_text_blocks(page_id), generate_text(page_id, 6)),
        )
        for page_id, url in urls
    ]
    result_df = extract_articles(create_df(spark, PAGES_SCHEMA, rows))
    assert_rows(
        result_df,
        [
            (page_id, url, "\n".join(make_text_blocks(page_id)))
            for page_id, url, _ in rows
        ],
    )


def test_classes_are_valid_only_if_ordered_and_nested():
    token_names = [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3]
    outer = {1, 2, 3}
    repeated = {4, 5}
    crossing = {6, 7}
    unordered = {8, 9}
    absent = {10, 11}
    nested = nest_classes(token_names, [outer, repeated, crossing, unordered, absent])
    assert list(nested) == [([1, 2, 3], 0), ([4, 5], 1)]


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_article_texts_query_matches_reference(spark):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = load_fixture_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_expected_text(page)) for page_id, url, page in pages
    ]
    assert_rows(
        queries.article_texts(spark, get_tables_dir("sf0.01")),
        [(*row, len(row[2])) for row in expected],
    )
