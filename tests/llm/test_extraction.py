"""Tests for main text extraction. All pages and hosts in this file are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxtrends.llm.extraction import (
    extract_main_text,
    extract_host,
    select_content_paths,
)
from rxtrends.llm.html_outline import parse_outline
from rxtrends.llm.queries import main_texts, read_table
from tests.llm.corpus import get_physical_plan, prose, make_df_with_conflicting_columns

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
MARKUP = '<div> </div> <p> </p> <nav> <a> </a> <b </b> x > <!-- & " ='.split()


def make_pages_df(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return make_df_with_conflicting_columns(
        spark, rows_with_ids, "page_id long, url string, html string"
    )


def extract_texts(spark, rows):
    return [
        row.text
        for row in sorted(extract_main_text(make_pages_df(spark, rows)).collect())
    ]


def extract_text_locally(page):
    outline = parse_outline(page)
    return "".join(map(outline.text_of, outline.best_containers(1)))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a<b>b</b>  c\n<p>d<br>e &amp;lt; &#233;&nbsp;1 < 2",
            "ab c d e &lt; é 1 < 2",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->x",
            "x",
        ),
        ('<DIV title="a > b">kept</DIV></ht', "kept"),
        (
            f"<header>h</header><nav>n</nav><main>m<ul>{MENU}</ul></main><footer>long footer",
            "m",
        ),
        (
            '<article>a<div class="ad-slot">x</div><p>b<span class="share">y</span></article>',
            "a b",
        ),
        ("<article>a<form>x</form><aside>y</aside><p hidden>z<p>b</article>", "a b"),
        (
            '<article>a</article><div id="comments"><article>a long comment</article></div>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><main>a</main><div class="sideBar">side</form>',
            "a",
        ),
        (
            '<div class="a">the story</div><div class="b">a column</div><div>another',
            "the story",
        ),
        (
            '<article><h1>Title</h1><div class="content">the story</div>',
            "Title the story",
        ),
        (f"&#{'9' * 5000}; &am", "\N{REPLACEMENT CHARACTER} &am"),
        ("<div><section>one</section><section>two</section></div>", "one two"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<article>See:<p><a href="/x">the source</a></p></article>',
            "See: the source",
        ),
        (
            '<article class="comments-open tag-social">a</article><p class="comments">talk',
            "a",
        ),
        (
            '<div class="post has-comments">a<div class="category-menu">topics</div></div>',
            "a",
        ),
        ('<nav>menu</nav><div class="cookie-notice"><div>accept</div></div>', ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_expected_text(page, text):
    assert extract_text_locally(page) == text


def test_container_path_ignores_topic_and_state_classes():
    classes = [
        "post post-1 tag-tea has-image",
        "category-news post post-20 comments-closed",
    ]
    outlines = [parse_outline(f'<div class="{names}">text</div>') for names in classes]
    assert {outline.best_containers(1)[0].path for outline in outlines} == {
        "body>div.post.post-#"
    }


@given(st.lists(st.sampled_from(MARKUP)))
def test_whitespace_is_normalised_for_arbitrary_markup(fragments):
    text = extract_text_locally("".join(fragments))
    assert text == " ".join(text.split())


def test_long_and_deeply_nested_pages(spark):
    fragments = ["<div>x</div>", "</i>x", "<div>", '<a b="', "<a ", "<!--", "<script "]
    texts = extract_texts(
        spark, [("//a.test", fragment * 30_000) for fragment in fragments]
    )
    assert texts == [" ".join("x" * 30_000), "x" * 30_000, "", "", "", "", ""]


def test_hosts_are_normalised(spark):
    urls = ["HTTPS://me@WWW.A.test:80/x?y", "//b.a.test#z", "/relative", None]
    hosts = (
        make_pages_df(spark, [(url, "") for url in urls])
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in hosts] == ["a.test", "b.a.test", "", ""]


def test_host_content_path_selects_article_over_longer_comments(spark):
    rng = random.Random(14)
    parts = [(prose(rng, 200), prose(rng, 15)) for _ in range(8)] + [
        ("Short.", prose(rng, 300))
    ]
    template = '<div class="x{} k">{}</div><div class="y">{}</div>'
    pages = [template.format(n, *part) for n, part in enumerate(parts)]
    rows = [("http://a.test/", page) for page in pages] + [
        ("http://b.test/", pages[-1])
    ]
    assert extract_texts(spark, rows) == [article for article, _ in parts] + [
        parts[-1][1]
    ]


def test_ignores_repeated_boilerplate_and_handles_rare_template(spark):
    rng = random.Random(15)
    boilerplate = prose(rng, 400)
    articles = [prose(rng, 40) for _ in range(16)]
    tags = ["div"] * 12 + ["section"] * 4
    rows = [
        (
            "http://a.test/",
            f'<div class="z">{boilerplate}</div><{tag} class="k">{article}</{tag}>',
        )
        for tag, article in zip(tags, articles, strict=True)
    ]
    assert extract_texts(spark, rows) == articles


def test_edge_case_rows(spark):
    page = ("http://a.test/", "<article>twice</article>")
    rows = [("http://a.test/", None), (None, ""), (None, "bare text"), page, page]
    assert extract_texts(spark, rows) == ["", "", "bare text", "twice", "twice"]
    row = extract_main_text(make_pages_df(spark, [page])).first()
    assert (row.host, row.path, row["a.b"]) == ("host", "body>article", "a.b")
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    rows = main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    content_paths = select_content_paths(read_table(spark, sample_dir, "pages"))
    assert get_physical_plan(content_paths).count("ArrowEvalPython") == 1
