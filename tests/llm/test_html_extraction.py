"""Tests for article extraction. All pages and sites are synthetic."""

import html
import random
import re
from itertools import product

import pytest

from riskloom.llm import queries
from riskloom.llm.html_extraction import infer_templates, extract_articles
from riskloom.llm.markup import Page
from riskloom.llm.slots import TemplateToken, extract_main_text, match_template
from riskloom.sources.tables import read_table
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SEMANTIC_HTML_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p > b {}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice">We use cookies</div><script>var end = "</p><p>";</script>
<main><article><header><h1>Head&shy;line</h1></header><!-- <p>gone</p> -->
<p title="a > b">One  <b>bold</b>\n&amp; <a href="#">linked</a> 1 < 2&#33;<span class="ad-label">Ad</span>
<p><i>Two<br>Three<p hidden>Unseen<ul><li>Four<li>Five</ul><div class="advert">Buy</div>
<div><a href="/1">More</a> <a href="/2">Stories</a></div><form><p>Sign up</p></form>
<section class="comments">
<article><p>A remark that is far longer than the whole of the story.</p></article></section>
</article><aside>Elsewhere</aside></main><footer>Imprint</footer>"""

# Page layouts without semantic tags or class names, and the paragraph markup variants used in them.
PAGE_TEMPLATES = [
    "{notice}<div>{menu}</div><div>{title}{story}</div><div>{menu}<p>{teaser}</div>{talk}<div>Imprint</div>",
    "<table><tr><td>{menu}<td>{title}{story}<td>{teaser}<tr><td>Imprint</table>",
    "<div class=c1>{menu}</div><div class=c2>{title}{story}{talk}</div><div class=c3><p>{teaser}</div>",
    "<h1>Site</h1><div id=w><div class=a>{title}<div class=b>{story}</div></div>{talk}</div>{notice}",
]
PARAGRAPH_TEMPLATES = [
    "<p>{}",
    "{}<br><br>",
    "<section><p>{}</section>",
    "<blockquote><p>{}</blockquote>",
]


def make_pages_df(spark, rows):
    rows_with_ids = [
        (page_id, url, source) for page_id, (url, source) in enumerate(rows)
    ]
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows_with_ids)
    )


def make_non_semantic_page(page_index: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup and boilerplate longer than a short article."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    optional_block = "<div class='q'><p>Only on every other page.</p></div>" * (
        page_index % 2
    )
    return (
        f"<div class='x'><p>{prose(0, 150)}</p></div>"
        f"<div class='y'>{article_html}{optional_block}<p>Thanks for reading.</p></div>"
        f"<div class='z'><p>{prose(-1 - page_index, 15)}</p></div>"
    )


def collect_texts(articles_df) -> list[str]:
    return [text for _, text in collect_sorted_rows(articles_df, "page_id", "text")]


def test_inferred_template_extracts_article_from_non_semantic_markup(spark, many_tasks):
    shared_quote = "A passage that many stories quote."
    articles = [
        [prose(10 * n + part + 1, 60) for part in range(n % 3 + 1)] for n in range(30)
    ]
    articles = [
        article + [shared_quote] * (n % 5 < 2) for n, article in enumerate(articles)
    ]
    articles[7] = ["Tiny."]
    articles[20:] = [articles[20]] * 10
    sources = [make_non_semantic_page(n, article) for n, article in enumerate(articles)]
    pages_df = make_pages_df(
        spark, [("http://news.example/", source) for source in sources]
    ).repartition(4)
    assert collect_texts(extract_articles(pages_df)) == [
        "\n".join(article) for article in articles
    ]
    assert extract_main_text(Page(sources[7]), []) != "Tiny."

    unseen_df = make_pages_df(
        spark, [("https://NEWS.example/new", make_non_semantic_page(31, ["Fresh."]))]
    )
    assert collect_texts(extract_articles(unseen_df, infer_templates(pages_df))) == [
        "Fresh."
    ]


def test_extracts_exact_article_text_across_layouts(spark):
    rng, rows, expected = random.Random(1), [], []

    def generate_paragraphs(min_count: int, max_count: int) -> list[str]:
        return [
            prose(rng.getrandbits(30), rng.randint(8, 60))
            for _ in range(rng.randint(min_count, max_count))
        ]

    for site_id, (page_template, paragraph_template) in enumerate(
        product(PAGE_TEMPLATES, PARAGRAPH_TEMPLATES)
    ):
        for _ in range(20):
            title, *paragraphs = generate_paragraphs(3, 8)
            comments_html = "".join(
                f"<div class=r><b>Someone</b><p>{comment}</div>"
                for comment in generate_paragraphs(0, 4)
            )
            source = page_template.format(
                notice="<div>By reading on you agree.</div>" * rng.randint(0, 1),
                menu=f"<ul><li><a href=/>Home</a><li><a href=/next>{generate_paragraphs(1, 1)[0]}</a></ul>",
                title=f"<h1>{title}</h1>",
                story="".join(map(paragraph_template.format, paragraphs)),
                teaser=generate_paragraphs(1, 1)[0],
                talk=f"<div class=t>{comments_html}</div>",
            )
            rows.append((f"http://site{site_id}.example/", source))
            expected.append("\n".join([title, *paragraphs]))
    assert collect_texts(extract_articles(make_pages_df(spark, rows))) == expected


def test_token_class_matches_only_in_order_and_within_matched_parent():
    page = Page("<div class='a'><p>x</p></div><div class='b'></div>")
    root, first, inner, second = (
        TemplateToken(e.role, (e.parent or e).role, 0, 0, False) for e in page.elements
    )
    assert len(match_template([[root, first, second], [inner]], page)) == 4
    assert not match_template([[root, second, first], [inner]], page)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            SEMANTIC_HTML_PAGE,
            "Head\xadline\nOne bold & linked 1 < 2!\nTwo\nThree\nFour\nFive",
        ),
        (
            "<form><div class=menu>Menu</div><div><h1>Title</h1><p>All in a form</div></form>",
            "Title\nAll in a form",
        ),
        (
            "<h1>Title</h1><div class=t><div>First part</div><div>Second part</div></div>",
            "Title\nFirst part\nSecond part",
        ),
        (
            "<table><tr><td><a href=/>Home</a><td><p>In a cell<p>and on</table>",
            "In a cell\nand on",
        ),
        ("<p>a<b><p>b</b>c</i></p></div>d<p class='cut", "a\nbc\nd"),
        ("plain &lt;text&gt; &#" + "9" * 5000 + ";", "plain <text> �"),
        ("<nav>Only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "named parts",
        "form",
        "bare boxes",
        "table",
        "misnested",
        "references",
        "no article",
        "deep",
    ],
)
def test_falls_back_to_page_markup_without_template(source, expected):
    assert extract_main_text(Page(source), []) == expected


def test_handles_edge_case_rows(spark):
    article = [prose(n) for n in range(1, 5)]
    long_article = [f"Paragraph {n}" for n in range(30_000)]

    def render_article(paragraphs):
        return "<article><p>" + "<p>".join(paragraphs)

    versions = [[*article, f"Revision {n}. {prose(n + 9)}"] for n in range(4)]
    rows = [
        ("http://a.example/", None),
        ("http://a.example/", ""),
        (None, render_article(long_article)),
    ]
    rows += [("http://copies.example/", render_article(article))] * 4
    rows += [
        ("http://versions.example/", render_article(version)) for version in versions
    ]
    expected = [[], [], long_article, *[article] * 4, *versions]
    assert collect_texts(extract_articles(make_pages_df(spark, rows))) == [
        "\n".join(blocks) for blocks in expected
    ]
    assert extract_articles(make_pages_df(spark, [])).isEmpty()


def test_query_extracts_article_from_each_sample_page(spark, corpus_dir):
    expected = []
    for page_id, url, source in collect_sorted_rows(
        read_table(spark, corpus_dir, "pages")
    ):
        article_html = "".join(
            re.findall("<article>(.*)</article>", source or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, corpus_dir)) == expected
