"""The pages in these tests, including their notices and user comments, are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlake.llm.html_page import Page
from roadlake.llm.site_tree import extract_main_text, main_text, site_style_trees
from tests.llm.corpus import row_counts, documents, prose


def pages(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def make_non_semantic_page(article, n_visitors):
    """Build a page with no semantic markup to identify the article."""
    return f"""<div class=k><div>{prose(12, "motto")}</div></div>
        <div class=k><h1>{article[:30]}.</h1><p>{article}<p>Thanks for reading.</div>
        <div class=k><div class=x>{prose(60, "terms")}</div><div class=y>{n_visitors} online</div></div>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "<p> a \n <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p>1 < 2",
            "a bc &lt; é\nd\n1 < 2",
        ),
        (
            "<nav>m</nav><header>h</header><article><header><h1>T</h1></header><p>a</article><div>x</div>",
            "T\na",
        ),
        (
            "<main><p>a<aside>s</aside><div class='ad-slot'>x</div><p>b<form>f</form></main><footer>f",
            "a\nb",
        ),
        (
            "<article><h1>T</h1></article><div id=userComments><article>a long comment</article></div>",
            "T",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>a text</p><div class=sidebar>s</div></div></form>",
            "T\na text",
        ),
        (
            "<ul><li><a href=1>one</a><li><a href=2>two</a></ul><div>some <a href='a>b'>text</a></div>",
            "some text",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p hidden>x<p>a<span style='display: none'>x</span><button>x</button>b",
            "ab",
        ),
        ("<p>a<span hidden>x<span>y</span>z</span>b", "ab"),
        ("<nav>m</nav><article><h1></h1></article><div>x</div>", ""),
        (
            "<main><article><h1>T</h1><p>text<article>me too</article></article><section>no</section>",
            "T\ntext",
        ),
        (
            "<div class=a><div><h1>T</h1></div><div class=b>the text</div></div><div class=c>me too</div>",
            "T\nthe text",
        ),
        (
            "<div class=s><h1>T</h1><p>first part</div><div class=s>more</div>",
            "T\nfirst part\nmore",
        ),
        (
            "<header>site</header><div class=post><header><h1>T</h1></header><p>text</div>",
            "T\ntext",
        ),
        ("<form><nav>m</nav><p>text</form>", "text"),
        ("plain text", "plain text"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a b='" * 5000, "deep", id="deep and unclosed"
        ),
    ],
)
def test_extracts_main_text_from_markup_only(html, text):
    assert main_text(Page(html), {}) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <svg> </svg> <article> <h1> </h2> < a &#0; <!--".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text(Page(" ".join(fragments)), {})
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_entropy_removes_template_without_semantic_markup(spark, as_if_huge):
    articles = {i: prose(40, i) for i in range(12)} | dict.fromkeys(
        range(20, 24), prose(40, "copied")
    )
    rows = [
        (i, make_non_semantic_page(text, i), f"https://site{i // 20}.example/{i}")
        for i, text in articles.items()
    ]
    texts = {
        row.page_id: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert all(
        texts[i] == f"{articles[i][:30]}.\n{articles[i]}\nThanks for reading."
        for i in range(12)
    )
    assert articles[20] in texts[20]


def extract_single_host_texts(spark, html_pages):
    rows = [
        (i, html, f"https://large.example/{i}") for i, html in enumerate(html_pages)
    ]
    return [row.text for row in sorted(extract_main_text(pages(spark, rows)).collect())]


@pytest.mark.parametrize("plans", ["spark", "as_if_huge"])
def test_removes_templates_of_rare_layouts_on_large_host(spark, request, plans):
    request.getfixturevalue(plans)
    layouts = ["tiny"] * 3 + ["small"] * 9 + ["modest"] * 20 + ["usual"] * 568
    articles = [prose(40, i) for i in range(len(layouts))]
    html_pages = [
        make_non_semantic_page(articles[i], i).replace("class=k", f"class={name}")
        for i, name in enumerate(layouts)
    ]
    expected = [
        f"{article[:30]}.\n{article}\nThanks for reading." for article in articles
    ]
    assert (
        extract_single_host_texts(spark, html_pages + html_pages[:1] * 9)
        == expected + expected[:1] * 9
    )


def test_removes_infrequent_notice_from_dominant_layout(spark):
    notice = f"<div class=n>{prose(60, 'notice')}</div>"
    html_pages = [
        f"<div class=a><h1>Title</h1><p>{prose(40, i)}{notice * (i < 3)}</div>"
        for i in range(200)
    ]
    assert extract_single_host_texts(spark, html_pages) == [
        f"Title\n{prose(40, i)}" for i in range(200)
    ]


@pytest.mark.parametrize(
    ("heading", "teaser_words", "is_exact"),
    [("h2", 50, True), ("h2", 0, False), ("h2", 15, False), ("h1", 50, False)],
)
def test_duplicate_article_with_unique_style_is_not_treated_as_template(
    spark, heading, teaser_words, is_exact
):
    def make_page(style, article, i):
        teaser = f"<div class=t>{prose(teaser_words, f'teaser {i}')}</div>"
        return f"""<div class={style}><{heading}>Title</{heading}><p>{article}</div>{teaser}
            <div class=x><p>{prose(60, "terms")}<p>{i} online</div>"""

    duplicate_article = prose(40, "copied")
    duplicates = [
        make_page("special", duplicate_article, 0 if is_exact else i) for i in range(3)
    ]
    texts = extract_single_host_texts(
        spark, duplicates + [make_page("usual", prose(40, i), i) for i in range(3, 200)]
    )
    assert all(
        duplicate_article in text and prose(60, "terms") not in text
        for text in texts[:3]
    )


def test_node_importance_equals_entropy(spark):
    rows = [
        (i, f"<div>{i // 2}<div class={'abcd'[i]}></div></div>", "http://A.example:80/")
        for i in range(4)
    ]
    importances = row_counts(
        site_style_trees(pages(spark, rows)), "presentation", "content", "n_layouts"
    )
    assert importances == Counter([(0.0, 1.0, 1), (1.0, 0.5, 4)])


def test_handles_edge_case_pages(spark):
    long_text = prose(60_000, "long")
    rows = [
        (1, None, "x"),
        (2, "", None),
        (None, "<p>😀", None),
        *[(3, "<p>a", "::")] * 3,
        (4, f"<p>{long_text}", ""),
    ]
    texts = ["", "", "😀", "a", "a", "a", long_text]
    expected = Counter(
        (page_id, url, text, len(text))
        for (page_id, _, url), text in zip(rows, texts, strict=True)
    )
    assert row_counts(extract_main_text(pages(spark, rows))) == expected
    assert extract_main_text(pages(spark, [])).collect() == []
