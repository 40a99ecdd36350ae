"""All pages are made up for the test, some with deliberately broken markup."""

import random
import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barflow.llm import queries, site_styles
from barflow.llm.datasets import read_corpus
from barflow.llm.page_tree import parse_page
from barflow.llm.site_styles import extract_main_text
from tests.llm.support import LONG_TEXT, prose, table
from tests.support import values


def pages(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        text=pa.string(),
    )


def generate_alphabetic_text(rng: random.Random, n_words: int) -> str:
    return prose(rng, n_words).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;amp; &#x41;&nbsp;&lt;p&gt;",
            ["ab c d", "e &amp; A <p>"],
        ),
        (
            '<script>x = "</p>"</script><style>p {}</style><!-- <p>no --><a title="a > b">yes</a>',
            ["yes"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul>four</ul></div>1 < 2",
            ["one", "two", "three", "four", "1 < 2"],
        ),
        (
            '<p>a <span style="display: none">no</span><button>no</button>b<svg/> c<!-- never closed <p>',
            ["a b c"],
        ),
        (f"<P>&#{'9' * 5000};<SCRIPT>never closed", ["�"]),
    ],
    ids=["references", "no text", "implied ends", "hidden", "broken"],
)
def test_parses_text_blocks_like_a_browser(html, blocks):
    assert [block.text for block in parse_page(html)[1]] == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "li",
                "td",
                "div",
                "a",
                " ",
                '="',
                "<!--",
                "-->",
                "&",
                "script",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    elements, blocks = parse_page("".join(fragments))
    assert all(
        block.text == block.text.strip() and block.element in elements
        for block in blocks
    )


def test_learns_template_per_host_without_semantic_markup(spark):
    rng, rows, expected = random.Random(8), [], []
    slogan = (
        "Welcome to the finest site on the whole web, where "
        + generate_alphabetic_text(rng, 80)
    )
    for page_id in range(12):
        blocks = [
            generate_alphabetic_text(rng, 4),
            *(generate_alphabetic_text(rng, 20) for _ in range(rng.randint(1, 4))),
        ]
        article = f"<h2>{blocks[0]}</h2>" + "".join(
            f"<p>{block}" for block in blocks[1:]
        )
        footer = f"<div><div>{slogan}</div><div>Visitor {page_id}</div><div>{['Odd', 'Even'][page_id % 2]} day</div></div>"
        rows.append(
            (
                page_id,
                f"https://{'Aa'[page_id % 2]}.example/{page_id}",
                f"<div>{slogan}</div><div>{article}</div>{footer}",
                "old",
            )
        )
        expected.append((page_id, "\n\n".join(blocks)))
    # One host's boilerplate can be another host's article, and duplicates of an article do not form a template.
    rows += [
        (20 + i, "http://b.example/", f"<div>{slogan}</div><!-- {i} -->", "old")
        for i in range(6)
    ]
    expected += [(20 + i, slogan) for i in range(6)]
    assert values(extract_main_text(pages(spark, rows)), "page_id", "text") == sorted(
        expected, key=repr
    )


def test_removes_template_but_keeps_articles_in_small_section_of_large_host(spark):
    rng = random.Random(12)
    slogan = generate_alphabetic_text(rng, 40)
    texts = [generate_alphabetic_text(rng, 60) for _ in range(6000)]
    htmls = [f"<div><p>{text}</div>" for text in texts]
    for i in range(10):
        # Each short article has a node unique to its page, as does a notice nested deep in the template.
        texts.append(generate_alphabetic_text(rng, 10))
        article = f'<div><div class="{"x" * (i + 1)}">{texts[-1]}</div></div>'
        notice = "<blockquote>Closed today</blockquote>" * (i == 0)
        htmls.append(
            f"<section><div>{'<div>' * 5}<p>{slogan}</p>{notice}{'</div>' * 6}{article}</section>"
        )
    rows = [
        (page_id, "https://a.example/", html, None)
        for page_id, html in enumerate(htmls)
    ]
    assert dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    ) == dict(enumerate(texts))


def test_falls_back_to_markup_for_isolated_and_edge_case_pages(spark):
    semantic_html = """<form id="page"><header>Site</header><div class="cookieNotice">Accept</div>
        <ul><li><a href="/">Home</a></ul>
        <main><article><header><h1>Title</h1></header><p>The whole <a href="/x">story</a>, told at some length.</p>
        <div class="ad-slot">Buy</div><section id="comments"><p>First!</p></section>
        </article></main><aside>More</aside></form>"""
    htmls = [
        semantic_html,
        None,
        "",
        "plain",
        "<div>" * 20_000 + "deep",
        f"<p>{LONG_TEXT}",
        "<a " * 30_000,
    ]
    texts = [
        "Title\n\nThe whole story, told at some length.",
        "",
        "",
        "plain",
        "deep",
        LONG_TEXT,
        "",
    ]
    rows = [
        (page_id, [None, "no host", "//c.example"][page_id % 3], html, None)
        for page_id, html in enumerate(htmls)
    ]
    input_df = pages(spark, [*rows, rows[3], (None, None, "no id", None)])
    result_df = extract_main_text(input_df)
    assert result_df.columns == input_df.columns
    assert values(result_df, "page_id", "text") == sorted(
        [*enumerate(texts), (3, "plain"), (None, "no id")], key=repr
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_keeps_short_article_despite_boilerplate_class_names_on_ancestors(spark):
    html = f"""<header><h1>{"A long slogan. " * 20}</h1></header><div class="with-sidebar">
        <article class="post has-comments"><h1>Brief</h1><p>Very.</article>
        <aside><article><h1>Teaser</h1></article></aside></div>"""
    assert (
        extract_main_text(pages(spark, [(1, None, html, None)])).first().text
        == "Brief\n\nVery."
    )


def test_keeps_article_text_despite_boilerplate_keywords_in_classes_and_ids(spark):
    article = "<h2>Title</h2><p>The story, told at some length.</p>"
    htmls = [
        f'<article class="post tag-social-media">{article}</article>',
        f'<div class="content has-sidebar">{article}</div><div class="sidebar-left">More</div>',
        f'<header><h1>Site</h1></header><form id="aspnetForm">{article}<div class="ad-728x90">Buy</div></form>',
        f'<div class="main-sidebar">{article}</div>',
        f'<article><section id="related-work">{article}</section><div class="relatedPosts">Also</div></article>',
        article.replace("<h2>", '<h2 id="social-history">')
        + "<video><p>Your browser is too old.</p></video>",
        article.replace("<h2>", '<div class="post-header"><h2>').replace(
            "</h2>", "</h2></div><article>"
        ),
        f'{article}<ol class="comment-list"><h2>Comments</h2><li>{"A very long reply. " * 20}</ol>',
    ]
    rows = [(page_id, None, html, None) for page_id, html in enumerate(htmls)]
    expected = dict.fromkeys(
        range(len(htmls)), "Title\n\nThe story, told at some length."
    )
    assert (
        dict(extract_main_text(pages(spark, rows)).select("page_id", "text").collect())
        == expected
    )


def test_keeps_recurring_headings_and_numeric_tables_inside_article(spark):
    rng, rows, expected = random.Random(9), [], {}
    slogan = f"<div>{generate_alphabetic_text(rng, 30)}</div>"
    for page_id in range(30):
        title = generate_alphabetic_text(rng, 3)
        method = generate_alphabetic_text(rng, 60)
        cells = ["Flour", f"{rng.randrange(900)} g", "Salt", "1 pinch"]
        table_html = "<h2>Ingredients</h2><table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>".format(
            *cells
        )
        sections = [
            (table_html, ["Ingredients", *cells]),
            (f"<h2>Method</h2><p>{method}</p>", ["Method", method]),
        ]
        (first_html, first_blocks), (second_html, second_blocks) = sections[
            :: (-1) ** page_id
        ]
        html = f"{slogan}<div><h1>{title}</h1>{first_html}{second_html}<div>Print this recipe</div></div>{slogan}"
        rows.append((page_id, "https://recipes.example/", html, None))
        expected[page_id] = "\n\n".join([title, *first_blocks, *second_blocks])
    assert (
        dict(extract_main_text(pages(spark, rows)).select("page_id", "text").collect())
        == expected
    )


def test_subtree_importance_matches_recursive_reference(spark):
    rng = random.Random(10)
    parents = [None, *(rng.randrange(max(0, node - 4), node) for node in range(1, 30))]
    nodes = [
        (
            "host",
            node,
            parent,
            rng.randint(1, 4),
            rng.random(),
            rng.random(),
            rng.randrange(50),
        )
        for node, parent in enumerate(parents)
    ]

    def aggregate_subtree(node: int) -> tuple[int, float, float]:
        *_, n_styles, presentation, content, n_chars = nodes[node]
        child_totals = [
            aggregate_subtree(child)
            for child, parent in enumerate(parents)
            if parent == node
        ]
        size, varying, weighted = map(
            sum, zip((n_chars, content * n_chars, content * n_chars), *child_totals)
        )
        attenuation = site_styles.ATTENUATION**n_styles if child_totals else 1
        return (
            size,
            varying,
            (1 - attenuation) * presentation * size + attenuation * weighted,
        )

    schema = "host string, node long, parent long, n_styles long, presentation double, content double, n_chars long"
    aggregated_df = site_styles._aggregate_subtrees(
        spark.createDataFrame(nodes, schema)
    )
    assert sorted(values(aggregated_df, "node", "size", "varying", "weighted")) == [
        pytest.approx((node, *aggregate_subtree(node))) for node in range(30)
    ]


@pytest.mark.parametrize(
    "noise_names",
    [site_styles.NOISE_NAMES, frozenset()],
    ids=["with names", "without names"],
)
def test_extracts_exact_article_text_from_sample_pages(
    spark, sample_dir, monkeypatch, noise_names
):
    monkeypatch.setattr(site_styles, "NOISE_NAMES", noise_names)

    def extract_article(html: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in read_corpus(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(queries.main_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
