"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import re

import pytest

from tests.llm.corpus import collect_by_id, generate_text, table, with_clashing_columns
from tests.support import collect_sorted_tuples
from tripledger.llm.extraction import extract_main_text
from tripledger.llm.page_outline import Element, Outline
from tripledger.llm.wrappers import extract_main_texts, match_trees

PAGES_SCHEMA = "page_id long, url string, html string"

# The first five layouts have no semantic tags or class names that identify the article.
LAYOUTS = {
    "opaque names": """<div class=k>{links}</div><div class=q>{notice}</div><div class=w><div class=m><h1>{title}</h1>
        <div class=t>{body}<p>Tell your friends.</p><div class=z>{advert}</div></div><div class=r>{comments}</div></div>
        <div class=s>{advert}</div></div><div class=f>{notice}</div>""",
    "bare blocks": "<div>{links}</div><div>{notice}</div><div><h1>{title}</h1>{body}</div><div>{advert}</div>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{notice}</table>",
    "boxed paragraphs": """<div class=k>{links}</div><div class=m><h1>{title}</h1>{boxes}</div>
        <div class=s>{advert}</div><div class=f>{notice}</div>""",
    "listed comments": "<div class=m><h1>{title}</h1>{body}</div><div class=r><h2>Your say</h2><ol>{items}</ol></div>",
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside><form><label>Mail</label><input></form></article>
        <section id=comments>{comments}</section></main><footer>{notice}</footer>""",
    "all in a form": """<form><div class="page has-sidebar"><ul class=mainMenu>{links}</ul>
        <div class=post><h1>{title}</h1>{body}</div><div class=sidebar>{advert}</div></div></form>""",
    "form without a headline": """<form><ul class=menu>{links}</ul><div class=post><h2>{title}</h2>{body}</div>
        <div class=sidebar>{advert}</div></form>""",
    "framed main": """<header><h1>The Site</h1></header><div class="layout sidebar-left">
        <main><h2>{title}</h2>{body}</main><aside>{advert}</aside></div>""",
    "described boxes": """<div class="content with-sidebar"><div class="post tag-social has-comments">
        <h2>{title}</h2>{body}</div><div class=sidebar-with-ads>{advert}</div></div><footer>{notice}</footer>""",
}


def page(layout, seed):
    """Generate a page and return its HTML and expected article text."""
    title = generate_text(5, (seed, "title"))
    paragraphs = [generate_text(25, (seed, i)) for i in range(1 + seed % 4)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f"<li><a href='/{i}'>{generate_text(3, (seed, 'link', i))}</a>"
            for i in range(seed % 5 + 1)
        ),
        boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        items="".join(
            f"<li><p>{generate_text(40, (seed, 'item', i))}" for i in range(seed % 4)
        ),
        notice=generate_text(150, "notice"),
        advert=generate_text(12, ("advert", seed % 4)),
        comments="".join(
            f"<div class=c><p>{generate_text(40, (seed, 'said', i))}</p></div>"
            for i in range(seed % 3)
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{html}", " ".join(
        [title, *paragraphs]
    )


def extract_texts(*html_pages):
    return extract_main_texts([Outline.of(html) for html in html_pages])


def test_simple_tree_matching_preserves_ancestry_and_order():
    def make_tree(tag, *children):
        return Element((tag, ""), children=list(children))

    left = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("b"),
        make_tree("a", make_tree("y"), make_tree("z")),
        make_tree("c", make_tree("d")),
    )
    right = make_tree(
        "r",
        make_tree("a", make_tree("y"), make_tree("z")),
        make_tree("b"),
        make_tree("d"),
        make_tree("c"),
    )
    size, pairs = match_trees(left, right)
    assert size == 5
    assert [(left_node, right_node) for left_node, right_node, _ in pairs] == [
        (left.children[2], right.children[0]),
        (left.children[3], right.children[3]),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    html_pages, articles = zip(*(page(layout, seed) for seed in range(20)))
    assert extract_texts(*html_pages) == list(articles)


def test_detecting_long_boilerplate_requires_multiple_pages():
    (html, article), (other_html, _) = page("bare blocks", 0), page("bare blocks", 1)
    assert extract_texts(html) != [article] == extract_texts(html, other_html)[:1]


def test_template_only_page_returns_empty_text():
    html_pages = [page("opaque names", seed)[0] for seed in range(0, 60, 3)]
    assert (
        extract_texts(
            re.sub("<h1>.*</h1>|<p>[^T].*?</p>", "", html_pages[0]), *html_pages
        )[0]
        == ""
    )


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    html, article = page("semantic", 3)
    assert (
        extract_texts(*(html.replace("The Site", f"Visit {i}") for i in range(9)))
        == [article] * 9
    )
    versions = [html.replace("</p><aside>", f" v{i}</p><aside>") for i in range(9)]
    assert extract_texts(*versions) == [f"{article} v{i}" for i in range(9)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "plain &amp; simple&#33; &eacute;&#x68a6; &lt;p&gt; &amp;lt; &bogus;",
            "plain & simple! é梦 <p> &lt; &bogus;",
        ),
        (
            "<p>in<b>line</b>\n\t text<br>broken<p><i>unclosed<p>a < b",
            "inline text broken unclosed a < b",
        ),
        (
            "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes<![if x]><![bad <p>",
            "yes",
        ),
        (
            "<article><p>a <a href=x>link</a> stays<span hidden>no</span><ul><li>one<li>two</ul></article>",
            "a link stays one two",
        ),
        (
            "<article><p>Figures<table><tr><td>1<td>2<tr><td>3<td>4</table><p>end</article>",
            "Figures 1 2 3 4 end",
        ),
        ("<div><span class=ad>never closed</div><p>the rest", "the rest"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("<nav>menu</nav><form><h2>Sign in</h2><p>Enter your name<input></form>", ""),
        (
            "<main><p>short<div class=comments><p>a reader had much more to say</div></main>",
            "short",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_handles_edge_case_markup_in_single_page(html, text):
    assert extract_texts(html) == [text]


def test_learns_templates_per_host_and_splits_large_hosts_into_groups(spark):
    sites = [
        ("HTTP://Big.example:80", "opaque names", 150),
        ("https://user@small.example", "table", 12),
    ]
    pages = [
        (f"{site}/{seed}?x=1", *page(layout, seed))
        for site, layout, count in sites
        for seed in range(count)
    ]
    pages_df = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    results = collect_by_id(
        extract_main_text(with_clashing_columns(pages_df), group_pages=40), "page_id"
    )
    assert [
        (results[page_id]["url"], results[page_id]["text"])
        for page_id in range(len(pages))
    ] == [(url, text) for url, _, text in pages]


def test_handles_nulls_long_pages_duplicate_rows_and_empty_input(spark):
    paragraphs = [generate_text(20, seed) for seed in range(5000)]
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, "<p>x"),
        (None, None, "<p>x"),
        (3, "//a", "<p>".join(paragraphs)),
    ]
    assert collect_sorted_tuples(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    ) == [
        (None, "x"),
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, " ".join(paragraphs)),
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
