"""Test main text extraction with site style trees. All pages, including malformed ones and comments, are synthetic."""

import html
import math
import random
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest

from ripplecast.llm import queries
from ripplecast.llm.dom import Page
from ripplecast.llm.style_tree import extract_main_text, site_style_trees
from ripplecast.operators.small_tables import create_small_dataframe
from tests.llm.corpus import (
    to_multiset,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
# Only the first two templates mark boilerplate with semantic tags or class names.
SITE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{varying}</aside><footer>Filed {n}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><form>Search<input></form>""",
    "named": """<form><div class="page sidebar-left"><div class="cookieBanner">We use cookies</div>
        <div class="post post-{n}"><h1>{title}</h1><div class="entry has-ads">{body}
        <div class="ad-slot">{varying}</div></div></div><div class="sidebar"><p>{comment}</p></div></div></form>""",
    "opaque": """<div class="k">{menu}</div><div class="q"><div class="w"><h1>{title}</h1>{body}
        <div class="z">Tell your friends about page {n}</div><ul><li><a href="/{n}">{varying}</a></ul></div>
        <div class="v"><div><p>{comment}</p></div></div></div><div class="f">All rights reserved</div>""",
    "bare": """<div>{menu}</div><div><div><h1>{title}</h1></div><div>{body}</div><div>{varying}</div></div>
        <div>Printed on day {n}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{varying}<tr><td>Imprint and contact</table>""",
    "flat": """<div>Welcome to our site</div>{menu}<h1>{title}</h1>{body}<div>Thanks for reading</div>""",
}


def line(n_words, *seed):
    return " ".join(generate_text(n_words, seed).split())


def generate_site_pages(template_name, n_pages):
    """Yield ``(page_id, url, html, expected_text)`` rows for a site template."""
    for n in range(n_pages):
        title, paragraphs = line(4, template_name, n), [
            line(40, template_name, n, i) for i in range(2 + n % 3)
        ]
        fields = {
            "menu": MENU,
            "varying": line(6, "varying", n),
            "comment": line(25, "comment", n),
            "n": n,
        }
        markup = SITE_TEMPLATES[template_name].format(
            title=title, body="".join(f"<p>{text}</p>" for text in paragraphs), **fields
        )
        yield n, f"https://{template_name}{n_pages}.example.org/{n}", markup, "\n\n".join(
            [title, *paragraphs]
        )


def make_pages(spark, rows):
    return create_small_dataframe(
        spark, [row[:3] for row in rows], "page_id bigint, url string, html string"
    ).coalesce(3)


def assert_extracts(pages, expected_rows):
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in expected_rows
    )


@pytest.mark.usefixtures("either_lookup")
def test_extracts_articles_across_site_templates(spark):
    rows = [row for name in SITE_TEMPLATES for row in generate_site_pages(name, 8)]
    rows += [
        row for name in ("semantic", "named") for row in generate_site_pages(name, 1)
    ]
    assert_extracts(make_pages(spark, rows), rows)


def test_markup_hints_preserve_article_text_and_remove_ads_and_comments(spark):
    comment = '<div><div class="a">{varying}</div><p>{varying}</p></div>'
    cases = [
        (
            '<h1>{title}</h1><article class="post comments-open"><p>{text}</p></article>',
            "{title}|{text}",
        ),
        (
            '<article><p>{text}<section id="related-work"><h2>Also</h2><p>{varying}</section>',
            "{text}|Also|{varying}",
        ),
        (
            '<article><h2 id="market-share">Market share</h2><p>{text}</p></article>',
            "Market share|{text}",
        ),
        (
            '<article><p>{text} <span class="share-price">{title}</span></p></article>',
            "{text} {title}",
        ),
        (
            '<header><h1>We</h1></header><div class="post"><header><h1>{title}</h1></header><p>{text}',
            "{title}|{text}",
        ),
        (
            '<article><p>{text}<table><tr><th class="k">Cost<td class="price">{n}.50</table>',
            "{text}|Cost|{n}.50",
        ),
        (
            '<article><p>{text}</p><div class="price">$1{n}</div><div class="z">Seen {n} times</div>',
            "{text}|$1{n}",
        ),
        (
            '<article><p>{text}</p><div class="share-this">Tell your friends</div></article>',
            "{text}",
        ),
        (
            '<article><p>{text}</p><ins class="ad"><div>{varying}</div></ins><p>{title}</article>',
            "{text}|{title}",
        ),
        (
            '<article><p>{text}<span class="ad">never closed<p>{title}</article>',
            "{text}|{title}",
        ),
        (
            '<article><p>{text}</p><div class="responses"><p>{varying}</p></div></article>',
            "{text}",
        ),
        ('<article><p>{text}</p><div class="x">THREAD</div></article>', "{text}"),
    ]
    rows = []
    for host, (markup, expected) in enumerate(cases):
        for n in range(8):
            fields = {
                "title": line(4, n),
                "text": line(70, host, n),
                "varying": line(6, "varying", n),
                "n": n,
            }
            page = MENU + markup.replace("THREAD", comment * (1 + n % 3)).format(
                **fields
            )
            rows.append(
                (
                    n,
                    f"http://{host}.example/{n}",
                    page,
                    expected.replace("|", "\n\n").format(**fields),
                )
            )
    assert_extracts(make_pages(spark, rows), rows)


def reference_style_tree(html_pages):
    """Return each page's text from nodes with at least half the maximum content importance.

    The pages must be well-formed and belong to the same host.
    """

    def extract_blocks(element, path=()):
        path = (*path, element.tag, element.get("class"))
        return (
            [(path, element.text)]
            if element.text
            else [block for child in element for block in extract_blocks(child, path)]
        )

    pages = [extract_blocks(ElementTree.fromstring(markup)) for markup in html_pages]
    page_counts_by_path = defaultdict(Counter)
    for path, text in (block for page in pages for block in set(page)):
        page_counts_by_path[path][text] += 1
    importance = {
        path: 1
        - sum(len(text) * math.log(n, len(pages) + 1) for text, n in texts.items())
        / sum(map(len, texts))
        for path, texts in page_counts_by_path.items()
    }
    threshold = max(importance.values()) / 2
    return [
        "\n\n".join(text for path, text in page if importance[path] >= threshold)
        for page in pages
    ]


def test_entropy_scoring_matches_reference_without_markup_hints(spark):
    rng, rows = random.Random(0), []
    for host in range(12):
        cardinalities = {name: rng.choice([1, 2, 3, 5, 8, 12]) for name in "qrstuvw"}
        divs = (
            "".join(
                f'<div class="{k}">{line(9, k, n % v)}</div>'
                for k, v in cardinalities.items()
            )
            for n in range(12)
        )
        html_pages = [
            f'<div class="o"><p>{line(30, n)}</p>{inner}</div>'
            for n, inner in enumerate(divs)
        ]
        rows += [
            (host, f"http://{host}.example/", *page)
            for page in zip(html_pages, reference_style_tree(html_pages))
        ]
    assert len({text.count("\n\n") for *_, text in rows}) > 2
    assert_extracts(make_pages(spark, rows), rows)


def test_boilerplate_is_detected_per_host(spark):
    def make_page_row(host, n, box_text):
        text = line(30, host, n)
        markup = f'<article><h2>Summary</h2><p>{text}</p><div class="box">{box_text}</div></article>'
        return n, f"http://user@{host}:80/{n}", markup, f"Summary\n\n{text}"

    repeating_rows = [
        make_page_row("a.example" if n % 2 else "A.example", n, "The same words")
        for n in range(6)
    ]
    box_texts = ["The same words", *(line(3, n) for n in range(5))]
    varying_rows = [
        make_page_row("b.example", n, box_text) for n, box_text in enumerate(box_texts)
    ]
    rows = repeating_rows + [
        (*row[:3], f"{row[3]}\n\n{box_text}")
        for row, box_text in zip(varying_rows, box_texts)
    ]
    assert_extracts(make_pages(spark, rows), rows)

    nodes = {
        (node.host, node.tag): node
        for node in site_style_trees(make_pages(spark, rows)).collect()
    }
    assert nodes["a.example", "div"].content == pytest.approx(1 - 0.920782, abs=1e-6)
    assert (
        nodes["b.example", "div"].content,
        nodes["b.example", "article"].presentation,
    ) == (1, 0)
    assert nodes["a.example", "p"].parent_node == nodes["a.example", "article"].node


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a &amp; b&#33; &lt;p&gt; &amp;amp;<p>c\n\t d&nbsp;e ",
            ["a & b! <p> &amp;", "c d e"],
        ),
        (
            '<script>x = "</p>"</script><style>p {}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<p title="a > b">un<b>broken</b> 1 < 2</p></div></p>tail',
            ["unbroken 1 < 2", "tail"],
        ),
        ("one<br>line<br/> <br>next<hr>last", ["one line", "next", "last"]),
        (
            'a <span class="ad">x <span>y</span> z</span>b <button>Go</button>c',
            ["a b c"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("text<script>never closed <p>code", ["text"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in Page(markup, "host").blocks] == blocks


def test_handles_edge_case_rows(spark):
    long_text = line(60_000, "long")
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "plain text", "plain text"),
        (None, "http://b.example/", "<nav>only a menu</nav><article></article>", ""),
        *[(4, "http://c.example/", "<p>twice</p><p hidden>never</p>", "twice")] * 2,
        (5, "http://d.example/", "<div>" * 3_000 + "deep", "deep"),
        (6, "not a url", f"<p>{long_text}", long_text),
    ]
    assert_extracts(with_conflicting_columns(make_pages(spark, rows)), rows)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_query_extracts_article_text_from_stored_pages(spark, small):
    def extract_article(markup):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_parquet_rows(small, "pages", ("page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert to_multiset(queries.main_texts(spark, small)) == to_multiset(expected)
