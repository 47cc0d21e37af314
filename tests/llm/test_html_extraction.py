"""Test main text extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, random_text
from tillbook.llm import queries
from tillbook.llm.dom import parse_page
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.tree_matching import Slot, match_trees

# In the first two layouts, boilerplate cannot be identified by tag or class name.
LAYOUTS = {
    "blocks": (
        '<div class="a">Welcome to our site, where we write about many things</div><div class="b">{links}</div>'
        '<div class="c"><div class="d"><h1>{title}</h1><div class="e">{paragraphs}<p>Thank you for reading.</p></div>'
        '</div><div class="f"><h3>More</h3><div>{teaser}</div></div></div>{extra}<div class="g">Printed here</div>'
    ),
    "table": (
        '<table><tr><td class="l">{links}<td class="m"><h1>{title}</h1>{paragraphs}<td class="r">{teaser}</table>'
        "<center>Best viewed with any browser</center>"
    ),
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{links}</nav><div id='cookieNotice'>{teaser}</div>"
        "<form><div class='with-sidebar'><main><article><header><h1>{title}</h1></header>{paragraphs}"
        "<div class='ad-slot'>{teaser}</div><section class='comments'><article><p>{teaser} {teaser}</p></article>"
        "</section></article><form><label>{teaser}</label></form></main><aside>{teaser}</aside></div></form>"
    ),
}
SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just  text", "just text"),
    (
        "<p>a&amp;amp;b &lt;i&gt; &#x1F600;<br>c\n\t<b>d</b>e<p>f</b></div>g &amp",
        "a&amp;b <i> \U0001f600 c de f g &",
    ),
    (
        "<title>no</title><script>var p='</p>'</script><!-- no --><p hidden>no</p><p>yes<span hidden>no</span>",
        "yes",
    ),
    ("<![unknown[ no ]]><p>yes", "yes"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<article>" + "<h2>h</h2><p>p</p>" * 20_000, " ".join(["h p"] * 20_000)),
]


def make_site_page(
    layout: str, page_id: int, paragraphs: list[str] | None = None, title: str = ""
) -> tuple[str, str]:
    paragraphs = paragraphs or [
        random_text(page_id * 10 + n, 40) for n in range(1 + page_id % 4)
    ]
    title = title or random_text(-page_id, 5)
    page = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<a href="/{word}">{word}</a> '
            for word in random_text(page_id + 500, 5).split()
        ),
        teaser=random_text(page_id + 900, 12),
        extra='<div class="h">Now on sale</div>' * (page_id % 2),
    )
    return page, " ".join([title, *paragraphs])


def run_extraction(spark, rows, **options) -> dict[int, str]:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "batch"], F.lit("in the way"))
    )
    return {
        key: row["text"]
        for key, row in collect_by_id(
            extract_main_text(name_collision_df, **options), "page_id"
        ).items()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_site_template(spark, layout):
    pages = {page_id: make_site_page(layout, page_id) for page_id in range(1, 90)}
    rows = [
        (n, f"https://{'WWW.' * (n % 2)}site.example/{n}", page)
        for n, (page, _) in pages.items()
    ]
    assert run_extraction(spark, rows, batch_pages=30) == {
        page_id: text for page_id, (_, text) in pages.items()
    }


@pytest.mark.parametrize("batch_pages", [2, 64])
def test_removes_template_from_rare_layouts_on_large_site(spark, batch_pages):
    layouts = ["blocks", "semantic", *["table"] * 23]
    pages = {
        page_id: make_site_page(layouts[page_id % 25], page_id)
        for page_id in range(1, 500)
    }
    rows = [
        (page_id, f"https://site.example/{page_id}", page)
        for page_id, (page, _) in pages.items()
    ]
    assert run_extraction(spark, rows, batch_pages=batch_pages) == {
        page_id: text for page_id, (_, text) in pages.items()
    }


def test_template_only_page_yields_empty_text(spark):
    rows = [
        (
            n,
            "http://site.example",
            f"<p>{random_text(n, 40) if n else ''}</p><div>Printed here</div>",
        )
        for n in range(8)
    ]
    assert run_extraction(spark, rows) == {
        n: random_text(n, 40) if n else "" for n in range(8)
    }


def test_removes_boilerplate_block_from_short_and_long_articles(spark):
    rows, expected = [], {}
    for n, num_sections in enumerate([2, 3, 4] * 6 + [12, 40]):
        title, sections = random_text(-n - 1, 5), [
            (random_text(n * 100 + k, 4), random_text(n * 100 + k + 50, 30))
            for k in range(num_sections)
        ]
        body = "".join(
            f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
        )
        page = f'<article><h1>{title}</h1>{body}<div class="legal">All rights reserved.</div></article>'
        rows.append((n, f"http://site.example/{n}", page))
        expected[n] = " ".join([title, *map(" ".join, sections)])
    assert run_extraction(spark, rows) == expected


def test_duplicates_and_revisions_are_not_treated_as_template(spark):
    shared_paragraphs = [random_text(n, 40) for n in range(5)]
    pages = {
        n: make_site_page(
            "semantic", n, [*shared_paragraphs, f"Revision {n // 2}"], "One headline"
        )
        for n in range(6)
    }
    rows = [
        (page_id, "http://site.example/story", page)
        for page_id, (page, _) in pages.items()
    ]
    assert run_extraction(spark, rows) == {
        page_id: text for page_id, (_, text) in pages.items()
    }


def test_extracts_text_from_standalone_edge_case_pages(spark):
    rows = [
        (n, None if n % 2 else f"http://{n}.example", page)
        for n, (page, _) in enumerate(SINGLE_PAGES)
    ]
    rows += [rows[2], (None, "http://other.example", "<p>no id")]
    assert run_extraction(spark, rows) == {
        page_id: text for page_id, (_, text) in enumerate(SINGLE_PAGES)
    }


def test_tree_matching_preserves_ancestry_and_order():
    first = Slot.of(
        [parse_page("<div><h1></h1><p></p></div><ul><li></li></ul><pre></pre>").root]
    )
    second = Slot.of(
        [
            parse_page(
                "<ul><li></li></ul><div><h1></h1><pre></pre><p></p><p></p></div>"
            ).root
        ]
    )
    assert match_trees(first, second)[0] == match_trees(second, first)[0] == 4


def test_long_sibling_lists_are_matched_in_order():
    sections = "<h2></h2><p></p>" * 2000
    first, second = (
        Slot.of([parse_page(page).root])
        for page in ("<pre></pre>" + sections, sections + "<pre></pre>")
    )
    assert match_trees(first, second)[0] == 4001


def test_query_extracts_article_text_from_sample_pages(spark, data_root):
    actual = collect_by_id(
        queries.html_extraction(spark, str(data_root / "sf0.1")), "page_id"
    )
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
