"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aisleseat.llm import queries
from aisleseat.llm.html_text import (
    extract_text,
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from aisleseat.operators.staging import create_literal_df
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import assert_same_rows, table_rows

BLOCKS = ["A headline", prose(1, 70), "Short.", prose(2, 45), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
DIVS = "".join(f"<div>{block}</div>" for block in BLOCKS)
LINKS = "<ul>" + '<li><a href="/">Some other page</a></li>' * 6 + "</ul>"
CHATTER, RANT = prose(3, 25), prose(4, 400)
COMMENT_THREAD = f"<div><b>Reader</b><p>{CHATTER}</p></div>" * 40

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{RANT}</p></aside></main><footer><p>{CHATTER}</p></footer>",
    "named": f'<div id="siteHeader">{CHATTER}</div><div class="page has-sidebar"><div>{BODY}</div>'
    f'<div id="comments"><p>{RANT}</p></div></div><div class="cookie-bar">{CHATTER}</div>',
    "unnamed": f"<div>{CHATTER}</div><div>{LINKS}</div><div><div>{BODY}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div><p>{CHATTER}</p></div>",
    "unnamed comments": f'<div class="a1">{LINKS}</div><div class="b2">{BODY}</div><div class="c3">'
    + f'<div class="d4"><b>Reader</b><p>{CHATTER}</p><a href="#">Answer</a></div>' * 8
    + "</div>",
    "long unnamed comments": f"<div><h1>Site</h1><p>A motto</p></div><div>{BODY}</div><div>"
    + f"<div><p>{prose(5, 60)}</p></div>" * 6
    + "</div>",
    "comments in main": f"<main><article>{BODY}</article><div><p>{RANT}<p>{RANT}</div></main>",
    "prose beside main": f"<main>{BODY}</main><div><p>{RANT}<p>{RANT}</div>",
    "comments under a heading": f"<div><div>{BODY}</div><div><h3>Reader comments</h3>{COMMENT_THREAD}",
    "comments in the article": f"<article>{BODY}<h2>Kommentare (40)</h2>{COMMENT_THREAD}</article>",
    "comments as articles": f"<article>{BODY}"
    + f"<article><p>{RANT}</p></article>" * 2,
    "article in an article": f"<article><article>{BODY}</article></article>",
    "named header": f'{LINKS}<div><div class="entry-header"><h1>{BLOCKS[0]}</h1></div>'
    f'<div class="entry-content">{BODY.partition("</h1>")[2]}</div></div><div>{COMMENT_THREAD}</div>',
    "only divs": f"<div>{LINKS}</div><div>{DIVS}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now<tr><td>All rights reserved</table>",
    "line breaks": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<td>Buy now</table>",
    "flat": f"<div>Welcome</div>{LINKS}{BODY}<div>All rights reserved</div>",
    "flat in a wrapper": f'<div><div>Welcome</div>{LINKS}{BODY}<div class="ad">{CHATTER}</div>'
    "<div><p>All rights reserved</p></div></div>",
    "in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form><form><p>{CHATTER}</p></form>",
    "interrupted": f"<article><header><h1>{BLOCKS[0]}</h1></header><p>{BLOCKS[1]}"
    f'<div class="ad">{CHATTER}</div><p>{BLOCKS[2]}<button>Like</button><p hidden>{CHATTER}'
    f"<form><p>{CHATTER}</form><section><p>{BLOCKS[3]}</section><ul><li>{BLOCKS[4]}</ul>{LINKS}"
    f'<section class="comments"><article><p>{RANT}</p></article></section></article>',
    "in parts": f'{LINKS}<div><h1>{BLOCKS[0]}</h1><div class="part"><p>{BLOCKS[1]}</p></div>'
    f'<div class="part"><p>{BLOCKS[2]}<p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div><div>Imprint</div>',
    "head apart": f'{LINKS}<div class="a"><h1>{BLOCKS[0]}</h1></div>'
    f'<div class="b">{BODY.partition("</h1>")[2]}</div><div>Imprint</div>',
    "teasers": f"<div>{BODY}</div><div>"
    + "<article><h2><a href=/>Next story</a></h2><p>Read it here.</p></article>" * 3,
}
FRAGMENTS = re.split("(?=<)", "".join(LAYOUTS.values()))


def test_query_extracts_article_from_every_page(spark, medium_dir):
    expected = []
    for page in table_rows(medium_dir, "pages"):
        article = re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir).collect(), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Site</title><script>x = "</p>"</script></head><body>'
    assert extract_main_text(head + LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f'<form><div id="menu">{LINKS}</div><div id="content">%s</div></form>',
        f'<div class="sidebar-right"><article>%s</article><div class="sidebar">{CHATTER}</div>',
        f'<div class="story__body">%s</div><div>{COMMENT_THREAD}</div>',
    ],
    ids=range(3),
)
def test_extracts_article_without_headline(page):
    assert (
        extract_main_text(page % BODY.partition("</h1>")[2]).split("\n") == BLOCKS[1:]
    )


def _paragraphs(name, count, words=50):
    texts = [prose(f"{name} {i}", words) for i in range(count)]
    return (
        texts,
        f'<div class="{name}">'
        + "".join(f"<p>{text}</p>" for text in texts)
        + "</div>",
    )


@pytest.mark.parametrize("counts", [(5, 8), (8, 5), (3, 30), (30, 3)], ids=str)
@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>Title</h1>%s%s</main>",
        f"{LINKS}<h1>Title</h1>%s%s<div>Imprint</div>",
        f'{LINKS}<div><h1>Title</h1>%s<div class="ad">{CHATTER}</div>{LINKS}%s</div><p>Imprint',
        "<main><div><h1>Title</h1>%s</div>%s</main>",
        f"<main><h1>Title</h1><div>%s</div><div><div>%s</div>{LINKS}</div></main>",
        f"<main><h1>Title</h1>%s%s<div><h1>Another story</h1><p>{prose(6, 60)}</p></div></main>",
        "<main><h1>Title</h1>%s%s<div>"
        + f"<div><b>Reader</b><p>{prose(6, 60)}</p></div>" * 2,
    ],
    ids=range(7),
)
def test_extracts_full_article_split_across_divs_with_different_classes(page, counts):
    (intro, intro_html), (rest, rest_html) = map(_paragraphs, ("intro", "rest"), counts)
    assert extract_main_text(page % (intro_html, rest_html)).split("\n") == [
        "Title",
        *intro,
        *rest,
    ]


def test_keeps_final_section_with_one_short_paragraph():
    (rest, rest_html), (end, end_html) = _paragraphs("rest", 8, words=80), _paragraphs(
        "end", 1, words=25
    )
    page = f"<main><h1>Title</h1>{rest_html}{end_html}</main>"
    assert extract_main_text(page).split("\n") == ["Title", *rest, *end]


def test_keeps_lead_with_headline_regardless_of_length():
    (lead, lead_html), (rest, rest_html) = _paragraphs(
        "lead", 12, words=3
    ), _paragraphs("rest", 8)
    page = f'{LINKS}<h1>Title</h1>{lead_html}<div class="ad">{CHATTER}</div>{rest_html}<div>Imprint</div>'
    assert extract_main_text(page).split("\n") == ["Title", *lead, *rest]


def test_site_name_before_menu_is_not_treated_as_headline():
    texts, body = _paragraphs("rest", 8)
    assert (
        extract_main_text(f"<div><h1>Site</h1><p>A motto</p></div>{LINKS}{body}").split(
            "\n"
        )
        == texts
    )


def test_comment_section_ends_at_next_heading_of_same_level():
    page = f"<article>{BODY}<h2>2 replies</h2><h3>Reader</h3>{COMMENT_THREAD}<h2>Comments on it</h2><p>More"
    assert extract_main_text(page).split("\n") == [*BLOCKS, "Comments on it", "More"]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> Fish &amp;\n\t<b>chi</b>ps&#33; &lt;p&gt; &amp;lt; </p>",
            "Fish & chips! <p> &lt;",
        ),
        ("<article><p>a<br>b</p></i></div><p>c<!-- d --> <a href=x>e</a>", "a\nb\nc e"),
        (f"<div>{CHATTER}</div><article>Tiny.</article>", "Tiny."),
        (
            '<pre><code>x = 1 <span class="comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ("no markup at all", "no markup at all"),
        ("<![what]><p>after an odd section", "after an odd section"),
        (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(max_size=5) | st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_gaussian_smooth_preserves_constant_and_spreads_peak():
    assert gaussian_smooth(np.full(2, 5.0), 2.0) == pytest.approx([5, 5])
    peak = gaussian_smooth(np.eye(15)[7], 1.0)
    assert peak.sum() == pytest.approx(1) and peak[6] / peak[7] == pytest.approx(
        np.exp(-0.5)
    )


def test_two_means_threshold_separates_clusters():
    assert two_means_threshold(np.array([50.0, 1, 2, 40, 0, 3, 70])) == 40


def test_extracts_text_for_every_edge_case_row(spark):
    long_page = "<article>" + f"<p>{CHATTER}</p>" * 5000
    rows = [
        (1, "u", BODY),
        (1, "u", BODY),
        (None, None, None),
        (2, "", ""),
        (3, "u", long_page),
    ]
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    actual = extract_text(
        with_clashing_columns(pages_df).selectExpr("*", "1 AS text")
    ).collect()
    expected_texts = ["\n".join(BLOCKS)] * 2 + ["", "", "\n".join([CHATTER] * 5000)]
    assert_same_rows(
        actual, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
