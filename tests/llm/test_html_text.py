"""Tests for HTML main-text extraction. All pages are synthetic, including the deliberately malformed ones."""

import time

import pytest

from hexcast.llm.html_text import extract_main_text, main_text, find_content_bounds
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_sorted_tuples

FIRST, SECOND, ASIDE = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in enumerate((90, 70, 25))
)
BLOCKS = ["A title", FIRST, "Short.", SECOND, "End."]
ARTICLE = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header>Site</header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{FIRST}</p></article></section></main>
        <aside>{SECOND}</aside><form><label>Mail</label><textarea>{ASIDE}</textarea></form><footer>{ASIDE}</footer>""",
    "named divs": f"""<body class="has-sidebar"><div class="cookie-notice">{FIRST}</div>
        <div class="page with-ads"><div id=story>{ARTICLE}</div><div class='sideBar'>{SECOND}</div></div>""",
    "anonymous divs": f"""<div><ul>{LINKS}</ul></div><div><p>{ASIDE}</p></div><div>{ARTICLE}</div>
        <div><div><b>Ann</b><p>{ASIDE}</p></div><div><b>Bo</b><p>{ASIDE}</p></div></div><div>Imprint</div>""",
    "long comments": f"<div>{ARTICLE}</div><div><h4>Ann</h4><p>{FIRST}</div><div><h4>Bo</h4><p>{SECOND}</div>",
    "wrapped paragraphs": f"<div>Site</div><div><div><p>{'</div><div><p>'.join(BLOCKS)}</div></div><div>Imprint</div>",
    "misleading wrapper": f'<div class="layout-sidebar"><main>{ARTICLE}</main><div>{SECOND}</div></div>',
    "form around the page": f"<form><div class=header><h1>Site</h1>{ASIDE}</div><div>{ARTICLE}</div></form>",
    "wrapper named after its sidebar": f"""<div id=masthead><h1>Site</h1></div>
        <div class="content-sidebar-wrap"><div>{ARTICLE}</div><div class=sidebar>{SECOND}</div></div><p>Imprint""",
    "article named after its comments": f'<article class="post comments-open">{ARTICLE}</article>',
    "camel case": f"<div class=hasSidebar>{ARTICLE}<div ID=commentList>{FIRST}</div><p class=cookieBar>{ASIDE}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><p>{ASIDE}<td>{ARTICLE}<tr><td>Imprint</table>",
    "flat": f"<p>Welcome<ul>{LINKS}</ul>{ARTICLE}<ul>{LINKS}</ul><p>Imprint",
    "div per block": f"<div>Site</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div><div>Imprint</div>",
    "advert inside": "<div>"
    + ARTICLE.replace("<p>End", f'<div class="ad">{ASIDE}</div><p hidden>x<p>End')
    + "</div>",
    "title in header": ARTICLE.replace(
        "<h1>A title</h1>", "<article><header><h1>A title</h1>By Ann</header>"
    ),
    "unclosed": f"<nav><ul>{LINKS}<article>{ARTICLE.replace('</p>', '').replace('<p>', '<P><b>')}</i><!-- cut",
}


def extract_text(html: str) -> str:
    return main_text(html, window=3, surge_chars=80, min_share=0.4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_handles_entities_whitespace_and_inline_markup():
    page = """<p title="a > b"> caf&eacute; &amp;amp; &#x1F600;&lt;b&gt; 1 < 2\n\t<i>in</i>line
        <a href="/x">link</a><br>same block<br> <br>next block"""
    assert (
        extract_text(page)
        == "café &amp; 😀<b> 1 < 2 inline link same block\n\nnext block"
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = f'<article>{ARTICLE}<h2 id="related-work">Related work</h2><pre>x <span class="comment"># why</span></pre>'
    assert extract_text(page).split("\n\n") == [*BLOCKS, "Related work", "x # why"]


def test_site_header_is_not_treated_as_content_wrapper():
    header = "<div class=header><h1>Site</h1><p>All the news of the day</p></div>"
    assert [
        extract_text(header + body) for body in ("", "<p>Short.", f"<p>{FIRST}")
    ] == ["", "Short.", FIRST]


def test_content_bounds_span_first_density_rise_to_last_drop():
    gap = [0, 0, 0]
    lengths = [10, *gap, 5, 200, 0, 100, *gap, 4, *gap, 150, *gap, 90, *gap]
    assert find_content_bounds(lengths, window=3, surge_chars=80, min_share=0.4) == (
        4,
        18,
    )
    assert find_content_bounds(
        [7, *gap, 7, *gap], window=3, surge_chars=80, min_share=0.4
    ) == (0, 7)


@pytest.mark.parametrize(
    "junk",
    [
        "<",
        "<a ",
        "<div>",
        "</p>",
        '<a b="',
        "<!--",
        "<script>",
        "&#9",
        "9",
        "<b><p>x",
        "<form><h1>x",
    ],
)
def test_parses_pathological_markup_in_linear_time(junk):
    start = time.process_time()
    extract_text("&#" + junk * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_duplicate_and_long_pages_and_empty_table(spark):
    paragraphs = [f"{i} {FIRST}" for i in range(2_000)]
    pages = [
        None,
        "",
        "<nav>Menu</nav>",
        "no markup",
        ARTICLE,
        ARTICLE,
        "<p>".join(paragraphs),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, enumerate(pages), "page_id long, html string"), "text"
    )
    expected = [
        "",
        "",
        "",
        "no markup",
        *map("\n\n".join, (BLOCKS, BLOCKS, paragraphs)),
    ]
    assert to_sorted_tuples(extract_main_text(df).select("page_id", "text")) == list(
        enumerate(expected)
    )
    assert extract_main_text(df.limit(0)).isEmpty()
