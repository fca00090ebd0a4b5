"""Test main text extraction on synthetic pages in many layouts, with and without descriptive class names and IDs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.html_text import (
    cluster_threshold,
    gaussian_kernel,
    extract_main_text,
    smooth,
    with_main_text,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import prose, stored, with_conflicting_columns


def make_sentence(seed, num_words):
    return " ".join(prose(seed, num_words).split())


HEADLINE = make_sentence(0, 6)
LINES = [
    make_sentence(1, 60),
    "Yes.",
    "A section",
    make_sentence(2, 45),
    "first item",
    "second item",
    make_sentence(3, 70),
    "End.",
]
BODY_HTML = "<p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
    *LINES
)
HTML_FRAGMENTS = {
    "headline": f"<h1>{HEADLINE}</h1>",
    "minor_headline": f"<h2>{HEADLINE}</h2>",
    "text": BODY_HTML,
    "start": BODY_HTML[: BODY_HTML.index("<h2>")],
    "rest": BODY_HTML[BODY_HTML.index("<h2>") :],
    "blocks": "".join(f"<div>{line}</div>" for line in LINES),
    "wrapped": "".join(f'<div class="c6"><p>{line}</p></div>' for line in LINES),
    "emphasised": "".join(f"<p>{line.replace(' ', ' <i></i>')}</p>" for line in LINES),
    "menu": "<ul>"
    + "".join(
        f'<li><a href="/{n}">{make_sentence(n, 2)}</a></li>' for n in range(10, 18)
    )
    + "</ul>",
    "notice": f"<p>{make_sentence(20, 50)}</p><button>OK</button>",
    "comments": "".join(
        f'<div><a href="/u">user</a><p>{make_sentence(n, 90)}</p></div>'
        for n in range(30, 38)
    ),
    "listed_comments": "<ol>"
    + "".join(f"<li>{make_sentence(n, 60)}</li>" for n in range(40, 48))
    + "</ol>",
    "small_print": make_sentence(50, 25),
    "advert": make_sentence(51, 8),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header>{headline}<p>By someone</p></header>
        {start}<aside>{advert}</aside>{rest}<footer>{small_print}</footer></article>
        <section id="comments">{comments}</section></main><form>{notice}</form><footer>{small_print}</footer>""",
    "named": """<div class="cookie-notice">{notice}</div><div id="topNav">{menu}</div><div class="page has-sidebar">
        <div class="post">{headline}{start}<div class="ad">{small_print}</div>{rest}</div>
        <div class="sidebar">{notice}</div><div class="comments">{comments}</div></div>""",
    "nameless": """<div class="c1">{notice}</div><div class="c2">{menu}</div><div><div class="c3">{headline}{start}
        <div class="c4">{advert}</div>{rest}</div><div class="c5">{comments}</div></div><div>{small_print}</div>""",
    "comments in the same block": "<div>{menu}</div><div>{headline}{text}<div>{comments}</div></div>",
    "comments as a list": "<div><div>{headline}{text}</div>{listed_comments}</div>",
    "comments as articles": "<article>{headline}{text}<article>{notice}</article></article>",
    "table": """<table><tr><td>{menu}<td>{headline}{text}<td>{notice}<tr><td>{comments}<tr><td>{small_print}</table>""",
    "flat": "<div>{menu}</div><div>{notice}</div>{headline}{text}<div>{small_print}</div>",
    "headline apart": "<div>{notice}</div><div><div>{minor_headline}</div><div>{text}</div></div><div>{comments}</div>",
    "sections": "<div>{headline}<section>{start}</section><section>{rest}</section></div><div>{comments}</div>",
    "nameless sections": "<div>{headline}<div>{start}</div><div>{rest}</div><div>{comments}</div></div>",
    "blocks as paragraphs": "<div>{notice}</div><div>{headline}{blocks}</div><div>{small_print}</div>",
    "wrapped paragraphs": "<div>{headline}<div>{wrapped}</div></div><div>{comments}</div>",
    "much emphasis": "<div>{notice}</div><div>{headline}<div>{emphasised}</div></div><div>{comments}</div>",
    "headline before the article": "<main>{headline}<article><div>{text}</div></article></main>",
    "long nameless advert": '<div>{headline}{start}<div>{notice}<a href="/buy">buy</a></div>{rest}</div>',
    "wrapped in a form": "<form><div>{menu}</div><div>{headline}{text}</div><div>{small_print}</div></form>",
}


def extract_text(html):
    return extract_main_text(html, gaussian_kernel(1.0))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = f'<head><title>{HEADLINE} | Site</title><style>p{{}}</style><script>x="</p>"</script></head>'
    html = f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout].format(**HTML_FRAGMENTS)}</body></html>"
    assert extract_text(html).split("\n") == [HEADLINE, *LINES]


@pytest.mark.parametrize(
    "layout",
    [
        '<article>{opening}<div class="entry-content">{body}</div></article>',
        '<article>{opening}<div>{advert}</div><div><div>{body}<a href="/more">more</a></div></div></article>',
        '<div>{opening}<div class="entry-content">{body}</div><div>{comments}</div></div><div>{small_print}</div>',
        '<div>{opening}<div>{body}<a href="/more">more</a></div></div><div>{comments}</div>',
        '<div><div class="c1">{opening}</div><div class="c2">{body}</div></div><div>{comments}</div>',
        "<div>{menu}</div>{opening}<div>{body}</div><div>{small_print}</div>",
    ],
    ids=range(6),
)
@pytest.mark.parametrize(
    "paragraph",
    ["<p>{}</p>", '<div class="c3"><p>{}</p></div>'],
    ids=["plain", "wrapped"],
)
def test_extracts_body_after_lead_paragraph(layout, paragraph):
    lead = [make_sentence(60, 50), "5 May 2024"]
    body = [*(make_sentence(seed, 80) for seed in range(61, 65)), "End."]
    body_with_link = [
        '<a href="/x">{}</a> {}'.format(*body[0].split(" ", 1)),
        *body[1:],
    ]
    opening = "<h1>{}</h1><p>{}</p><p>{}</p>".format(HEADLINE, *lead)
    html = layout.format(
        opening=opening,
        body="".join(map(paragraph.format, body_with_link)),
        **HTML_FRAGMENTS,
    )
    assert extract_text(html).split("\n") == [HEADLINE, *lead, *body]


def test_content_region_extends_beyond_headline_block():
    texts = [make_sentence(seed, 60) for seed in range(70, 75)]
    html = (
        '<div><h1>{}</h1><p>{}<p>{}<p>{}</div><div class="c1"><p>{}<p>{}</div>'.format(
            HEADLINE, *texts
        )
    )
    assert extract_text(html).split("\n") == [HEADLINE, *texts]


def test_uses_tag_ratios_without_headline_or_class_names():
    html = "<div>{menu}</div><div><b>a</b> <b>b</b></div><div>{text}</div><div>{advert}</div>".format(
        **HTML_FRAGMENTS
    )
    assert extract_text(html).split("\n") == LINES


def test_linked_site_name_is_not_treated_as_headline():
    html = '<div><h1><a href="/">Site</a></h1>{notice}{notice}</div><div>{text}</div>'.format(
        **HTML_FRAGMENTS
    )
    assert extract_text(html).split("\n") == LINES


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp; b&#33; &lt;p&gt;\n\t<b>c</b>d&nbsp;e </p>", "a & b! <p> cd e"),
        ("<p><b>open<br><p>tags", "open\ntags"),
        ('<p>see <a href="/x">this long link</a></p>', "see this long link"),
        (
            '<p>shown<span hidden>no</span><span style="display: none">no</span></p>',
            "shown",
        ),
        (
            "<article><h1>T</h1><p>Rows:</p><table><tr><th>a<td>1</table></article>",
            "T\nRows:\na\n1",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<![broken[ x ]]><p>kept</p></div></div>", "kept"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_text(html) == text


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> </h1> <article> </article> <header> <nav> <li> <ul> <td> <tr> <title> </title> "
            "<section> <body> <a\thref> </a> <span\tid=ad> <svg> <br> <! <!-- & &# < > word other".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_smoothing_and_clustering_keep_short_line_but_drop_menu():
    ratios = np.array([2, 2, 2, 2, 2, 200, 180, 3, 220, 190, 2, 2, 2, 2.0])
    smoothed = smooth(ratios, gaussian_kernel(1.0))
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_handles_null_empty_duplicate_and_long_pages(spark):
    paragraphs = [make_sentence(n, 40) for n in range(50)] * 120
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a</p>"),
        (3, "<p>a</p>"),
        (None, "".join(f"<p>{p}" for p in paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        stored(spark, rows, "page_id long, html string")
    ).selectExpr("*", "7 AS text")
    expected = [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, "\n".join(paragraphs))]
    assert to_sorted_tuples(with_main_text(pages_df), "page_id", "text") == expected
    assert with_main_text(pages_df).columns == pages_df.columns
    assert with_main_text(pages_df.limit(0)).isEmpty()
