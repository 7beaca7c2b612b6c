"""Test main text extraction from HTML. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskvane.llm.html_text import extract_main_text, extract_page_text
from tests.llm.support import assert_extras_intact, make_documents, make_text

LINES = [make_text(seed, 45) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in LINES)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader{n}</a><p>{make_text(n + 20, 14)}</p><a href="#">Reply</a></div>'
    for n in range(4)
)

LAYOUTS = {
    "declared": f"""<header>Daily Invented</header><nav>{LINKS_HTML}</nav><main><article><header><h1>Title</h1></header>
        {ARTICLE_HTML}<footer>Filed under tests</footer><section id="comments">{COMMENTS_HTML}<p>{make_text(9, 900)}</p></section>
        </article><aside><p>{make_text(8, 90)}</p></aside></main><footer>All rights reserved</footer>""",
    "without any hints": f"""<div>{LINKS_HTML}</div><div>We store things on your device.</div><div><div><h1>Title</h1>
        {ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><div><h3>Popular</h3>{LINKS_HTML}</div></div><div><p>Printed nowhere</p></div>""",
    "outweighed by unmarked remarks": f"<article><h1>Title</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 30}</div>",
    "interrupted": f"""<article><h1>Title</h1><p>{LINES[0]}<div class="ad-slot">Buy things</div><p>{LINES[1]}
        <form><p>Sign up<input><button>Go</button></form><script>var end = "</p>";</script>{LINKS_HTML}<p>{LINES[2]}
        <!-- note --><p hidden>Unseen<p>{LINES[3]}<style>p {{ margin: 0 }}</style>""",
    "in two parts": f"""<div>{LINKS_HTML}</div><h1>Title</h1><div class="text">{ARTICLE_HTML.rpartition("<p>")[0]}</div>
        <div>{LINKS_HTML}</div><div class="text"><p>{LINES[3]}</p></div>""",
    "with a block of its own for the opening": f"""<div>{LINKS_HTML}</div><div><div><h1>Title</h1><p>{LINES[0]}</p></div>
        <div>{LINKS_HTML}</div><div>{ARTICLE_HTML.partition("</p>")[2]}<div><a href="/buy">Buy things</a></div></div></div>""",
    "with a long aside": f"<article><div><h1>Title</h1><aside><p>{make_text(8, 90)}</p></aside></div>{ARTICLE_HTML}</article>",
    "in a table": f"<table><tr><td>{LINKS_HTML}<td><b>Title</b><br>{'<br>'.join(LINES)}<tr><td>Contact us</table>",
    "wrapped in a form": f'<form><div class="has-sidebar">{LINKS_HTML}<div><h1>Title</h1>{ARTICLE_HTML}</div></div></form>',
    "straight in the body": f"<title>Tab</title><nav>{LINKS_HTML}</nav><h1>Title</h1>{ARTICLE_HTML}",
    "in sections": f"""<div>{LINKS_HTML}</div><div><div><h2>Title</h2><p>{LINES[0]}</p></div>
        <div>{ARTICLE_HTML.partition("</p>")[2]}</div></div><div>Printed nowhere</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split(
        "\n"
    ) == ["Title", *LINES]


def test_splits_lines_on_block_elements_but_not_inline_elements():
    page = """<article><h2> A &amp;amp; B </h2><p>un<b>brok</b>en,\n\t<a href="/">linked</a> &#x1F600;&eacute;<p>x
        <ul><li>one<li>two</ul><blockquote>said</blockquote><table><tr><td>1<td>2</table>after</article>"""

    assert (
        extract_page_text(page)
        == "A &amp; B\nunbroken, linked 😀é\nx\none\ntwo\nsaid\n1\n2\nafter"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <svg> <br/> <nav> <![ <!-- &# < > word".split()
        )
    )
)
def test_handles_malformed_html(tokens):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_page_text(" ".join(tokens)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    long_article = "\n".join(make_text(seed, 20) for seed in range(3000))
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "no markup",
        "no markup",
        "<div>" * 5000 + "deep",
    ]
    pages.append("<p>" + long_article.replace("\n", "<p>"))
    pages_df = make_documents(
        spark,
        [(None, page, "replaced") for page in pages],
        "page_id bigint, html string, text string",
    )

    result = extract_main_text(pages_df).collect()

    assert [row.text for row in result] == [
        "",
        "",
        "",
        "no markup",
        "no markup",
        "deep",
        long_article,
    ]
    assert_extras_intact(result)
    assert extract_main_text(pages_df.limit(0)).collect() == []
