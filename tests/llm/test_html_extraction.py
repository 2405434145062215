"""Tests for main-text extraction from HTML. All pages are synthetic."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.html_extraction import (
    max_score_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from creditloom.llm.tables import read_corpus_table
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import generate_text

TITLE = generate_text(4, 0)
FIRST = generate_text(40, 1)
SECOND = generate_text(30, 2)
NOISE = generate_text(60, 3)
BODY = f"<p>{FIRST}</p><h2>Next</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End.</p>"
EXPECTED = "\n\n".join([TITLE, FIRST, "Next", "one", "two", SECOND, "End."])
MENU = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in NOISE.split())

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>
        <h1>{TITLE}</h1><p>By someone</p></header>{BODY}<footer>{NOISE}</footer></article>
        <section><h2>Readers</h2><p>{NOISE}</p></section></main><aside><p>{NOISE}</p></aside>""",
    "class names": f"""<body class="sidebar-left"><div id="cookieBanner"><p>{NOISE}</p></div>
        <div class="post has-comments"><h1>{TITLE}</h1><div class="inline-ad"><p>{NOISE}</p></div>
        {BODY}<div class="comments"><article><p>{NOISE}</p></article></div>
        <form><label>{NOISE}</label></form></div>""",
    "no hints": f"""<div><ul>{MENU}</ul></div><div><div><h1>{TITLE}</h1><div>{BODY}</div></div>
        <div><div><a href="/u">reader</a><p>{NOISE}</p></div></div></div><div>Imprint</div>""",
    "misleading names": f"""<div class="page sidebar-right"><div><h1>Site</h1></div><div>
        <div class="post-header"><h1><a href="/">{TITLE}</a></h1></div>{BODY}<ul>{MENU}</ul></div>
        <div><p>{NOISE}</p></div></div>""",
    "table": f"""<table><tr><td>{MENU}<td><H1>{TITLE}</H1>{BODY}<td>{NOISE}</table>""",
    "one big form": f"""<form><div>{NOISE}</div><article><h1>{TITLE}</h1>{BODY}</article></form>""",
    "hidden parts": f"""<title>{NOISE}</title><article><h1>{TITLE}</h1><!-- <p>{NOISE} -->
        <script>let a = "</p><p>{NOISE}";</script><p hidden>{NOISE}</p>{BODY}<style>p {{}}""",
}


@pytest.fixture(scope="module", params=["built in", "learned"])
def weights(request, spark, small_dir):
    pages_df = read_corpus_table(spark, small_dir, "pages")
    return fit_weights(pages_df if request.param == "learned" else pages_df.limit(0))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == EXPECTED


def test_selects_text_dense_region_when_headline_is_missing(weights):
    html = f"<div>{MENU}</div><div><p>{FIRST}</p><p>{SECOND}</p></div><div><div>Imprint</div></div>"
    assert extract_page_text(html, weights) == f"{FIRST}\n\n{SECOND}"


def test_normalizes_entities_whitespace_and_inline_markup(weights):
    html = """<article><h1>Fish &amp;\n chips</h1><p title="a > b">  un<b>bro</b>ken
        <a href=x>link</a> &lt;p&gt; &#x1F600; 1 < 2<br>caf&eacute;</p></span></article>"""
    assert (
        extract_page_text(html, weights)
        == "Fish & chips\n\nunbroken link <p> 😀 1 < 2 café"
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == feature.startswith("word")
        for feature, weight in weights.items()
    )


def test_learned_weights_handle_layout_truncated_by_default_weights(spark):
    lines_by_page = [
        [generate_text(2, 10 * page + line) for line in range(10)]
        for page in range(101)
    ]
    rows = [
        ("".join(f"<div>{line}</div>" for line in lines), "\n\n".join(lines))
        for lines in lines_by_page
    ]
    training_df = create_small_df(
        spark, rows[1:], "html string, wanted string"
    ).coalesce(2)
    html, expected = rows[0]
    assert extract_page_text(html, fit_weights(training_df)) != expected
    assert (
        extract_page_text(html, fit_weights(training_df, main_text="wanted"))
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_score_region_finds_maximum_subarray(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_score_region(scores)]) == max([0, *sums])


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("<p", ""),
        ('<a b="' * 9000, ""),
    ]
    cases += [("bare text", "bare text")] * 2 + [("<div>" * 20_000 + "deep", "deep")]
    cases += [(f"<p>{FIRST}" * 3000, "\n\n".join([FIRST] * 3000))]
    pages_df = create_small_df(spark, cases, "html string, result string").selectExpr(
        "*", "1 AS text"
    )
    rows = extract_main_text(
        pages_df.coalesce(2), fit_weights(pages_df.coalesce(2))
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0), {}).collect() == []
