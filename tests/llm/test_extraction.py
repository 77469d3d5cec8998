"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    main_text,
    pseudo_label_pages,
)
from roadflow.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text, records, stored

ONE = generate_text(40, 1)
TWO = generate_text(40, 2)
JUNK = generate_text(25, 3)
LINKS_HTML = "<div><ul>" + '<li><a href="/x?a>b">more news</a></li>' * 5 + "</ul></div>"
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav>{JUNK}</nav><aside><article>{JUNK}</article></aside>"
    f'<div id="cookieNotice">{JUNK}</div><div hidden>{JUNK}</div><script>a = "</p>{JUNK}"</script>'
    f'<section class="comments"><article><p>{JUNK * 9}</article></section><!-- <p>{JUNK} -->'
    f"<form>{JUNK}</form><footer>x</footer>"
)


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_weights(pseudo_label_pages(read_table(spark, sample_dir, "pages")))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = sorted(stored(sample_dir, "pages"), key=lambda page: page["page_id"])
    for row, page in zip(
        records(page_texts(spark, sample_dir), "page_id"), pages, strict=True
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_weights_generalize_to_pages_without_semantic_markup(weights, data_root):
    pages = [page["html"] for page in stored(str(data_root / "sf0.001"), "pages")]
    generic_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    for page, generic_page in zip(pages, generic_pages):
        expected = main_text(page, weights)
        actual = main_text(generic_page, weights)
        if len(expected.split()) >= 30:
            assert (
                expected in actual and len(actual.split()) < len(expected.split()) + 30
            )


def test_weights_are_positive_only_for_words(weights):
    assert all(
        (weight > 0) == token_type.endswith("word")
        for (token_type, _), weight in weights.items()
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{BOILERPLATE_HTML}<main><h1>Title</h1><p>{ONE}<p class=ad>{JUNK}<p>End.</main>",
            f"Title\n{ONE}\nEnd.",
        ),
        (
            f"<div>{JUNK}</div><article><header><h1>T</h1></header>{ONE}</article><p>{JUNK}",
            f"T\n{ONE}",
        ),
        (
            f"{LINKS_HTML}<div><h2>T</h2><p>{ONE}</p><p>{TWO}</p></div>{LINKS_HTML}{BOILERPLATE_HTML}",
            f"T\n{ONE}\n{TWO}",
        ),
        (
            f'<div>Log in</div><div class="t">{ONE}</div> <div class="t">End.</div>',
            f"{ONE}\nEnd.",
        ),
        (
            f'<form><div class="sidebar-layout"><h1>Title</h1><p>{ONE}</div></form>',
            f"Title\n{ONE}",
        ),
        ("<ARTICLE>a<B>b</B>\n c&nbsp;&amp;lt; &#233; 1 < 2", "ab c &lt; é 1 < 2"),
        ("<article>c<br>d<ul><li>e<li>f</p>g", "c\nd\ne\nf\ng"),
        (f'<div class="post has-comments"><p>{ONE}</div>', ONE),
        (BOILERPLATE_HTML, ""),
        ("just text", "just text"),
        ('<p>cut off <a href="', "cut off"),
    ],
    ids=lambda text: str(len(text)),
)
def test_extracts_main_text_across_layouts(weights, page, expected):
    assert main_text(page, weights) == expected


def test_learns_content_tags_from_labeled_pages(spark):
    def make_page(*cells):
        return f"<p>Sign up</p><table>{''.join(f'<tr><td>{cell}</td></tr>' for cell in cells)}</table>"

    def fit_and_extract(labeled_pages):
        fitted_weights = fit_weights(
            spark.createDataFrame(
                labeled_pages, "html string, main_text string"
            ).coalesce(1)
        )
        pages_df = spark.createDataFrame(
            [(0, make_page(TWO, "Fin.")), (1, None)], "page_id int, html string"
        )
        return [
            row["text"]
            for row in records(
                extract_main_text(pages_df.coalesce(1), fitted_weights), "page_id"
            )
        ]

    assert fit_and_extract([(None, None)]) == [TWO, ""]
    assert fit_and_extract([(make_page(*ONE.split()), ONE.replace(" ", "\n"))] * 9) == [
        f"{TWO}\nFin.",
        "",
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<div>", "</div>", "<b><p>", "<!--", "<script>", "&#1", "1"],
)
def test_pathological_markup_takes_linear_time(weights, unit):
    start_time = time.process_time()
    main_text("&#" + unit * 20_000, weights)
    assert time.process_time() - start_time < 5
