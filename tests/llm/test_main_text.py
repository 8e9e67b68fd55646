import html
import re

import numpy as np
import pyarrow as pa
import pytest

from stintworks.errors import RequestError
from stintworks.llm import queries
from stintworks.llm.decision_tree import Split, fit_tree
from stintworks.llm.html_blocks import extract_text_blocks
from stintworks.llm.main_text import extract_page_text, train_extractor
from stintworks.llm.starter_pages import generate_synthetic_pages
from tests.llm.corpus import make_df, generate_prose, read_stored_rows

# The pages in this file are synthetic test data.
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return train_extractor(generate_synthetic_pages(spark))


def extract_article_blocks(page):
    parts = re.split(
        "<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return [text for text in texts if text]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("", []),
        ("bare  text", ["bare text"]),
        (
            "<P>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["ab c d", "<e> &amp; é f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a>b'>1 < 2</p></div><![odd]><p hidden>no<p>yes", ["1 < 2", "yes"]),
        (
            "<div style='display: none'><p>no</p></div><svg/>yes<button>no</button>",
            ["yes"],
        ),
        ("a<p unclosed", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(8),
)
def test_extracts_visible_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", "<div>", "<b>x", "</i>", '<a b="', "<script "]
)
def test_parses_malformed_html_in_linear_time(tree, unit):
    assert isinstance(extract_page_text(unit * 200_000, tree), str)


def test_decision_tree_splits_at_class_boundary():
    features = np.array([[9, 1], [2, 2], [7, 4], [1, 5]], float)
    labels = np.array([False, False, True, True])
    assert fit_tree(features, labels, max_depth=3, min_leaf=1) == Split(
        1, 3, False, True
    )


def test_removes_boilerplate_around_and_within_article(tree):
    first = generate_prose(1, 40)
    second = generate_prose(2, 30)
    boilerplate = generate_prose(3, 50)
    page = f"""<body class="has-sidebar"><form><header>{boilerplate}</header><nav>{MENU}</nav>
        <div id="cookie-banner">{boilerplate}</div>
        <article><header><h1>Title</h1><p>By someone</p></header><p>{first}<p>Yes.
        <div class="ad-slot">{boilerplate}</div><h2>More</h2><p>{second} <a href="/">and so on</a></p>{MENU}
        <form><p>{boilerplate}</form><section class="comments"><article>{boilerplate}</article></section>
        </article><div>{boilerplate}</div><aside>{boilerplate}</aside><footer>{boilerplate}</footer></form>"""
    expected = ["Title", first, "Yes.", "More", f"{second} and so on"]
    assert extract_page_text(page, tree).split("\n\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        "<p>Hello world.</p>",
        "<h1>Title</h1><p>One short paragraph.</p><p>And then another one.</p>",
        "<article><h1><a href=/>Title</a></h1><p>See <a href=/>this long link</a>.<td>a<td>b",
    ],
)
def test_page_without_boilerplate_keeps_all_blocks(tree, page):
    assert extract_page_text(page, tree).split("\n\n") == [
        block.text for block in extract_text_blocks(page)
    ]


def test_extracts_main_text_without_semantic_markup(tree, sample_data):
    extracted_chars = expected_chars = matched_chars = 0
    for row in read_stored_rows(sample_data, "pages"):
        generic_html = re.sub(
            r'\b(article|nav|footer|div class="ad")>', "div>", row["html"]
        )
        extracted = set(extract_page_text(generic_html, tree).split("\n\n"))
        expected = set(extract_article_blocks(row["html"]))
        extracted_chars = extracted_chars + len("".join(extracted))
        expected_chars = expected_chars + len("".join(expected))
        matched_chars += len("".join(extracted & expected))
    assert (
        matched_chars > 0.96 * extracted_chars and matched_chars > 0.96 * expected_chars
    )


def test_training_labels_determine_extracted_text(spark):
    page = f"<p>{generate_prose(4, 30)}</p><p><a href='/'>link</a></p>"
    training_df = make_df(
        spark, [(page, "link"), (None, "x")], html=pa.string(), main_text=pa.string()
    )
    assert extract_page_text(page, train_extractor(training_df, min_leaf=1)) == "link"
    with pytest.raises(RequestError):
        train_extractor(training_df.where("html IS NULL"))


def test_job_returns_exact_article_text(spark, sample_data):
    rows = read_stored_rows(sample_data, "pages")
    texts = {
        (r["page_id"], r["url"]): "\n\n".join(extract_article_blocks(r["html"]))
        for r in rows
    }
    expected = {(*page_key, text, len(text)) for page_key, text in texts.items()}
    assert set(map(tuple, queries.page_texts(spark, sample_data).collect())) == expected
