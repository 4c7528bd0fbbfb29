import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.html_extraction import (
    composite_density,
    extract_main_text,
    html_to_main_text,
)
from tests.llm.corpus import collect_by_id, prose, add_dummy_columns

ARTICLE_PARAGRAPHS = [prose(60, seed) for seed in range(4)]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(2, n)}</a>' for n in range(12))


def test_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    expected = 100 / 4 * math.log(100 / 20 * 4 / 2) / math.log(base)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(expected)
    assert (
        composite_density(30, 3, 30, 3, 0.25)
        == composite_density(0, 5, 0, 0, 0.25)
        == 0
    )


def test_density_finds_main_content_without_semantic_markup():
    page = f"""<body><div><ul>{LINKS_HTML}</ul></div>
        <div><div><h1>Title</h1><div>{PARAGRAPHS_HTML}</div></div><div><ul>{LINKS_HTML}</ul></div></div>
        <div><div>Imprint</div><div><a href=a>Jobs</a> <a href=b>Press</a></div></div>"""
    assert html_to_main_text(page) == " ".join(["Title", *ARTICLE_PARAGRAPHS])


def test_density_threshold_keeps_second_content_block():
    extra_text = prose(80, 9)
    page = f"<div>{PARAGRAPHS_HTML}</div><ul>{LINKS_HTML}</ul><div><p>{extra_text}<p>{extra_text}</div><div>Ad</div>"
    assert html_to_main_text(page) == " ".join(
        [*ARTICLE_PARAGRAPHS, extra_text, extra_text]
    )


def test_teaser_with_headline_does_not_replace_unmarked_main_content():
    teaser = "<article><h1>Elsewhere</h1><p>Read on.</p></article>"
    assert html_to_main_text(
        f"{teaser}<div><h1>Title</h1>{PARAGRAPHS_HTML}"
    ) == " ".join(["Title", *ARTICLE_PARAGRAPHS])
    # A teaser with the page's only headline is kept, since it could be the start of the content.
    assert html_to_main_text(f"{teaser}<div>{PARAGRAPHS_HTML}") == " ".join(
        ["Elsewhere Read on.", *ARTICLE_PARAGRAPHS]
    )


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_density_threshold_keeps_sibling_content_of_article(tag, wrapper):
    extra_text = prose(80, 9)
    page = f"""<{wrapper}><article>{PARAGRAPHS_HTML}</article><ul>{LINKS_HTML}</ul>
        <{tag}><p>{extra_text}<p>{extra_text}</{tag}><div>Ad</div>
        <article><h1><a href=x>Elsewhere</a></h1><p>Read on.</p></article></{wrapper}>"""
    assert html_to_main_text(page) == " ".join(
        [*ARTICLE_PARAGRAPHS, extra_text, extra_text]
    )


def test_removes_marked_boilerplate_regardless_of_length():
    noise = f"<p>{prose(300, 7)}</p>"
    page = f"""<body class="has-sidebar"><header>{noise}</header><div id=cookieNotice>{noise}</div>
        <article><header><h1>Title</h1>by someone</header><p>Short <span class=ad>buy</span>story.
        <div class="ad-slot">{noise}</div><form>{noise}</form><ul>{LINKS_HTML}</ul><p hidden>x</p>
        <section class=comments><article>{noise}</article></section></article>
        <aside>{noise}</aside><div>{noise}</div><footer>{noise}"""
    assert html_to_main_text(page) == "Title Short story."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &#233;&#x41; &lt;p&gt; &amp;amp;", "a&b éA <p> &amp;"),
        ("<p> one\n\t two<br>three<p><b>fo</b>ur<p>five", "one two three four five"),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', "yes"),
        ('<P TITLE="a>b">1 < 2</P>', "1 < 2"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        (
            "<p>see <a href=x>this</a>, or <a href=y>that</a> for more",
            "see this, or that for more",
        ),
        ("<form><h1>Wrapped</h1><p>in a form</p></form>", "Wrapped in a form"),
        ("<nav>Home</nav><article><h1></h1></article><footer>Imprint</footer>", ""),
        ("<head><title>Name</title><body>cut <a href='", "cut"),
        ("", ""),
    ],
)
def test_decodes_text_and_normalizes_whitespace(page, text):
    assert html_to_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <li> <a> </a> <nav> <!-- =\" ' &# 9 x <![ </p>".split()
        )
    )
)
def test_malformed_html_returns_normalized_text(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (None, "<p>x"),
        (3, "<div>" * 20_000 + long_text),
    ]
    rows.append((4, "&#" + "9" * 5000))
    pages_df = add_dummy_columns(
        spark.createDataFrame(rows, "page_id long, html string"), ["text"]
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", "x", "x", long_text, "\N{REPLACEMENT CHARACTER}"]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_from_every_sample_page(spark, corpus_dir, sample_table):
    actual = collect_by_id(queries.page_texts(spark, corpus_dir), "page_id")
    for page in sample_table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
