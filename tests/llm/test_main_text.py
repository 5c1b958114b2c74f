"""Tests for main text extraction. All HTML pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import random_text
from tillhouse.llm import markup, reports
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    train_token_weights,
)

ARTICLE_PARAGRAPHS = [random_text(random.Random(seed), 30) for seed in range(3)]
BOILERPLATE_TEXT = random_text(random.Random(9), 300)
MENU = "<ul>" + "<li><a href='/x'>Section</a></li>" * 8 + "</ul>"
BODY = "<h1>Title</h1>" + "".join(f"<p>{block}</p>" for block in ARTICLE_PARAGRAPHS)
ARTICLE_TEXT = "\n".join(["Title", *ARTICLE_PARAGRAPHS])
COMMENTS = f"<div id=comments><p>{BOILERPLATE_TEXT}</div>"
TEASER = "<div class=related><article><h1>Teaser</h1><p>More</article></div>"
PAGES = {
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{BOILERPLATE_TEXT}</footer>": ARTICLE_TEXT,
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div><span>Imprint</span></div>": ARTICLE_TEXT,
    f"<main>{BODY}<section id='readerComments'><article><p>{BOILERPLATE_TEXT}</p></article></section></main>": ARTICLE_TEXT,
    f"<form><div class='page has-sidebar'><article>{BODY}</article><aside>More</aside></div></form>": ARTICLE_TEXT,
    f"<article>{BODY}</article><article><h2>Teaser</h2><p>{ARTICLE_PARAGRAPHS[0]}</p></article><div><p>{BOILERPLATE_TEXT}</p></div>": ARTICLE_TEXT,
    f"<div class=cookie-banner><p>{BOILERPLATE_TEXT}</div><table><tr><td>{MENU}<td>{BODY}</table>": ARTICLE_TEXT,
    f"<div class=layout-sidebar><article>{BODY}</article><aside>More</aside></div>{COMMENTS}": ARTICLE_TEXT,
    f"<main><article class='post comments-open'>{BODY}</article>{COMMENTS}</main>": ARTICLE_TEXT,
    f"<article>{BODY}{TEASER}</article>{COMMENTS}": ARTICLE_TEXT,
    f"<div>{BODY}</div>{TEASER}": ARTICLE_TEXT,
    f"<div id=content class=commentary>{BODY}<div class=commentlist><p>{BOILERPLATE_TEXT}</div></div>": ARTICLE_TEXT,
    f"<div id=mainmenu><p>{ARTICLE_PARAGRAPHS[0]}</div><div>{BODY}</div><div id=pagefooter><p>{BOILERPLATE_TEXT}</div>": ARTICLE_TEXT,
    f"<article>{BODY}<div aria-hidden=true>Unseen</div><div aria-label=Advertisement>Buy</div></article>": ARTICLE_TEXT,
    "<article><header><h1>Own</h1></header><p>One</p><div class='ad'>Buy</div><p>Two</p></article>": "Own\nOne\nTwo",
    "<ARTICLE><P>A &amp;lt;b&gt; &#233;&#x21;\n\t wo<B>r</B>d&nbsp;<P> <P>1 < 2<BR>3": "A &lt;b> é! word\n1 < 2\n3",
    "<p title='a>b'>Kept<script>var p = '</p><p>no';</script><!-- <p>no</p> --><style>p{}</style> text": "Kept text",
    "<article><h1>T</h1><ul><li>a<li><a href=/b/>b</a></ul><p hidden>no</p><table><tr><td>c<td>d": "T\na\nb\nc\nd",
    "<form><article class='post tag-social has-comments'><h2>No title</h2><p>Kept</article></form>": "No title\nKept",
    "Bare text, cut off <a href='": "Bare text, cut off",
    f"<p>&#{'0' * 5000}65; &#{'9' * 5000};": "A �",
    "<div>" * 20_000 + "deep": "deep",
    "<nav>Only a menu</nav>": "",
    "": "",
    None: "",
}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    offsets = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for i in offsets for j in offsets
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> <p <a <nav> </nav> <h1> <article> <!-- --> <script> = ' \" & x".split()
        )
    )
)
def test_malformed_markup_renders_without_blank_lines(parts):
    assert "\n\n" not in markup.render(markup.tokenize("".join(parts)))


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_varied_layouts(spark, small_dir, trained):
    weights = (
        train_token_weights(label_by_markup(read_corpus(spark, small_dir, "pages")))
        if trained
        else TokenWeights({})
    )
    pages = spark.createDataFrame([(page,) for page in PAGES], "html string")
    assert dict(extract_main_text(pages, weights).collect()) == PAGES


def test_learns_content_boundary_tags_from_labelled_pages(spark):
    page = f"<p>Tonight only, half price</p><center>{BODY}</center><p>Call us at any time</p>"
    rows = [(page, ARTICLE_TEXT)] * 200 + [(page, None), (None, "")]
    labelled_df = spark.createDataFrame(rows, "html string, main_text string")
    weights = train_token_weights(labelled_df)
    assert (
        weights.weight(markup.UNMARKED, "<center>")
        < weights.weight(markup.UNMARKED, "<p>")
        < 0
    )
    assert weights.weight(markup.UNMARKED, markup.WORDS) > 0
    assert extract_main_text(labelled_df.limit(1), weights).first().text == ARTICLE_TEXT
    assert (
        extract_main_text(labelled_df.limit(1), TokenWeights({})).first().text
        != ARTICLE_TEXT
    )


def test_extracted_text_matches_article_blocks_for_every_page(spark, medium_dir):
    pages = read_corpus(spark, medium_dir, "pages")
    for row in (
        reports.page_main_texts(spark, medium_dir).join(pages, "page_id").collect()
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
