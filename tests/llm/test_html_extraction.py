"""Tests for main-text extraction on synthetic pages that are not in the training data."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragboard.llm import queries
from fragboard.llm.chain_crf import (
    NUM_TRANSITION_TYPES,
    ChainCrf,
    compute_pairwise_marginals,
)
from fragboard.llm.html_blocks import parse_page
from fragboard.llm.html_extraction import MainTextExtractor
from fragboard.llm.html_features import extract_block_features
from fragboard.llm.starter_pages import generate_synthetic_pages
from fragboard.sources.local import create_local_table
from tests.llm.corpora import generate_prose, read_rows, with_conflicting_columns

TITLE = "Bridge reopens after repairs"
PARAGRAPHS = [
    generate_prose(1, 60),
    "Yes.",
    generate_prose(2, 25),
    generate_prose(3, 90),
]
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{generate_prose(n, 40)}</p></div>" for n in range(10, 13)
)
SIDEBAR_HTML = f"<h3>About</h3><p>{generate_prose(9, 30)}</p>"

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>
        <aside>{SIDEBAR_HTML}</aside><footer>&copy; The Daily</footer>""",
    "class names": f"""<div class="cookie-bar"><p>We use cookies, as everyone does.</p></div>
        <div id="topMenu">{NAV_LINKS_HTML}</div><div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}
        </div><div class="sidebar">{SIDEBAR_HTML}</div></div><div class="site-footer">Imprint</div>""",
    "no marks": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div>
        <div class=d4><h3>3 thoughts</h3>{COMMENTS_HTML}</div></div><div class=e5>{SIDEBAR_HTML}{NAV_LINKS_HTML}</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=/>Buy now</a>
        <tr><td colspan=3>&copy; 2004</table>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{PARAGRAPHS[0]}
        <div class="ad-slot"><p>{generate_prose(8, 20)}</p></div><p>{PARAGRAPHS[1]}<aside>{SIDEBAR_HTML}</aside>
        <p>{PARAGRAPHS[2]}<form><p>Get our letter every week.</p><input><button>Go</button></form>
        <p>{PARAGRAPHS[3]}<div class=share>{NAV_LINKS_HTML}</div><div class=comments>{COMMENTS_HTML}</div>
        </article>""",
    "long comments": f"""<div class=entry><h1>{TITLE}</h1><div class=entry-content>{ARTICLE_BODY_HTML}</div>
        </div><ol class=comment-list><li><article><div class=content><p>{generate_prose(7, 900)}</p></div>
        </article></ol>""",
    "unmarked comments": f"""<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><h3>2 Comments</h3><p>{generate_prose(7, 900)}</p><p>{generate_prose(8, 900)}</p></div>""",
    "divs as paragraphs": f"""<nav>{NAV_LINKS_HTML}</nav><div id=main>{ARTICLE_HTML.replace("p>", "div>")}</div>
        <footer><p>{generate_prose(6, 30)}</p></footer>""",
}
TAGS = [
    *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
    "<p hidden>",
    "<svg>",
    "<head>",
    "<br/>",
]


@pytest.fixture(scope="module")
def extract(spark):
    extractor = MainTextExtractor.fit(generate_synthetic_pages(spark))

    def extract_main_texts(pages):
        pages_df = with_conflicting_columns(
            create_local_table(spark, "html string", zip(pages))
        )
        return [
            text for (text,) in pages_df.select(extractor.main_text("html")).collect()
        ]

    return extract_main_texts


def extract_block_texts(html: str) -> list[str]:
    return [block.text for block in parse_page(html).blocks]


def test_extracts_articles_from_sample_data(spark, sample_dir):
    def get_article_text(html: str) -> str:
        fragments = re.split(
            "<p>|<h1>", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in pages
    ]
    assert sorted(queries.main_texts(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_common_layouts(extract, layout):
    page = f"<html><head><title>{TITLE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract([page])[0].split("\n\n") == [TITLE, *PARAGRAPHS]


def test_generalizes_to_held_out_synthetic_pages(spark, extract):
    pages = generate_synthetic_pages(spark, 300, seed=1).collect()
    actual = {
        block
        for text in extract(page.html for page in pages)
        for block in text.split("\n\n")
    }
    expected = {block for page in pages for block in page.main_text.split("\n\n")}
    assert len(actual & expected) / len(actual | expected) > 0.93


def test_handles_empty_duplicate_long_and_deeply_nested_pages(extract):
    paragraphs = [f"Paragraph number {n} of a very long text." for n in range(20_000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}"
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    pages = [
        None,
        "",
        "<html><body> </body>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    article_text = "\n\n".join([TITLE, *PARAGRAPHS])
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        "\n\n".join(paragraphs),
        article_text,
        article_text,
    ]


def test_fit_learns_from_custom_labels(spark):
    page = LAYOUTS["semantic"]
    labelled_rows = [(page, "© The Daily")] * 2 + [(None, "x"), (page, None), ("", "")]
    train_df = create_local_table(spark, "html string, main_text string", labelled_rows)
    assert (
        train_df.select(MainTextExtractor.fit(train_df).main_text("html")).first()[0]
        == "© The Daily"
    )
    with pytest.raises(ValueError, match="no labelled page"):
        MainTextExtractor.fit(train_df.limit(0))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41; &amp;lt;", ["a&b <i> éA &lt;"]),
        ("<p> a\n\t b&nbsp; c<br>d </p>", ["a b c d"]),
        ("<P>un<B>broken</b><!-- <p>x --> word<DIV>next", ["unbroken word", "next"]),
        ('<script>a = "</p><p>x"</script><style>p {}</style>text', ["text"]),
        ('<p title="a > b">1 < 2</p></div></p>3', ["1 < 2", "3"]),
        ("<p hidden>x<p>shown<div style='display: none'><p>x</div>", ["shown"]),
        (
            "<p>a<svg><path/><text>x</text></svg>b<noscript><p>x</p></noscript>c",
            ["abc"],
        ),
        ("<![CDATA[x]]><?php x ?>a<!-- never closed <p>x", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(html, expected):
    assert extract_block_texts(html) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAGS) | st.sampled_from('x<>"& ')))
def test_parses_arbitrary_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(extract_block_features(page)) == len(page.blocks)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=7)
    transitions = rng.normal(size=(NUM_TRANSITION_TYPES, 2, 2))
    transition_types = rng.integers(NUM_TRANSITION_TYPES, size=7)
    potentials = transitions[transition_types] + weights[:, None, None] * [0, 1]
    unnormalized_probs = {}
    expected = np.zeros((7, 2, 2))
    for labels in product((0, 1), repeat=7):
        pair_indices = (range(7), (0, *labels[:-1]), labels)
        unnormalized_probs[labels] = np.exp(potentials[pair_indices].sum())
        expected[pair_indices] += unnormalized_probs[labels]

    model = ChainCrf(dict(zip("abcdefg", weights.tolist())), transitions.tolist())
    assert tuple(model.decode("abcdefg", transition_types)) == max(
        unnormalized_probs, key=unnormalized_probs.get
    )
    marginals = compute_pairwise_marginals(
        np.concatenate([potentials[:3], potentials]), np.array([3, 7])
    )
    assert np.allclose(marginals[3:], expected / sum(unnormalized_probs.values()))
