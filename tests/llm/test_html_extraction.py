"""Tests for HTML parsing, BiLSTM gradients and main-text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm import jobs
from instep.llm.bilstm import BiLstm
from instep.llm.html_blocks import read_page
from instep.llm.html_extraction import extract_main_text, fit_block_labeller
from instep.llm.html_training import self_labelled
from tests.llm.prose import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, frame, landed, get_physical_plan

PAGE_SCHEMA = "page_id long, html string"
HEADLINE = generate_text(1, 6)
BLURB = generate_text(2, 25) + "."
PARAGRAPHS = [
    generate_text(3, 70) + ".",
    "Short.",
    generate_text(4, 45) + ".",
    generate_text(5, 90) + ".",
]
ARTICLE_HTML = f"<h1>{HEADLINE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact</a></ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 30)}.</p></div>" for n in range(10, 13)
)
LAYOUTS = {
    "tags": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENTS_HTML}</section></main><aside><p>{BLURB}</p></aside>"
    f"<form><label>Mail</label><button>Go</button></form><footer>{BLURB}</footer>",
    "classes": f"<body class=has-sidebar><div class=cookieNotice><p>{BLURB}</p></div>"
    f"<div id=menu>{NAV_LINKS_HTML}</div><div class='post'>{ARTICLE_HTML}<div class=ad>{BLURB}</div></div>"
    f"<div class=sidebar><p>{BLURB}</p></div><div class=comments>{COMMENTS_HTML}</div>",
    "nameless": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>{COMMENTS_HTML}"
    f"</div><div class=x4><h3>More</h3>{NAV_LINKS_HTML}</div><div class=x5>&copy; 2020 {HEADLINE}</div>",
    "table": f"<form><table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 Site</table></form>",
    "roles": f"<div role=navigation>{NAV_LINKS_HTML}</div><div role=main class='tag-social'>{ARTICLE_HTML}</div>"
    f"<div role=complementary><p>{BLURB}</p></div><div role=contentinfo>{BLURB}</div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    pages = [
        (n, f"<p>{generate_text(n, 10 * n)}.<p>{generate_text(-n, 20)}.")
        for n in range(20, 40)
    ]
    return fit_block_labeller(frame(spark, PAGE_SCHEMA, [*pages, (None, None)]))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;lt; &#x41;<BR/>d<p>e", ["a bc &lt; A", "d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<a title='1 > 0' href=\"<p>\">x</a> < y <3", ["x < y <3"]),
        (
            "a<svg><text>b</text><path/></svg>c<div hidden>d</div><p style='display: none'>e",
            ["ac"],
        ),
        (
            "<p hidden>a<p>b</div></p>c<script src='x'/>d<script>never closed",
            ["b", "cd"],
        ),
        ("a&#" + "9" * 5000 + ";<div class='cut off", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "raw text", "angle brackets", "unseen", "unclosed", "cut off"],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert read_page(markup).texts == blocks


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <br> x y".split()
        )
    )
)
def test_arbitrary_tag_nesting_preserves_text(fragments):
    expected = "".join(fragment for fragment in fragments if "<" not in fragment)

    assert "".join(read_page("".join(fragments)).texts) == expected


def test_self_labelling_requires_exactly_one_article_element():
    page, labels = self_labelled(read_page(LAYOUTS["tags"]))

    assert [text for text, label in zip(page.texts, labels) if label] == [
        HEADLINE,
        *PARAGRAPHS,
    ]
    assert self_labelled(read_page(LAYOUTS["classes"])) is None
    assert self_labelled(read_page("<article>a</article><article>b</article>")) is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in BiLstm.untrained(4, 3, 2).weights.items()
    }
    network = BiLstm(
        {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}
    )
    lengths = np.array([2, 0, 5, 1])
    features = rng.normal(size=(8, 4))
    labels = rng.integers(2, size=8)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.probabilities(features, lengths))
        ).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_bilstm_learns_labels_requiring_bidirectional_context():
    def make_example(start, stop, length):
        features = np.zeros((length, 2), np.float32)
        positions = np.arange(length)
        features[start, 0] = features[stop, 1] = 1
        return features, ((positions > start) & (positions < stop)).astype(np.float32)

    examples = [
        make_example(a, b, 12) for a in range(12) for b in range(12) if (a, b) != (2, 9)
    ]
    network = BiLstm.untrained(2, 8, 8).trained(examples, updates=400)

    features, labels = make_example(2, 9, 12)
    assert ((network.probabilities(features, np.array([12])) > 0.5) == labels).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert labeller.extract([LAYOUTS[layout]]) == ["\n".join([HEADLINE, *PARAGRAPHS])]


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{generate_text(n, 12)}." for n in range(12_000)]
    long_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    rows = [
        (1, None),
        (2, ""),
        *[(None, ARTICLE_HTML)] * 2,
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_page),
    ]
    rows.append((5, "<div>" * 50_000 + ARTICLE_HTML))

    result = extract_main_text(
        add_conflicting_columns(frame(spark, PAGE_SCHEMA, rows), "text"), labeller
    )

    article_text = "\n".join([HEADLINE, *PARAGRAPHS])
    expected = [
        (1, ""),
        (2, ""),
        *[(None, article_text)] * 2,
        (3, ""),
        (4, "\n".join(paragraphs)),
        (5, article_text),
    ]
    assert_same_rows(result.select("page_id", "text"), expected)


def test_empty_input_trains_and_returns_no_rows(spark):
    pages = frame(spark, PAGE_SCHEMA, [])

    assert (
        extract_main_text(
            pages, fit_block_labeller(pages, layouts=20, updates=5)
        ).count()
        == 0
    )


def test_job_extracts_articles_without_shuffle(spark, corpus_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    result = jobs.extract_articles(spark, corpus_dir)

    assert "Exchange" not in get_physical_plan(result)
    pages = [
        (r["page_id"], r["url"], extract_article_text(r["html"]))
        for r in landed(corpus_dir, "pages")
    ]
    assert_same_rows(result, [(*page, len(page[2])) for page in pages])
