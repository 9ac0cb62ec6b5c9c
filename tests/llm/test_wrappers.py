"""Tests for HTML parsing, DOM alignment and text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import random

import pytest

from footfall.llm import dom
from footfall.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_text_blocks(page: str) -> list[str]:
    return [node.text for node in dom.parse(page).walk() if node.text]


def assert_extracted(spark, cases, extra=()):
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows).repartition(3), extra
    )
    extracted_df = extract_main_text(pages_df, induce_wrappers(pages_df))
    assert extracted_df.columns == [*pages_df.drop("text").columns, "text"]
    assert_rows(
        extracted_df.select("page_id", "text"), enumerate(text for *_, text in cases)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</B>c\n\t d<p>e", ["a bc d", "e"]),
        ("&lt;e&gt; &amp;amp; &#233;&nbsp;f", ["<e> &amp; é\xa0f"]),
        (
            '<script>a="</p>"</script ><style>p{}</style><!-- <p>b --><title>c</title>d',
            ["d"],
        ),
        (
            '<p title="a>b" x=it\'s>1 < 2<br>3</p></div><p>&nbsp;</p><a href="',
            ["1 < 2", "3"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            '<nav>a</nav><div class="x cookieBar">b</div><p hidden>c<p>d<button>e</button>',
            ["d"],
        ),
        (
            "<header>site</header><article><header><h1>a</h1></header>b</article>",
            ["a", "b"],
        ),
        (
            '<form><div class="no-sidebar"><h1>a</h1><p>b<p>c</div></form><form>d',
            list("abc"),
        ),
        (
            '<div id="comments"><article><p>a<p>b</article></div><div class="read">c</div>',
            ["c"],
        ),
        (
            "<div><a>one</a> <a>two</a> <a>three</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_extracts_visible_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<h2 id="social-media">a</h2><h2><span id="Related_work">b</span></h2>',
            ["a", "b"],
        ),
        (
            '<pre>a <i class="comment"># b</i></pre><code><i class="comment">c',
            ["a # b", "c"],
        ),
        ('<p>a <svg viewBox="0 0 1 1"/>b', ["a b"]),
        ("<main><header><h1>a</h1></header><p>b</main>", ["a", "b"]),
        ('<div><button>never closed</div>a<a class="share">x<a href="/">b</a>', ["ab"]),
        ("<label>never closed<article><p>a</article>", ["a"]),
        (f"a &#{'0' * 5000}98; &#{'9' * 5000}; c", ["a b \ufffd c"]),
    ],
    ids=range(7),
)
def test_keeps_content_resembling_boilerplate_or_following_malformed_markup(
    page, expected
):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        "<button><div>Accept</div></button>",
        "<video><p>Your browser cannot play this.</p></video>",
        '<a class="promo" href="/"><div><h3>Buy</h3><p>now</div></a>',
        "<cookie-banner><p>We use cookies.</p></cookie-banner>",
        '<h3 id="comments">Comments</h3>',
        '<code></code><span class="share">Share</span>',
    ],
)
def test_removes_boilerplate_including_nested_blocks(furniture):
    assert extract_text_blocks(f"<article><p>a</p>{furniture}<p>b</p></article>") == [
        "a",
        "b",
    ]


def test_removes_user_comments_but_keeps_article_sections():
    article = "<div><h1>a</h1><p>b<p>c</div>"
    posts = "<div><div>Kim</div><p>d</div><div><div>Sam</div><p>e<p>f</div>"
    sections = "<div><h2>d</h2><p>e</div><div><h2>f</h2><p>g</div>"
    assert extract_text_blocks(
        f"{article}<div><h3>2 answers</h3>{posts}</div>"
    ) == list("abc")
    assert extract_text_blocks(f"{article}<div>{sections}</div>") == list("abcdefg")
    interview_blocks = ["a", "Kim", "d", "Sam", "e", "f"]
    assert (
        extract_text_blocks(f"<div><h1>a</h1></div><div>{posts}</div>")
        == interview_blocks
    )


def test_parses_and_aligns_fuzzed_markup():
    tokens = [
        *"<>/=\"' a&;!-",
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<li>",
        "<a>",
        "<svg>",
        "<!--",
    ]
    rng = random.Random(0)
    trees = [dom.parse("".join(rng.choices(tokens, k=40))) for _ in range(2000)]
    for left, right in zip(trees, trees[1:]):
        pairs = dom.align_trees(left, right)
        assert all(a.label == b.label for a, b in pairs)
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)


def test_alignment_preserves_order_and_prefers_equal_text():
    template = dom.parse("<h1>a</h1><p>b<p>end</p><div><p>x<p>y</div>")
    page = dom.parse(
        "<div>new</div><h1>c</h1><p>d<p>e<p>end</p><div><p>y<ul><li>z</ul></div>"
    )
    matched = {a.text: b.text for a, b in dom.align_trees(template, page) if a.text}
    assert matched == {"a": "c", "b": "d", "end": "end", "y": "y"}


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return HTML with no semantic tags or classes, and its expected article text."""
    article = [
        f"Story {page_id}",
        *(generate_text(10 * page_id + n, 12) for n in range(1 + page_id % 4)),
    ]
    paragraphs = "".join(f"<p>{text}</p>" for text in article[1:])
    banner = "<section>Sale today</section>" * (page_id % 3 == 0)
    html = f"""<div>Welcome to our site. {generate_text(-1, 200)}</div>{banner}
        <div><div><h1>{article[0]}</h1>{paragraphs}<p>Tell your friends!</p></div>
        <div>Offer {page_id}</div></div><div>All rights reserved</div>"""
    return html, "\n".join(article)


def test_learns_static_nodes_and_sidebars_per_host(spark, either_route):
    base_urls = ["https://news.example/", "HTTP://user@NEWS.example:80/"]
    cases = [(f"{base_urls[n % 2]}{n}", *make_non_semantic_page(n)) for n in range(30)]
    other_layout = (
        "<main><h1>About</h1><p>Tell your friends!</p></main><div>Elsewhere</div>"
    )
    cases.append(("news.example/about", other_layout, "About\nTell your friends!"))
    assert_extracted(spark, cases)


def test_excludes_unlabeled_comments_longer_than_article(spark):
    cases = []
    for page_id in range(24):
        article = [
            f"Story {page_id}",
            generate_text(page_id, 15),
            generate_text(100 + page_id, 15),
        ]
        comments = "".join(
            f"<div><div>reader {page_id}.{n}</div><p>{generate_text(1000 * n + page_id, 60)}</div>"
            for n in range(page_id % 6)
        )
        html = f"<div><h1>{article[0]}</h1><p>{article[1]}<p>{article[2]}</div><div>{comments}</div>"
        cases.append((f"//talk.example/{page_id}", html, "\n".join(article)))
    assert_extracted(spark, cases)


def test_handles_edge_case_pages_and_hosts_with_few_samples(spark):
    paragraphs = [generate_text(n, 40) for n in range(5000)]
    long_pages = [
        "<article><p>" + "<p>".join(texts) for texts in (paragraphs, paragraphs[::-1])
    ]
    cases = [
        ("//empty.example", None, ""),
        ("//empty.example", "", ""),
        (None, "<p>no address", "no address"),
        ("", "plain text", "plain text"),
        *[("//copies.example", "<div><p>same<p>again</div>", "same\nagain")] * 9,
        *[
            ("//few.example", f"<article><p>hello<p>{n}", f"hello\n{n}")
            for n in range(3)
        ],
        ("//long.example", long_pages[0], "\n".join(paragraphs)),
        ("//long.example", long_pages[1], "\n".join(paragraphs[::-1])),
    ]
    assert_extracted(
        spark, cases, extra=["host", "wrapper", "page", "text", "a.b", "c`d"]
    )


def test_handles_empty_input(spark):
    assert_extracted(spark, [])
