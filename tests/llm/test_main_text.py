"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from race_lake.llm.html_tree import Node, parse_page
from race_lake.llm.main_text import extract_main_text
from race_lake.llm.wrappers import Wrapper, match_trees
from tests.llm.corpus import PAGES_SCHEMA, row_counts, frame, prose

LAYOUTS = {
    "marked": """<html><head><title>{title}</title><script>var t = "</p>";</script><style>p {{}}</style></head><body>
        <header><h1>The Daily</h1></header><nav><a href="/">{aside}</a></nav><div class="cookie-notice">{aside}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{aside}</div><footer>{aside}</footer>
        </article><section id="comments"><article><p>{long}</p></article></section></main>
        <aside><article><p>{long}</p></article></aside><form><label>{aside}</label></form><footer>{aside}</footer>""",
    "unmarked": """<div><div>Welcome to the finest site on the whole web, made with love since a long time ago.</div>
        <div><a href="/a">{aside}</a> | <a href="/b">More</a></div>
        <div><h1>{title}</h1>{body}<div>Tell your friends about this story.</div></div>
        <div>All rights are kept by their owners.</div></div>""",
    "cryptic": """<form><div class="x1">{aside}</div><div class="wrap has-sidebar"><div class="k">{aside}</div>
        <div class="q"><h1>{title}</h1><div class="z">{body}</div></div></div></form>""",
    "table": """<table><tr><td>Our offers<td><h1>{title}</h1>{body}<p>Printed from our site.<td>{aside}
        <tr><td>Imprint</table>""",
    "beside": "<h1>The Daily</h1><h1>{title}</h1><div>{aside}</div><article>{body}</article><div>{aside}</div>",
    "chatty": '<div class="u"><h1>{title}</h1>{body}</div><div class="v">{comments}</div>',
    "loose": '<div class="t">{aside}</div><h1>{title}</h1>{body}<div class="v">{aside}</div>',
    "flat": "<p>We use biscuits to improve this site.</p><h1>{title}</h1>{body}<p>Thank you for reading.</p>",
}


def article_blocks(seed):
    return [
        prose(f"title {seed}", 5),
        *(prose(f"{seed} {i}", 40) for i in range(1 + seed % 4)),
    ]


def render_page(layout, seed, blocks=None):
    title, *paragraphs = blocks or article_blocks(seed)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = "".join(
        f"<div><p>{prose(f'comment {seed} {i}', 20)}</p></div>" for i in range(12)
    )
    boilerplate = {
        "aside": prose(-seed, 8),
        "long": prose(f"long {seed}", 300),
        "comments": comments,
    }
    return LAYOUTS[layout].format(title=title, body=body, **boilerplate)


def extract_articles(*html_pages):
    pages = [parse_page(html) for html in html_pages]
    return list(map(Wrapper(pages).article, pages))


def test_tree_matching_preserves_order_and_ancestry():
    def make_tree(label, *children):
        return Node(
            label,
            label,
            children=[
                make_tree(child) if isinstance(child, str) else child
                for child in children
            ],
        )

    left = make_tree("a", make_tree("b", "x", "y"), "c", make_tree("b", "x", "y", "z"))
    assert match_trees(
        left, make_tree("a", "c", make_tree("b", "y", "x", "z"), "d")
    ) == (5, {0: 1, 1: 2})
    assert match_trees(left, make_tree("a", "x", "y")) == (1, {})
    assert match_trees(left, make_tree("b", "c")) == (0, {})


def test_tree_matching_agrees_with_reference_for_any_child_count():
    rng = random.Random(4)

    def make_random_tree(label, width):
        children = [
            make_random_tree(rng.choice("abc"), min(width - 1, 2))
            for _ in range(rng.randint(0, width))
        ]
        return Node(label, label, children=children)

    def count_matches(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row = row[:]
            for j, right_child in enumerate(right.children):
                row[j + 1] = max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + count_matches(left_child, right_child),
                )
        return 1 + row[-1]

    for width in [3, 10, 150] * 15:
        left, right = make_random_tree("a", width), make_random_tree("a", width)
        n_matches, alignment = match_trees(left, right)
        n_subtree_matches = sum(
            count_matches(left.children[i], right.children[j])
            for j, i in alignment.items()
        )
        assert n_matches == count_matches(left, right) == 1 + n_subtree_matches
        assert [alignment[j] for j in sorted(alignment)] == sorted(
            set(alignment.values())
        )


@pytest.mark.parametrize("place", [0, 30, 63])
@pytest.mark.parametrize("paragraph", ["<p class=text>{}</p>", "<div>{}</div>"])
def test_removes_repeated_boilerplate_after_very_long_article(paragraph, place):
    lengths = [100 if seed == place else 5 + seed * 7 % 26 for seed in range(64)]
    articles = [
        [prose(f"{seed} {i}", 12) for i in range(1 + length)]
        for seed, length in enumerate(lengths)
    ]
    layout = "<div><h1>{}</h1>{}<div>Tell your friends about this story.</div></div>"
    assert (
        extract_articles(
            *(
                layout.format(title, "".join(map(paragraph.format, body)))
                for title, *body in articles
            )
        )
        == articles
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a &amp; b&nbsp;&#x1F600;\n\t c<br>d <B>e</b>f<p>1 < 2 &lt;p&gt;",
            ["a & b 😀 c d ef", "1 < 2 <p>"],
        ),
        (
            "<p title='a>b'>x<!-- <p>no --></p></span></div>y<script>if (a<b) '<p>'</SCRIPT >z",
            ["x", "yz"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table><pre> f\n g</pre>",
            [*"abcde", "f g"],
        ),
        (
            "<p>a<span hidden>b</span><svg><path/><text>c</text></svg><button>d</button> e",
            ["a e"],
        ),
        (
            "<article><h2 id=comments>a</h2><p><a href=/>b</a></p><div style='display: none'>c</div>",
            ["a", "b"],
        ),
        ("<nav><a href=/>Home</a><main><h1>a</h1><p>b", ["a", "b"]),
        ("just text", ["just text"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (
            "<p>a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "66; <a href='never closed",
            ["a \ufffd B"],
        ),
    ],
    ids=range(9),
)
def test_parses_html_like_a_browser(source, blocks):
    assert extract_articles(source) == [blocks]


@pytest.mark.parametrize("depth", [118, 130, 5000])
def test_removes_boilerplate_and_hidden_elements_at_any_depth(depth):
    boilerplate = "<nav><div>x</div>x</nav><div class=ad>x</div><p hidden>x</p><svg><text>x</text></svg><footer>x</footer>"
    assert extract_articles(
        "<div>" * depth + f"<p>a<span hidden>x</span></p>{boilerplate}<p>b"
    ) == [["a", "b"]]
    for unclosed_tag in ("<div>", "<form>", "<main>"):
        html_pages = [
            unclosed_tag * depth + render_page("beside", seed) for seed in range(3)
        ]
        assert extract_articles(*html_pages) == [
            article_blocks(seed) for seed in range(3)
        ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"<>/&=\"' x", *re.findall("</?\\w+>", "".join(LAYOUTS.values()))]
            )
        )
    )
)
def test_malformed_html_does_not_raise(fragment_lists):
    assert len(extract_articles(*map("".join, fragment_lists))) == len(fragment_lists)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    assert (
        "Tell your friends about this story."
        in extract_articles(render_page("unmarked", 1))[0]
    )
    assert extract_articles(render_page("unmarked", 1), render_page("unmarked", 2)) == [
        article_blocks(1),
        article_blocks(2),
    ]


def test_preserves_sections_lists_and_optional_blocks():
    def make_page(seed, layout):
        blocks = [prose(f"{seed} {i}", 200 if i == 1 else 6) for i in range(4)]
        return layout.format(*blocks), blocks

    with_sections = (
        "<section><h1>{}</h1><p>{}</section><section><h2>{}</h2><p>{}</section>"
    )
    with_list = "<h1>{}</h1><p>{}<ul><li>{}<li>{}</ul>"
    with_code = "<h1>{}</h1><p>{}<p>{}<div class=code><pre>{}</div>"
    with_lead = (
        "<div><h1>{}</h1></div><div class=lead>{}</div><div class=lead><p>{}<p>{}</div>"
    )
    for layouts in (
        [with_sections] * 3,
        [with_list] * 3,
        [with_list, with_list, with_code],
        [with_code],
        [with_lead] * 3,
    ):
        html_pages, expected = zip(
            *(make_page(seed, layout) for seed, layout in enumerate(layouts))
        )
        assert extract_articles(*html_pages) == list(expected)

    articles = [
        [prose(f"{seed} {i}", 50 if i == 1 else 40) for i in range(5)]
        for seed in range(3)
    ]
    with_intro = "<div class=top><h1>{}</h1><p>{}</div><div class=rest><div>{}</div><div>{}</div><div>{}</div></div>"
    assert (
        extract_articles(*(with_intro.format(*blocks) for blocks in articles))
        == articles
    )


def test_duplicates_and_shared_lines_are_not_treated_as_boilerplate():
    original = article_blocks(3)
    near_duplicates = [[*original[:-1], f"{original[-1]} edit{i}"] for i in range(20)]
    with_shared_line = [
        [*article_blocks(seed), *["A line that goes round."] * (seed % 2)]
        for seed in range(20)
    ]
    for articles in (
        [original] * 20,
        near_duplicates,
        with_shared_line,
        with_shared_line[1:4:2],
    ):
        assert (
            extract_articles(
                *(
                    render_page("marked", seed, blocks)
                    for seed, blocks in enumerate(articles)
                )
            )
            == articles
        )


def test_extracts_every_article_when_hosts_are_split_into_groups(spark):
    sites = [*LAYOUTS, *["unmarked"] * 2]
    rows = [
        (
            n,
            f"https://{sites[n % 10].upper()}.example/{n}",
            render_page(sites[n % 10], n // 10),
        )
        for n in range(150)
    ]
    expected = [(n, url, "\n\n".join(article_blocks(n // 10))) for n, url, _ in rows]
    long_article = [prose(seed, 20) for seed in range(20_000)]
    edge_cases = [
        (200, None, "<p>no host", "no host"),
        (201, "no address", "<p>no host<p>either", "no host\n\neither"),
        (202, "https://marked.example/", None, ""),
        (None, "https://unmarked.example/", "", ""),
        *[
            (
                203,
                "https://marked.example/long",
                render_page("marked", 0, long_article),
                "\n\n".join(long_article),
            )
        ]
        * 2,
    ]
    extracted_df = extract_main_text(
        frame(spark, PAGES_SCHEMA, rows + [row[:3] for row in edge_cases]),
        cohort_pages=12,
    )
    assert row_counts(extracted_df) == Counter(
        expected + [(page_id, url, text) for page_id, url, _, text in edge_cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).isEmpty()
