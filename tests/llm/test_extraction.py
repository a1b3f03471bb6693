"""Test main-text extraction against each page's source article. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.llm import extraction, html_blocks
from lapledger.llm.html_blocks import parse_page
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, generate_text
from tests.plans import count_shuffled_bytes

PAGES_SCHEMA = "page_id bigint, url string, html string, text int, host int, page int, n_chars string"


HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <article> </article> <h1> <li> <td> <tr> <a> </a> <nav> <form>".split(),
    *"<script> </script> <svg/> <br> <!-- --> <![ <? < > & &#0; &#xD800; word".split(),
    *["<div class=ad>", "<b hidden>", "<p class>", " ", "\n", "\x00", " other words "],
]

TAGS = [
    *"<P> </P> <title> </title> <style> </style> <textarea> </textarea> <xmp> </xmp> <x-y>".split(),
    *[
        '<div class="ad" class="a b">',
        '<p id="" hidden="">',
        '<b style="display:none">',
        '"',
    ],
    *[
        '<div class="a&#100;">',
        '<a href="/?a=1" title="a=\n">',
        '<div role="search" >',
        "</p >",
    ],
]


def make_article(seed, paragraphs=3):
    return [
        generate_text(seed, 6),
        *(generate_text(seed * 10 + n + 1_000, 40) for n in range(paragraphs)),
    ]


def make_non_semantic_page(blocks, site=0):
    """Build a page with no semantic markup hints and more boilerplate than article text."""
    headline, first, *rest = blocks
    header, inset, footer = (
        generate_text(size * 10**6 + site, size) for size in (90, 12, 200)
    )
    return (
        f'<div class="a"><p>{header}</p></div><div class="b"><h1>{headline}</h1></div>'
        f'<div class="c"><p>{first}<div class="d">{inset}</div><p>{"<p>".join(rest)}</div>'
        f'<div class="e"><p>{footer}</p></div>'
    )


def extract_page_texts(spark, pages, **options):
    rows = [
        (n, f"https://{host}.test/{n}", page) for n, (host, page) in enumerate(pages)
    ]
    result_df = extraction.extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows), **options
    )
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffix_array_sorts_to_given_depth(tokens, depth):
    expected = sorted(
        (tokens[start : start + depth], start) for start in range(len(tokens))
    )

    order, differs_from_previous = extraction.suffix_array(
        np.array(tokens, np.int32), depth
    )

    assert order.tolist() == [start for _, start in expected]
    assert differs_from_previous.tolist() == [
        a[0] != b[0] for a, b in pairwise([[None], *expected])
    ]


def test_repeat_coverage_matches_brute_force_substring_search():
    rng = random.Random(1)
    rule = extraction.BoilerplateRule(min_tokens=6, template_pages=3)
    blocks = [
        [rng.choices("ab", k=rng.randint(1, 30)) for _ in range(4)] for _ in range(5)
    ]
    pages = [
        parse_page("".join(f"<p>{' '.join(words)}</p>" for words in page))
        for page in blocks
    ]
    streams = ["".join(f"<{''.join(words)}>" for words in page) for page in blocks]

    def count_covered_tokens(block, min_pages):
        positions = set()
        for start in range(len(block.string) - 5):
            if (
                sum(block.string[start : start + 6] in stream for stream in streams)
                >= min_pages
            ):
                positions.update(range(start, start + 6))
        return len(positions.intersection(range(*block.span())))

    assert extraction.compute_repeat_coverage(pages, rule) == [
        [
            (
                len(block[0]),
                count_covered_tokens(block, 2),
                count_covered_tokens(block, 4),
            )
            for block in re.finditer("[ab]+", s)
        ]
        for s in streams
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&amp;b\n\t&#x1F3C1;&nbsp;&lt;i&gt; </p>", ["a&b 🏁 <i>"]),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"]),
        ('<i class="ad">a</i><pre>b <span class="comment"># c</span></pre>', ["b # c"]),
        ("<p>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->seen',
            ["seen"],
        ),
        ('<p hidden>a<p>b<span style="display: none">c</span>', ["b"]),
        ("</div></p>a<ul><li>b<li><b>c</ul>d < e", ["a", "b", "c", "d < e"]),
        ("R&D <p>cut off" + "<a " * 100_000, ["R&D", "cut off"]),
        ("<![if x]>a<![CDATA[ b ]]>" + "<div>" * 5_000 + "c", ["a", "c"]),
    ],
    ids="references digits listing inline unseen hidden unclosed cut deep".split(),
)
def test_parses_page_into_visible_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, *TAGS]), max_size=40).map("".join))
def test_plain_tag_fast_path_matches_full_parser(markup):
    never_matches = re.compile("(?!)")
    with patch.multiple(
        html_blocks, _PLAIN_START=never_matches, _PLAIN_END=never_matches
    ):
        expected = parse_page(markup)

    assert parse_page(markup) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_malformed_html_yields_normalised_text_and_consistent_char_counts(html_pages):
    pages = list(map(parse_page, html_pages))

    results = list(
        extraction._extract_page_texts(pages, extraction.BoilerplateRule(min_tokens=3))
    )

    for page, (text, repeated_chars, marked_chars) in zip(pages, results, strict=True):
        separator_chars = (
            len(text)
            + repeated_chars
            + marked_chars
            - sum(len(block.text) for block in page.blocks)
        )
        assert text == " ".join(text.split()) and 0 <= separator_chars <= len(
            page.blocks
        )


def test_detects_host_templates_from_repetition_alone_in_every_shard(cluster_like):
    sites = [n % 3 if n < 12 else 0 for n in range(600)]
    pages = [
        (f"site{site}", make_non_semantic_page(make_article(n), site))
        for n, site in enumerate(sites)
    ]
    rows = [
        (n, f"https://{host}.test/{n}", page) for n, (host, page) in enumerate(pages)
    ]

    result_df = extraction.extract_main_text(
        create_df(cluster_like, PAGES_SCHEMA, rows), shard_bytes=60_000
    )

    rows = collect_sorted_rows(
        result_df.select("page_id", "text", "marked_chars", F.spark_partition_id())
    )
    assert [row[1:3] for row in rows] == [
        (" ".join(make_article(n)), 0) for n in range(600)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 250


@pytest.mark.parametrize(
    "size", [{"shard_pages": 1}, {"shard_pages": 5}, {"shard_bytes": 9_000}]
)
def test_results_are_independent_of_shard_size(spark, size):
    boilerplate = "Thank you for reading, and do tell all your friends about us."
    # Each notice appears on only two pages, and one page has more duplicates than fit in a shard.
    format_notice = '<div class="f"><p>{}</div>'.format
    pages = [
        make_non_semantic_page([*make_article(n), boilerplate])
        + format_notice(generate_text(n // 2, 30))
        for n in range(10, 22)
    ]
    pages += [
        make_non_semantic_page([*make_article(5), boilerplate])
        + format_notice(generate_text(99, 30))
    ] * 30
    pages += [f"{pages[0]}<script>{n}</script>" for n in range(3)] + [None, ""]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://a.test/{n}", p) for n, p in enumerate(pages)],
    )

    actual = collect_sorted_rows(extraction.extract_main_text(pages_df, **size))

    assert actual == collect_sorted_rows(extraction.extract_main_text(pages_df))
    assert [row[2] for row in actual[:12]] == [
        " ".join(make_article(n)) for n in range(10, 22)
    ]


def test_sharding_adds_few_shuffle_bytes_per_non_repeated_word(spark):
    articles = [make_article(n, paragraphs=9) for n in range(400)]
    rows = [
        (n, f"https://a.test/{n}", make_non_semantic_page(blocks))
        for n, blocks in enumerate(articles)
    ]
    word_count = sum(len(block.split()) for blocks in articles for block in blocks)
    unsharded_df, sharded_df = (
        extraction.extract_main_text(
            create_df(spark, PAGES_SCHEMA, rows), shard_pages=size
        )
        for size in (400, 50)
    )

    assert (
        count_shuffled_bytes(sharded_df) - count_shuffled_bytes(unsharded_df)
        < 4 * word_count
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_page_serialisation_round_trip(markup):
    page = parse_page(markup)

    assert extraction._deserialise_page(extraction._serialise_page(page)) == page


def test_token_hashes_match_only_for_identical_tokens():
    parts = ["", "a", "\x00", "\x01", "seven__", "eight___", "12345678", "é" * 20]
    tokens = [(prefix + suffix).encode() for prefix in parts for suffix in parts]

    hashes = extraction._tokenise_pages([b" ".join(tokens)], 1).tokens[:-1].tolist()

    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_keeps_duplicated_and_quoted_articles_but_removes_boilerplate(spark):
    quote = generate_text(77, 60)
    boilerplate = "Thank you for reading, and do tell all your friends about us."
    articles = [
        *[make_article(1)] * 3,
        [*make_article(1)[:-1], generate_text(78, 40)],
        *([*make_article(n), quote] for n in (3, 4, 5)),
        *(make_article(n) for n in (6, 7, 8)),
    ]
    pages = [
        ("site", make_non_semantic_page([*blocks, boilerplate])) for blocks in articles
    ]
    near_duplicates = [
        ("twins", f"<article><p>{quote}<p>{word}</article>") for word in "abcde"
    ]

    texts = extract_page_texts(spark, pages + near_duplicates)

    assert texts == [*map(" ".join, articles), *(f"{quote} {word}" for word in "abcde")]


def test_removes_non_repeated_boilerplate_by_markup_or_position(spark):
    headline, *paragraphs = make_article(1)
    body = "".join(f"<section><p>{text}</p></section>" for text in paragraphs)
    standalone_page = (
        f'<form><header>{generate_text(2, 9)}</header><div id="cookieBar">{generate_text(3, 30)}</div>'
        f'<main class="with-sidebar"><article><header><h1>{headline}</h1></header>{body}'
        f'<div class="ad-slot">{generate_text(4, 9)}</div><div class="x"><a href="/">More</a></div>'
        f'<div class="comments"><article><p>{generate_text(5, 900)}</article></div></article></main>'
        f"<aside><p>{generate_text(6, 900)}</aside><div>{generate_text(7, 9)}</div></form>"
    )
    format_comment = '<div class="f"><p>{}</div>'.format
    commented_pages = [
        (
            "site",
            make_non_semantic_page(make_article(n))
            + format_comment(generate_text(n + 50, 30)),
        )
        for n in (2, 3)
    ]

    texts = extract_page_texts(spark, [("lone", standalone_page), *commented_pages])

    assert texts == [" ".join(make_article(n)) for n in (1, 2, 3)]


def test_topic_layout_and_anchor_attributes_do_not_mark_article_as_boilerplate(spark):
    article_text = generate_text(1, 30)
    noise = generate_text(2, 8)
    body = f"<h2>Title</h2><p>{article_text}</p>"
    pages = [
        f'<article class="post category-social tag-cookies">{body}</article>',
        f'<div class="page has-sidebar"><div>{body}</div><div class="sidebar">{noise}</div></div>',
        f'<article><h2 id="related-work">Title</h2><p>{article_text}<h3 id="comments">{noise}</h3>',
        f'<article>{body}<div role="dialog">{noise}</div><div role="search">{noise}</div>',
        f'<article>{body}<p itemprop="comment">{noise}<ol class="commentlist"><li>{noise}</ol>',
        f'<article>{body}<div class="has-border promo">{noise}</div></article>',
    ]

    assert extract_page_texts(spark, list(enumerate(pages))) == len(pages) * [
        f"Title {article_text}"
    ]


def test_topic_classes_do_not_affect_template_elements():
    first, second = (
        parse_page(f'<div class="post tag-{topic}">Text') for topic in ("tea", "rain")
    )

    assert first.elements == second.elements


def test_returns_text_for_every_edge_case_page(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no host", "<nav>Only a menu</nav><div class='ad'>and an advert</div>"),
        (None, "http://A.test", "Bare \x00 text 🏁"),
        *[(5, "http://a.test/", f"<article><p>{LONG_TEXT}</article><footer>End")] * 3,
    ]
    texts = ["", "", "", "Bare \x00 text 🏁", *[LONG_TEXT] * 3]

    result_df = extraction.extract_main_text(create_df(spark, PAGES_SCHEMA, rows))

    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(
        collect_sorted_rows(result_df, "page_id", "url", "text", "n_chars"), expected
    )
    assert extract_page_texts(spark, []) == []


def test_job_extracts_article_from_every_page(spark, sample_dir):
    expected = []
    for page_id, _, page in collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        article_text = re.sub(
            "<[^>]*>", " ", page[page.index("<article>") : page.index("</article>")]
        )
        expected.append((page_id, " ".join(html.unescape(article_text).split())))

    assert (
        collect_sorted_rows(extraction.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
