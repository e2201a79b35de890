"""Tests for main-text extraction on synthetic sites, and for the suffix array against a brute-force reference."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smearlab.llm import extraction
from smearlab.llm.markup import parse_page
from smearlab.llm.queries import main_text
from smearlab.llm.suffix_array import repeat_support, suffix_array
from smearlab.operators import joins
from tests.llm.corpus import VERY_LONG_TEXT, generate_text, make_df
from tests.support import collect_by_key, read_table_rows

SCHEMA = "page_id bigint, url string, html string"
STREAMS = st.lists(st.integers(0, 2), max_size=60)


def article(number):
    return [
        generate_text(f"title {number}", 4),
        *(generate_text(f"{number}/{part}", 30) for part in range(3)),
    ]


def unmarked_page(number, blocks=None):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    title, first, *rest = blocks or article(number)
    return (
        f"<div>Home</div><div>{generate_text('welcome', 25)}</div><div><h1>{title}</h1><p>{first} {generate_text('plug', 9)}"
        f"<div>Tell a friend</div>{''.join(f'<p>{text}' for text in rest)}</div>"
        f"<div>{generate_text(f'comment {number}', 20)}</div><div>{generate_text('legal', 200)} {number}</div>"
    )


def extract_main_texts(*pages):
    return [
        text
        for text, _ in extraction.extract_main_text_batch(
            [parse_page(page) for page in pages], 8
        )
    ]


@settings(deadline=None, database=None)
@given(STREAMS, st.integers(1, 4))
def test_suffix_array_and_repeat_support_match_brute_force(tokens, ngram_size):
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    tokens = [*tokens, 9]
    page_ids = np.arange(len(tokens)) // 10
    ngrams = [tokens[start : start + ngram_size] for start in range(len(tokens))]
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(page_counts[max(pos - ngram_size + 1, 0) : pos + 1])
        for pos in range(len(tokens))
    ]
    assert repeat_support(np.array(tokens), page_ids, ngram_size).tolist() == expected


def test_removes_repeated_boilerplate_without_markup_hints():
    assert extract_main_texts(*map(unmarked_page, range(6))) == [
        "\n".join(article(number)) for number in range(6)
    ]


def test_duplicates_and_quotations_are_not_treated_as_boilerplate():
    quoting_article = [*article(1), article(0)[2]]
    edited_article = [*article(0)[:3], f"{article(0)[3]} updated"]
    articles = [article(0)] * 9 + [
        quoting_article,
        edited_article,
        *map(article, range(2, 7)),
    ]
    pages = [unmarked_page(blocks[0], blocks) for blocks in articles]
    assert extract_main_texts(*pages) == ["\n".join(blocks) for blocks in articles]


def test_preserves_articles_when_host_has_only_near_duplicates():
    versions = [[*article(0), f"version {number}"] for number in range(5)]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(body)}</article>"
        for title, *body in versions
    ]
    assert extract_main_texts(*pages) == ["\n".join(blocks) for blocks in versions]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;\n <B>b</B>c&#33;&nbsp; d<br>e<p>1 < 2", "a & bc! d\ne\n1 < 2"),
        (
            '<title>t</title><script>"<p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z',
            "z",
        ),
        (
            "<nav>m</nav><header>h</header><p>a <button>b</button>c<aside>s</aside><form>f</form><footer>f",
            "a c",
        ),
        (
            '<article><header><h1>t</h1></header><p class="ad">x<p>a<div id=comments><p>c</div></article>other',
            "t\na",
        ),
        (
            '<form><div class="layout-sidebar"><main><p>a<p hidden>b<p>see <a href=x>it</a> now</main>',
            "a\nsee it now",
        ),
        (
            "<h1>t</h1><article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "t\na\nb\nc\nd",
        ),
        (
            "<article><p>a<p><a href=x>b</a><p>c<li><a href=x>d</a><li><a href=x>e</a></article>",
            "a\nb\nc",
        ),
        (
            "<h1>site</h1><article><h1>t</h1><p>a</article><article><p>next up</article>",
            "t\na",
        ),
        (
            "<h1>t</h1><div class=x>a b</div><div class=x>c d</div><div><div>first!</div><div>no</div>",
            "t\na b\nc d",
        ),
        ("<nav>only a menu</nav><p><a href=x>and a link</a>", ""),
        ("<div>" * 20_000 + "deep" + "</span><a " * 20_000, "deep"),
    ],
    ids="references raw furniture named wrappers lists links teasers comments empty broken".split(),
)
def test_extracts_main_text_from_single_page_markup(page, text):
    assert extract_main_texts(page) == [text]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <article> <h1> </a> <nav> </html> <!-- < x &#0;".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    (text,) = extract_main_texts("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_shards_large_host_and_preserves_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARD_PAGES", 25)
    cases = [
        (n, f"https://Hot.example/{n}", unmarked_page(n), "\n".join(article(n)))
        for n in range(100)
    ]
    cases += [
        (200, None, None, ""),
        (201, "//empty.example", "", ""),
        (None, "nonsense", "é𝄞", "é𝄞"),
        *cases[:2],
    ]
    cases += [
        (
            202,
            "http://long.example",
            VERY_LONG_TEXT.replace("\n", "<p>"),
            VERY_LONG_TEXT,
        )
    ]
    actual_df = extraction.extract_main_text(
        make_df(spark, [case[:3] for case in cases], SCHEMA)
    ).drop("n_template_words")
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)
    assert extraction.extract_main_text(make_df(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize(
    ("shard_pages", "broadcast_rows"), [(25, joins.MAX_BROADCAST_ROWS), (2, 0)]
)
def test_removes_section_boilerplate_regardless_of_sharding(
    spark, monkeypatch, shard_pages, broadcast_rows
):
    def make_article_blocks(number):
        return [
            *article(number),
            *[generate_text("quotation", 12)] * (number % 20 == 0),
        ]

    def make_page(number):
        notices = [
            generate_text(f"notice {tenths}", 12)
            for tenths in (3, 4, 5)
            if number % 10 < tenths
        ]
        title, first, *rest = make_article_blocks(number)
        return unmarked_page(number, [title, first, *notices, *rest])

    # Duplicates of one page spread its quotation across all shards, but must only be counted once.
    numbers = [*range(120), *[0] * 60]
    pages_df = make_df(
        spark,
        [
            (page_id, f"//hot.example/{page_id}", make_page(number))
            for page_id, number in enumerate(numbers)
        ],
        SCHEMA,
    )
    unsharded_rows = sorted(extraction.extract_main_text(pages_df).collect())
    monkeypatch.setattr(extraction, "SHARD_PAGES", shard_pages)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert sorted(extraction.extract_main_text(pages_df).collect()) == unsharded_rows
    assert [row.text for row in unsharded_rows] == [
        "\n".join(make_article_blocks(number)) for number in numbers
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    actual = collect_by_key(main_text(spark, data_dir), "page_id")
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert actual[page["page_id"]]["text"] == "\n".join(filter(None, lines))
