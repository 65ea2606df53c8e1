import html
import random
import re

import numpy as np
import pytest

from reelmatch.llm import jobs
from reelmatch.llm.html_text import BoilerplateRules, extract_main_text
from reelmatch.llm.kernels.html_blocks import PLAIN, BlockParser
from reelmatch.llm.kernels.suffix_array import max_shared_page_counts, suffix_array
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, max_task_fraction

# No markup distinguishes the main content from the boilerplate.
PLAIN_DIV_TEMPLATE = (
    "<div><div>Daily Example</div><div>We use cookies to count our visitors.</div></div><div>{article}</div>"
    "<div>Share</div><div>Copyright Daily Example, all rights reserved. This is page {number}</div>"
)
# The class names are non-semantic, and the sidebar and comments differ from page to page.
OPAQUE_CLASS_TEMPLATE = """<div class="q1"><h1>Title {number}</h1></div><div class="q2"><div class="q3">{article}</div>
<div class="q4"><p>{other}</p></div><div class="q5"><div>{other} 1</div><div>{other} 2</div></div></div>"""
SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{other}</title><script>let a = "<p>no</p>";</script></head>
<body class="sidebar-left"><header><h1>Site</h1></header><nav><a href="/">{other}</a></nav>
<div class="wrap has-sidebar"><main><article class="post tag-social">{article}<div class="adSlot">{other}</div>
<p>Thank you for reading the Daily Example.</p><form><label>Your name</label><button>Send</button></form>
<section id="comments"><article><p>{other}</p></article></section></article><div>{other}</div></main>
<aside>{other}</aside></div><footer>{other}</footer>"""


def article(page_id):
    return [
        generate_text(10 * page_id + i, length)
        for i, length in enumerate((5, 40, 1, 30))
    ]


def make_site_pages(template, host, page_ids):
    bodies = {
        n: "".join(f"<p>{paragraph}</p>" for paragraph in article(n)) for n in page_ids
    }
    return [
        (
            n,
            f"https://{host}/{n}",
            template.format(
                article=body, number=n, other=generate_text(10 * n + 9, 20)
            ),
        )
        for n, body in bodies.items()
    ]


def test_suffix_arrays_and_shared_substrings_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [
            rng.choices(range(3), k=rng.randint(0, 25)) + [3 + page]
            for page in range(rng.randint(1, 4))
        ]
        tokens = [token for sequence in sequences for token in sequence]
        page_ids = [page for page, sequence in enumerate(sequences) for _ in sequence]
        assert suffix_array(np.array(tokens[:-1], int)).tolist() == sorted(
            range(len(tokens) - 1), key=lambda i: tokens[i:-1]
        )
        ngrams = [tokens[i : i + 3] for i in range(len(tokens))]
        page_counts = [
            len({page for page, other in zip(page_ids, ngrams) if other == ngram})
            for ngram in ngrams
        ]
        expected = [max(page_counts[max(0, i - 2) : i + 1]) for i in range(len(tokens))]
        assert (
            max_shared_page_counts(np.array(tokens), np.array(page_ids), 3).tolist()
            == expected
        )


def test_removes_boilerplate_with_and_without_semantic_markup(spark, any_scale):
    rows = make_site_pages(
        PLAIN_DIV_TEMPLATE, "large.org", range(200)
    ) + make_site_pages(PLAIN_DIV_TEMPLATE, "small.org", range(200, 203))
    rows += make_site_pages(SEMANTIC_TEMPLATE, "marked.org", range(300, 310))
    texts_df = extract_main_text(
        with_conflicting_columns(literal_frame(spark, rows, PAGES_SCHEMA)),
        BoilerplateRules(shard_pages=15),
    )
    assert_same_rows(texts_df, [(n, url, "\n".join(article(n))) for n, url, _ in rows])
    assert max_task_fraction(texts_df) < 0.5


@pytest.mark.parametrize(
    "template",
    ["<div>{article}</div>", "<main><div>{article}</div>"],
    ids=["plain", "main"],
)
def test_removes_rare_unmarked_notice_across_host_shards(spark, template):
    notice = f"<div>{generate_text(99_999, 15)}</div>"
    rows = [
        (n, url, page + notice * (n % 75 == 0))
        for n, url, page in make_site_pages(template, "large.org", range(600))
    ]
    texts_df = extract_main_text(
        literal_frame(spark, rows, PAGES_SCHEMA), BoilerplateRules(shard_pages=15)
    )
    assert_same_rows(texts_df, [(n, url, "\n".join(article(n))) for n, url, _ in rows])


@pytest.mark.parametrize("shard_pages", [1, 7, 400])
def test_page_counts_are_exact_for_any_shard_size(spark, shard_pages):
    sign_off, quotation, advert = (
        generate_text(seed, 12) for seed in (1000, 1001, 1002)
    )
    rows, expected = [], []
    for n in range(20):
        text = f"{quotation}\n" * (n < 15) + generate_text(n, 30)
        page = "<article><p>" + text.replace("\n", "<p>") + f"<p>{sign_off}" * (n >= 4)
        for page_id in range(n, 200 if n < 4 else 20, 20):
            rows.append((page_id, "http://marked.org/", page))
            expected.append((page_id, text))
    for n in range(200, 230):
        text = generate_text(min(n, 220), 30)
        rows.append((n, None, f"<!-- {n} --><p>{text}" + f"<p>{advert}" * (n < 202)))
        expected.append((n, text))
    rows += [(n, "http://blank.org/", None) for n in range(300, 310)]
    expected += [(n, "") for n in range(300, 310)]
    texts_df = extract_main_text(
        literal_frame(spark, rows, PAGES_SCHEMA),
        BoilerplateRules(shard_pages=shard_pages),
    )
    assert_same_rows(texts_df.drop("url"), expected)


def test_removes_only_notice_from_duplicate_unmarked_article_on_large_host(spark):
    texts = [generate_text(max(n, 1), 60) + f"\nUpdate{n}" for n in range(200)]
    notice = f"<div>{generate_text(99_999, 15)}</div>"
    rows = [
        (n, "http://a.org/", text.replace("\n", "<p>") + notice * (n % 40 == 0))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        extract_main_text(literal_frame(spark, rows, PAGES_SCHEMA)).drop("url"),
        list(enumerate(texts)),
    )


def test_removes_unmarked_comments_and_sidebars_on_single_page_host(spark):
    texts_df = extract_main_text(
        literal_frame(
            spark,
            make_site_pages(OPAQUE_CLASS_TEMPLATE, "obscure.org", [7]),
            PAGES_SCHEMA,
        )
    )
    assert texts_df.first().text.split("\n") == ["Title 7", *article(7)]


def test_preserves_sections_of_uneven_size(spark):
    sections = [generate_text(1, 70), generate_text(2, 2000), generate_text(3, 2)]
    layouts = [
        "<main><section id=intro>{}</section><section id=history>{}</section><section id=end>{}</section></main>",
        "<div class=content><div class=lead>{}</div><div class=long>{}</div><table><tr><td>{}</table></div>",
        "<div class=lead>{}</div><div class=long><p>{}</div><p>{}",
        "<article class=first>{}</article><article class=second>{}</article><article class=third>{}</article>",
    ]
    rows = [
        (n, f"http://host{n}.org/", layout.format(*sections))
        for n, layout in enumerate(layouts)
    ]
    texts_df = extract_main_text(literal_frame(spark, rows, PAGES_SCHEMA))
    assert_same_rows(texts_df, [(n, url, "\n".join(sections)) for n, url, _ in rows])


def test_preserves_duplicate_articles_and_quotations(spark):
    story = generate_text(1, 200)
    quotation = generate_text(2, 80)
    texts = {("copies.org", n): f"{story}\nUpdate {n}" for n in range(8)}
    texts |= {
        ("quotes.org", n): generate_text(n, 30) + f"\n{quotation}" * (n % 2)
        for n in range(10, 30)
    }
    rows = [
        (n, f"http://{host}/", "<article><p>" + text.replace("\n", "<p>"))
        for (host, n), text in texts.items()
    ]
    rows += [(n, "http://mirror.org/", f"<p>{story}") for n in (40, 41, 41)]
    expected = [(n, text) for (_, n), text in texts.items()] + [
        (n, story) for n in (40, 41, 41)
    ]
    assert_same_rows(
        extract_main_text(literal_frame(spark, rows, PAGES_SCHEMA)).drop("url"),
        expected,
    )


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&amp;amp;</p>", ["a&b <i> éA&amp;"]),
        (
            "<P> one\n\t two&nbsp;<B>thr</B>ee <br>four<p>five",
            ["one two three", "four", "five"],
        ),
        (
            "<p title='a > b'>1 < 2</p></div></p><!-- <p>no --><p>x<!-- open",
            ["1 < 2", "x"],
        ),
        (
            "<p>a<STYLE>p{}</style >b<svg><text>no</text></svg>c<script>never closed",
            ["abc"],
        ),
        (
            "<p>kept <span class='ad'>no</span> too<p hidden>no<p style='display: none'>no<p>end",
            ["kept too", "end"],
        ),
        (
            "<article><header><h1>Title</h1></header><p><a href=x>A link</a>",
            ["Title", "A link"],
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>See <a href=/>this</a> for more",
            ["See this for more"],
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_block_parser_extracts_content_blocks(page, lines):
    assert [
        block.text for block in BlockParser().read(page) if block.zone >= PLAIN
    ] == lines


def test_job_extracts_exact_article_text(spark, large_data):
    expected = []
    for row in read_table_rows(large_data, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, large_data), expected)


def test_handles_null_empty_and_very_long_pages(spark):
    long_text = "again " * 300_000 + "end"
    rows = [
        (1, None, None),
        (2, "x", ""),
        (None, "", "bare"),
        (4, "http://a/", "<nav>x</nav>"),
        (5, "http://b/", long_text),
    ]
    expected = [
        (1, None, ""),
        (2, "x", ""),
        (None, "", "bare"),
        (4, "http://a/", ""),
        (5, "http://b/", long_text),
    ]
    assert_same_rows(
        extract_main_text(literal_frame(spark, rows, PAGES_SCHEMA)), expected
    )
    assert extract_main_text(literal_frame(spark, [], PAGES_SCHEMA)).count() == 0
