import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    classify_urls,
    prior_strength,
)
from reelmatch.sources.literals import literal_frame
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan

URLS_SCHEMA = "page_id long, url string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/en/1"),
        UrlRule(BLOCK, "com", "/de/"),
    ]
    cases = [
        (
            "https://WWW.Example.ORG/en/12?q=/#f",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
        ("http://example.org?/en/1", "example.org", "", None, ALLOW),
        ("://com/de/#x", "com", "/de/", "com/de/", BLOCK),
        ("ftp://É.com:80/de/\nx://y", "É.com:80", "/de/\nx://y", None, ALLOW),
        (
            "http://a.com/de/" + "x" * 200_000,
            "a.com",
            "/de/" + "x" * 200_000,
            "com/de/",
            BLOCK,
        ),
        ("example.org/en/1", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages_df = with_conflicting_columns(
        literal_frame(spark, [(None, url) for url, *_ in cases], URLS_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df, literal_frame(spark, [], OUTCOMES_SCHEMA), rules
    )
    assert "Python" not in get_query_plan(classified_df)
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_hosts_with_few_labels_use_parent_domain_prior(spark, any_scale):
    label_counts = {f"h{n}.good{n % 4}.com": (40, 2 + n % 3) for n in range(12)}
    label_counts |= {f"h{n}.spam.co.uk": (40, 38 - n) for n in range(4)} | {
        f"h{n}.fair.co.uk": (40, n) for n in range(4)
    }
    label_counts |= {f"junk{n}.top": (30, 29) for n in range(10)} | {
        "once.good0.com": (1, 1),
        "rogue.good1.com": (60, 55),
    }
    outcomes = [
        (f"http://{host}/{k}", k < n_bad)
        for host, (n, n_bad) in label_counts.items()
        for k in range(n)
    ]
    outcomes += [(None, True), ("http://once.good0.com/", None)] * 50
    expected_verdicts = {
        "h0.good0.com": ALLOW,
        "once.good0.com": ALLOW,
        "rogue.good1.com": BLOCK,
        "user@rogue.good1.com.:8080": BLOCK,
        "unseen.spam.co.uk": BLOCK,
        "unseen.fair.co.uk": ALLOW,
        "unseen.net": ALLOW,
        "10.0.0.1": ALLOW,
    }
    pages_df = literal_frame(
        spark,
        [
            (1, f"https://{host}/")
            for host in [*expected_verdicts, "unseen.top", "unseen.com"]
        ],
        URLS_SCHEMA,
    )
    rows_by_host = {
        row.host: row
        for row in classify_urls(
            pages_df, literal_frame(spark, outcomes, OUTCOMES_SCHEMA)
        ).collect()
    }
    assert {
        host: rows_by_host[host].verdict for host in expected_verdicts
    } == expected_verdicts
    assert (
        rows_by_host["unseen.top"].bad_rate > 0.9
        and rows_by_host["unseen.com"].bad_rate < 0.3
    )
    assert rows_by_host["once.good0.com"].n_labelled == 1
    assert all(
        0 <= row.bad_rate_low < row.bad_rate < 1 for row in rows_by_host.values()
    )


def test_rule_overrides_reputation(spark):
    outcomes_df = literal_frame(spark, [("http://a.org/", True)] * 100, OUTCOMES_SCHEMA)
    pages_df = literal_frame(
        spark, [(1, "http://a.org/docs/1"), (2, "http://a.org/x")], URLS_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, outcomes_df, [UrlRule(ALLOW, "a.org", "/docs/")]
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"), [(1, ALLOW), (2, BLOCK)]
    )


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([0.1, 0.6], 2000)
    sizes = rng.integers(1, 60, 4000)
    bad_counts = rng.binomial(sizes, rng.beta(20 * means, 20 * (1 - means)))
    groups_df = literal_frame(
        spark, list(zip(means, sizes, bad_counts)), "family double, n long, bad long"
    )
    assert prior_strength(groups_df, F.col("family")) == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize("confidence", [0.9, 0.95])
def test_lower_bound_matches_posterior_quantile(spark, confidence):
    shape_values = (1e-12, 0.05, 0.4, 1.0, 1.6, 2.0, 5.4, 40.0, 1e9)
    shapes_df = literal_frame(
        spark,
        [(a, b) for a in shape_values for b in shape_values if a + b >= 2],
        "alpha double, beta double",
    )
    rng = np.random.default_rng(0)
    for alpha, beta, lower_bound in shapes_df.select(
        "*", beta_lower_bound(*shapes_df, confidence)
    ).collect():
        assert lower_bound == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 200_000), 1 - confidence), abs=0.02
        )
