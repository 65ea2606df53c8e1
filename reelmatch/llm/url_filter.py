"""URL classification by allow/block rules and empirical Bayes host reputation, using only DataFrame operations.

Priors are hierarchical: a host's bad-page rate has a beta prior centred on its registered domain, the domain's on
its public suffix, and the suffix's on all labelled pages. Estimates for hosts with few labels shrink towards those
of related hosts, while hosts with many labels are scored mostly on their own data.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.tables import as_text
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_LEVELS = ("suffix", "domain", "name")
# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)
# Prior strength, as a pseudo-count of labelled pages. The default applies when there is too little data to estimate it.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0
# A posterior shape parameter can round to zero when all pages in a group of related hosts are bad.
MIN_SHAPE = 1e-9
EULER_GAMMA = 0.5772156649


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to URLs whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first :// up to /, ? or #, and lowercase A-Z. Empty if the URL has no ://."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ? or #. Empty if the URL has no ://."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _with_host_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add columns for the host `name` (without user info or port), registered `domain` and public `suffix`."""
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    normalized_hosts = hosts.withColumn("name", hostname)
    depths = sorted(
        {len(re.findall(r"[^.]+", suffix)) for suffix in multi_label_suffixes},
        reverse=True,
    )
    matched_depths = [
        F.when(F.substring_index("name", ".", -n).isin(*multi_label_suffixes), n)
        for n in depths
    ]
    depth = F.coalesce(*matched_depths, F.lit(1))
    is_ip_address = F.col("name").rlike(r"^([\d.]+|\[.*\])$")

    def extract_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("name"), F.lit("."), -count)

    suffix = F.when(is_ip_address, "").otherwise(extract_last_labels(depth))
    domain = F.when(is_ip_address, F.col("name")).otherwise(
        extract_last_labels(depth + 1)
    )
    return normalized_hosts.withColumns({"domain": domain, "suffix": suffix})


def prior_strength(groups: DataFrame, parent: Column) -> float:
    """Estimate the parent prior's pseudo-count for `groups` (n, bad), using the beta-binomial method of moments.

    The more overdispersed the rates of sibling groups are, the weaker the prior.
    """
    n = F.col("n").cast("double")
    bad = F.col("bad").cast("double")
    rate = F.sum(bad) / F.sum(n)
    variance = rate * (1 - rate)
    degrees_of_freedom = F.count("*") - 1
    overdispersion = (
        F.sum(bad * bad / n) - F.sum(bad) * rate - degrees_of_freedom * variance
    )
    max_overdispersion = variance * (
        F.sum(n) - F.sum(n * n) / F.sum(n) - degrees_of_freedom
    )
    parent_stats = groups.groupBy(parent.alias("parent")).agg(
        overdispersion.alias("excess"), max_overdispersion.alias("most")
    )
    overdispersion, max_overdispersion = parent_stats.agg(
        F.sum("excess"), F.sum("most")
    ).first()
    if not max_overdispersion or max_overdispersion < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(MAX_STRENGTH, max(MIN_STRENGTH, max_overdispersion / overdispersion - 1))
        if overdispersion > 0
        else MAX_STRENGTH
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound at `confidence`. Requires alpha + beta >= 2.

    Takes the minimum of two approximations, each of which overestimates where the other is accurate. Unlike a normal
    approximation, this captures the skew of a posterior with few labels, and even then is accurate to about 0.02 at
    90-95% confidence.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"confidence must be at least 0.5 and below 1, not {confidence}"
        )
    alpha, beta = (F.greatest(shape, F.lit(MIN_SHAPE)) for shape in (alpha, beta))
    return F.least(
        _cube_root_bound(alpha, beta, confidence),
        _small_shape_bound(alpha, beta, confidence),
    )


def _cube_root_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the bound via the odds, a ratio of gamma variables with nearly normal cube roots (Paulson, 1942)."""
    z = NormalDist().inv_cdf(confidence)
    a = 1 / (9 * alpha)
    b = 1 / (9 * beta)
    mean_a = F.greatest(1 - a, F.lit(0.0))
    numerator = F.greatest(mean_a**2 - z * z * a, F.lit(0.0))
    denominator = F.greatest(
        mean_a * (1 - b) + z * F.sqrt(b * numerator + a * (1 - b) ** 2), F.lit(0.0)
    )
    return F.coalesce(
        F.try_divide(
            alpha * numerator**3, alpha * numerator**3 + beta * denominator**3
        ),
        F.lit(0.0),
    )


def _small_shape_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the bound for small `beta`, treating -log(rate) as gamma-distributed (DiDonato and Morris, 1986)."""
    first_term = (
        F.pow(confidence, 1 / beta)
        * math.exp(-EULER_GAMMA)
        * (1 + beta) ** (math.pi**2 / 12)
    )
    return F.exp(-first_term / (1 - first_term / (1 + beta)) / (alpha + (beta - 1) / 2))


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return (host, n_labelled, bad_rate, bad_rate_low) for the distinct `hosts`, estimated from `outcomes` (url, bad).

    `bad_rate` is the posterior mean, and `bad_rate_low` is the rate's lower bound at the given confidence.
    Each prior excludes the pages of the group it is applied to, to avoid double-counting labels.
    Outcomes with a missing label or host are ignored. Duplicate outcomes are each counted.
    """
    labelled = outcomes.select(
        url_host(as_text("url")).alias("host"), F.col("bad").cast("boolean")
    ).dropna()
    counts = (
        labelled.filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.count("*"), F.count_if("bad"))
    )
    counts = _with_host_hierarchy(counts.toDF("host", "n", "bad"), multi_label_suffixes)
    counts_by_level = {}
    for depth in range(len(HOST_LEVELS), 0, -1):
        counts = materialize(
            counts.groupBy(*HOST_LEVELS[:depth]).agg(
                F.sum("n").alias("n"), F.sum("bad").alias("bad")
            )
        )
        counts_by_level[HOST_LEVELS[depth - 1]] = counts
    n, bad = (
        F.lit(total or 0) for total in counts.agg(F.sum("n"), F.sum("bad")).first()
    )

    host_stats = _with_host_hierarchy(hosts.select("host"), multi_label_suffixes)
    prior_mean = F.lit(0.5)
    strength = MIN_STRENGTH
    parent = F.lit("")
    for level in HOST_LEVELS:
        level_counts = counts_by_level[level].select(
            level, F.col("n").alias(f"{level}_n"), F.col("bad").alias(f"{level}_bad")
        )
        host_stats = join_lookup(host_stats, level_counts, level, "left")
        level_n, level_bad = (
            F.coalesce(name, F.lit(0)) for name in level_counts.columns[1:]
        )
        prior_mean = (strength * prior_mean + bad - level_bad) / (
            strength + n - level_n
        )
        strength = prior_strength(counts_by_level[level], parent)
        parent = F.col(level)
        n = level_n
        bad = level_bad

    host_stats = host_stats.select(
        "host",
        n.alias("n_labelled"),
        ((strength * prior_mean + bad) / (strength + n)).alias("bad_rate"),
    )
    rate = F.col("bad_rate")
    concentration = strength + F.col("n_labelled")
    return host_stats.withColumn(
        "bad_rate_low",
        beta_lower_bound(rate * concentration, (1 - rate) * concentration, confidence),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) and the host's reputation for each row of `pages` (page_id, url).

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, a page is blocked
    when the lower bound on its host's bad-page rate exceeds `max_bad_rate`. A null URL, or one without ://, has an
    empty host and path, and is treated as an unseen host.
    """
    parsed_urls = pages.select(
        "page_id",
        url_host(as_text("url")).alias("host"),
        url_path(as_text("url")).alias("path"),
    )
    reputation = materialize(
        host_reputation(
            parsed_urls.select("host").distinct(),
            outcomes,
            confidence,
            multi_label_suffixes,
        )
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    fallback = F.array(
        F.lit(None),
        F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(ALLOW),
    )
    classified = join_lookup(parsed_urls, reputation, "host").withColumn(
        "ruling", F.coalesce(*rule_matches, fallback)
    )
    verdict_columns = [
        F.col("ruling")[0].alias("rule"),
        F.col("ruling")[1].alias("verdict"),
    ]
    return classified.select(
        "page_id",
        "host",
        "path",
        *verdict_columns,
        "n_labelled",
        "bad_rate",
        "bad_rate_low",
    )
