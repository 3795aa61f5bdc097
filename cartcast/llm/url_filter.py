"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Raw bad-page rates are unreliable for small samples: 2 out of 2 is much weaker evidence than 900
out of 1,000. Rates are therefore smoothed with hierarchical beta-binomial priors: a host is shrunk
towards its registered domain, a domain towards its public suffix, and a suffix towards the whole
crawl. Prior strength is estimated from the data at each level. Everything runs as SQL expressions.
"""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arrays import let
from cartcast.functions.sql import aliased, columns, matches, number, struct, text
from cartcast.llm.staging import join_summary_lookup, materialize


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


# Common two-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

# Keywords commonly found in gambling, pharmacy and adult spam URLs.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
)

# Bounds on prior strength, in pseudo-counts, so it neither vanishes nor dominates a host's data.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0

_LEVELS = ("suffix", "domain", "host")


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, or an empty string if the URL has none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    host = f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')"
    return (
        f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def extract_path(url: str) -> str:
    """Return SQL for the path up to `?` or `#`, or an empty string if the URL lacks `://`."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)')"


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    """Add `domain` and `suffix`, ignoring userinfo and port. An IP address is its own domain."""
    hostname = f"regexp_replace(host, {text(r'^.*@|\.?(:[0-9]*)?$')}, '')"
    is_ip = matches("name", r"[0-9.]+|\[.*\]")
    is_compound = F.substring_index("name", ".", -2).isin(list(compound_suffixes))
    ancestor_exprs = aliased(
        suffix=f"if({is_ip}, '', substring_index(name, '.', -labels))",
        domain=f"if({is_ip}, name, substring_index(name, '.', -labels - 1))",
    )
    return (
        hosts.withColumn("name", F.expr(hostname))
        .withColumn("labels", F.when(is_compound, 2).otherwise(1))
        .selectExpr(*hosts.columns, *ancestor_exprs)
    )


def label_spam_pages(pages: DataFrame) -> DataFrame:
    """Label `pages` (url, html) using spam heuristics, for crawls without existing labels.

    A page is `bad` if its URL contains one of the `SPAM_WORDS`, or its text is mostly uppercase,
    over 5% symbols, or mostly consecutive repeated words. Other pages without text get a null
    label. The labels are too noisy to block individual pages, but useful when aggregated by host.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*+>|&#?\w++;"
    words = (
        "filter(split(translate(shown, '\\n\\t\\r', '   '), ' '), word -> word != '')"
    )

    def count_chars(char_class: str) -> str:
        return f"length(regexp_replace(shown, {text(f'[^{char_class}]+')}, ''))"

    is_low_quality = (
        f"2 * {count_chars('A-Z')} > length(shown) OR 20 * {count_chars('#*$%&|!')} > length(shown)"
        " OR size(words) >= 50 AND 2 * size(filter(words, (word, i) -> word = get(words, i - 1)))"
        " > size(words)"
    )
    is_bad_text = let("words", words, f"if(size(words) > 0, {is_low_quality}, NULL)")
    page_text = f"regexp_replace(html, {text(markup_pattern)}, ' ')"
    is_spam_url = (
        f"(lower(url) RLIKE '(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])') IS TRUE"
    )
    return pages.selectExpr(
        "url", f"{is_spam_url} OR {let('shown', page_text, is_bad_text)} AS bad"
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior pseudo-count for `groups` (n, bad, prior) by the method of moments.

    A beta-binomial count has 1 + (n - 1) / (strength + 1) times the variance of a binomial one.
    """
    overdispersion, total_weight = (
        groups.filter("n > 1")
        .selectExpr(
            "sum(pow(bad - n * prior, 2) / (n * prior * (1 - prior)) - 1)", "sum(n - 1)"
        )
        .first()
    )
    if not total_weight or overdispersion <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(round(total_weight / overdispersion - 1, 6), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def compute_host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
    confidence_z: float = 1.645,
) -> DataFrame:
    """Compute the reputation of every host in `pages` (url) or `labels` (url, bad).

    `bad_rate` is the posterior mean of the host's bad-page rate, and `bad_rate_bound` is the lower
    bound at `confidence_z` standard deviations (95% by default). A host without labels inherits
    the rate of its nearest labelled ancestor. Labels are deduplicated by URL, and a URL is bad if
    any of its labels is. Null labels are ignored.
    """
    labelled = (
        labels.groupBy("url")
        .agg(*columns(bad="max(int(bad))"))
        .selectExpr(f"{extract_host('url')} AS host", "bad")
    )
    counts = (
        pages.selectExpr(f"{extract_host('url')} AS host")
        .unionByName(labelled, allowMissingColumns=True)
        .groupBy("host")
        .agg(*columns(n="count(bad)", bad="count_if(bad = 1)"))
    )
    hosts = materialize(
        _with_domain_and_suffix(counts, compound_suffixes), "host-outcomes"
    )
    n_labelled, n_bad = hosts.selectExpr("sum(n)", "sum(bad)").first()
    hosts = hosts.withColumn(
        "prior", F.lit(((n_bad or 0) + 0.5) / ((n_labelled or 0) + 1))
    )

    for level in _LEVELS:
        groups = hosts.groupBy(level).agg(
            *columns(n="sum(n)", bad="sum(bad)", prior="max(prior)")
        )
        strength = number(_estimate_prior_strength(groups))
        mean = f"least(greatest((bad + {strength} * prior) / (n + {strength}), 1e-9), 1 - 1e-9)"
        posterior = groups.selectExpr(
            level, f"{mean} AS prior", f"n + {strength} AS evidence"
        )
        host_counts = hosts.drop("prior", "evidence")
        hosts = join_summary_lookup(
            host_counts, materialize(posterior, f"{level}-reputation"), level, ["host"]
        )

    # The arcsine transform makes a beta distribution approximately normal, regardless of its mean.
    arcsine_bound = f"asin(sqrt(prior)) - {number(confidence_z)} / (2 * sqrt(evidence))"
    return hosts.selectExpr(
        "host",
        "domain",
        "suffix",
        *aliased(
            n_labelled="n",
            n_bad="bad",
            bad_rate="prior",
            bad_rate_bound=f"pow(sin(greatest({arcsine_bound}, 0D)), 2)",
        ),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    branches = [
        f"WHEN false THEN {struct(rule='string(NULL)', verdict='string(NULL)')}"
    ]
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        host = rule.host.lower()
        is_match = f"endswith('.' || host, {text('.' + host)}) AND startswith(path, {text(rule.path)})"
        rule_struct = struct(rule=text(host + rule.path), verdict=text(rule.verdict))
        branches.append(f"WHEN {is_match} THEN {rule_struct}")
    return f"CASE {' '.join(branches)} END"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Assign an allow or block `verdict` to each row of `pages` (page_id, url).

    The longest matching rule applies, with block rules taking precedence on ties. If no rule
    matches, a page is blocked when its host's lower bound from `compute_host_reputation` exceeds
    `max_bad_rate`. A URL that is null or lacks `://` has an empty host and path, and the empty
    host is scored like any other. Returns one row per input row, including duplicates and rows
    with a null id; empty input produces empty output. Other columns are ignored.
    """
    reputation = materialize(
        compute_host_reputation(pages, labels, compound_suffixes), "reputation"
    )
    parsed = pages.selectExpr(
        "page_id", *aliased(host=extract_host("url"), path=extract_path("url"))
    )
    reputation_verdict = (
        f"if(bad_rate_bound > {number(max_bad_rate)}, 'block', 'allow')"
    )
    return (
        join_summary_lookup(parsed, reputation, "host", ["page_id", "path"], "left")
        .withColumn("fitting", F.expr(_longest_matching_rule(rules)))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            f"coalesce(fitting.verdict, {reputation_verdict}) AS verdict",
            "bad_rate",
            "bad_rate_bound",
        )
    )
