import pytest

from cartcast.llm.queries import URL_RULES
from cartcast.llm.url_filter import (
    UrlRule,
    compute_host_reputation,
    classify_urls,
    label_spam_pages,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def make_labelled_urls(host: str, n_bad: int, n_pages: int) -> list[tuple[str, bool]]:
    return [(f"https://{host}/{page}", page < n_bad) for page in range(n_pages)]


def test_applies_rules_to_edge_case_urls_without_python_udf(spark, capsys):
    long_path = "/" + "x" * 500_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("x://É.net/tie", "É.net", "/tie", "net/tie", "block"),
        (f"x://a.net{long_path}", "a.net", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rules = [
        *URL_RULES,
        UrlRule("allow", "net", "/tie"),
        UrlRule("block", "net", "/tie"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, c[0]) for c in cases], PAGES)
    )
    verdicts = classify_urls(pages, spark.createDataFrame([], OUTCOMES), rules)
    assert_same_rows(
        verdicts.select(verdicts.columns[:5]), [(None, *case[1:]) for case in cases]
    )
    verdicts.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_blocks_by_host_reputation_with_parent_domain_fallback(spark):
    outcomes = [
        row
        for n in range(30)
        for row in make_labelled_urls(f"www.site{n}.co.uk", n % 3, 20)
    ]
    outcomes += make_labelled_urls("a.farm.co.uk", 38, 40) + make_labelled_urls(
        "b.farm.co.uk:8080", 37, 40
    )
    outcomes += make_labelled_urls("unlucky.site1.co.uk", 2, 2) * 50 + [
        ("https://x.co.uk/", None)
    ]
    expected = {
        "a.farm.co.uk": "block",
        "new.farm.co.uk": "block",
        "unlucky.site1.co.uk": "allow",
        "www.site2.co.uk": "allow",
        "unseen.example": "allow",
    }
    pages = spark.createDataFrame([(1, f"https://{host}/") for host in expected], PAGES)
    verdicts = classify_urls(pages, spark.createDataFrame(outcomes, OUTCOMES))
    assert dict(verdicts.select("host", "verdict").collect()) == expected


def test_host_posteriors_match_manual_calculation(spark):
    # The global, suffix and domain bad rates are all 0.5. Each host's squared deviation is 3.6
    # times the binomial variance, so 1 + 9 / (prior_strength + 1) = 3.6.
    outcomes = make_labelled_urls("a.site.com", 8, 10) + make_labelled_urls(
        "b.site.com", 2, 10
    )
    outcomes = spark.createDataFrame(outcomes, OUTCOMES)
    prior_strength = 9 / 2.6 - 1
    rates = dict(
        compute_host_reputation(outcomes, outcomes).select("host", "bad_rate").collect()
    )
    expected = (8 + prior_strength / 2) / (10 + prior_strength)
    assert rates == pytest.approx({"a.site.com": expected, "b.site.com": 1 - expected})


def test_labels_spam_pages_as_bad(spark):
    # The spam examples are synthetic.
    text = generate_text(80, 0)
    cases = {
        f"<script>A && B || $$</script><p>{text} &amp; more": False,
        f"<p>{text.upper()}</p>": True,
        f"<p>{text.replace(' ', ' | ')}</p>": True,
        "<p>" + "buy " * 80: True,
        "https://best-casino.example/": True,
        "https://adulthood.example/": False,
        "<br>": None,
        None: None,
    }
    pages = spark.createDataFrame(
        [(html, html) for html in cases], "url string, html string"
    )
    assert dict(label_spam_pages(pages).collect()) == cases


def test_handles_empty_input(spark):
    pages, outcomes = (
        spark.createDataFrame([], schema) for schema in (PAGES, OUTCOMES)
    )
    assert classify_urls(pages, outcomes).isEmpty()
