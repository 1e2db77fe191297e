"""Tests for URL filtering with rules indexed by their rarest token."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from scoreloom.llm.queries import URL_RULES, url_verdicts
from scoreloom.llm.url_filter import index_rules, apply_url_rules
from scoreloom.runtime import create_local_df
from tests.llm.support import collect_multiset, run_reference_query, documents
from tests.support import assert_results_equal

RULE = "verdict string, host string, path string"
PAGE = "page_id long, url string"


def test_job_matches_reference_query(spark, small_dir):
    assert_results_equal(
        url_verdicts(spark, small_dir), run_reference_query("url_verdicts", small_dir)
    )


def test_handles_edge_case_urls_and_patterns(spark):
    extra_rules = [
        ("block", None, "/*.ex"),
        ("block", "Ads*.net", None),
        ("allow", "tie.net", "/a+b"),
        ("block", "tie.net", "/a+b"),
    ]
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "review"),
        ("http://example.org?/es/", "example.org", "", None, "review"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "review"),
        ("http://examplexorg/es/", "examplexorg", "/es/", None, "review"),
        (
            "http://x.io/to/http://a.com/de/",
            "x.io",
            "/to/http://a.com/de/",
            None,
            "review",
        ),
        ("://É\n.com/de/\n", "É\n.com", "/de/\n", "com/de/", "block"),
        ("ftp://x.io/a/setup.exe", "x.io", "/a/setup.exe", "/*.ex", "block"),
        ("http://m.ads7.net", "m.ads7.net", "", "ads*.net", "block"),
        ("http://ads7.network/", "ads7.network", "/", None, "review"),
        ("http://tie.net/a+b", "tie.net", "/a+b", "tie.net/a+b", "block"),
        ("http://tie.net/aab", "tie.net", "/aab", None, "review"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "review"),
        ("", "", "", None, "review"),
        (None, "", "", None, "review"),
    ]
    cases_with_ids = [(page_id, *case) for page_id, case in enumerate(cases)]
    cases_with_ids += [cases_with_ids[0], (None, *cases[1])]
    pages = documents(spark, [case[:2] for case in cases_with_ids], PAGE)
    verdicts_df = apply_url_rules(
        pages, create_local_df(spark, URL_RULES * 2 + extra_rules, RULE), "review"
    )
    assert collect_multiset(verdicts_df) == Counter(
        (page_id, *expected) for page_id, _, *expected in cases_with_ids
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = {"org": 9, "example": 5, "en": 7, "es": 2, "com": 1, "fr": 3, "1": 1}
    tokens = create_local_df(
        spark, list(token_counts.items()), "token string, count long"
    )
    index = index_rules(
        create_local_df(spark, [*URL_RULES, ("block", "", "/ad")], RULE), tokens
    )
    assert dict(index.select("rule", "token").collect()) == {
        "org/": "org",
        "example.org/es/": "es",
        "example.org/en/1": "example",
        "com/fr/": "com",
        "com/de/": "de",
        "/ad": "",
    }


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages = documents(spark, [(1, "http://a.org/")], PAGE)
    assert (
        apply_url_rules(pages.limit(0), create_local_df(spark, URL_RULES, RULE)).count()
        == 0
    )
    assert (
        apply_url_rules(pages, create_local_df(spark, [], RULE)).first().verdict
        == "allow"
    )
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(pages, create_local_df(spark, [("deny", "org", "/")], RULE))
