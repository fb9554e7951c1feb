"""Tests for URL parsing, allow/block rules and the URL classifier. All URLs are synthetic."""

import pytest

from starsmith.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.llm.support import generate_text
from tests.support import to_multiset, make_df, get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "both.test"),
    UrlRule("block", "both.test"),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_df(spark, LABELLED_SCHEMA, [(None, True), ("http://a.test/", None)])
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "http://Example.COM/en/A?q=/#f",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://b.com/", "example.com", "", None, "allow"),
        ("http://ÄB.test#/x", "Äb.test", "", None, "allow"),
        ("://both.test/a\nb", "both.test", "/a\nb", "both.test/", "block"),
        (
            "http://a.test/" + "x" * 200_000,
            "a.test",
            "/" + "x" * 200_000,
            None,
            "allow",
        ),
    ]
    pages = make_df(
        spark, "url string, host int, verdict int", [(row[0], 1, 2) for row in expected]
    )
    classified = classify_urls(pages, untrained, RULES)
    assert to_multiset(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    assert not any(
        node in get_physical_plan(classified) for node in ["Python", "Exchange"]
    )
    assert classify_urls(pages.limit(0), untrained).collect() == []


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    def generate_examples(seeds):
        for seed in seeds:
            name, page = generate_text(seed, 2).split()
            yield f"https://{name}-casino.test/{page}", True
            yield f"https://{name}.test/free-pills/{page}", True
            yield f"https://{name}-library.test/{page}", False
            yield f"https://{name}.test/articles/{page}", False

    train_df = make_df(spark, LABELLED_SCHEMA, list(generate_examples(range(40))))
    model = fit_url_model(train_df, n_buckets=4096, steps=10)
    test_df = make_df(spark, LABELLED_SCHEMA, list(generate_examples(range(100, 125))))
    verdicts = classify_urls(test_df, model).select("blocked", "verdict")
    assert to_multiset(verdicts) == {(True, "block"): 50, (False, "allow"): 50}
    overridden = classify_urls(test_df, model, [UrlRule("allow", "test")])
    assert to_multiset(overridden.select("verdict")) == {("allow",): 100}
