"""Tests for URL rules and path templates. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from ordertrail.definitions import sql_definition
from ordertrail.llm.queries import URL_RULES, url_verdicts
from ordertrail.llm.url_filter import classify_urls
from tests.comparison import assert_matches_sql, collect_as_dict, rows
from tests.llm.corpora import with_clashing_columns

pytestmark = pytest.mark.concurrent


def run_url_filter(spark, labelled_urls, rules=()):
    pages = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, spam boolean")
    return classify_urls(with_clashing_columns(pages_df), col("spam"), rules)


def test_sample_verdicts_match_sql_definition(spark, large_data):
    verdicts_df = url_verdicts(spark, large_data)
    assert_matches_sql(verdicts_df, large_data, sql_definition("url_rules"))
    matched_rules_df = (
        verdicts_df.filter("rule IS NOT NULL").select("rule", "verdict").distinct()
    )
    assert collect_as_dict(matched_rules_df, "rule", "verdict") == {
        r.host + r.path: r.verdict for r in URL_RULES
    }


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/es/1#x": (
            "É.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://com/de/\n?u=http://a.org/": ("com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://a.net{deep_path}": ("a.net", deep_path, None, "allow"),
    }
    verdicts_df = run_url_filter(
        spark, [(url, None) for url in [*expected] * 2], URL_RULES
    ).orderBy("page_id")
    actual = verdicts_df.select("host", "path", "rule", "verdict").collect()
    assert list(map(tuple, actual)) == [*expected.values()] * 2


def test_path_templates_generalise_merge_and_block_spam(spark):
    def make_labelled_urls(prefix, is_spam):
        return [
            (f"http://{prefix}/{n * 37}/{'abcdefghij'[n % 10] * n}", is_spam)
            for n in range(1, 31)
        ]

    labelled_urls = [
        *make_labelled_urls("a.test/ads", True),
        *make_labelled_urls("a.test/news", False),
        *make_labelled_urls("b.test/ads", False),
        *make_labelled_urls("b.test/news", False),
        ("http://c.test/once", True),
    ]
    unlabelled_urls = [
        "a.test/ads/5/new",
        "a.test/news/5/new",
        "b.test/ads/5/new",
        "c.test/once",
        "d.test/",
    ]
    verdicts_df = run_url_filter(
        spark, [*[(f"http://{url}", None) for url in unlabelled_urls], *labelled_urls]
    )
    actual = rows(
        verdicts_df.filter(col("page_id") < len(unlabelled_urls)).orderBy("page_id")
    )
    assert [(row["template"], row["verdict"]) for row in actual] == [
        ("/ads/*/*", "block"),
        ("/news/*/*", "allow"),
        ("/*/*/*", "allow"),
        ("/*", "allow"),
        ("/", "allow"),
    ]
    global_spam_rate = 31 / 121
    assert actual[4]["purity"] == pytest.approx(global_spam_rate)
    assert actual[3]["purity"] == pytest.approx((1 + 4 * global_spam_rate) / (1 + 4))
    host_spam_rate = (30 + 4 * global_spam_rate) / (60 + 4)
    assert actual[0]["purity"] == pytest.approx((30 + 4 * host_spam_rate) / (30 + 4))


def test_explicit_rule_overrides_learned_templates(spark):
    verdicts_df = run_url_filter(
        spark, [(f"http://a.{tld}/x", True) for tld in ("org", "net")], URL_RULES
    )
    assert collect_as_dict(verdicts_df, "host", "verdict") == {
        "a.org": "allow",
        "a.net": "block",
    }


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).isEmpty()
