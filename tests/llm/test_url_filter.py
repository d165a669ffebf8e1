"""Tests for URL filtering. All URLs are synthetic."""

import random
import string

import pytest

from mealgrid.llm.queries import URL_RULES, classify_pages
from mealgrid.llm.url_filter import Rule, UrlModel, classify_urls, train_url_model
from tests.llm.corpus import TABLES, make_dataframe, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/é" * 100_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x=/de/#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?next=/es/", "example.org", "", None, "block"),
        ("x://com/fr/://y", "com", "/fr/://y", "com/fr/", "allow"),
        ("http://É.com:80/fr/", "É.com:80", "/fr/", None, "block"),
        ("http://telecom/fr/\n#", "telecom", "/fr/\n", None, "block"),
        (f"://{long_path}", "", long_path, None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        *[(None, "", "", None, "block")] * 2,
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, [case[:1] for case in cases], "url string"),
        "host",
        "path",
        "rule",
        "verdict",
    )
    classified_df = classify_urls(pages, UrlModel([0.0], intercept=1.0), URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_first_rule_takes_precedence_on_length_tie(spark):
    rules = [Rule("allow", "a.com", "/"), Rule("block", "com", "/ab")]
    [row] = classify_urls(
        make_dataframe(spark, [("http://a.com/ab",)], "url string"),
        UrlModel([0.0], 0.0),
        rules,
    ).collect()
    assert (row.rule, row.verdict) == ("a.com/", "allow")


def test_classifies_held_out_urls_without_python_udfs(spark):
    rng = random.Random(2)
    topics = {
        "casino": True,
        "pills": True,
        "warez": True,
        "recipes": False,
        "museum": False,
        "weather": False,
    }
    templates = [
        "https://{0}-{1}.example.net/",
        "http://www.{1}{0}.example.edu/about",
        "https://{1}.example.net/{0}/7",
    ]

    def make_example() -> tuple[str, bool]:
        topic = rng.choice(list(topics))
        name = "".join(rng.choices(string.ascii_lowercase, k=6))
        return rng.choice(templates).format(topic, name), topics[topic]

    training = [make_example() for _ in range(200)]
    held_out = [make_example() for _ in range(100)]
    pages = make_dataframe(
        spark, enumerate(url for url, _ in held_out), TABLES["pages"]
    )
    result = classify_pages(
        pages, make_dataframe(spark, training, LABELLED_URLS_SCHEMA)
    )
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert not any(
        node in physical_plan(result) for node in ("Python", "UDF", "Exchange")
    )
    is_correct = [
        (row.verdict == "block") == held_out[row.page_id][1] for row in result.collect()
    ]
    assert len(is_correct) == len(held_out) and sum(is_correct) > 0.95 * len(is_correct)


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], "allow"), ([("x", True), (None, False), ("y", None)], "block")],
)
def test_trains_on_empty_or_single_class_data(spark, labelled, verdict):
    model = train_url_model(make_dataframe(spark, labelled, LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(make_dataframe(spark, [("http://a/",)], "url string"), model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(make_dataframe(spark, [], "url string"), model).collect() == []
