import random

import pytest
from pyspark.errors import PySparkException

from postingmill.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"


def run_url_filter(spark, urls, rules, **options) -> list:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA)
    )
    result_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )
    return result_df.sort("page_id").collect()


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/ !😀￿", k=rng.randint(0, 3)))

    rules = [
        (action, generate_host(), generate_path()[: rng.randint(0, 3)])
        for action in ["allow", "block"] * 125
    ]
    url_parts = [(generate_host(), generate_path()) for _ in range(1500)] + [
        ("a.ab", "/xy")
    ] * 700

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), len(domain), action, domain + prefix)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, 0, "allow", None))[2:]

    rows = run_url_filter(
        spark, [f"https://{host}{path}?q=/" for host, path in url_parts], rules
    )
    assert [(row.verdict, row.rule) for row in rows] == [
        classify_brute_force(*parts) for parts in url_parts
    ]
    assert_columns_preserved(rows, "host", "path", "rule", "verdict")


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("allow", "COM", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "example.com", "/en/"),
        ("allow", "org", None),
        ("allow", "net", "/#"),
        ("allow", None, "/"),
        (None, "net", "/"),
    ]
    expected = {
        None: ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "HTTP://WWW.Example.COM/en/A#b?c": (
            "www.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://a.org/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "://É.org": ("É.org", "", "org", "allow"),
        "http://a.net/#top": ("a.net", "/", None, "block"),
        "file:///" + "x\n" * 9000: ("", "/" + "x\n" * 9000, None, "block"),
    }
    rows = run_url_filter(spark, expected, rules, default="block")
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("block", "com", "/")]) == []
    assert [row.verdict for row in run_url_filter(spark, ["http://a.com/"], [])] == [
        "allow"
    ]


def test_unknown_action_raises(spark):
    with pytest.raises(PySparkException, match="not deny"):
        run_url_filter(spark, ["http://a.com/"], [("deny", "com", "/")])
