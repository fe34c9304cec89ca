import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import run_corpus_sql, get_executed_plan
from tests.support import assert_same_rows, values
from trimestra.llm import queries
from trimestra.llm.bloom_cascade import build_cascade
from trimestra.llm.queries_sql import URL_VERDICTS
from trimestra.llm.url_filter import apply_url_rules, create_rules_df

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://A.EXAMPLE.org/es/1?x=/y#z": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "://com/de/" + "x" * 50_000: ("com", "/de/" + "x" * 50_000, "com/de/", "block"),
    "http://x.both.net": ("x.both.net", "", "both.net", "block"),
    "http://a.tie/bc": ("a.tie", "/bc", "a.tie/", "block"),
}


def pages(spark, urls):
    return spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, rule int"
    )


def test_bloom_cascade_is_exact_within_universe(spark):
    universe_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    members_df = spark.range(0, 120_000, 7).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.contains(col("key")) != (col("id") % 7 == 0)).count()
        == 0
    )
    assert (
        sum(64 * len(level.words) for level in cascade.levels) < 10 * members_df.count()
    )


def test_edge_case_urls_and_rules(spark):
    extra_rules = [
        ("Both.net", None, "allow"),
        ("both.net", "", "block"),
        (None, "/", "block"),
    ]
    extra_rules += [
        ("a.tie", "/", "block"),
        ("tie", "/bc", "allow"),
        ("org", "/", None),
    ]
    rules_df = create_rules_df(spark, 2 * queries.URL_RULES + extra_rules)
    result_df = apply_url_rules(
        pages(spark, 2 * list(EXPECTED_VERDICTS)).coalesce(1), rules_df
    )
    rows = values(result_df, "url", "host", "path", "rule", "verdict")
    assert rows == 2 * [(url, *expected) for url, expected in EXPECTED_VERDICTS.items()]


def test_empty_rules_or_pages(spark):
    result_df = apply_url_rules(
        pages(spark, ["http://a/"]), create_rules_df(spark, []), default="block"
    )
    assert values(result_df, "rule", "verdict") == [(None, "block")]
    assert (
        apply_url_rules(
            pages(spark, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="known verdict"):
        apply_url_rules(
            pages(spark, []), create_rules_df(spark, [("org", "/", "maybe")])
        )


def test_sample_matches_reference_sql_without_join_shuffle_or_udf(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(result_df, run_corpus_sql(sample_dir, "pages", URL_VERDICTS))
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(result_df))
