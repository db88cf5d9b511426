"""Test URL canonicalization, Bloom prefiltering of blocklist lookups, and allow/block rules."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_other_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm.bloom import BlockedBloomFilter
from wordlean.llm.queries import SITE_RULES
from wordlean.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    apply_url_rules,
    flag_blocklisted_urls,
)
from wordlean.session import create_small_dataframe

# All URLs in this file are synthetic.
CANONICAL_URL_CASES = {
    "HTTPS://me:pw@WWW.Example.ORG.:443/a//b/./c/../d/?z=1&utm_source=x&a=2#top": (
        "example.org/a/b/d?a=2&z=1"
    ),
    "http://example.org": "example.org/",
    "http://example.org:8080/../%7euser/%41%2f%zz%": "example.org:8080/~user/A%2F%zz%",
    "http://example.org/Case?gclid=1": "example.org/Case",
    "example.org/no-scheme": None,
    "http:///path": None,
    None: None,
}
URL_VERDICT_CASES = [
    (
        "http://WWW.Example.com/en/1?x#y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://xwww.example.com/en/",
        "xwww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?next=/en/", "example.com", "", None, ALLOW),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
    ("x://É.NET/fr/\nb://c", "É.net", "/fr/\nb://c", "net/fr/", BLOCK),
    ("http://listed.example.org/a/", "listed.example.org", "/a/", None, BLOCK),
    ("http://listed.example.com/a", "listed.example.com", "/a", "com/", ALLOW),
    ("example.net/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_urls_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def test_canonicalizes_urls(spark):
    assert_rows(
        make_urls_df(spark, CANONICAL_URL_CASES).select(
            "url", canonical_url(F.col("url"))
        ),
        CANONICAL_URL_CASES.items(),
    )


def test_applies_longest_matching_rule_before_blocklist(spark):
    blocklist = ["https://listed.example.org/a"] * 2 + [
        "http://listed.example.com/a",
        None,
        "junk",
    ]
    result_df = apply_url_rules(
        make_urls_df(spark, [row[0] for row in URL_VERDICT_CASES] * 2),
        make_urls_df(spark, blocklist),
        SITE_RULES,
    )
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict"),
        URL_VERDICT_CASES * 2,
    )


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "a.org")]
    assert (
        apply_url_rules(
            make_urls_df(spark, ["x://a.org/"]), make_urls_df(spark, []), rules
        )
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "a.org")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), F.xxhash64("id"))
    candidates_df = bloom.probe(
        spark.range(220_000), F.xxhash64("id"), "possible"
    ).where("possible")
    assert candidates_df.where("id < 20000").count() == 20_000
    assert candidates_df.count() - 20_000 < 0.003 * 200_000


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, tables_too_large_to_broadcast
):
    pages_df = spark.range(3000).withColumn(
        "url", F.concat(F.lit("http://example.org/"), "id")
    )
    assert BlockedBloomFilter.of(pages_df, F.xxhash64("id")).n_blocks == 5
    flagged_df = flag_blocklisted_urls(pages_df, pages_df.where("id % 3 = 0"))
    assert "ShuffledHashJoin" in get_physical_plan(flagged_df)
    assert_rows(
        flagged_df.select("id", "listed"), [(i, i % 3 == 0) for i in range(3000)]
    )


def test_handles_long_urls_conflicting_columns_and_empty_table(spark):
    long_urls_df = make_urls_df(spark, ["http://example.org/" + "a%41/" * 50_000])
    result_df = apply_url_rules(with_conflicting_columns(long_urls_df), long_urls_df)
    assert_other_columns_preserved(result_df, "host", "rule", "listed")
    assert result_df.first().verdict == BLOCK
    assert apply_url_rules(make_urls_df(spark, []), long_urls_df, SITE_RULES).isEmpty()
