"""Test URL rules, canonicalisation, and blocklist matching, which must stay exact with a saturated Bloom filter."""

import pytest
from pyspark.sql import functions as F

from gameshelf.llm.bloom import BlockedBloomFilter
from gameshelf.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.compare import LARGE_DATA_CONF, assert_rows, settings
from tests.llm import made_up


def make_pages_df(spark, urls, extra_columns=()):
    return (
        made_up.documents(spark, urls, extras=extra_columns)
        .drop("doc_id")
        .withColumnRenamed("text", "url")
    )


def test_canonical_url_normalises_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.com.:443/a/./b//../c/?y=2&utm_source=feed&x=1#top": "example.com/a/c?x=1&y=2",
        "http://example.com:8080/A?ref=x&reference=1": "example.com:8080/A?reference=1",
        "http://example.com/../?": "example.com",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert made_up.evaluate_per_text(
        spark, list(expected), canonical_url("text")
    ) == list(expected.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000, numPartitions=2).selectExpr(
        "string(id) AS key", "id < 5000 AS own"
    )
    bloom = BlockedBloomFilter.of(
        keys.filter("own"), "key", bits_per_key=16, max_bytes=1 << 20
    )
    hit_rates = dict(
        bloom.probe(keys, "key")
        .groupBy("own")
        .agg(F.avg(F.col("possible").cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005


def test_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://example.com/{i}" for i in range(900)]
    crawled = urls + urls[:1] * 400
    blocklist = set(urls[::2])
    with settings(spark, LARGE_DATA_CONF):
        result = classify_urls(
            make_pages_df(spark, crawled),
            make_pages_df(spark, urls[::2] * 2),
            max_filter_bytes=64,
        )
        assert_rows(
            result.select("url", "verdict"),
            [(url, BLOCK if url in blocklist else ALLOW) for url in crawled],
        )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.net", "/en/"),
    ]
    long_path = "/" + "a" * 50_000
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            True,
            ALLOW,
        ),
        ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/", False, BLOCK),
        ("http://example.net?/en/", "example.net", "", None, False, ALLOW),
        ("http://magnet/", "magnet", "/", None, False, ALLOW),
        ("https://www.É.org/bad/#top", "www.É.org", "/bad/", None, True, BLOCK),
        (f"x://y://z{long_path}", "y:", f"//z{long_path}", None, False, ALLOW),
        *[
            (url, "", "", None, False, ALLOW)
            for url in (None, None, "", "example.net/")
        ],
    ]
    extra_columns = ("doc", "canonical", "block", "possible", "a.b `c")
    crawled = make_pages_df(
        spark,
        [row[0] for row in expected],
        (*extra_columns, "host", "listed", "verdict"),
    )
    result = classify_urls(
        crawled,
        make_pages_df(
            spark, ["http://É.org/bad", "http://a.example.net/en/1?x", None, ""]
        ),
        rules,
    )
    assert_rows(
        result.select("url", "host", "path", "rule", "listed", "verdict"), expected
    )
    assert result.first()[1:6] == extra_columns


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages_df = make_pages_df(spark, ["http://example.com/"])
    empty_df = make_pages_df(spark, [])
    assert classify_urls(empty_df, pages_df).collect() == []
    assert [row.verdict for row in classify_urls(pages_df, empty_df).collect()] == [
        ALLOW
    ]
    with pytest.raises(ValueError, match="not maybe"):
        UrlRule("maybe", "example.com")
