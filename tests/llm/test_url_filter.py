import random
import re

import pytest
from pyspark.sql.functions import col, format_string

from orderlens.llm import queries
from orderlens.llm.bloom_cascade import build_cascade
from orderlens.llm.url_filter import classify_urls
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, read_raw_rows

# Synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "HTTP://WWW.Example.COM/en/A?b#c",
    ),
    *(
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://a.www.example.com/en/",
        "http://example.com/en",
    ),
    *(
        "http://example.com?/en/",
        "x://É.net/es/x://y",
        "http://a.net/fr/\n",
        "http://.net/es/",
        "http://net.org/es/",
    ),
    *(
        "http://me:pw@M.Spam-Farm.example.org.:80/",
        "http://spam-farm.example.org",
        "http://spam-farm.example.com/",
    ),
    *(
        "http://a.net/fr/",
        "http://a.net/fr/",
        "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000,
    ),
]


def reference_url_verdict(url, rules, blocked_domains):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    hostname = re.sub(r"\.?(:[0-9]*)?\Z", "", host.rpartition("@")[2], count=1)
    is_blocklisted = any(
        f".{hostname}".endswith(f".{domain}") for domain in blocked_domains
    )
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict, is_blocklisted


def run_url_filter(spark, urls, rules, blocked_domains):
    pages = with_conflicting_columns(make_df(spark, zip(urls), "url string"))
    rules = make_df(spark, rules, "verdict string, host string, path string")
    result = classify_urls(
        pages, rules, make_df(spark, zip(blocked_domains), "domain string")
    )
    return result.select("url", "key", "host", "path", "rule", "verdict", "listed")


def test_cascade_is_compact_and_exact_over_universe(spark):
    universe = spark.range(60_000).select(
        "id", format_string("key%d", "id").alias("key")
    )
    cascade = build_cascade(
        universe.filter("id % 30 = 0").union(universe.limit(1)), universe
    )
    assert universe.filter(
        cascade.contains(col("key")) != (col("id") % 30 == 0)
    ).isEmpty()
    assert (
        len(cascade.levels) >= 3
        and sum(len(level.bits) for level in cascade.levels) < 2.5 * 2000
    )


def test_cascade_supports_key_set_larger_than_universe(spark):
    keys = spark.range(60_000).select("id", format_string("key%d", "id").alias("key"))
    universe = keys.filter("id < 3000")
    cascade = build_cascade(keys.filter("id % 3 = 0"), universe)
    assert universe.filter(
        cascade.contains(col("key")) != (col("id") % 3 == 0)
    ).isEmpty()


def test_cascade_raises_when_level_exceeds_size_limit(spark):
    keys = spark.range(1000).select(col("id").cast("string").alias("key"))
    with pytest.raises(ValueError, match="allowed"):
        build_cascade(keys, keys, max_level_bytes=64)


def test_classifies_sample_pages_without_join_shuffle_or_python_udf(
    spark, sample_corpus
):
    result = queries.url_verdicts(spark, sample_corpus)
    pages = read_raw_rows(sample_corpus, "pages")
    assert_same_rows(
        result,
        [
            (
                p.page_id,
                *reference_url_verdict(
                    p.url, queries.URL_RULES, queries.BLOCKED_DOMAINS
                ),
            )
            for p in pages
        ],
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(result))


def test_edge_case_urls_match_reference(spark):
    rules = queries.URL_RULES
    domains = queries.BLOCKED_DOMAINS
    result = run_url_filter(
        spark,
        EDGE_CASE_URLS,
        [*rules, *rules, (None, "org", "/"), ("block", None, "/")],
        [*domains, None, ""],
    )
    assert_same_rows(
        result,
        [
            (url, "mine", *reference_url_verdict(url, rules, domains))
            for url in EDGE_CASE_URLS
        ],
    )


def test_overlapping_and_tied_rules_match_reference(spark):
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))

    def random_path():
        return "".join(rng.choices(["/x", "/y", "/zz", "/"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(200)
    ]
    domains = [random_host() for _ in range(40)]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)]
    assert_same_rows(
        run_url_filter(spark, urls, rules, domains),
        [(url, "mine", *reference_url_verdict(url, rules, domains)) for url in urls],
    )


def test_allows_all_urls_when_rules_and_blocklist_are_empty(spark):
    assert {
        row.verdict for row in run_url_filter(spark, EDGE_CASE_URLS, [], []).collect()
    } == {"allow"}
