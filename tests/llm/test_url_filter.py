"""All URLs in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from aisleseat.llm import queries, queries_sql
from aisleseat.llm.prefix_sweep import match_prefixes
from aisleseat.llm.url_filter import ALLOW, BLOCK, UrlFilter, build_rule_table
from aisleseat.operators.staging import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, max_partition_size

RULES_SCHEMA = "verdict string, host string, path string"


def _make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string").repartition(3)


def _reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, ALLOW))[2:]


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(result, medium_dir, queries_sql.URL_VERDICTS)


def test_nested_rules_apply_across_range_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "13"})
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(["/", *rng.choices("/a🙂", k=5)][: rng.randint(0, 6)])

    rules = [
        (rng.choice([ALLOW, BLOCK]), random_host(), random_path()) for _ in range(300)
    ]
    pages = [
        (page_id, f"http://{random_host()}{random_path()}") for page_id in range(1500)
    ]
    result = UrlFilter(create_literal_df(spark, rules, RULES_SCHEMA)).verdicts(
        _make_pages_df(spark, pages)
    )
    assert_same_rows(
        result.collect(),
        [(page_id, *_reference_verdict(url, rules)) for page_id, url in pages],
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        (BLOCK, "Site.TEST", None),
        (ALLOW, "test", "/long/enough"),
        (BLOCK, None, "/"),
    ]
    cases = {
        "HTTP://WWW.SITE.test/A?b#c": ("www.site.test", "/A", "site.test", BLOCK),
        "x://site.test?to=y://other/": ("site.test", "", "site.test", BLOCK),
        "x://site.test/long/enough\n": (
            "site.test",
            "/long/enough\n",
            "test/long/enough",
            ALLOW,
        ),
        "x://offsite.test/": ("offsite.test", "/", None, ALLOW),
        "x://É.site.tests#/": ("É.site.tests", "", None, ALLOW),
        "x://site.test/"
        + "a" * 10**5: ("site.test", "/" + "a" * 10**5, "site.test", BLOCK),
        "site.test/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_clashing_columns(
        _make_pages_df(spark, [(None, url) for url in cases] * 2)
    )
    url_filter = UrlFilter(build_rule_table(spark, rules))
    assert_same_rows(
        url_filter.verdicts(pages).collect(), [(None, *case) for case in cases.values()]
    )
    allowed = url_filter.drop_blocked(pages)
    assert allowed.dtypes == pages.dtypes and allowed.count() == 12


def test_uses_default_verdict_without_rules(spark):
    url_filter = UrlFilter(build_rule_table(spark, []), default=BLOCK)
    assert url_filter.verdicts(_make_pages_df(spark, [(1, "x://a/")])).first() == (
        1,
        "a",
        "/",
        None,
        BLOCK,
    )


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="has the verdict deny"):
        UrlFilter(build_rule_table(spark, [("deny", "a", "/")])).verdicts(
            _make_pages_df(spark, [])
        ).collect()


def test_prefix_matching_spreads_skewed_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "12"})
    probes = spark.range(6000).select(lit("abc").alias("key"), col("id").alias("item"))
    prefixes = create_literal_df(
        spark, [("a", 1), ("abc", 2), ("abd", 3)], "prefix string, value int"
    )
    matches = match_prefixes(probes, prefixes)
    assert matches.groupBy("stack").count().collect() == [([1, 2], 6000)]
    assert max_partition_size(matches) < 1000
