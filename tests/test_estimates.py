from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit

from aisleseat.functions.ratings import SENTIMENTS
from aisleseat.operators.estimates import (
    heavy_hitter_terms,
    sample_size,
    sampled_itemsets,
)
from aisleseat.plans import estimates
from tests import brute_force
from tests.support import assert_same_rows, table_rows


def _read_posts_with_text(data_dir):
    return [
        post
        for post in table_rows(data_dir, "airline_posts")
        if post["text"] is not None
    ]


def _read_baskets(data_dir):
    baskets = defaultdict(set)
    for line in table_rows(data_dir, "order_lines"):
        baskets[line["order_id"]] |= {line["product_id"]} - {None}
    return baskets


def _approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=3 if exact else 0)


def test_approx_vocabulary_sizes_are_within_tolerance(spark, data_dir):
    posts_by_scope = {("all", ""): _read_posts_with_text(data_dir)}
    for post in _read_posts_with_text(data_dir):
        if post["airline"] is not None:
            posts_by_scope.setdefault(("airline", post["airline"]), []).append(post)
    rows = estimates.approx_vocabulary_sizes(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(posts_by_scope)
    for row in rows:
        corpus = " ".join(post["text"] for post in posts_by_scope[row[:2]])
        assert row.posts == len(posts_by_scope[row[:2]])
        assert row.distinct_terms == _approx_count(len(set(brute_force.terms(corpus))))
        assert row.distinct_words == _approx_count(len(set(brute_force.words(corpus))))


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    rows = estimates.approx_heavy_terms(spark, data_dir).collect()
    for sentiment in SENTIMENTS:
        texts = [
            p["text"]
            for p in _read_posts_with_text(data_dir)
            if p["airline_sentiment"] == sentiment
        ]
        freq = Counter(brute_force.terms(" ".join(texts)))
        total = freq.total()
        heavy_hitters = {
            row.term: row for row in rows if row.airline_sentiment == sentiment
        }
        assert {term for term in freq if freq[term] >= 0.005 * total} <= set(
            heavy_hitters
        )
        for term, row in heavy_hitters.items():
            assert row.total == total and freq[term] >= 0.004 * total
            assert abs(row.estimated_freq - freq[term]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    term = expr("if(id % 200 = 0, 'heavy', if(id % 300 = 1, 'light', hex(id)))")
    documents = spark.range(600_000).select(array(term).alias("terms"))
    (row,) = heavy_hitter_terms(documents, by=[]).collect()
    assert (row.term, row.total) == ("heavy", 600_000)
    assert abs(row.estimated_freq - 3000) <= 600


def test_small_order_history_is_not_downsampled(spark, data_dir):
    baskets = _read_baskets(data_dir).values()
    expected = [
        (",".join(map(str, itemset)), len(baskets), len(baskets), freq / len(baskets))
        for itemset, freq in brute_force.itemsets(baskets, 0.005).items()
    ]
    assert_same_rows(
        estimates.sampled_frequent_itemsets(spark, data_dir).collect(), expected
    )


def test_order_level_sampling_estimates_itemset_support(spark):
    """Order n contains the divisors of n among 2, 3 and 50, so the true supports are known."""
    orders = spark.range(90_000).select(col("id").alias("order_id"))
    lines = orders.withColumn("divisor", explode(lit([2, 3, 50]))).withColumn(
        "product_id", expr("if(order_id % divisor = 0, divisor, NULL)")
    )
    target_size = sample_size(absolute_error=0.02, relative_error=0.1)
    rows = sampled_itemsets(lines, target_size, min_support=0.1).collect()
    supports = {tuple(row.itemset): row.estimated_support for row in rows}
    assert supports == pytest.approx(
        {(2,): 1 / 2, (3,): 1 / 3, (2, 3): 1 / 6}, abs=0.02
    )
    assert rows[0].n_baskets == 90_000
    assert rows[0].n_sampled == pytest.approx(target_size, rel=0.05)


def test_sampled_itemsets_meet_error_bounds_on_large_history(spark, tmp_path):
    """Order n contains the product IDs that divide n. The IDs are pairwise coprime."""
    products, n_orders = [2, 51, 163, 251], 1_000_000
    lines = spark.range(n_orders).withColumn("divisor", explode(lit(products)))
    lines = lines.selectExpr(
        "id AS order_id", "bigint(if(id % divisor = 0, divisor, NULL))"
    )
    lines.toDF("order_id", "product_id").write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    rows = estimates.sampled_frequent_itemsets(spark, str(tmp_path)).collect()
    expected = {"2": 1 / 2, "51": 1 / 51, "2,51": 1 / 102, "163": 1 / 163}
    supports = {row.itemset: row.estimated_support for row in rows}
    assert supports == pytest.approx(expected, abs=0.001, rel=0.05)
    assert rows[0].n_baskets == n_orders and rows[0].n_sampled < 0.75 * n_orders


def test_approx_shoppers_per_itemset_are_within_tolerance(spark, data_dir):
    baskets = _read_baskets(data_dir)
    user_by_order = {
        row["order_id"]: row["user_id"] for row in table_rows(data_dir, "order_headers")
    }
    rows = estimates.approx_itemset_shoppers(spark, data_dir).collect()
    by_itemset = {tuple(map(int, row.itemset.split(","))): row for row in rows}
    expected = brute_force.itemsets(baskets.values(), 0.005)
    assert {itemset: row.freq for itemset, row in by_itemset.items()} == expected
    for itemset, row in by_itemset.items():
        orders = [
            order for order, items in baskets.items() if items.issuperset(itemset)
        ]
        assert row.shoppers == _approx_count(
            len(set(map(user_by_order.get, orders)) - {None})
        )
