"""Tests that check queries against hand-computed results on small tables."""

from datetime import date, datetime

import pytest

from aisleseat.plans import baskets, ratings
from tests.support import assert_same_rows, write_tables

# Of these 40 orders, 30 contain product 1, 20 contain product 2 and 10 contain product 3.
ORDERS = {
    1: [[1, 2]] * 10 + [[1, 2, 3]] * 5 + [[1]] * 5,
    2: [[1, 2]] * 5 + [[1]] * 5 + [[3]] * 5 + [[None]] * 5,
}
# Day of January 2025, airline, sentiment label and text. The 6th and the 13th are Mondays.
POSTS = [
    (6, "Aero", "positive", "great crew"),
    (7, "Aero", "neutral", "great"),
    (8, "Blue", "negative", "late crew"),
    (13, "Aero", "neutral", "to"),
    (14, "Blue", "positive", "late late"),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    orders = list(
        enumerate((month, items) for month in ORDERS for items in ORDERS[month])
    )
    post_columns = ("airline", "airline_sentiment", "text")
    tables = {
        "order_lines": [
            {"order_id": order_id, "product_id": item}
            for order_id, (_, items) in orders
            for item in items
        ],
        "order_headers": [
            {"order_id": order_id, "placed_at": datetime(2025, month, 9)}
            for order_id, (month, _) in orders
        ],
        "product_catalog": [
            {"product_id": 1, "product_name": "tea", "aisle": "drinks"},
            {"product_id": 3, "product_name": "milk", "aisle": "drinks"},
        ],
        "airline_posts": [
            {"tweet_id": day, "tweet_created": f"2025-01-{day:02d} 12:00:00 +0000"}
            | dict(zip(post_columns, post))
            for day, *post in POSTS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_redundant_rules_are_pruned(spark, worked_dir):
    """2,3 -> 1 has no higher confidence than 2 -> 1; 3 -> 1 and 3 -> 2 do not exceed the base rate."""
    assert_same_rows(
        baskets.nonredundant_rules(spark, worked_dir).collect(),
        [("1", 2, 20, 2 / 3, 0.5), ("2", 1, 20, 1.0, 0.75), ("1,3", 2, 5, 1.0, 2 / 3)],
    )


def test_bundles_include_only_maximal_itemsets(spark, worked_dir):
    bundles = baskets.named_product_bundles(spark, worked_dir).collect()
    assert bundles == [("1,2,3", 3, 5, "tea + unlisted + milk", 1)]


def test_itemset_support_is_compared_month_over_month(spark, worked_dir):
    january = {"1": 20, "2": 15, "3": 5, "1,2": 15, "1,3": 5, "2,3": 5, "1,2,3": 5}
    february = {"1": 10, "2": 5, "3": 5, "1,2": 5}
    assert_same_rows(
        baskets.monthly_itemset_trends(spark, worked_dir).collect(),
        [("2025-01", itemset, n, n / 20, None) for itemset, n in january.items()]
        + [
            ("2025-02", itemset, n, n / 20, january[itemset] / 20)
            for itemset, n in february.items()
        ],
    )


def test_january_rules_are_backtested_on_february_orders(spark, worked_dir):
    assert_same_rows(
        baskets.rule_backtest(spark, worked_dir).collect(),
        [
            ("1", 2, 0.75, 10, 5, 0.5),
            ("2", 1, 1.0, 5, 5, 1.0),
            ("2", 3, 1 / 3, 5, 0, 0.0),
            ("3", 1, 1.0, 5, 0, 0.0),
            ("3", 2, 1.0, 5, 0, 0.0),
            ("1,2", 3, 1 / 3, 5, 0, 0.0),
            ("1,3", 2, 1.0, 0, 0, None),
            ("2,3", 1, 1.0, 0, 0, None),
        ],
    )


def test_higher_min_confidence_reduces_rule_count_and_order_coverage(spark, worked_dir):
    """At 30% and above no rule recommends product 3; at 70% the three remaining rules never fire."""
    by_confidence = {10: (9, 30), 30: (6, 15), 50: (6, 15), 70: (3, 0)}
    assert_same_rows(
        baskets.rule_threshold_sweep(spark, worked_dir).collect(),
        [
            (support, confidence, 7, *counts)
            for support in (2, 5, 10, 20)
            for confidence, counts in by_confidence.items()
        ],
    )


def test_held_out_item_of_a_pair_is_always_top_recommendation(spark, worked_dir):
    hit_rates = baskets.recommendation_hit_rates(spark, worked_dir).collect()
    assert sorted(hit_rates) == [(top_k, 5, 5, 5, 1.0) for top_k in (1, 3, 5, 10)]


def test_best_and_worst_airlines_swap_in_second_week(spark, worked_dir):
    weekly_df = ratings.weekly_best_and_worst(spark, worked_dir)
    assert_same_rows(
        weekly_df.select(
            "week_start", "side", "airline", "avg_rating", weekly_df.columns[-1]
        ).collect(),
        [
            (date(2025, 1, 6), "best", "Aero", 3.75, None),
            (date(2025, 1, 6), "worst", "Blue", 1.0, None),
            (date(2025, 1, 13), "best", "Blue", 5.0, 1.0),
            (date(2025, 1, 13), "worst", "Aero", 2.5, 3.75),
        ],
    )


def test_distinctive_terms_are_scored_by_smoothed_frequency_ratio(spark, worked_dir):
    """With add-one smoothing, term counts total 6 for the best airline and 7 for the worst."""
    assert_same_rows(
        ratings.contrast_distinctive_terms(spark, worked_dir).collect(),
        [("great", 2, 0, 7 / 2), ("crew", 1, 1, 7 / 6), ("late", 0, 3, 7 / 24)],
    )
