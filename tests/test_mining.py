import random
from collections import Counter
from itertools import permutations
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_prepend, col, lit, sequence

from aisleseat.operators import components, cooccurrence, itemsets, partner_counts
from aisleseat.operators.partner_counts import count_partners
from aisleseat.operators.rules import (
    association_rules,
    evaluate_leave_one_out,
    threshold_sweep,
)
from aisleseat.operators.shard_mining import ShardMiner
from aisleseat.operators.staging import materialize, union_all
from tests import brute_force
from tests.support import assert_same_rows


def _make_baskets_df(spark, baskets):
    rows = [(order_id, sorted(set(items))) for order_id, items in enumerate(baskets)]
    return materialize(
        spark.createDataFrame(rows, "order_id bigint, items array<bigint>")
    )


def _random_baskets(count, seed=2):
    """Generate Zipf-skewed baskets, including empty ones, duplicates and one with every item."""
    rng = random.Random(seed)
    items = range(-3, 120)
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    baskets = [rng.choices(items, weights, k=rng.randrange(7)) for _ in range(count)]
    return [*baskets, *[[5, 6, 7]] * (count // 2), list(items)]


def _collect_itemset_counts(itemsets_df):
    return {tuple(row.itemset): row.freq for row in itemsets_df.collect()}


def test_mines_expected_itemsets_and_rules_from_five_orders(spark):
    baskets = _make_baskets_df(
        spark, [[10, 20, 30], [10, 20], [10, 30], [10, 10], [20, 40]]
    )
    result = itemsets.frequent_itemsets(baskets, min_support=0.4)
    assert _collect_itemset_counts(result) == {
        (10,): 4,
        (20,): 3,
        (30,): 2,
        (10, 20): 2,
        (10, 30): 2,
    }
    rules = association_rules(result, 0.6).select(
        "antecedent", "consequent", "confidence", "lift"
    )
    assert_same_rows(rules.collect(), [([30], 10, 1.0, 1.25), ([20], 10, 2 / 3, 5 / 6)])


@settings(deadline=None, database=None, derandomize=True)
@given(
    baskets=st.lists(st.sets(st.sampled_from("abcdefé")), min_size=1, max_size=30),
    min_support=st.sampled_from([0.01, 0.2, 0.5, 1.0]),
)
def test_shard_miner_matches_brute_force(baskets, min_support):
    items = pa.array(map(list, baskets), pa.list_(pa.string()))
    shard = pa.table({"items": items, "n_baskets": [len(baskets)] * len(baskets)})
    result = ShardMiner(min_support, min_count=1).mine(shard, keep=[]).to_pylist()
    counts = [(tuple(row["itemset"]), row["count"]) for row in result]
    assert sorted(counts) == sorted(brute_force.itemsets(baskets, min_support).items())


@pytest.mark.parametrize("items_per_shard", [600, 10**6])
def test_itemsets_are_independent_of_shard_size(spark, monkeypatch, items_per_shard):
    monkeypatch.setattr(itemsets, "MAX_ITEMS_PER_SHARD", items_per_shard)
    baskets = _random_baskets(1000)
    result = itemsets.frequent_itemsets(
        _make_baskets_df(spark, baskets), min_support=0.02
    )
    assert _collect_itemset_counts(result) == brute_force.itemsets(baskets, 0.02)
    assert all(row.anchor in row.itemset for row in result.collect())


def test_shard_miner_memory_is_bounded_with_long_item_names():
    names = [letter * 500 for letter in "abc"]
    allocated_bytes = []

    def generate_batches():
        for batch_index in range(40):
            allocated_bytes.append(pa.total_allocated_bytes())
            items = pa.array([names[batch_index % 4 :]] * 1000, pa.list_(pa.string()))
            yield pa.record_batch({"items": items, "n_baskets": [40_000] * 1000})

    result = ShardMiner(0.5, min_count=1).mine(generate_batches(), keep=[]).to_pylist()
    counts = {
        "".join(name[0] for name in row["itemset"]): row["count"] for row in result
    }
    assert counts == {"b": 20_000, "c": 30_000, "bc": 20_000}
    assert max(allocated_bytes) - allocated_bytes[0] < 5_000_000


def test_shard_count_scales_with_input_size(spark, monkeypatch):
    shard_count = spark.sparkContext.accumulator(0)

    class CountingMiner(ShardMiner):
        def mine(self, shard, keep):
            shard_count.add(1)
            return ShardMiner.mine(self, shard, keep)

    monkeypatch.setattr(itemsets, "ShardMiner", CountingMiner)
    first_item = col("id") % 1000 * 100
    items = array_prepend(sequence(first_item, first_item + 37), -1).alias("items")
    baskets = spark.range(150_000).select(col("id").alias("order_id"), items)
    assert _collect_itemset_counts(itemsets.frequent_itemsets(baskets)) == {
        (-1,): 150_000
    }
    assert shard_count.value >= 6


def test_support_threshold_is_computed_per_group(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(itemsets, "MAX_ITEMS_PER_SHARD", 1000)
    groups = {
        "large": _random_baskets(800),
        "small": _random_baskets(20, seed=3),
        "bare": [[]],
    }
    baskets_df = union_all(
        _make_baskets_df(spark, baskets).withColumn("name", lit(name))
        for name, baskets in groups.items()
    )
    result = itemsets.frequent_itemsets(baskets_df, 0.02, min_count=4, by=["name"])
    for name, baskets in groups.items():
        assert _collect_itemset_counts(
            result.where(result.name == name)
        ) == brute_force.itemsets(baskets, 0.02, 4)


def test_min_support_threshold_is_inclusive(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    baskets = _make_baskets_df(spark, [[1]] * 7 + [[2]] * 6 + [[]] * 87)
    assert _collect_itemset_counts(
        itemsets.frequent_itemsets(baskets, min_support=0.07)
    ) == {(1,): 7}


def test_leave_one_out_counts_hit_when_rule_predicts_held_out_item(spark):
    rules = association_rules(
        itemsets.frequent_itemsets(_make_baskets_df(spark, [[1, 2], [3, 4]]), 0.5)
    )
    test_df = _make_baskets_df(
        spark, [[1, 2]] * 5 + [[1, 3]] * 3 + [[8, 9]] * 2 + [[1], []]
    )
    assert evaluate_leave_one_out(test_df, rules, depths=[1]).collect() == [
        (1, 10, 8, 5, 0.5)
    ]


def test_leave_one_out_counts_second_ranked_item_as_hit_from_depth_two(spark):
    """Products 1 and 2 each predict 3 with confidence 3/5, and each other with confidence 2/5."""
    train_df = _make_baskets_df(spark, [[1, 3], [2, 3]] * 3 + [[1, 2]] * 2)
    rules = association_rules(itemsets.frequent_itemsets(train_df, 0.2))
    rates = evaluate_leave_one_out(
        _make_baskets_df(spark, [[1, 2]] * 3 + [[8, 9]]), rules, depths=[1, 2, 5]
    )
    assert sorted(rates.collect()) == [
        (1, 4, 3, 0, 0.0),
        (2, 4, 3, 3, 0.75),
        (5, 4, 3, 3, 0.75),
    ]


def test_invalid_thresholds_are_rejected(spark):
    baskets = _make_baskets_df(spark, [[1]])
    with pytest.raises(ValueError, match="min_support"):
        itemsets.frequent_itemsets(baskets, min_support=0)
    with pytest.raises(ValueError, match="thresholds"):
        threshold_sweep(baskets, baskets, [(0.1, 0.1)] * 64)


@pytest.mark.parametrize("lines_per_tile", [150, 10**6])
def test_pair_counts_are_independent_of_tile_size(
    spark, monkeypatch, configure, lines_per_tile
):
    configure({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(cooccurrence, "LINES_PER_TILE", lines_per_tile)
    baskets = _random_baskets(300)
    expected = Counter(
        pair for items in baskets for pair in permutations(set(items), 2)
    )
    baskets_df = _make_baskets_df(spark, baskets)

    frequent_pairs = cooccurrence.pair_counts(baskets_df, min_together=3).collect()
    assert_same_rows(
        frequent_pairs, [(*pair, n) for pair, n in expected.items() if n >= 3]
    )

    expected_top, ranks = [], Counter()
    for item, partner in sorted(expected, key=lambda pair: (-expected[pair], pair)):
        ranks[item] += 1
        if ranks[item] <= 4:
            expected_top.append((item, partner, expected[item, partner], ranks[item]))
    assert_same_rows(
        cooccurrence.pair_counts(baskets_df, top=4).collect(), expected_top
    )


def test_tiles_emit_one_row_per_item_and_no_null_arrays(spark, monkeypatch):
    """Each stripe has five tiles, and every product pair co-occurs in every tile."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(cooccurrence, "LINES_PER_TILE", 4000)
    products = [-(2**63), -1, 0, 1, 2, 255, 256, 70_000, 2**40, 2**63 - 1]
    result = cooccurrence.pair_counts(
        _make_baskets_df(spark, [products] * 2000)
    ).collect()
    assert_same_rows(result, [(*pair, 2000) for pair in permutations(products, 2)])

    (table,) = (df.toArrow() for df in captured_dfs)
    assert not any(
        column.null_count for column in table.columns if pa.types.is_list(column.type)
    )
    assert len(table["item"].drop_null()) == 4 * len(products)


def test_partial_sums_from_many_tiles_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(partner_counts, "_ROWS_PER_BATCH", 3)
    tiles = [pa.array([[0, 1, 3 + 2 * (n % 5)]]) for n in range(20)]
    batches = (batch for tile in tiles for batch in count_partners(tile, 0, 2))
    partial_sums = map(partner_counts.packed_sums, batches)
    (result,) = count_partners(pa.array([[0, 1]]), 0, 2, sums=partial_sums)
    assert result["partner"].to_pylist() == [1, 3, 5, 7, 9, 11]
    assert result["together"].to_pylist() == [21, 4, 4, 4, 4, 4]


@pytest.mark.parametrize("limits", [{"top": 3}, {"min_together": 2}])
def test_huge_order_is_not_exploded_when_stripes_are_sharded(
    spark, monkeypatch, limits
):
    """Exploding the 20,000-product order would produce about 400 million pairs."""
    row_count = spark.sparkContext.accumulator(0)
    tile_count = spark.sparkContext.accumulator(0)

    def spy_count_partners(*args):
        tile_count.add(1)
        for batch in count_partners(*args):
            row_count.add(len(batch))
            yield batch

    monkeypatch.setattr(cooccurrence, "LINES_PER_TILE", 100)
    monkeypatch.setattr(cooccurrence, "count_partners", spy_count_partners)
    baskets = _random_baskets(400)
    huge_basket = range(-3, 19_997)
    result = cooccurrence.pair_counts(
        _make_baskets_df(spark, [*baskets, huge_basket]), **limits
    ).collect()
    assert tile_count.value > 2 * cooccurrence.STRIPES and row_count.value < 100_000

    counts = Counter(pair for items in baskets for pair in permutations(set(items), 2))
    expected = [(*pair, n + 1) for pair, n in counts.items()]
    if "top" in limits:
        expected = []
        for item in huge_basket:
            partners = [
                other
                for other in huge_basket[: 123 if item < 120 else 3]
                if other != item
            ]
            partners.sort(key=lambda other: -counts[item, other])
            expected += [
                (item, x, counts[item, x] + 1, i + 1)
                for i, x in enumerate(partners[:3])
            ]
    assert_same_rows(result, expected)


@settings(deadline=None, database=None, derandomize=True)
@given(
    baskets=st.lists(st.sets(st.integers(-4, 12), min_size=2), min_size=1, max_size=8),
    min_together=st.integers(1, 3),
    top=st.sampled_from([None, 1, 3, 50]),
)
def test_huge_basket_lookup_matches_pair_enumeration(baskets, min_together, top):
    def count_pairs(size_threshold):
        with mock.patch.object(partner_counts, "HUGE_BASKET", size_threshold):
            batches = count_partners(
                pa.array(map(sorted, baskets)), 0, 1, min_together, top
            )
            return [row for batch in batches for row in batch.to_pylist()]

    assert count_pairs(size_threshold=1) == count_pairs(size_threshold=1000)


def test_connected_components_converges_quickly_on_long_shuffled_chain(
    spark, monkeypatch
):
    calls = []
    move_up = components._move_up
    monkeypatch.setattr(
        components, "_move_up", lambda edges: calls.append(1) or move_up(edges)
    )
    chain = random.Random(4).sample(range(100, 400), 300)
    star = [(50, leaf) for leaf in range(40, 60)]
    graph = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, (1, 2), (2, 1)], "a long, b long"
    )

    result = components.connected_components(graph, "a", "b").collect()
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(40, 60), 40) | {1: 1, 2: 1}
    )
    assert_same_rows(result, expected.items())
    assert len(calls) <= 15
