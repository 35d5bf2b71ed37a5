"""Approximate aggregations with error bounds, for when an exact result is not worth the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from aisleseat.functions.draws import DEFAULT_SEED, hash_uniform
from aisleseat.operators.baskets import build_baskets
from aisleseat.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from aisleseat.operators.staging import materialize
from aisleseat.operators.vocabulary import term_occurrences

# 2^14 registers give a standard error of 0.8% using at most 16 KB per group.
SKETCH_PRECISION = 14

# The error of a frequent-items sketch with n counters is at most this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, SKETCH_PRECISION)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge a group's sketches and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def heavy_hitter_terms(
    documents: DataFrame,
    by: Sequence[str],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return each heavy-hitter ``term`` with its ``estimated_freq`` and its group's ``total``.

    Includes every term with at least ``min_share`` of the group's occurrences, and none below
    ``min_share - error``. Each task keeps a fixed number of counters per group, regardless of
    vocabulary size.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    max_terms = math.ceil(1 / (min_share - error))
    top_k = call_function(
        "approx_top_k", col("term"), lit(max_terms), lit(num_counters)
    )
    aggregated = (
        term_occurrences(documents, by)
        .groupBy(*by)
        .agg(count("*").alias("total"), top_k.alias("leaders"))
    )
    exploded = aggregated.select(
        *by, inline("leaders").alias("term", "estimated_freq"), "total"
    )
    return exploded.where(
        col("estimated_freq") >= (min_share - error / 2) * col("total")
    )


def sample_size(
    absolute_error: float, relative_error: float, z_score: float = 6.0
) -> int:
    """Return the number of baskets needed to estimate any support within the larger error bound.

    ``z_score`` sets the confidence level. The worst case is the support at which the absolute and
    relative bounds are equal.
    """
    support = min(absolute_error / relative_error, 0.5)
    return math.ceil(z_score**2 * support * (1 - support) / absolute_error**2)


def sampled_itemsets(
    lines: DataFrame,
    target_size: int,
    min_support: float = MIN_SUPPORT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mine a random sample of about ``target_size`` whole orders, or all orders if there are fewer.

    Lines are sampled by order id hash before baskets are built, so items of unsampled orders are
    never shuffled. ``n_baskets`` counts all orders and ``n_sampled`` counts those that were mined.
    """
    num_orders = lines.select("order_id").distinct().count()
    in_sample = hash_uniform("order_id", "sample", seed) * num_orders < target_size
    itemsets = frequent_itemsets(
        materialize(build_baskets(lines.where(in_sample))), min_support
    )
    return itemsets.select(
        "itemset",
        lit(num_orders).cast("long").alias("n_baskets"),
        col("n_baskets").alias("n_sampled"),
        col("support").alias("estimated_support"),
    )
