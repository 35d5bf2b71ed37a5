"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

Pairs of trie nodes are traversed together. When the Hamming distance between their prefixes exceeds
the maximum, the pair and all its descendants are pruned.

Spark traverses the top of the trie, four levels per join, until both subtries of a pair are small
enough, descending further under skewed prefixes. A task then traverses the rest of the pair and
emits a spanning forest of the matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    shiftrightunsigned,
)

from aisleseat.llm.clusters import union_links
from aisleseat.operators.joins import join_lookup, get_shuffle_partitions
from aisleseat.operators.staging import materialize, union_all, write_work_table

BITS = 64
SUBTRIE_SIZE = 50_000

_STRIDE = 4
_PAIR_BATCH_SIZE = 2**15


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = SUBTRIE_SIZE
) -> DataFrame:
    """Return ``node``-to-``root`` links that connect fingerprints within ``max_distance`` bits.

    The links form exactly the same connected components as the full set of matching pairs.
    ``fingerprints`` must be a materialized table of distinct fingerprints in the ``node`` column.
    No task holds more than two subtries of ``subtrie_size`` fingerprints at a time.
    """
    pairs = (
        fingerprints.sparkSession.range(1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    remaining, links = fingerprints.select("node"), []
    for depth in range(_STRIDE, BITS + 1, _STRIDE):
        prefixes = remaining.select(
            "node", shiftrightunsigned("node", BITS - depth).alias("path")
        )
        children = materialize(
            _expand_subtrie_pairs(pairs, prefixes.groupBy("path").count(), max_distance)
        )
        fits_in_task = col("largest") <= subtrie_size
        ready_pairs = children.where(fits_in_task)
        pairs = children.where(~fits_in_task)
        if not ready_pairs.isEmpty():
            links.append(
                _join_subtries(
                    _filter_to_paired_subtries(prefixes, ready_pairs),
                    ready_pairs,
                    depth,
                    max_distance,
                )
            )
        if pairs.isEmpty():
            break
        remaining = write_work_table(
            _filter_to_paired_subtries(prefixes, pairs), "crowded"
        )
    return union_all(links or [remaining.select("node", col("node").alias("root"))])


def _expand_subtrie_pairs(
    pairs: DataFrame, subtrie_sizes: DataFrame, max_distance: int
) -> DataFrame:
    """Return descendant pairs within ``max_distance``, each with its ``largest`` subtrie size."""

    def select_descendants(side: str) -> DataFrame:
        return subtrie_sizes.select(
            shiftrightunsigned("path", _STRIDE).alias(side),
            col("path").alias(f"{side}_path"),
            col("count").alias(f"{side}_size"),
        )

    left = col("left_path")
    right = col("right_path")
    distance = bit_count(left.bitwiseXOR(right))
    is_symmetric_duplicate = (col("left") == col("right")) & (left > right)
    candidates = pairs.join(select_descendants("left"), "left").join(
        select_descendants("right"), "right"
    )
    largest_size = greatest("left_size", "right_size").alias("largest")
    return candidates.where(
        (distance <= max_distance) & ~is_symmetric_duplicate
    ).select(left.alias("left"), right.alias("right"), largest_size)


def _filter_to_paired_subtries(prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    return join_lookup(
        prefixes, pairs.select(_explode_pair_paths()).distinct(), ["path"], "left_semi"
    )


def _join_subtries(
    prefixes: DataFrame, pairs: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    subtries = prefixes.groupBy("path").agg(collect_list("node").alias("prints"))
    pair_paths = pairs.select("left", "right", _explode_pair_paths())

    def link_subtries(pair: pa.Table) -> pa.Table:
        tries = [
            np.sort(fingerprints.values.to_numpy().view(np.uint64))
            for fingerprints in pair["prints"]
        ]
        keys = np.concatenate(tries)
        roots = np.arange(len(keys))
        for left, right in find_close_pairs(keys, len(tries[0]), depth, max_distance):
            roots = union_links(roots, left, right)
        linked = np.flatnonzero(roots != np.arange(len(keys)))
        nodes = keys.view(np.int64)
        return pa.table({"node": nodes[linked], "root": nodes[roots[linked]]})

    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    partitioned = pair_paths.join(subtries.hint("merge"), "path").repartition(
        num_partitions, "left", "right"
    )
    return partitioned.groupBy("left", "right").applyInArrow(
        link_subtries, "node bigint, root bigint"
    )


def _explode_pair_paths() -> Column:
    return explode(array_distinct(array("left", "right"))).alias("path")


def find_close_pairs(
    keys: np.ndarray, split: int, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for keys within ``max_distance``, across two subtries or in one.

    ``keys[:split]`` and ``keys[split:]`` must each be sorted and have a common ``depth``-bit prefix.
    If the second is empty, the first is self-joined. A trie node is a range of keys, so a pair is
    stored as two ranges and their prefix distance. Batched depth-first traversal bounds memory use.
    """
    right_start = split % len(keys)
    distance = (int(keys[0] ^ keys[right_start]) >> (BITS - depth)).bit_count()
    stack = [
        (
            depth,
            np.array([[0], [split], [right_start], [len(keys)], [distance]], np.int32),
        )
    ]
    cumulative_ones: dict[int, np.ndarray] = {}
    while stack:
        level, pairs = stack.pop()
        # Single-key nodes cannot branch further, so compare their keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (np.bitwise_count(keys[left] ^ keys[right]) <= max_distance) & (
            left != right
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        if level not in cumulative_ones:
            bits = (keys >> (BITS - 1 - level)) & 1
            cumulative_ones[level] = np.concatenate([[0], np.cumsum(bits)]).astype(
                np.int32
            )
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], cumulative_ones[level], max_distance
        )
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((level + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    def split_range(start: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
        return [start, stop - (cumulative_ones[stop] - cumulative_ones[start]), stop]

    left = split_range(pairs[0], pairs[1])
    right = split_range(pairs[2], pairs[3])
    children = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        child = [
            *left[left_bit : left_bit + 2],
            *right[right_bit : right_bit + 2],
            pairs[4] + (left_bit != right_bit),
        ]
        is_candidate = (
            (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= max_distance)
        )
        if left_bit > right_bit:
            # When a node is paired with itself, child pair (1, 0) duplicates (0, 1).
            is_candidate &= pairs[0] != pairs[2]
        indices = np.flatnonzero(is_candidate)
        children.append(np.stack([row[indices] for row in child]))
    return np.concatenate(children, axis=1)
