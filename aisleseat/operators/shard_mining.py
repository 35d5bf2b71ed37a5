"""Frequent itemset mining on one size-bounded shard of baskets, inside a Spark task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Return the minimum number of baskets needed to meet ``min_support``.

    Uses exact fractions because ``0.07 * 100`` is greater than 7 in floating point.
    """
    return math.ceil(Fraction(str(min_support)) * n_baskets)


@dataclass(frozen=True)
class ShardMiner:
    """Mines locally frequent itemsets, scaling the global thresholds to the size of the shard."""

    min_support: float
    min_count: int

    def mine(
        self, shard: pa.Table | Iterable[pa.RecordBatch], keep: Sequence[str]
    ) -> pa.Table:
        """Return each ``itemset`` with its ``anchor`` (rarest item), ``count`` and ``keep`` columns.

        Batches are dictionary-encoded as they arrive to avoid holding all raw item names in memory.
        """
        chunks, lengths = [], []
        for batch in shard.to_batches() if isinstance(shard, pa.Table) else shard:
            chunks.append(batch["items"].flatten().dictionary_encode())
            lengths.append(batch["items"].value_lengths().to_numpy())
        encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        sizes = np.concatenate(lengths)

        total_baskets = batch["n_baskets"][0].as_py()
        global_min_count = max(
            min_support_count(self.min_support, total_baskets), self.min_count
        )
        local_min_count = math.ceil(
            Fraction(global_min_count * len(sizes), total_baskets)
        )

        codes, items, ends = _encode_frequent_items(
            encoded.indices.to_numpy(), sizes, local_min_count
        )
        mined = list(
            _mine_extensions(
                items, ends, np.arange(len(items), dtype=np.int32), (), local_min_count
            )
        )
        names = encoded.dictionary.take(codes).to_pylist()
        item_type = encoded.dictionary.type
        itemsets = [sorted(names[item] for item in itemset) for itemset, _ in mined]
        return pa.table(
            {
                **{name: pa.repeat(batch[name][0], len(mined)) for name in keep},
                "itemset": pa.array(itemsets, pa.list_(item_type)),
                "anchor": pa.array(
                    [names[itemset[0]] for itemset, _ in mined], item_type
                ),
                "count": pa.array([count for _, count in mined], pa.int64()),
            }
        )


def _encode_frequent_items(
    codes: np.ndarray, sizes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent codes, rarest first, and ``items`` and ``ends`` for ``_mine_extensions``.

    Items are indices into those codes. Each basket is sorted, so an itemset starts with its anchor.
    """
    freq = np.bincount(codes)
    frequent = np.flatnonzero(freq >= min_count)
    frequent = frequent[np.argsort(freq[frequent], kind="stable")]
    ranks = np.zeros(len(freq), np.int32)
    ranks[frequent] = np.arange(len(frequent))

    is_frequent = (freq >= min_count)[codes]
    basket_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[is_frequent]
    items = ranks[codes[is_frequent]]
    ends = np.cumsum(np.bincount(basket_ids), dtype=np.int32)[basket_ids]
    return frequent, items[np.lexsort((items, basket_ids))], ends


def _mine_extensions(
    items: np.ndarray,
    ends: np.ndarray,
    indices: np.ndarray,
    prefix: tuple[int, ...],
    min_count: int,
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield the frequent extensions of ``prefix`` and their counts, depth first.

    ``items`` holds the flattened baskets, and ``ends`` the end offset of each item's basket.
    ``indices`` points to the items that follow the prefix in the baskets that contain it.
    """
    indices = indices[np.argsort(items[indices])]
    counts = np.bincount(items[indices])
    stops = np.cumsum(counts)
    for item in np.flatnonzero(counts >= min_count):
        item_indices = indices[stops[item] - counts[item] : stops[item]]
        yield (*prefix, item), len(item_indices)
        suffix_indices = run_indices(
            ends[item_indices], ends[item_indices] - item_indices - 1
        )
        yield from _mine_extensions(
            items, ends, suffix_indices, (*prefix, item), min_count
        )


def run_indices(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[end - size, end)`` for the given ends and sizes."""
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
