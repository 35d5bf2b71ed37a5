"""Count co-occurrences for one stripe (modulo partition) of items within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from aisleseat.operators.shard_mining import run_indices

HUGE_BASKET = 1000

_ROWS_PER_BATCH = 100_000
_EMPTY_ARRAY = np.empty(0, np.int64)


def count_partners(
    baskets: pa.ListArray,
    stripe: int,
    n_stripes: int,
    min_together: int = 1,
    top: int | None = None,
    sums: Iterable[pa.RecordBatch] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield ``(item, partner, together)`` co-occurrence counts for the items in a stripe.

    Items within each basket must be sorted in ascending order. ``sums`` holds partial counts to
    merge in: any number of ``packed_sums`` rows per item, sorted by item.
    """
    # Maximum number of partners per item that can be returned with a co-occurrence count of 1.
    max_singletons = 0 if min_together > 1 else top
    items = baskets.flatten().to_numpy()
    stripe_indices = np.flatnonzero(items % n_stripes == stripe)
    stripe_indices = stripe_indices[np.argsort(items[stripe_indices])]
    stripe_items, starts = np.unique(items[stripe_indices], return_index=True)
    sizes = baskets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    basket_rows = np.split(
        np.searchsorted(ends, stripe_indices, side="right"), starts[1:]
    )

    buffer, n_buffered = [], 0
    for item, rows, partial_partners, partial_counts in _attach_partial_sums(
        dict(zip(stripe_items.tolist(), basket_rows)), sums
    ):
        if len(rows) + partial_counts.max(initial=0) < min_together:
            continue
        partners, counts = _count_basket_items(
            items, ends[rows], sizes[rows], partial_partners, max_singletons
        )
        counts[np.searchsorted(partners, partial_partners)] += partial_counts - 1
        selected = np.flatnonzero((partners != item) & (counts >= min_together))
        if top is not None:
            selected = selected[np.argsort(-counts[selected], kind="stable")[:top]]
        buffer.append(
            (np.full(len(selected), item), partners[selected], counts[selected])
        )
        n_buffered += len(selected)
        if n_buffered >= _ROWS_PER_BATCH:
            yield _build_partner_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_partner_batch(buffer)


def packed_sums(counts: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a ``count_partners`` batch into one row per ``item``, in the smallest dtypes that fit."""
    items, starts = np.unique(counts["item"].to_numpy(), return_index=True)
    offsets = np.append(starts, len(counts))
    packed = {"item": items, "n_partners": np.diff(offsets).astype(np.int32)}
    for output_col, input_col in (("partners", "partner"), ("together", "together")):
        values = counts[input_col].to_numpy().view(np.uint64)
        chunks = (values[start:stop] for start, stop in pairwise(offsets))
        encoded = [
            chunk.astype(np.min_scalar_type(chunk.max())).tobytes() for chunk in chunks
        ]
        packed[output_col] = pa.array(encoded, pa.binary())
    return pa.record_batch(packed)


def _attach_partial_sums(
    rows_by_item: dict[int, np.ndarray], sums: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each item with its local basket indices and its partners and counts from ``sums``."""
    for item, parts in groupby(_unpack_sums(sums), itemgetter(0)):
        yield item, rows_by_item.pop(item, _EMPTY_ARRAY), *_merge_counts(
            part for _, part in parts
        )
    for item, rows in rows_by_item.items():
        yield item, rows, _EMPTY_ARRAY, _EMPTY_ARRAY


def _unpack_sums(sums: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Decode each ``packed_sums`` row into its item and a 2 x N ``[partners, counts]`` array."""
    for batch in sums:
        headers = zip(batch["item"].to_pylist(), batch["n_partners"].to_pylist())
        for (item, n_partners), *blobs in zip(
            headers, batch["partners"], batch["together"]
        ):
            buffers = (blob.as_buffer() for blob in blobs)
            arrays = [
                np.frombuffer(data, f"u{len(data) // n_partners}") for data in buffers
            ]
            yield item, np.stack(arrays, dtype=np.int64, casting="unsafe")


def _merge_counts(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum ``[partners, counts]`` arrays by partner, merging incrementally to bound memory use."""
    buffer, n_buffered = [], 0
    for part in parts:
        if buffer and n_buffered >= max(_ROWS_PER_BATCH, buffer[0].shape[1]):
            buffer, n_buffered = [_merged(buffer)], 0
        buffer.append(part)
        n_buffered += part.shape[1]
    return _merged(buffer)


def _merged(parts: Sequence[np.ndarray]) -> np.ndarray:
    partners, counts = np.concatenate(parts, axis=1)
    unique_partners, inverse_indices = np.unique(partners, return_inverse=True)
    totals = np.zeros_like(unique_partners)
    np.add.at(totals, inverse_indices, counts)
    return np.stack([unique_partners, totals])


def _count_basket_items(
    items: np.ndarray,
    ends: np.ndarray,
    sizes: np.ndarray,
    partial_partners: np.ndarray,
    max_singletons: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct items in the given baskets and ``partial_partners``, with counts.

    Scanning a very large basket once per item would take quadratic time. Among items unique to that
    basket only the lowest IDs can qualify, so only its head is scanned and its tail is checked by
    binary search.
    """
    if max_singletons is None or sizes.max(initial=0) < HUGE_BASKET:
        return np.unique(
            np.concatenate([items[run_indices(ends, sizes)], partial_partners]),
            return_counts=True,
        )
    largest_index = sizes.argmax()
    largest_basket = items[
        ends[largest_index] - sizes[largest_index] : ends[largest_index]
    ]
    head, tail = np.split(largest_basket, [max_singletons + 1])
    other_items = items[
        run_indices(np.delete(ends, largest_index), np.delete(sizes, largest_index))
    ]
    partners, counts = np.unique(
        np.concatenate([head, other_items, partial_partners]), return_counts=True
    )
    tail_counts = np.searchsorted(tail, partners, "right") - np.searchsorted(
        tail, partners, "left"
    )
    return partners, counts + tail_counts


def _build_partner_batch(buffer: Sequence[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(chunks, dtype=np.int64) for chunks in zip(*buffer)]
    return pa.record_batch(columns, names=["item", "partner", "together"])
