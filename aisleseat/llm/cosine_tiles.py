"""Compute LSH signatures and exact cosine similarities on bounded batches within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aisleseat.llm.batches import find_group_bounds
from aisleseat.llm.clusters import union_links


def compute_lsh_signatures(
    vectors: pa.Array, num_tables: int, num_bits: int, seed: int
) -> pa.Array:
    """Return a signature per vector and hash table, with one sign bit per random hyperplane."""
    signatures = np.empty((len(vectors), num_tables), np.int64)
    for dim, mask in _group_by_dimension(vectors):
        normalized = _normalize_vectors(vectors.filter(mask))
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (num_tables, dim, num_bits)
        )
        hashes = [
            (normalized @ planes > 0) @ (1 << np.arange(num_bits))
            for planes in hyperplanes
        ]
        signatures[mask] = np.transpose(hashes)
    return pa.array(list(signatures), pa.list_(pa.int64()))


def row_cosines(vectors: pa.Array, others: pa.Array) -> pa.Array:
    """Return row-wise cosine similarities. Paired vectors must have the same dimension."""
    cosines = np.empty(len(vectors))
    for _, mask in _group_by_dimension(vectors):
        left, right = (
            _normalize_vectors(side.filter(mask)) for side in (vectors, others)
        )
        cosines[mask] = (left * right).sum(axis=1)
    return pa.array(cosines)


def compare_tiles(batch: pa.Table, min_cosine: float) -> pa.Table:
    """Return each tile's matched nodes with their ``root`` and total neighbour weight (``partners``).

    A tile holds the vectors of two blocks of a bucket, ``block`` and ``other``, which may be the
    same. Pairs that match at any position of ``earlier`` are handled elsewhere and skipped here.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in ("pivot", "table", "tile", "node")]
    )
    columns = ("node", "weight", "pivot", "table", "tile", "block", "other")
    nodes, weights, *tile_keys, blocks, other_blocks = (
        batch[name].to_numpy() for name in columns
    )
    vectors = batch["vector"].combine_chunks()
    prior_keys = batch["earlier"].combine_chunks()
    roots = np.arange(len(batch))
    degrees = np.zeros(len(batch), np.int64)
    for start, stop in find_group_bounds(*tile_keys):
        block_diff = blocks[start:stop] - other_blocks[start:stop]
        left = np.flatnonzero(block_diff <= 0)
        right = np.flatnonzero(block_diff >= 0)
        key_matrix = _to_matrix(prior_keys[start:stop])
        is_new_pair = (key_matrix[left, None] != key_matrix[right]).all(axis=2)
        if block_diff[0] == 0:
            is_new_pair &= left[:, None] < right
        if not is_new_pair.any():
            continue
        normalized = _normalize_vectors(vectors[start:stop])
        left_idx, right_idx = np.nonzero(
            is_new_pair & (normalized[left] @ normalized[right].T >= min_cosine)
        )
        left = start + left[left_idx]
        right = start + right[right_idx]
        np.add.at(degrees, left, weights[right])
        np.add.at(degrees, right, weights[left])
        roots = union_links(roots, left, right)
    linked = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[linked],
            "root": nodes[roots[linked]],
            "partners": degrees[linked],
        }
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    return ((dim, dims == dim) for dim in np.unique(dims))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors after exact power-of-two scaling to avoid overflow and underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
