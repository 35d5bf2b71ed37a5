import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from aisleseat.llm import batches, queries
from aisleseat.llm.clusters import union_links
from aisleseat.llm.hamming_join import find_close_pairs, find_hamming_links
from aisleseat.llm.simhash import SimHashDedup, fingerprint
from aisleseat.operators.staging import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connected_components,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table_rows


def _reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def _random_walk_fingerprints(count):
    """Generate fingerprints by flipping a few bits per step, with occasional random restarts."""
    rng = random.Random(7)
    current = 0
    seen = {0, 2**64 - 1}
    while len(seen) < count:
        current = rng.getrandbits(64) if rng.random() < 0.05 else current
        for _ in range(rng.randint(1, 3)):
            current ^= 1 << rng.choice([*range(64), 0, 1, 60, 61, 62, 63])
        seen.add(current)
    return sorted(seen)


def _within_hamming_distance(max_distance):
    return lambda a, b: (a ^ b).bit_count() <= max_distance


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: _reference_simhash(row["text"])
        for row in table_rows(medium_dir, "documents")
    }
    components = connected_components(
        fingerprints,
        lambda a, b: _within_hamming_distance(2)(fingerprints[a], fingerprints[b]),
    )
    expected = [
        (doc, f"{fingerprints[doc]:016x}", root, doc == root)
        for doc, root in components.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_dir).collect(), expected)


def test_groups_near_duplicates_transitively(spark):
    words = prose(0, 2000).split()
    fingerprints = {i: _reference_simhash(" ".join(words[3 * i :])) for i in range(60)}
    components = connected_components(
        fingerprints,
        lambda a, b: _within_hamming_distance(2)(fingerprints[a], fingerprints[b]),
    )
    assert any(
        not _within_hamming_distance(2)(fingerprints[doc], fingerprints[root])
        for doc, root in components.items()
    )
    docs_df = documents(spark, [(i, " ".join(words[3 * i :])) for i in fingerprints])
    assert {
        row[0]: row.component_id for row in SimHashDedup().groups(docs_df).collect()
    } == components


@pytest.mark.parametrize("size", [1, 3, 5])
@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 50])
def test_shingles_span_segment_boundaries(monkeypatch, size, words):
    monkeypatch.setattr(batches, "SEGMENT_BYTES", 4)
    text = f"\n{prose(words, words).title()}  "
    assert fingerprint(text.encode(), size, 42) % 2**64 == _reference_simhash(
        text, size
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_once(budget):
    fingerprints = _random_walk_fingerprints(600)
    keys = np.array(fingerprints, np.uint64)
    actual = [
        pair
        for indices in find_close_pairs(keys, 600, 0, budget)
        for pair in zip(*keys[[*indices]])
    ]
    assert sorted(actual) == [
        pair
        for pair in combinations(fingerprints, 2)
        if _within_hamming_distance(budget)(*pair)
    ]


def test_splitting_skewed_prefixes_preserves_links(spark, as_if_large):
    rng = random.Random(1)
    skewed_fingerprints = {rng.getrandbits(10) << 48 for _ in range(150)}
    fingerprints = sorted({*_random_walk_fingerprints(300), *skewed_fingerprints})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_literal_df(spark, zip(signed_fingerprints), "node bigint")
    links = find_hamming_links(nodes_df, 2, subtrie_size=60).collect()

    endpoints = np.array(
        [[signed_fingerprints.index(node) for node in link] for link in links]
    )
    roots = union_links(np.arange(len(fingerprints)), *endpoints.T)
    assert {
        fingerprints[i]: fingerprints[root] for i, root in enumerate(roots)
    } == connected_components(fingerprints, _within_hamming_distance(2))


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    component_ids = [1, 1, 1, 3, 3, None, 6, 6, 6, 6, 9, -10, 2**62]
    expected = [
        (row[0], f"{_reference_simhash(row[1]):016x}", root)
        for row, root in zip(EDGE_CASE_DOCUMENTS, component_ids)
    ]
    assert_same_rows(SimHashDedup().groups(docs_df).collect(), expected)
    deduped_df = SimHashDedup().drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(), zip([1, 3, 3, None, 6, 9, -10, 2**62])
    )
