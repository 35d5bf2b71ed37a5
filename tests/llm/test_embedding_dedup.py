import math

import numpy as np
import pytest

from aisleseat.llm import cosine_join
from aisleseat.llm.cosine_join import CosineJoin
from aisleseat.llm.cosine_tiles import compare_tiles
from aisleseat.llm.embedding_dedup import EmbeddingDedup
from aisleseat.operators.staging import create_literal_df
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import assert_same_rows

BY_LABEL = EmbeddingDedup(label_col="label")


def _table(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return create_literal_df(spark, rows, schema).repartition(3)


def _make_synthetic_vectors():
    """Generate random vectors, a cluster straddling the threshold, a chain and duplicates."""
    rng = np.random.default_rng(5)
    cluster = (
        np.ones(16) + rng.normal(size=(150, 16)) * np.repeat([0.02, 0.15], 75)[:, None]
    )
    angles = np.arange(25) * 0.15
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((25, 14))])
    vectors = np.vstack(
        [rng.normal(size=(150, 16)), cluster, chain, cluster[:9], 3 * chain[:4]]
    )
    vectors = np.vstack([vectors, vectors[140:180]])
    labels = [0] * (len(vectors) - 40) + [1] * 40
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels))


@pytest.mark.parametrize("block_size", [20, 512])
def test_links_and_components_match_brute_force(spark, as_if_large, block_size):
    rows = sorted(_make_synthetic_vectors())
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = connected_components(ids.tolist(), lambda a, b: adjacency[a, b])
    expected = [
        (i, adjacency[i].sum().item() - 1, root, i == root)
        for i, root in components.items()
    ]

    dedup = EmbeddingDedup(label_col="label", block_size=block_size)
    assert_same_rows(dedup.groups(_table(spark, rows)).collect(), expected)


def test_large_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tiled_row_count = spark.sparkContext.accumulator(0)

    def compare_tiles_spy(rows, min_cosine):
        tiled_row_count.add(len(rows))
        return compare_tiles(rows, min_cosine)

    monkeypatch.setattr(cosine_join, "compare_tiles", compare_tiles_spy)
    vectors = np.random.default_rng(6).normal(size=(6000, 32))
    vectors[:2000] = 1 + 0.02 * vectors[:2000]
    embeddings_df = _table(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    linked_df = (
        EmbeddingDedup(block_size=100).groups(embeddings_df).where("n_links > 0")
    )
    assert linked_df.groupBy("n_links", "component_id").count().collect() == [
        (1999, 0, 2000)
    ]
    # In each of over 30 LSH tables, the cluster is compared with outside vectors at most.
    # Tiling the cluster against itself would take 20 times its row count.
    assert tiled_row_count.value < 30 * 2000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    valid_rows = [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        (None, [1.0, 2.0], 0),
    ]
    valid_rows += [(40, [-1.0, 0.0], 0), (40, [-1.0, -0.0], 0)]
    actual = BY_LABEL.groups(
        with_clashing_columns(_table(spark, rows + valid_rows))
    ).collect()
    linked = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 2, 30, False),
        *[(40, 1, 40, True)] * 2,
    ]
    assert_same_rows(actual, [(row[0], 0, row[0], True) for row in rows] + linked)


def test_compares_all_vectors_without_label_column(spark):
    groups_df = EmbeddingDedup().groups(
        _table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.1], None)])
    )
    assert_same_rows(groups_df.collect(), [(1, 1, 1, True), (2, 1, 1, False)])


@pytest.mark.parametrize("count", [0, 1, 10**3, 10**7, 10**11])
def test_false_negative_rate_is_bounded_at_any_input_size(count):
    num_tables, num_bits = CosineJoin(0.98, 1e-6, block_size=512, seed=0).table_shape(
        count
    )
    assert 2**num_bits > count
    assert (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-6
