"""Distributed fitting of topic models that are too large for a single node.

Terms are assigned IDs once and hash-partitioned into *shards*. Documents are materialized once, as
*blocks* of integer arrays. In every iteration, a document block sends each shard one dense *count
block* for the terms they share, and the shard returns the sums over all blocks. Iterations process
no text, and each term is shuffled as one matrix row per document block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from aisleseat.operators.joins import join_lookup, get_shuffle_partitions
from aisleseat.operators.staging import materialize, union_all
from aisleseat.operators.topic_math import (
    ALL_TERMS,
    LdaBlockUpdater,
    to_list_array,
    split_into_blocks,
)

# Iterations between two checkpoints reuse one shuffle of the document blocks.
ITERATIONS_PER_CHECKPOINT = 5

# Encoded blocks are much smaller than their text, and fewer blocks mean less data to shuffle.
ENCODED_BLOCK_BYTES = 16 * 2**20

# A shard loads all its count blocks at once, so more document blocks require more shards.
SLAB_ROWS_PER_SHARD = 50_000

# ``ids`` are global term IDs and ``places`` their indices in the document block. Rows with a null
# ``block`` only contribute to the sums. ``counts`` is a row-major matrix of doubles.
_COUNT_BLOCK_SCHEMA = (
    "block bigint, shard int, ids array<bigint>, places array<int>, counts binary"
)


class EncodedCorpus:
    """Documents materialized as integer-encoded blocks, reusable across fits."""

    def __init__(self, documents: DataFrame, vocabulary: DataFrame):
        self._tasks = get_shuffle_partitions(documents.sparkSession)
        schema = "corpus string, terms array<string>, codes binary, lengths binary"
        row_id = monotonically_increasing_id()
        encoded = documents.mapInArrow(_encode_blocks, schema)
        self._blocks = materialize(encoded.withColumn("block", row_id))

        totals = self._blocks.select("corpus", lit(ALL_TERMS).alias("term")).distinct()
        terms = vocabulary.select("corpus", "term").union(totals)
        shards_per_task = ceil(
            F.sum(size("terms")) / (SLAB_ROWS_PER_SHARD * self._tasks)
        )
        n_shards = self._tasks * (self._blocks.agg(shards_per_task).first()[0] or 1)
        shard = pmod(xxhash64("corpus", "term"), n_shards).cast("int")
        self._terms = materialize(terms.withColumns({"id": row_id, "shard": shard}))

        block_terms = self._blocks.select(
            "block", "corpus", posexplode("terms").alias("place", "term")
        )
        self._routes = materialize(
            block_terms.join(self._terms, ["corpus", "term"])
            .groupBy("block", "shard")
            .agg(collect_list(struct("id", "place")).alias("terms"))
            .selectExpr(
                "block",
                "shard",
                "terms.id ids",
                "CAST(terms.place AS array<int>) places",
            )
        )

    def expected_counts(
        self,
        start: DataFrame,
        updater: LdaBlockUpdater,
        iterations: int,
        past_counts: DataFrame | None,
    ) -> DataFrame:
        """Return the documents' expected ``counts`` per corpus and term from the last iteration."""
        vocabulary_sizes = start.where(col("term") == ALL_TERMS).select(
            "corpus", "vocabulary_size"
        )
        blocks = join_lookup(self._blocks.drop("terms"), vocabulary_sizes, ["corpus"])
        past_count_blocks = (
            [] if past_counts is None else [materialize(self._slabs_of(past_counts))]
        )

        def aggregate_shard(count_blocks: pa.Table) -> pa.Table:
            return _aggregate_shard_counts(count_blocks, updater.topics)

        def update_block(block: pa.Table, count_blocks: pa.Table) -> pa.Table:
            return _update_block_counts(block, count_blocks, updater)

        def to_term_counts(count_blocks: pa.Table) -> pa.Table:
            ids, _, sums = _sum_counts_by_id(count_blocks, updater.topics)
            return pa.table({"id": ids, "counts": to_list_array(sums)})

        count_blocks, base_counts = self._routes, [self._slabs_of(start)]
        for iteration in range(1, iterations + 1):
            sums = self._by_shard(union_all([count_blocks, *base_counts])).applyInArrow(
                aggregate_shard, _COUNT_BLOCK_SCHEMA
            )
            count_blocks = (
                self._by_block(blocks)
                .cogroup(self._by_block(sums))
                .applyInArrow(update_block, _COUNT_BLOCK_SCHEMA)
            )
            base_counts = past_count_blocks
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                count_blocks = materialize(count_blocks)
        term_counts = self._by_shard(count_blocks).applyInArrow(
            to_term_counts, "id bigint, counts array<double>"
        )
        return term_counts.join(self._terms, "id").select("corpus", "term", "counts")

    def _slabs_of(self, state: DataFrame) -> DataFrame:
        def to_count_block(terms: pa.Table) -> pa.Table:
            counts = pc.list_flatten(terms["counts"]).to_numpy().tobytes()
            ids = terms["id"].to_numpy()
            return pa.table(
                {"shard": terms["shard"][:1], "ids": [ids], "counts": [counts]}
            )

        term_counts = state.join(self._terms, ["corpus", "term"]).select(
            "shard", "id", "counts"
        )
        schema = "shard int, ids array<bigint>, counts binary"
        return self._by_shard(term_counts).applyInArrow(to_count_block, schema)

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._tasks, "shard").groupBy("shard")

    def _by_block(self, rows: DataFrame) -> GroupedData:
        """Group by block, partitioning on the sum of the partition ID and row offset in its ID."""
        partition_key = shiftright("block", 33) + col("block") % 2**33
        partitioned = rows.withColumn(
            "turn", partition_key.cast("int")
        ).repartitionById(self._tasks, "turn")
        # Both sides of the cogroup derive from the blocks; re-alias the columns to avoid ambiguity.
        return partitioned.toDF(*partitioned.columns).groupBy("turn", "block")


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as one row. Its last term is a sentinel for the corpus totals."""
    for block in split_into_blocks(batches, ENCODED_BLOCK_BYTES):
        term_lists = block["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        terms = pa.concat_arrays([encoded.dictionary, pa.array([ALL_TERMS])])
        if len(encoded):
            yield pa.record_batch(
                {
                    "corpus": [block["corpus"][0]],
                    "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
                    "codes": [encoded.indices.to_numpy().tobytes()],
                    "lengths": [term_lists.value_lengths().to_numpy().tobytes()],
                }
            )


def _deserialize_counts(count_blocks: pa.Table, topics: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(count_blocks["counts"].drop_null().to_pylist())
    ).reshape(-1, topics)


def _with_serialized_counts(count_blocks: pa.Table, matrix: np.ndarray) -> pa.Table:
    chunks = np.split(
        matrix, np.cumsum(pc.list_value_length(count_blocks["ids"]).to_numpy())[:-1]
    )
    counts = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return count_blocks.select(["block", "shard", "ids", "places"]).append_column(
        "counts", counts
    )


def _sum_counts_by_id(
    count_blocks: pa.Table, topics: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's unique term IDs, the inverse indices and the summed counts per ID."""
    ids, inverse = np.unique(
        pc.list_flatten(count_blocks["ids"]).to_numpy(), return_inverse=True
    )
    has_counts = np.repeat(
        count_blocks["counts"].is_valid(), pc.list_value_length(count_blocks["ids"])
    )
    sums = [
        np.bincount(inverse[has_counts], counts, len(ids))
        for counts in _deserialize_counts(count_blocks, topics).T
    ]
    return ids, inverse, np.column_stack(sums).astype(float)


def _aggregate_shard_counts(count_blocks: pa.Table, topics: int) -> pa.Table:
    _, inverse, sums = _sum_counts_by_id(count_blocks, topics)
    return _with_serialized_counts(count_blocks, sums[inverse]).filter(
        count_blocks["block"].is_valid()
    )


def _update_block_counts(
    block: pa.Table, count_blocks: pa.Table, updater: LdaBlockUpdater
) -> pa.Table:
    (row,) = block.to_pylist()
    indices = pc.list_flatten(count_blocks["places"]).to_numpy()
    counts = np.empty((len(indices), updater.topics))
    counts[indices] = _deserialize_counts(count_blocks, updater.topics)
    codes, lengths = (
        np.frombuffer(row[name], np.int32) for name in ("codes", "lengths")
    )
    weights = updater.smoothed(counts, -1, row["vocabulary_size"])
    return _with_serialized_counts(
        count_blocks, updater.share_out(codes, lengths, weights, -1)[indices]
    )
