"""Broadcast and shuffle strategies for applying a topic model to documents and running EM.

The model *state* has one row per corpus and term, plus one totals row per corpus.

A small state is broadcast, which avoids shuffling the documents. A large state stays distributed:
documents are split into blocks of bounded size, and each block receives only the counts for its
own terms. Both strategies run the same computation and produce the same model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    concat,
    count,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from aisleseat.operators.joins import get_broadcast_threshold, fits_broadcast
from aisleseat.operators.staging import (
    SizedDataFrame,
    materialize,
    materialize_with_size,
    union_all,
)
from aisleseat.operators.topic_exchange import EncodedCorpus
from aisleseat.operators.topic_math import (
    ALL_TERMS,
    TERM_LIST_COLUMNS,
    LdaBlockUpdater,
    split_into_blocks,
    model_indices_for_block,
    find_row_indices,
    with_counts,
)
from aisleseat.operators.vocabulary import term_counts, term_occurrences

DOCUMENTS_PER_BLOCK = 50_000

# Aggregating counts on executors adds a stage, so do it only when it saves collecting more than
# this many bytes to the driver.
MAX_DRIVER_AGGREGATION_BYTES = 6 * 2**20

STATE_SCHEMA = "corpus string, term string, freq bigint, counts array<double>, vocabulary_size bigint"

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]

_CHUNK_KEY = ["_partition", "_chunk"]
_BLOCK_KEY = ["corpus", *_CHUNK_KEY]
_SLICE_SCHEMA = "start bigint, counts binary"
_ROWS_PER_SLICE = 8192


class Corpus:
    """Documents and their vocabulary, materialized once for reuse across fits."""

    def __init__(self, documents: DataFrame):
        self.documents = materialize(documents.select("corpus", "terms"))
        self.vocabulary = materialize(term_counts(self.documents, ["corpus"]))

    @classmethod
    def of(cls, documents: DataFrame | Corpus) -> Corpus:
        return documents if isinstance(documents, Corpus) else cls(documents)

    @cached_property
    def encoded(self) -> EncodedCorpus:
        return EncodedCorpus(self.documents, self.vocabulary)


def corpus_totals(counts: DataFrame, topics: int) -> DataFrame:
    """Return each corpus's ``counts`` summed over all terms, and its ``vocabulary_size``."""
    vocabulary_size = count("*").alias("vocabulary_size")
    return counts.groupBy("corpus").agg(_sum_topic_counts(topics), vocabulary_size)


def build_state(counts: DataFrame, topics: int) -> SizedDataFrame:
    """Build the model state by appending corpus totals to ``(corpus, term, freq, counts)`` rows."""
    totals = corpus_totals(counts, topics).withColumn("term", lit(ALL_TERMS))
    return materialize_with_size(counts.unionByName(totals, allowMissingColumns=True))


def map_blocks(
    documents: DataFrame,
    state: SizedDataFrame,
    block_fn: BlockFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``block_fn`` to each block of documents and its matching state rows."""
    if not fits_broadcast(state):
        return _JoinedBlocks(documents).apply(state.rows, block_fn, schema)
    # Spark automatically broadcasts a large closure and releases it along with the plan.
    model = state.rows.toArrow()

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield from block_fn(
                block, model.take(model_indices_for_block(model, block))
            ).to_batches()

    return documents.mapInArrow(map_partition, schema)


def run_em_iterations(
    corpus: Corpus,
    state: SizedDataFrame,
    updater: LdaBlockUpdater,
    iterations: int,
    history: SizedDataFrame | None,
) -> DataFrame:
    """Run ``iterations`` rounds of expectation-maximisation (EM) and return the updated state.

    In every iteration, the counts in the ``history`` state are added to the documents' counts.
    """
    documents = corpus.documents
    result_bytes = documents.rdd.getNumPartitions() * state.count * updater.topics * 8
    if fits_broadcast(state) and result_bytes <= get_broadcast_threshold(
        documents.sparkSession
    ):
        return _iterate_by_broadcast(documents, state, updater, iterations, history)

    partial_counts = corpus.encoded.expected_counts(
        state.rows, updater, iterations, history and history.rows
    )
    combined = union_all(
        [
            state.rows.drop("counts"),
            partial_counts,
            *([history.rows] if history else []),
        ]
    )
    updated_state = combined.groupBy("corpus", "term").agg(
        F.max("freq").alias("freq"),
        _sum_topic_counts(updater.topics),
        F.max("vocabulary_size").alias("vocabulary_size"),
    )
    return materialize(updated_state)


def _iterate_by_broadcast(
    documents: DataFrame,
    start: SizedDataFrame,
    updater: LdaBlockUpdater,
    iterations: int,
    history: SizedDataFrame | None,
) -> DataFrame:
    spark = documents.sparkSession
    state = start.rows.toArrow()
    history_counts = np.zeros((len(state), updater.topics))
    if history is not None:
        history_table = history.rows.toArrow()
        history_counts[find_row_indices(state, history_table)] = updater.counts_of(
            history_table
        )
    for _ in range(iterations):
        state = with_counts(
            state, history_counts + _count_by_broadcast(documents, state, updater)
        )
    return materialize(spark.createDataFrame(state, STATE_SCHEMA))


def _count_by_broadcast(
    documents: DataFrame, state: pa.Table, updater: LdaBlockUpdater
) -> np.ndarray:
    """Compute the expected counts for one iteration using a broadcast state.

    Each partition emits a count matrix split into row slices. Unless the matrices are small, they
    are summed on the executors and only the total is collected.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
    shape = (len(state), updater.topics)
    slice_starts = range(0, len(state), _ROWS_PER_SLICE)

    def compute_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for block in split_into_blocks(batches):
            indices = model_indices_for_block(broadcast_state.value, block)
            counts[indices] += updater.expected_counts(
                block, broadcast_state.value.take(indices)
            )
        for start in slice_starts:
            slice_counts = counts[start : start + slice_starts.step]
            yield pa.record_batch(
                {"start": [start], "counts": [slice_counts.tobytes()]}
            )

    slices = documents.mapInArrow(compute_partition_counts, _SLICE_SCHEMA)
    extra_partitions = documents.rdd.getNumPartitions() - 1
    if (
        extra_partitions * len(state) * updater.topics * 8
        > MAX_DRIVER_AGGREGATION_BYTES
    ):
        with_partition_id = slices.withColumn("origin", spark_partition_id())
        slices = with_partition_id.groupBy("start").applyInArrow(
            _sum_slices, _SLICE_SCHEMA
        )
    total = np.zeros(shape)
    for row in slices.toArrow().to_pylist():
        slice_counts = np.frombuffer(row["counts"]).reshape(-1, updater.topics)
        total[row["start"] : row["start"] + len(slice_counts)] += slice_counts
    broadcast_state.destroy()
    return total


def _sum_slices(slices: pa.Table) -> pa.Table:
    """Sum slices in partition order so that floating-point rounding is deterministic."""
    total = sum(
        np.frombuffer(counts.as_buffer())
        for counts in slices.sort_by("origin")["counts"]
    )
    return pa.table({"start": slices["start"][:1], "counts": [total.tobytes()]})


class _JoinedBlocks:
    """Materialized document blocks and the distinct terms in each block.

    A block is a range of rows from one corpus within one partition, so a large corpus can span
    any number of blocks.
    """

    def __init__(self, documents: DataFrame):
        chunk_id = expr(f"monotonically_increasing_id() div {DOCUMENTS_PER_BLOCK}")
        self._documents = materialize(
            documents.withColumns(
                {"_partition": spark_partition_id(), "_chunk": chunk_id}
            )
        )
        self._partitions = max(self._documents.rdd.getNumPartitions(), 1)
        term_cols = [name for name in TERM_LIST_COLUMNS if name in documents.columns]
        required_terms = self._documents.withColumn(
            "terms", array_append(concat(*term_cols), ALL_TERMS)
        )
        self._terms = materialize(
            term_occurrences(required_terms, _BLOCK_KEY).distinct()
        )

    def apply(
        self, state: DataFrame, block_fn: BlockFunction, schema: StructType | str
    ) -> DataFrame:
        def process_block(documents: pa.Table, model: pa.Table) -> pa.Table:
            return block_fn(
                documents.drop_columns(_CHUNK_KEY), model.drop_columns(_CHUNK_KEY)
            )

        block_state = self._terms.join(state.hint("merge"), ["corpus", "term"])
        cogrouped = self._by_block(self._documents).cogroup(self._by_block(block_state))
        return cogrouped.applyInArrow(process_block, schema)

    def _by_block(self, rows: DataFrame) -> GroupedData:
        # Both sides of the cogroup share lineage, so re-alias columns to avoid ambiguous references.
        partitioned = rows.repartitionById(self._partitions, "_partition").toDF(
            *rows.columns
        )
        return partitioned.groupBy(*_BLOCK_KEY)


def _sum_topic_counts(topics: int) -> Column:
    sums = ", ".join(f"coalesce(sum(counts[{topic}]), 0D)" for topic in range(topics))
    return expr(f"array({sums})").alias("counts")
