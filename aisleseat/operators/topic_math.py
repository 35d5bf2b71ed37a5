"""Dense topic model computations on one block of documents, inside a Spark task.

A block is an Arrow table of ``documents`` from one corpus. It is paired with the ``model`` rows for
its terms, plus an ``ALL_TERMS`` row that holds the corpus totals. A corpus with no terms has no
model rows at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ALL_TERMS = ""
TERM_LIST_COLUMNS = ("terms", "held_out")

BLOCK_BYTES = 4 * 2**20

# Process documents in runs of about this many tokens so that each run fits in the CPU cache.
_RUN_LENGTH = 8192
_PASSES_BEFORE_NEWTON = 150


@dataclass(frozen=True)
class LdaBlockUpdater:
    """Maximum a posteriori updates for latent Dirichlet allocation (Asuncion et al., 2009)."""

    topics: int
    document_prior: float
    term_prior: float
    document_passes: int
    tolerance: float

    def expected_counts(self, documents: pa.Table, model: pa.Table) -> np.ndarray:
        """Compute this block's expected token counts per model row and topic."""
        if len(model) == 0:
            return np.empty((0, self.topics))
        encoded = _encode_terms(documents["terms"], model)
        return self.share_out(
            *encoded, self._term_weights(model), _totals_row_index(model)
        )

    def share_out(
        self,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        totals_row: int,
    ) -> np.ndarray:
        """Compute ``expected_counts`` from each token's model row index and the document lengths.

        Mixtures are initialized uniformly, so documents carry no state between iterations.
        """
        counts = np.zeros(weights.shape)
        for doc_ids, token_slice in _iter_document_runs(lengths):
            likelihood = weights.take(term_ids[token_slice], axis=1)
            mixture = np.ones((self.topics, len(doc_ids)))
            for _ in range(self.document_passes):
                responsibilities, mixture = self._refine(
                    likelihood, mixture, lengths[doc_ids]
                )
            for topic_counts, topic_responsibilities in zip(counts, responsibilities):
                np.add.at(topic_counts, term_ids[token_slice], topic_responsibilities)
        counts[:, totals_row] = counts.sum(axis=1)
        return counts.T

    def smoothed(
        self, counts: np.ndarray, totals_row: int, vocabulary_size: int
    ) -> np.ndarray:
        """Return the smoothed term probabilities for each topic."""
        smoothing = self.term_prior - 1
        weights = (counts + smoothing) / (
            counts[totals_row] + smoothing * vocabulary_size
        )
        return np.ascontiguousarray(weights.T)

    def mixtures(self, documents: pa.Table, model: pa.Table) -> pa.Table:
        """Add each document's in-vocabulary token count (``known_terms``) and topic ``mixture``."""
        mixture, lengths = self._mixtures(documents, model)
        with_lengths = documents.append_column(
            "known_terms", pa.array(lengths, pa.int32())
        )
        return with_lengths.append_column(
            "mixture", to_list_array(mixture.T, missing=lengths == 0)
        )

    def held_out_likelihood(self, documents: pa.Table, model: pa.Table) -> pa.Table:
        """Compute the log-likelihood of ``held_out`` under the mixtures inferred from ``terms``.

        Out-of-vocabulary terms are ignored.
        """
        mixture, _ = self._mixtures(documents, model)
        term_ids, lengths = _encode_terms(documents["held_out"], model)
        weights = self._term_weights(model)
        log_likelihood = 0.0
        for doc_ids, token_slice in _iter_document_runs(lengths):
            token_mixtures = np.repeat(mixture[:, doc_ids], lengths[doc_ids], axis=1)
            joint_probs = weights.take(term_ids[token_slice], axis=1) * token_mixtures
            log_likelihood += np.log(joint_probs.sum(axis=0)).sum()
        return pa.table(
            {"scored_terms": [len(term_ids)], "log_likelihood": [log_likelihood]}
        )

    def counts_of(self, model: pa.Table) -> np.ndarray:
        """Return the ``counts`` column as a matrix with one column per topic."""
        return pc.list_flatten(model["counts"]).to_numpy().reshape(-1, self.topics)

    def _term_weights(self, model: pa.Table) -> np.ndarray:
        if len(model) == 0:
            return np.empty((self.topics, 0))
        row = _totals_row_index(model)
        return self.smoothed(
            self.counts_of(model), row, model["vocabulary_size"][row].as_py()
        )

    def _mixtures(
        self, documents: pa.Table, model: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update each mixture until no topic's expected count changes by more than ``tolerance``.

        Converged documents skip later passes. Slowly converging ones fall back to Newton's method.
        """
        term_ids, lengths = _encode_terms(documents["terms"], model)
        weights = self._term_weights(model)
        mixture = np.ones((self.topics, len(lengths)))
        for doc_ids, token_slice in _iter_document_runs(lengths):
            likelihood = weights.take(term_ids[token_slice], axis=1)
            for _ in range(_PASSES_BEFORE_NEWTON):
                previous = mixture[:, doc_ids]
                _, mixture[:, doc_ids] = self._refine(
                    likelihood, previous, lengths[doc_ids]
                )
                unconverged = (
                    np.abs(mixture[:, doc_ids] - previous).max(axis=0) > self.tolerance
                )
                likelihood = likelihood.compress(
                    np.repeat(unconverged, lengths[doc_ids]), axis=1
                )
                if not len(doc_ids := doc_ids[unconverged]):
                    break
            for doc_id, doc_likelihood in zip(
                doc_ids, np.split(likelihood, np.cumsum(lengths[doc_ids]), axis=1)
            ):
                mixture[:, doc_id] = self._maximised(doc_likelihood, mixture[:, doc_id])
        return mixture / mixture.sum(axis=0), lengths

    def _maximised(self, likelihood: np.ndarray, mixture: np.ndarray) -> np.ndarray:
        """Solve for one document's mixture with damped Newton steps.

        The posterior is concave, so this always converges.
        """
        prior = self.document_prior - 1
        while True:
            responsibilities = likelihood * mixture[:, None] / (mixture @ likelihood)
            residual = responsibilities.sum(axis=1) + prior - mixture
            if np.abs(residual).max() <= self.tolerance:
                return mixture
            step = np.linalg.solve(
                responsibilities @ responsibilities.T + prior * np.eye(self.topics),
                residual,
            )
            mixture = mixture * (1 + step / (1 + np.abs(step).max()))

    def _refine(
        self, likelihood: np.ndarray, mixture: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one EM step, returning per-token topic responsibilities and unnormalized mixtures."""
        responsibilities = likelihood * np.repeat(mixture, lengths, axis=1)
        responsibilities *= 1 / responsibilities.sum(axis=0)
        topic_counts = np.add.reduceat(
            responsibilities, np.cumsum(lengths) - lengths, axis=1
        )
        return responsibilities, topic_counts + (self.document_prior - 1)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Split batches of documents into single-corpus blocks of about ``n_bytes``."""
    for documents in _coalesce_batches(batches, n_bytes):
        for corpus in (corpora := pc.unique(documents["corpus"])):
            is_mixed = len(corpora) > 1
            yield (
                documents.filter(pc.equal(documents["corpus"], corpus))
                if is_mixed
                else documents
            )


def model_indices_for_block(model: pa.Table, block: pa.Table) -> np.ndarray:
    """Return the model row indices for a block's terms and its corpus totals."""
    term_lists = (
        block[name] for name in TERM_LIST_COLUMNS if name in block.column_names
    )
    unique_terms = [pc.unique(pc.list_flatten(terms)) for terms in term_lists]
    required_terms = pa.concat_arrays(
        [*unique_terms, pa.array([ALL_TERMS], unique_terms[0].type)]
    )
    in_corpus = pc.equal(model["corpus"], block["corpus"][0])
    return np.flatnonzero(pc.and_(in_corpus, pc.is_in(model["term"], required_terms)))


def with_counts(model: pa.Table, counts: np.ndarray) -> pa.Table:
    """Return ``model`` with its ``counts`` column replaced."""
    return model.set_column(
        model.column_names.index("counts"), "counts", to_list_array(counts)
    )


def find_row_indices(model: pa.Table, subset: pa.Table) -> np.ndarray:
    """Return the index in ``model`` of each row of ``subset``, matching on corpus and term."""
    subset_keys, model_keys = (
        pc.binary_join_element_wise(table["corpus"], table["term"], " ")
        for table in (subset, model)
    )
    return pc.index_in(subset_keys, model_keys).to_numpy()


def _iter_document_runs(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the document indices and token slice for each run of non-empty documents."""
    non_empty = np.flatnonzero(lengths)
    starts = np.cumsum(lengths) - lengths
    boundaries = np.flatnonzero(np.diff(starts[non_empty] // _RUN_LENGTH)) + 1
    for doc_ids in np.split(non_empty, boundaries) if len(non_empty) else ():
        yield doc_ids, slice(
            starts[doc_ids[0]], starts[doc_ids[0]] + lengths[doc_ids].sum()
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce small batches to amortize the per-block overhead, which scales with model size."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _totals_row_index(model: pa.Table) -> int:
    return pc.index(model["term"], ALL_TERMS).as_py()


def _encode_terms(
    term_lists: pa.ChunkedArray, model: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model row indices of in-vocabulary tokens, and their count per document."""
    lists = term_lists.combine_chunks()
    term_ids = pc.index_in(lists.flatten(), model["term"].combine_chunks())
    doc_ids = pc.list_parent_indices(lists).filter(term_ids.is_valid())
    return term_ids.drop_null().to_numpy(), np.bincount(
        doc_ids.to_numpy(), minlength=len(lists)
    )


def to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    offsets = pa.array(np.arange(0, matrix.size + 1, matrix.shape[1]), pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)
