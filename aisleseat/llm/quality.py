"""A quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps
text, markup, lists and repeated words in any language. Each binary feature is scaled by its
log-count ratio between the two classes, and a linear model is fitted to the result with hinge loss.

The ratios are computed over all labelled documents. The weights are fitted in a single task, on a
sample of bounded size. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, compress
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if

from aisleseat.functions.draws import DEFAULT_SEED, hash_uniform
from aisleseat.llm.batches import map_texts, split_text_segments
from aisleseat.llm.columns import text_bytes
from aisleseat.llm.linear_svm import SparseRow, fit_hinge, fit_sigmoid, sigmoid
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.staging import materialize

_FOLDS = 3
_MODEL_SCHEMA = "ratios array<double>, weights array<double>, bias double, slope double, offset double"
# Maps a word to its shape: "Café42!" becomes "Aaaaa00!".
_WORD_SHAPE_TABLE = bytes.maketrans(
    f"{ascii_uppercase}{digits}{ascii_lowercase}".encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
# Fibonacci hashing: multiplying by an odd number near 2^64 / golden ratio mixes the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``slope`` and ``offset`` map its margins to probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id and ``score``, the probability of label 1. Duplicates are kept.

        A null or empty text has no n-grams, so its margin is just the bias.
        """
        return docs.select(
            id_col, map_texts(text_col, self.probability, "double").alias("score")
        )

    def keep_good(
        self, docs: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least ``min_score``, preserving all columns."""
        return docs.where(map_texts(text_col, self.probability, "double") >= min_score)

    def probability(self, text: bytes) -> float:
        margin = self.margin(ngram_buckets(text, len(self.ratios).bit_length() - 1))
        return float(sigmoid(self.slope * margin + self.offset))

    def margin(self, buckets: np.ndarray) -> float:
        indices, values = _scale_features(buckets, self.ratios)
        return float(self.weights[indices] @ values) + self.bias


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a ``QualityModel`` with ``2 ** bits`` hashed features.

    ``smoothing`` is the pseudocount per feature, split between the classes in proportion to their
    sizes. ``cost`` weights the hinge loss against the L2 penalty. ``trust`` interpolates between
    the fitted weights (1) and their mean magnitude (0), which approximates plain naive Bayes.

    The weights are fitted on a random sample of the labelled documents. Sampling stops at
    ``max_rows`` documents or once they total ``max_features`` non-zero features, at 12 bytes each.
    """

    bits: int = 18
    smoothing: float = 10.0
    cost: float = 1.0
    trust: float = 0.75
    max_rows: int = 10_000
    max_features: int = 15_000_000
    seed: int = DEFAULT_SEED
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "quality"

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on the documents whose id is labelled 0 or 1 in ``labels``.

        Null ids, other label values and ids with conflicting labels are ignored. Duplicate
        documents are counted each time. With fewer than two classes, every text gets the same
        score: the proportion of label 1, with add-one smoothing.
        """
        label = col(self.label_col).cast("double")
        labels_by_id = labels.where(label.isin(0, 1)).groupBy(
            col(self.id_col).alias("id")
        )
        consistent = labels_by_id.agg(avg(label).alias("mean")).where(
            col("mean").isin(0, 1)
        )
        texts = docs.select(
            col(self.id_col).alias("id"), text_bytes(self.text_col).alias("text")
        )
        # Join to the document ids first to keep orphaned labels out of the sample.
        matched = consistent.join(texts.select("id").distinct(), "id")
        valid_labels = materialize(
            matched.select("id", (col("mean") == 1).alias("positive"))
        )

        total, num_pos = valid_labels.agg(count("*"), count_if("positive")).first()
        if num_pos in (0, total):
            zeros = np.zeros(1 << self.bits)
            return QualityModel(
                zeros, zeros, offset=math.log((num_pos + 1) / (total - num_pos + 1))
            )

        counts = self._count(join_lookup(texts, valid_labels, ["id"]))
        candidates = valid_labels.withColumn(
            "lot", hash_uniform("id", "quality sample", self.seed)
        )
        selected = texts.join(
            broadcast(candidates.orderBy("lot").limit(self.max_rows)), "id"
        )
        sample = selected.groupBy(candidates.columns).agg(F.min("text").alias("text"))
        return self._fit_sample(sample, counts)

    def _count(self, examples: DataFrame) -> np.ndarray:
        """Compute the document frequency of each hash bucket, per class."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 1 << self.bits), np.int64)
            for batch in batches:
                for text, label in zip(batch["text"], batch["positive"].to_pylist()):
                    counts[int(label)][ngram_buckets(text.as_py(), self.bits)] += 1
            nonzero = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [nonzero, *counts[:, nonzero]], names=["bucket", "zeros", "ones"]
            )

        counts_df = examples.mapInArrow(
            count_buckets, "bucket bigint, zeros bigint, ones bigint"
        )
        buckets, *sums = (
            counts_df.groupBy("bucket").sum("zeros", "ones").toArrow().columns
        )
        counts = np.zeros((2, 1 << self.bits), np.int64)
        counts[:, buckets.to_numpy()] = [column.to_numpy() for column in sums]
        return counts

    def _fit_sample(self, sample: DataFrame, counts: np.ndarray) -> QualityModel:
        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, labels = zip(*self._within_budget(batches))
            model = self._fit_calibrated(rows, np.array(labels), counts)
            yield pa.record_batch(
                {name: [value] for name, value in vars(model).items()}
            )

        buckets = map_texts(
            "text", lambda text: ngram_buckets(text, self.bits), "array<int>"
        )
        train_df = sample.select(
            "lot", "positive", buckets.alias("buckets")
        ).repartition(1)
        (fitted,) = (
            train_df.sortWithinPartitions("lot")
            .mapInArrow(fit, _MODEL_SCHEMA)
            .collect()
        )
        return QualityModel(
            np.array(fitted.ratios), np.array(fitted.weights), *fitted[2:]
        )

    def _within_budget(
        self, sample: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, bool]]:
        remaining_budget = self.max_features
        for batch in sample:
            for buckets, label in zip(batch["buckets"], batch["positive"].to_pylist()):
                if remaining_budget > 0:
                    remaining_budget -= len(buckets)
                    yield buckets.values.to_numpy(), label

    def _fit_calibrated(
        self, rows: Sequence[np.ndarray], labels: np.ndarray, counts: np.ndarray
    ) -> QualityModel:
        """Fit the model and calibrate its probabilities on out-of-fold margins.

        Held-out rows are excluded from both the ratios and the weights to avoid leakage.
        """
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        margins = np.zeros(len(rows))
        for fold in range(_FOLDS):
            held_out, fold_counts = np.flatnonzero(folds == fold), counts.copy()
            for i in held_out:
                fold_counts[int(labels[i])][rows[i]] -= 1
            is_train = folds != fold
            model = self._fit_weights(
                list(compress(rows, is_train)), labels[is_train], fold_counts
            )
            margins[held_out] = [model.margin(rows[i]) for i in held_out]

        model = self._fit_weights(rows, labels, counts)
        slope, offset = fit_sigmoid(margins, labels)
        if slope <= 0:
            # Too few examples to cross-validate; a negative slope would invert the ranking.
            slope, offset = fit_sigmoid(
                np.array([model.margin(row) for row in rows]), labels
            )
        return replace(model, slope=slope, offset=offset)

    def _fit_weights(
        self, rows: Sequence[np.ndarray], labels: np.ndarray, counts: np.ndarray
    ) -> QualityModel:
        ratios = log_count_ratios(counts, self.smoothing)
        scaled = [_scale_features(buckets, ratios) for buckets in rows]
        weights, bias = fit_hinge(scaled, labels, len(ratios), self.cost, self.seed)
        interpolated = self.trust * weights + (1 - self.trust) * np.abs(weights).mean()
        return QualityModel(ratios, interpolated, self.trust * bias)


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 to that in class 0."""
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + smoothing / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def ngram_buckets(text: bytes, bits: int) -> np.ndarray:
    """Return the distinct hash buckets of a text's word 1- and 2-grams and shape 1- to 3-grams.

    A word that repeats the previous word gets a reserved shape.
    """
    words = _hash_words(text.lower())
    shapes = _hash_words(text.translate(_WORD_SHAPE_TABLE))
    shapes[1:][words[1:] == words[:-1]] = 0
    shapes = ~shapes
    shape_bigrams = shapes[:-1] * _HASH_MULTIPLIER + shapes[1:]
    shape_trigrams = shape_bigrams[:-1] * _HASH_MULTIPLIER + shapes[2:]
    word_bigrams = words[:-1] * _HASH_MULTIPLIER + words[1:]
    ngrams = np.concatenate(
        [words, word_bigrams, shapes, shape_bigrams, shape_trigrams]
    )
    buckets = np.sort((ngrams * _HASH_MULTIPLIER >> (64 - bits)).astype(np.int32))
    return np.concatenate([buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]]])


def _hash_words(text: bytes) -> np.ndarray:
    words = chain.from_iterable(map(bytes.split, split_text_segments(text)))
    return np.fromiter(map(zlib.crc32, words), np.uint64)


def _scale_features(buckets: np.ndarray, ratios: np.ndarray) -> SparseRow:
    """Scale features by their ratios, capping the L2 norm at 1 so long texts do not dominate."""
    values = ratios[buckets]
    return buckets, values / max(math.sqrt(values @ values), 1.0)
