"""Prepare labelled text for classifier training: label indices, features and splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    min_by,
    nullifzero,
    row_number,
    struct,
    when,
    xxhash64,
)

from aisleseat.functions.arrays import sparse_entries
from aisleseat.functions.draws import (
    DEFAULT_SEED,
    assign_fold,
    hash_uniform,
    assign_split,
)
from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS
from aisleseat.functions.text import classifier_words
from aisleseat.operators.ordering import number_copies
from aisleseat.operators.staging import materialize

DEFAULT_BUCKETS = 1000
TUNING_BUCKETS = (10, 100, 1000)

# Models store parameters per class. A column with more distinct labels is assumed to be free text.
MAX_CLASSES = 10_000

_SPLIT_KEY = "_lot"


@dataclass(frozen=True)
class Holdout:
    """Settings for randomly assigning rows to train/test splits and cross-validation folds.

    Rows with the same value in the ``key`` column get the same assignment. Without a key, each row
    is assigned independently by hashing its content and its index among duplicates. In both cases
    the assignment is deterministic, regardless of row order or partitioning.
    """

    train_share: float = 1.0
    folds: int = 2
    key: str | None = None
    seed: int = DEFAULT_SEED

    def with_lots(self, rows: DataFrame) -> DataFrame:
        """Add a hash of all columns for ``split`` and ``fold`` to use, unless ``key`` is set."""
        if self.key:
            return rows
        row_hash = xxhash64(*sorted(rows.columns), _SPLIT_KEY)
        return number_copies(rows, _SPLIT_KEY).withColumn(_SPLIT_KEY, row_hash)

    def split(self) -> Column:
        return assign_split(
            hash_uniform(self.key or _SPLIT_KEY, "split", self.seed), self.train_share
        )

    def fold(self) -> Column:
        return assign_fold(
            hash_uniform(self.key or _SPLIT_KEY, "fold", self.seed), self.folds
        )


@dataclass(frozen=True)
class Examples:
    """A materialized dataset with ``label``, ``split``, ``fold`` and hashed feature columns.

    ``label`` is the index of a row's class in ``classes``, or null for an unlabelled row.
    """

    rows: DataFrame
    classes: tuple[str, ...]
    folds: int
    stop_words: tuple[str, ...]

    def where(self, condition: Column) -> Examples:
        return replace(self, rows=self.rows.where(condition))

    @property
    def train(self) -> Examples:
        return self.where(col("split") == "train")

    @property
    def test(self) -> Examples:
        return self.where(col("split") == "test")


def prepare_examples(
    posts: DataFrame,
    label: str,
    holdout: Holdout | None = None,
    *,
    keep: Sequence[str] = (),
    buckets: Sequence[int] = (DEFAULT_BUCKETS,),
    classes: Sequence[str] | None = None,
    text: str = "text",
    stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
) -> Examples:
    """Tokenize, hash and split the posts once, for reuse across model fits.

    Unless ``classes`` is given, labels are indexed over all rows so that indices are consistent
    across splits and folds. Rows with a null label go to the ``unlabelled`` split. Without a
    ``holdout``, all other rows go to the training split, in a single fold.
    """
    split, fold = lit("train"), lit(0)
    if holdout:
        input_cols = sorted({*keep, label, text})
        posts = holdout.with_lots(posts if holdout.key else posts.select(input_cols))
        split, fold = holdout.split(), holdout.fold()
    tokenized_df = posts.select(
        *keep,
        label,
        when(col(label).isNull(), "unlabelled").otherwise(split).alias("split"),
        fold.alias("fold"),
        classifier_words(text, stop_words).alias("words"),
    )
    features_df = materialize(hash_words(tokenized_df, buckets).drop("words"))
    class_names = tuple(
        _collect_class_names(features_df, label) if classes is None else classes
    )
    position = array_position(lit(list(class_names)).cast("array<string>"), col(label))
    # Give Spark ML the number of classes explicitly, since a fold may not contain all of them.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_names)}}
    indexed_df = features_df.withColumn("label", (nullifzero(position) - 1).cast("int"))
    examples_df = indexed_df.withMetadata("label", label_metadata)
    return Examples(
        examples_df, class_names, holdout.folds if holdout else 1, tuple(stop_words)
    )


def index_labels(rows: DataFrame, label: str) -> DataFrame:
    """Return one row per class with its index (``label``), row count (``posts``) and ``share``.

    Classes are indexed from 0 by descending count, then by name. The window functions run on
    aggregated data with only one row per class.
    """
    counts = (
        rows.where(col(label).isNotNull()).groupBy(label).agg(count("*").alias("posts"))
    )
    label_index = row_number().over(Window.orderBy(desc("posts"), label)) - 1
    share = col("posts") / F.sum("posts").over(Window.partitionBy())
    return counts.select(
        label, label_index.alias("label"), "posts", share.alias("share")
    )


def class_name(classes: Sequence[str], label_index: Column | str) -> Column:
    """Look up the class name for a label index."""
    return get(lit(list(classes)).cast("array<string>"), label_index)


def features_column(buckets: int) -> str:
    """Return the name of the column that ``hash_words`` adds for the given bucket count."""
    return f"features_{buckets}"


def hash_words(
    rows: DataFrame, buckets: Sequence[int], words: str = "words"
) -> DataFrame:
    """Add a sparse vector of hashed term frequencies for each size in ``buckets``."""
    for size in buckets:
        hashing_tf = HashingTF(
            numFeatures=size, inputCol=words, outputCol=features_column(size)
        )
        rows = hashing_tf.transform(rows)
    return rows


def word_buckets(counts: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Return each row once per size in ``buckets``, with the hash ``bucket`` of its ``term``.

    Uses ``HashingTF`` because Spark SQL's ``hash`` is a different MurmurHash3 variant and would
    assign different buckets.
    """
    hashed_df = hash_words(counts.withColumn("words", array("term")), buckets)
    bucket_structs = (
        struct(
            lit(size).alias("buckets"),
            sparse_entries(features_column(size))[0].position.alias("bucket"),
        )
        for size in buckets
    )
    return hashed_df.select(*counts.columns, inline(array(*bucket_structs)))


def bucket_profile(counts: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Summarize hash collisions and the most frequent word per bucket from ``(term, freq)``."""
    return (
        word_buckets(counts, buckets)
        .groupBy("buckets", "bucket")
        .agg(
            count("*").alias("distinct_words"),
            F.sum("freq").alias("occurrences"),
            min_by("term", struct(-col("freq"), "term")).alias("top_word"),
            (F.max("freq") / F.sum("freq")).alias("top_share"),
        )
    )


def _collect_class_names(rows: DataFrame, label: str) -> list[str]:
    counts = rows.where(col(label).isNotNull()).groupBy(label).count()
    names = [
        row[label] for row in counts.orderBy(desc("count"), label).take(MAX_CLASSES + 1)
    ]
    if len(names) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values; it is not a class column"
        )
    return names
