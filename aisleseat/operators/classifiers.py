"""Text classifiers: Spark ML models bundled with their class names and feature settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    lit,
    spark_partition_id,
    unwrap_udt,
)

from aisleseat.functions.draws import DEFAULT_SEED
from aisleseat.functions.text import classifier_words
from aisleseat.operators.features import (
    DEFAULT_BUCKETS,
    Examples,
    class_name,
    features_column,
    hash_words,
)
from aisleseat.operators.staging import (
    DEFAULT_PARALLELISM,
    cached,
    run_concurrently,
    union_all,
)
from aisleseat.sources.text_files import read_settings, write_settings

# Spark ML caches a task's training rows as one block and reads all of it on every iteration.
MAX_BYTES_PER_TASK = 192 * 2**20

_SPARSE_ROW_BYTES = 200


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression on standardised features, with an L2 penalty."""

    buckets: int = DEFAULT_BUCKETS
    penalty: float = 0.01
    iterations: int = 10

    model_type: ClassVar = LogisticRegressionModel
    min_rows_per_task: ClassVar = 14_000
    row_bytes: ClassVar = _SPARSE_ROW_BYTES

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            family="multinomial", regParam=self.penalty, maxIter=self.iterations
        )


@dataclass(frozen=True)
class Tree:
    """A decision tree that splits by Gini impurity."""

    buckets: int = DEFAULT_BUCKETS
    depth: int = 5
    bins: int = 32

    model_type: ClassVar = DecisionTreeClassificationModel
    min_rows_per_task: ClassVar = 8_000

    @property
    def row_bytes(self) -> int:
        """Estimated row size. Tree training stores an integer per bucket, including empty ones."""
        return _SPARSE_ROW_BYTES + 4 * self.buckets

    def estimator(self) -> DecisionTreeClassifier:
        return DecisionTreeClassifier(
            impurity="gini", maxDepth=self.depth, maxBins=self.bins, seed=DEFAULT_SEED
        )


Learner = Logistic | Tree

_LEARNERS = {learner.__name__: learner for learner in (Logistic, Tree)}
_SCORE_COLUMNS = ("margins", "probabilities")


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. ``model`` is None if there were no rows or fewer than two classes."""

    learner: Learner
    classes: tuple[str, ...]
    stop_words: tuple[str, ...]
    model: LogisticRegressionModel | DecisionTreeClassificationModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows that already have hashed features.

        Adds the most probable class by name (``prediction``) and by index (``predicted``), its
        ``probability``, and the per-class ``probabilities`` and raw ``margins``.
        """
        return _with_prediction(self.with_scores(df), self.classes)

    def with_scores(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Add only the ``margins`` and ``probabilities`` arrays, with ``suffix`` on their names."""
        score_cols = [name + suffix for name in _SCORE_COLUMNS]
        if self.model is None:
            uniform = lit([1 / len(self.classes) for _ in self.classes]).cast(
                "array<double>"
            )
            return df.withColumns(dict.fromkeys(score_cols, uniform))
        param_map = dict(
            zip([self.model.rawPredictionCol, self.model.probabilityCol], score_cols)
        )
        scored = self.model.transform(df, param_map)
        # Both vectors are always dense, so their values can be read directly.
        return scored.withColumns(
            {name: unwrap_udt(name)["values"] for name in score_cols}
        )

    def classify(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """Score raw text in a batch or streaming DataFrame. Adds the same columns as ``predict``."""
        tokenized = posts.withColumn(
            "_words", classifier_words(text_col, self.stop_words)
        )
        hashed = hash_words(tokenized, [self.learner.buckets], "_words")
        return self.predict(hashed).drop(
            "_words", features_column(self.learner.buckets)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory. The settings are written last."""
        if self.model is not None:
            self.model.save(f"{path}/model")
        settings = {
            "learner": type(self.learner).__name__,
            "parameters": asdict(self.learner),
            "classes": self.classes,
            "stop_words": self.stop_words,
            "has_model": self.model is not None,
        }
        write_settings(spark, settings, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        settings = read_settings(spark, f"{path}/settings")
        learner = _LEARNERS[settings["learner"]](**settings["parameters"])
        model = (
            learner.model_type.load(f"{path}/model") if settings["has_model"] else None
        )
        return cls(
            learner, tuple(settings["classes"]), tuple(settings["stop_words"]), model
        )


def fit_classifier(examples: Examples, learner: Learner = Logistic()) -> TextClassifier:
    """Fit on all of ``examples``, which must have been hashed with the learner's bucket count.

    With no rows or fewer than two classes, the classifier predicts uniform probabilities.
    """
    features_col = features_column(learner.buckets)
    model = None
    with cached(examples.rows.select("label", features_col)) as train_df:
        row_count = train_df.count()
        if len(examples.classes) > 1 and row_count > 0:
            estimator = (
                learner.estimator().setFeaturesCol(features_col).setPredictionCol("")
            )
            model = estimator.fit(_repartition_for_fit(train_df, row_count, learner))
    return TextClassifier(learner, examples.classes, examples.stop_words, model)


def fit_classifiers(
    fit_args: Sequence[tuple[Examples, Learner]], parallelism: int = DEFAULT_PARALLELISM
) -> list[TextClassifier]:
    """Fit classifiers, ``parallelism`` at a time. Each fit caches only the columns it uses."""
    return run_concurrently(lambda args: fit_classifier(*args), fit_args, parallelism)


def out_of_fold_predictions(
    examples: Examples,
    learners: Sequence[Learner],
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Score every row once per learner, using a model fitted on the other folds.

    ``candidate`` is the learner's index in ``learners``. Each fold is scanned once.
    """
    fold_filters = [col("fold") == fold for fold in range(examples.folds)]
    # Vary the fold fastest so concurrent fits use different folds and don't unpersist shared data.
    fit_args = [
        (examples.where(~held_out), learner)
        for learner in learners
        for held_out in fold_filters
    ]
    classifiers = fit_classifiers(fit_args, parallelism)
    scored = union_all(
        _score_candidates(
            examples.rows.where(held_out), classifiers[fold :: examples.folds]
        )
        for fold, held_out in enumerate(fold_filters)
    )
    return _with_prediction(scored, examples.classes)


def _repartition_for_fit(df: DataFrame, row_count: int, learner: Learner) -> DataFrame:
    """Coalesce small partitions, or repartition if any would exceed the per-task byte limit."""
    # Every training iteration is a Spark job, so the overhead of small tasks outweighs the gain.
    coalesced = df.coalesce(math.ceil(row_count / learner.min_rows_per_task))
    max_rows = math.ceil(MAX_BYTES_PER_TASK / learner.row_bytes)
    oversized = (
        coalesced.groupBy(spark_partition_id()).count().where(col("count") > max_rows)
    )
    if row_count <= max_rows or oversized.isEmpty():
        return coalesced
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores * math.ceil(row_count / (max_rows * num_cores)))


def _score_candidates(
    df: DataFrame, classifiers: Sequence[TextClassifier]
) -> DataFrame:
    candidates = list(range(len(classifiers)))
    scored = df
    for candidate, classifier in enumerate(classifiers):
        scored = classifier.with_scores(scored, f"_{candidate}")
    score_arrays = (
        array(*(f"{name}_{i}" for i in candidates)).alias(name)
        for name in _SCORE_COLUMNS
    )
    return (
        scored.select(*df.columns, *score_arrays)
        .withColumn("candidate", explode(lit(candidates)))
        .withColumns({name: col(name)[col("candidate")] for name in _SCORE_COLUMNS})
    )


def _with_prediction(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    max_prob = array_max("probabilities")
    index = (array_position("probabilities", max_prob) - 1).cast("int")
    return scored.withColumns(
        {
            "predicted": index,
            "prediction": class_name(classes, index),
            "probability": max_prob,
        }
    )
