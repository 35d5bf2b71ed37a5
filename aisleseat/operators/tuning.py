"""Hyperparameter tuning for classifiers using cross-validation.

Unlike Spark ML's ``CrossValidator``, this tokenizes and hashes only once, keeps per-fold scores,
and evaluates all candidates and folds in a single job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, get, lit, when

from aisleseat.operators.classifiers import (
    Learner,
    Logistic,
    TextClassifier,
    Tree,
    fit_classifier,
    out_of_fold_predictions,
)
from aisleseat.operators.features import TUNING_BUCKETS, Examples
from aisleseat.operators.metrics import confusion_counts, summary_metrics
from aisleseat.operators.roc import roc_auc
from aisleseat.operators.staging import DEFAULT_PARALLELISM, materialize

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def margin_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC AUC of the class 1 margin per group, as ``score``.

    Class 0 is treated as negative and all other classes as positive.
    """
    margin = get("margins", 1)
    return roc_auc(scored, margin, col("label") > 0, by).select(
        *by, col("auc").alias("score")
    )


def weighted_f1(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the F1 weighted by class support per group, as ``score``."""
    summary = summary_metrics(confusion_counts(scored, "label", "predicted", by), by)
    return summary.select(*by, col("weighted_f1").alias("score"))


@dataclass(frozen=True)
class GridSearch:
    """Candidate hyperparameters and the metric to maximize, averaged over the folds.

    ``parallelism`` is the number of concurrent fits. Higher values improve cluster utilization but
    need more memory.
    """

    candidates: tuple[Learner, ...]
    metric: Metric
    parallelism: int = DEFAULT_PARALLELISM

    @property
    def buckets(self) -> list[int]:
        """The feature sizes that the examples must be hashed to."""
        return sorted({candidate.buckets for candidate in self.candidates})

    @property
    def varied(self) -> dict[str, list]:
        """The hyperparameters that differ between candidates, with each candidate's value."""
        param_maps = [asdict(candidate) for candidate in self.candidates]
        param_values = {
            name: [params.get(name) for params in param_maps] for name in param_maps[0]
        }
        return {
            name: values
            for name, values in param_values.items()
            if len(set(values)) > 1
        }


LINEAR_SEARCH = GridSearch(
    tuple(
        Logistic(buckets, penalty)
        for buckets in TUNING_BUCKETS
        for penalty in (0.1, 0.01)
    ),
    margin_auc,
)
TREE_SEARCH = GridSearch(
    tuple(Tree(buckets) for buckets in TUNING_BUCKETS), weighted_f1
)


@dataclass(frozen=True)
class TuningResult:
    """The best classifier, refitted on all folds, and the cross-validation scores.

    ``scores`` has one row per candidate: the varied hyperparameters, ``fold_scores``,
    ``mean_score`` and ``chosen``.
    """

    classifier: TextClassifier
    scores: DataFrame


def cross_validate(examples: Examples, search: GridSearch) -> TuningResult:
    """Score every candidate on every fold and refit the best, breaking ties by candidate order."""
    predictions = out_of_fold_predictions(
        examples, search.candidates, search.parallelism
    )
    fold_metrics = search.metric(predictions, ["candidate", "fold"])
    fold_scores = (
        F.max(when(col("fold") == fold, col("score"))) for fold in range(examples.folds)
    )
    scores = materialize(
        fold_metrics.groupBy("candidate").agg(
            array(*fold_scores).alias("fold_scores"), avg("score").alias("mean_score")
        )
    )
    best_row = scores.orderBy(desc("mean_score"), "candidate").first()
    best_index = best_row.candidate if best_row else 0

    candidate = col("candidate")
    cv_results = scores.select(
        *(lit(values)[candidate].alias(name) for name, values in search.varied.items()),
        "fold_scores",
        "mean_score",
        (candidate == best_index).alias("chosen"),
    )
    return TuningResult(
        fit_classifier(examples, search.candidates[best_index]), cv_results
    )
