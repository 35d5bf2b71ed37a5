"""Retrain the sentiment classifier on new labels and promote it only if it scores higher."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from aisleseat.functions.ratings import SENTIMENTS
from aisleseat.jobs.post_archive import PostArchive
from aisleseat.operators.classifiers import Logistic, TextClassifier
from aisleseat.operators.features import Examples, Holdout, prepare_examples
from aisleseat.operators.metrics import confusion_counts, summary_metrics
from aisleseat.operators.staging import DEFAULT_PARALLELISM
from aisleseat.operators.tuning import (
    LINEAR_SEARCH,
    TREE_SEARCH,
    GridSearch,
    cross_validate,
    weighted_f1,
)
from aisleseat.sources.storage import Folder
from aisleseat.sources.text_files import read_settings, write_settings

_LABEL_COLUMN = "airline_sentiment"
_MODEL_NAMES = ("old", "new")
# Split by post ID so one trial's test posts never leak into a later trial's training set.
_HOLDOUT = Holdout(train_share=0.8, key="tweet_id")


class RetrainingJob:
    """Run one champion/challenger trial per version of the labelled post archive.

    A trial tunes a challenger over the linear and tree grids, ``parallelism`` candidates at a time,
    and evaluates it against the champion on a holdout set neither has seen: 20% of the posts that
    appear only in exports. Both models are saved with their scores. A trial is committed only once
    fully written, so reruns are idempotent, even after an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, parallelism: int = DEFAULT_PARALLELISM
    ):
        self.archive = PostArchive(spark, f"{path}/archive")
        self._spark = spark
        self._trials = Folder(spark, f"{path}/trials")
        candidates = LINEAR_SEARCH.candidates + TREE_SEARCH.candidates
        self._search = GridSearch(candidates, weighted_f1, parallelism)

    def run(self, build_baseline: Callable[[], TextClassifier]) -> DataFrame:
        """Run the trial for the current archive version and return both predictions per post.

        ``build_baseline`` provides the initial champion if no trial has been committed yet.
        """
        examples = self._examples()
        prefix = f"{self.archive.version():010d}"
        if not any(name.startswith(prefix) for name in self._trials.published()):
            champion = self.model_in_use() or build_baseline()
            challenger = cross_validate(examples.train, self._search).classifier
            self._trials.publish(
                prefix, partial(self._keep, examples, [champion, challenger])
            )

        champion, challenger = (
            TextClassifier.load(self._spark, self._latest(side))
            for side in _MODEL_NAMES
        )
        is_linear = isinstance(challenger.learner, Logistic)
        return _predict_with_both_models(examples.rows, [champion, challenger]).select(
            "tweet_id",
            "action",
            _LABEL_COLUMN,
            "split",
            *(col(side).alias(f"{side}_prediction") for side in _MODEL_NAMES),
            lit("linear" if is_linear else "tree").alias("family"),
            lit(challenger.learner.buckets).alias("buckets"),
            lit(challenger.learner.penalty if is_linear else None)
            .cast("double")
            .alias("penalty"),
            lit(self._winner() == "new").alias("promoted"),
        )

    def model_in_use(self) -> TextClassifier | None:
        """Load the model selected by the latest trial, or return None if there are no trials."""
        if not self._trials.published():
            return None
        return TextClassifier.load(self._spark, self._latest(self._winner()))

    def _latest(self, side: str) -> str:
        return f"{self._trials.path}/{self._trials.published()[-1]}/{side}"

    def _winner(self) -> str:
        scores = (
            read_settings(self._spark, f"{self._latest(side)}/scores")
            for side in _MODEL_NAMES
        )
        champion_f1, challenger_f1 = (score["weighted_f1"] for score in scores)
        return (
            "new" if champion_f1 is not None and challenger_f1 > champion_f1 else "old"
        )

    def _examples(self) -> Examples:
        posts = (
            self.archive.read()
            .where(col(_LABEL_COLUMN).isin(*SENTIMENTS))
            .dropna(subset=["text"])
        )
        examples = prepare_examples(
            posts,
            _LABEL_COLUMN,
            _HOLDOUT,
            keep=["tweet_id", "action"],
            buckets=self._search.buckets,
            classes=SENTIMENTS,
        )
        split = when(col("action") == "inserted", col("split")).otherwise("train")
        return replace(examples, rows=examples.rows.withColumn("split", split))

    def _keep(
        self, examples: Examples, models: list[TextClassifier], path: str
    ) -> None:
        test_predictions = _predict_with_both_models(examples.test.rows, models)
        unpivoted = test_predictions.unpivot(
            _LABEL_COLUMN, _MODEL_NAMES, "side", "guess"
        )
        counts = confusion_counts(unpivoted, _LABEL_COLUMN, "guess", ["side"])
        # Round so that floating-point summation order cannot break a tie between equal models.
        f1 = F.round("weighted_f1", 12)
        summary = summary_metrics(counts, ["side"]).select("side", struct("n", f1))
        scores = dict(summary.collect())
        for side, model in zip(_MODEL_NAMES, models):
            model.save(self._spark, f"{path}/{side}")
            score = dict(zip(["test_rows", "weighted_f1"], scores.get(side, (0, None))))
            write_settings(self._spark, score, f"{path}/{side}/scores")


def _predict_with_both_models(
    rows: DataFrame, models: list[TextClassifier]
) -> DataFrame:
    for side, model in zip(_MODEL_NAMES, models):
        rows = model.predict(rows).select(*rows.columns, col("prediction").alias(side))
    return rows
