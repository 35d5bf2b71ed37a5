"""Train a cross-validated sentiment classifier on a CSV of labelled posts and write a report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from aisleseat.operators import reports
from aisleseat.operators.classifiers import TextClassifier
from aisleseat.operators.features import Examples, Holdout, prepare_examples
from aisleseat.operators.metrics import (
    CLASS_MEASURES,
    OVERALL_MEASURES,
    confusion_counts,
    confusion_matrix,
    measure_list,
)
from aisleseat.operators.staging import create_literal_df, materialize, union_all
from aisleseat.operators.tuning import (
    LINEAR_SEARCH,
    TREE_SEARCH,
    GridSearch,
    cross_validate,
)
from aisleseat.sources.csv_files import read_csv
from aisleseat.sources.tables import LABELLED_POSTS
from aisleseat.sources.text_files import require_new_folder, write_report

NO_CLASS = -1
# Optional columns that, along with the label and text, determine a post's split assignment.
POST_KEY_COLUMNS = ("tweet_id", "airline")


@dataclass(frozen=True)
class SentimentJob:
    """Tune a classifier on a training split and evaluate it on the held-out posts."""

    search: GridSearch
    holdout: Holdout
    label: str = "airline_sentiment"
    text: str = "text"

    def examples(self, posts: DataFrame) -> Examples:
        """Drop posts with a null text or label and prepare examples for the grid search."""
        valid_posts = posts.dropna(subset=[self.text, self.label])
        key_cols = [
            name
            for name in POST_KEY_COLUMNS
            if name in posts.columns and name != self.label
        ]
        buckets = self.search.buckets
        return prepare_examples(
            valid_posts,
            self.label,
            self.holdout,
            keep=key_cols,
            buckets=buckets,
            text=self.text,
        )

    def run(
        self,
        spark: SparkSession,
        input_csv: str,
        output_dir: str,
        multiline: bool = True,
    ) -> DataFrame:
        """Write the report to a new directory and return its metrics.

        The result has columns ``(metric, label, predicted, value)``. It contains a confusion matrix
        ``cell`` for every pair of classes, per-class and overall metrics, and the best value of
        each tuned hyperparameter. Class indices that do not apply are set to ``NO_CLASS``.
        If ``multiline`` is false, each input line is parsed as one record.
        """
        require_new_folder(spark, output_dir)
        required_cols = [self.text, self.label]
        posts = read_csv(
            spark, input_csv, LABELLED_POSTS, required_cols, multiline, lenient=True
        )
        examples = self.examples(posts)
        classifier = cross_validate(examples.train, self.search).classifier

        counts = confusion_counts(
            classifier.predict(examples.test.rows), "label", "predicted"
        )
        class_indices = lit(list(range(len(classifier.classes)))).cast("array<int>")
        matrix = materialize(confusion_matrix(counts, class_indices))
        best_params = {
            name: getattr(classifier.learner, name) for name in self.search.varied
        }
        write_report(_build_report(matrix, classifier, best_params), output_dir)
        return _build_metrics_table(matrix, best_params)


LINEAR_SENTIMENT = SentimentJob(LINEAR_SEARCH, Holdout(train_share=0.8))
TREE_SENTIMENT = SentimentJob(TREE_SEARCH, Holdout(train_share=0.7))


def _build_report(
    matrix: DataFrame, classifier: TextClassifier, best_params: dict[str, float]
) -> DataFrame:
    legend = [
        f"Class {index}: {name!r}" for index, name in enumerate(classifier.classes)
    ]
    param_lines = [f"Chosen {name}: {value}" for name, value in best_params.items()]
    return reports.concat_sections(
        reports.classification_report(matrix),
        reports.build_static_section(matrix.sparkSession, *legend, *param_lines),
    )


def _build_metrics_table(matrix: DataFrame, best_params: dict[str, float]) -> DataFrame:
    cells = matrix.select(
        lit("cell").alias("metric"),
        "label",
        col("prediction").alias("predicted"),
        col("n").cast("double").alias("value"),
    )
    # Add placeholder rows so that metrics with no test examples still appear, with a null value.
    class_placeholders = matrix.where(col("label") == col("prediction")).select(
        explode(lit(list(CLASS_MEASURES))).alias("metric"), "label"
    )
    overall = {**dict.fromkeys(OVERALL_MEASURES), **best_params}
    overall_df = create_literal_df(
        matrix.sparkSession, overall.items(), "metric string, value double"
    )
    metrics = union_all([cells, measure_list(matrix), class_placeholders, overall_df])
    grouped = metrics.fillna(NO_CLASS, ["label", "predicted"]).groupBy(
        "metric", "label", "predicted"
    )
    return grouped.agg(F.max("value").alias("value"))
