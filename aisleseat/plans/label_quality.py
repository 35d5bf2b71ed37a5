"""Evaluation of crowdsourced labels against expert gold labels.

The gold label is the ground truth and the crowd label is the prediction. Post text may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from aisleseat.functions.numeric import is_finite
from aisleseat.operators.metrics import (
    chance_corrected_agreement,
    class_metrics,
    confusion_counts,
    confusion_matrix,
    summary_metrics,
)
from aisleseat.operators.reports import classification_report
from aisleseat.operators.roc import roc_auc, roc_curve
from aisleseat.operators.staging import materialize
from aisleseat.plans.inputs import (
    SCOPE_COLUMNS,
    SENTIMENT_COL,
    expand_scopes,
    with_overall_row,
)
from aisleseat.sources.storage import resolve_output_dir
from aisleseat.sources.tables import read_table
from aisleseat.sources.text_files import write_report

GOLD_COL = "airline_sentiment_gold"

# Maps each labelling task to its (gold label, crowd label) columns.
TASKS = {
    "sentiment": (GOLD_COL, SENTIMENT_COL),
    "reason": ("negativereason_gold", "negativereason"),
}


def gold_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of gold and crowd sentiment labels, including zero counts."""
    posts = read_table(spark, data_dir, "airline_posts")
    return confusion_matrix(
        materialize(confusion_counts(posts, GOLD_COL, SENTIMENT_COL))
    )


def gold_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the crowd's sentiment and complaint reason labels."""
    pair_cols = [
        struct(col(gold_col).alias("truth"), col(crowd_col).alias("guess")).alias(task)
        for task, (gold_col, crowd_col) in TASKS.items()
    ]
    label_pairs = read_table(spark, data_dir, "airline_posts").unpivot(
        [], pair_cols, "task", "pair"
    )
    return class_metrics(
        confusion_counts(label_pairs, "pair.truth", "pair.guess", ["task"]), ["task"]
    )


def gold_summary_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted metrics for the crowd labels, overall and per airline."""
    posts = expand_scopes(read_table(spark, data_dir, "airline_posts"))
    summary = summary_metrics(
        confusion_counts(posts, GOLD_COL, SENTIMENT_COL, SCOPE_COLUMNS), SCOPE_COLUMNS
    )
    return with_overall_row(summary, "n")


def gold_agreement_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa overall and per airline, since class imbalance inflates accuracy."""
    posts = expand_scopes(read_table(spark, data_dir, "airline_posts"))
    return chance_corrected_agreement(
        confusion_counts(posts, GOLD_COL, SENTIMENT_COL, SCOPE_COLUMNS), SCOPE_COLUMNS
    )


def gold_classification_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write a text classification report for the crowd labels and return its lines."""
    matrix = materialize(gold_confusion_matrix(spark, data_dir))
    lines = materialize(classification_report(matrix))
    write_report(lines, resolve_output_dir(spark, store))
    return lines


def confidence_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of crowd confidence as a predictor of label correctness."""
    gold_posts = expand_scopes(_gold_posts_with_confidence(spark, data_dir))
    auc_by_scope = roc_auc(
        gold_posts, col("confidence"), col("is_right"), SCOPE_COLUMNS
    )
    return with_overall_row(auc_by_scope, "positives", "negatives")


def confidence_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of crowd confidence, to help choose a label acceptance threshold."""
    gold_posts = _gold_posts_with_confidence(spark, data_dir)
    return roc_curve(gold_posts, col("confidence"), col("is_right"))


def _gold_posts_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    confidence = col("airline_sentiment_confidence")
    return (
        read_table(spark, data_dir, "airline_posts")
        .where(
            col(GOLD_COL).isNotNull()
            & col(SENTIMENT_COL).isNotNull()
            & is_finite(confidence)
        )
        .withColumns(
            {"confidence": confidence, "is_right": col(GOLD_COL) == col(SENTIMENT_COL)}
        )
    )
