"""Multiclass classification metrics.

``confusion_counts`` scans the data once, and the metrics are derived from its result, which has
one row per group and class pair. Classes may be names or indices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

CLASS_MEASURES = ("precision", "recall", "fpr", "f1")
WEIGHTED_MEASURES = (
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_fpr",
)
OVERALL_MEASURES = ("accuracy", *WEIGHTED_MEASURES)

# Matrix size is quadratic in the class count. A column with more labels is assumed to be free text.
MAX_MATRIX_CLASSES = 2000


def confusion_counts(
    scored_df: DataFrame, label_col: str, pred_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per true ``label`` and ``prediction``, ignoring nulls in either column."""
    valid_df = scored_df.where(col(label_col).isNotNull() & col(pred_col).isNotNull())
    pairs = valid_df.select(
        *by, col(label_col).alias("label"), col(pred_col).alias("prediction")
    )
    return pairs.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))


def confusion_matrix(counts: DataFrame, classes: Column | None = None) -> DataFrame:
    """Build a dense confusion matrix from ``counts``, filling missing cells with zero.

    ``classes`` is an array of all classes. It defaults to every observed label and prediction, so
    the cells sum to the row count; in that case ``counts`` is scanned three times.
    """
    if classes is None:
        distinct_classes = counts.select(
            explode(array("label", "prediction"))
        ).distinct()
        if distinct_classes.count() > MAX_MATRIX_CLASSES:
            raise ValueError(
                f"a confusion matrix takes at most {MAX_MATRIX_CLASSES} classes"
            )
        observed_classes = array_union(collect_set("label"), collect_set("prediction"))
        classes_df = counts.agg(observed_classes.alias("classes"))
    else:
        classes_df = counts.sparkSession.range(1, numPartitions=1).select(
            classes.alias("classes")
        )
    zero_counts = classes_df.select(
        explode("classes").alias("label"), "classes"
    ).select("label", explode("classes").alias("prediction"), lit(0).alias("n"))
    cells = counts.unionByName(zero_counts)
    return cells.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``predicted``, ``hits`` and the ``CLASS_MEASURES`` per true class.

    Precision is 0 for a class that is never predicted. The false positive rate is null when there
    is no other true class.
    """
    n = col("n")
    is_label = col("role") == 0
    is_prediction = col("role") == 1
    is_correct = col("label") == col("prediction")
    exploded_df = counts.select(
        "*", posexplode(array("label", "prediction")).alias("role", "class")
    )
    totals = exploded_df.groupBy(*by, col("class").alias("label")).agg(
        F.sum(when(is_label, n).otherwise(0)).alias("support"),
        F.sum(when(is_prediction, n).otherwise(0)).alias("predicted"),
        F.sum(when(is_label & is_correct, n).otherwise(0)).alias("hits"),
    )
    support = col("support")
    predicted = col("predicted")
    true_positives = col("hits")
    n_rows = (
        F.sum(support).over(Window.partitionBy(*by))
        if by
        else counts.agg(F.sum(n)).scalar()
    )
    return totals.where(support > 0).withColumns(
        {
            "precision": zeroifnull(try_divide(true_positives, predicted)),
            "recall": true_positives / support,
            "fpr": try_divide(predicted - true_positives, n_rows - support),
            "f1": 2 * true_positives / (support + predicted),
        }
    )


def summary_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, ``accuracy`` and support-weighted class metrics per group."""
    support = col("support")
    weighted_metrics = (
        (F.sum(col(name.removeprefix("weighted_")) * support) / F.sum(support)).alias(
            name
        )
        for name in WEIGHTED_MEASURES
    )
    return (
        class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum(support)).alias("n"),
            (F.sum("hits") / F.sum(support)).alias("accuracy"),
            *weighted_metrics,
        )
    )


def measure_list(counts: DataFrame) -> DataFrame:
    """Unpivot all metrics to ``(metric, label, value)``. Overall metrics have a null label."""
    per_class_df = class_metrics(counts).unpivot(
        "label", CLASS_MEASURES, "metric", "value"
    )
    summary_df = summary_metrics(counts).where(col("n") > 0)
    overall_df = summary_df.unpivot([], OVERALL_MEASURES, "metric", "value")
    metrics_df = per_class_df.unionByName(overall_df, allowMissingColumns=True)
    return metrics_df.select("metric", "label", "value")


def chance_corrected_agreement(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``agreement``, chance agreement (``by_chance``) and ``kappa`` per group.

    Cohen's kappa is 1 for perfect agreement and 0 for chance-level agreement given the class
    distributions. It is null when all labels and predictions are the same class.
    """
    n = F.sum("support")
    agreement = F.sum("hits") / n
    chance_agreement = F.sum(col("support").cast("double") * col("predicted")) / n / n
    return (
        class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            agreement.alias("agreement"),
            chance_agreement.alias("by_chance"),
            try_divide(agreement - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def calibration(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Bin predictions by ``probability`` and compute the observed accuracy of each bin.

    ``coverage`` is the fraction of rows accepted when the bin's lower bound is used as a
    confidence threshold, and ``covered_accuracy`` is the accuracy on those rows.
    """
    bin_id = least(floor(col("probability") * bands), lit(bands - 1))
    bin_stats = scored_df.groupBy((bin_id / bands).alias("min_probability")).agg(
        count("*").alias("posts"),
        avg("probability").alias("mean_probability"),
        count_if(col("label") == col("predicted")).alias("hits"),
    )
    cumulative_window = Window.orderBy(desc("min_probability"))
    cumulative_count = F.sum("posts").over(cumulative_window)
    return bin_stats.withColumns(
        {
            "accuracy": col("hits") / col("posts"),
            "coverage": cumulative_count / F.sum("posts").over(Window.partitionBy()),
            "covered_accuracy": F.sum("hits").over(cumulative_window)
            / cumulative_count,
        }
    ).drop("hits")
