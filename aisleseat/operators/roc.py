"""Exact ROC curves and AUC. Scores are neither binned nor sampled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, zeroifnull

from aisleseat.operators.joins import join_totals
from aisleseat.operators.ordering import RangePartitions, running_totals


def roc_curve(df: DataFrame, score: Column, is_positive: Column) -> DataFrame:
    """Return one ROC point per distinct score, predicting positive when ``score >= threshold``."""
    sum_cols = {
        "point_no": "points",
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    score_counts = _count_by_score(df, score, is_positive, []).withColumn(
        "points", lit(1)
    )
    points = running_totals(score_counts, sum_cols, [desc("threshold")])
    totals = points.agg(
        F.sum("positives").alias("all_true"), F.sum("negatives").alias("all_false")
    )
    tp = col("true_positives")
    fp = col("false_positives")
    return join_totals(points, totals).select(
        "point_no",
        "threshold",
        tp,
        fp,
        try_divide(tp, "all_true").alias("tpr"),
        try_divide(fp, "all_false").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def roc_auc(
    df: DataFrame, score: Column, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC ``auc`` and the number of ``positives`` and ``negatives`` per group.

    AUC is the probability that a positive row scores higher than a negative one, with ties counted
    as 0.5. It is null if either class is missing.
    """
    ranges = RangePartitions([desc("threshold")], by)
    positives = col("positives")
    negatives = col("negatives").cast("double")
    per_range = (
        ranges.partition(_count_by_score(df, score, is_positive, by))
        .withColumn(
            "wins", negatives * (ranges.sum_within("positives") - positives / 2)
        )
        .groupBy(*ranges.key)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    return (
        per_range.withColumn(
            "wins", col("wins") + negatives * ranges.sum_before("positives")
        )
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("positives")).alias("positives"),
            zeroifnull(F.sum("negatives")).alias("negatives"),
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
    )


def _count_by_score(
    df: DataFrame, score: Column, is_positive: Column, by: Sequence[str]
) -> DataFrame:
    return df.groupBy(*by, score.alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
