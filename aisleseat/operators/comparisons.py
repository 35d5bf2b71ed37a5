"""Compare classifiers with each other and a majority-class baseline, and backtest them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, struct, zeroifnull

from aisleseat.operators.classifiers import Learner, fit_classifiers
from aisleseat.operators.features import Examples, class_name
from aisleseat.operators.metrics import confusion_counts, summary_metrics
from aisleseat.operators.staging import create_literal_df, union_all

MAJORITY = "majority"


def majority_class(examples: Examples) -> Column:
    """Return the majority class index as a scalar subquery, breaking ties by ascending name."""
    name = class_name(examples.classes, "label")
    class_counts = examples.rows.groupBy("label").count()
    return class_counts.agg(min_by("label", struct(-col("count"), name))).scalar()


def compare_learners(
    examples: Examples, learners: Mapping[str, Learner], group_col: str
) -> DataFrame:
    """Fit each learner on the training set and evaluate it on each group of the test set.

    Returns one row per ``model`` and group, with the majority-class baseline as an extra model.
    """
    classifiers = fit_classifiers(
        [(examples.train, learner) for learner in learners.values()]
    )
    test_df = examples.test.rows
    scored = {
        name: classifier.predict(test_df)
        for name, classifier in zip(learners, classifiers)
    }
    scored[MAJORITY] = test_df.withColumn(
        "predicted", zeroifnull(majority_class(examples.train))
    )
    predictions = union_all(
        df.select(lit(name).alias("model"), group_col, "label", "predicted")
        for name, df in scored.items()
    )
    keys = ["model", group_col]
    metrics = summary_metrics(
        confusion_counts(predictions, "label", "predicted", keys), keys
    )

    groups = (
        examples.rows.dropna(subset=[group_col])
        .groupBy(group_col)
        .agg(F.count("*").alias("posts"))
    )
    return (
        groups.withColumn("model", explode(lit(list(scored))))
        .join(metrics, keys, "left")
        .select(
            *keys,
            "posts",
            zeroifnull("n").alias("test_rows"),
            "accuracy",
            "weighted_f1",
        )
    )


def backtest(examples: Examples, learner: Learner, period_col: str) -> DataFrame:
    """Evaluate each period after the first with a model fitted only on earlier periods.

    ``period_col`` is a string column that sorts chronologically, such as a month.
    ``baseline_accuracy`` is the accuracy of always predicting the majority training class.
    """
    baselines = list(_majority_baselines(examples, period_col))
    periods = [period for period, *_ in baselines]
    train_sets = [examples.where(col(period_col) < period) for period in periods]
    classifiers = fit_classifiers([(train_set, learner) for train_set in train_sets])

    spark = examples.rows.sparkSession
    scored = [
        create_literal_df(spark, [], f"{period_col} string, label int, predicted int")
    ]
    for period, classifier in zip(periods, classifiers):
        test_df = examples.rows.where(col(period_col) == period)
        scored.append(
            classifier.predict(test_df).select(period_col, "label", "predicted")
        )
    counts = confusion_counts(union_all(scored), "label", "predicted", [period_col])
    metrics = summary_metrics(counts, [period_col]).select(
        period_col, "accuracy", "weighted_f1"
    )
    schema = f"{period_col} string, train_rows bigint, test_rows bigint, baseline_accuracy double"
    return create_literal_df(spark, baselines, schema).join(metrics, period_col)


def _majority_baselines(
    examples: Examples, period_col: str
) -> Iterator[tuple[str, int, int, float]]:
    """Yield ``(period, train_rows, test_rows, baseline_accuracy)`` for each period after the first.

    All values are derived from a single count by period and class.
    """
    counts_by_period = defaultdict(Counter)
    counts = (
        examples.rows.dropna(subset=[period_col, "label"])
        .groupBy(period_col, "label")
        .count()
    )
    for period, label, count in counts.collect():
        counts_by_period[period][examples.classes[label]] = count
    cumulative = Counter()
    for period, current in sorted(counts_by_period.items()):
        if cumulative:
            majority = min(cumulative, key=lambda name: (-cumulative[name], name))
            yield period, cumulative.total(), current.total(), current[
                majority
            ] / current.total()
        cumulative += current
