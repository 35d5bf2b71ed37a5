"""Export fitted classifiers as tables for inspection and downstream tools."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from aisleseat.functions.arrays import sparse_entries
from aisleseat.operators.classifiers import TextClassifier
from aisleseat.operators.features import (
    Examples,
    bucket_profile,
    class_name,
    features_column,
)
from aisleseat.operators.ordering import top_rows
from aisleseat.operators.staging import create_literal_df
from aisleseat.sources.storage import new_work_dir

INTERCEPT = -1

_NODE_SCHEMA = "node int, bucket int, threshold double, row_count bigint, impurity double, label int"


def coefficient_table(spark: SparkSession, classifier: TextClassifier) -> DataFrame:
    """Return a logistic model's ``coefficient`` per ``label`` and ``bucket``, for raw counts."""
    model = classifier.model
    buckets = classifier.learner.buckets
    if model is None:
        weights = [[0.0] * (buckets + 1) for _ in classifier.classes]
    else:
        class_params = zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
        weights = [
            [intercept, *coefficients] for intercept, coefficients in class_params
        ]
    weights_df = create_literal_df(
        spark, enumerate(weights), "label int, weights array<double>"
    )
    exploded_df = weights_df.select(
        "label", posexplode("weights").alias("place", "coefficient")
    )
    return exploded_df.select(
        "label", (col("place") + INTERCEPT).alias("bucket"), "coefficient"
    )


def bucket_occurrences(examples: Examples, buckets: int) -> DataFrame:
    """Count word ``occurrences`` per label and bucket. The intercept bucket counts rows instead."""
    intercept_entry = struct(
        lit(INTERCEPT).alias("position"), lit(1).cast("long").alias("count")
    )
    entries = array_append(sparse_entries(features_column(buckets)), intercept_entry)
    return (
        examples.rows.select("label", inline(entries))
        .groupBy("label", col("position").alias("bucket"))
        .agg(F.sum("count").alias("occurrences"))
    )


def top_discriminative_words(
    examples: Examples, classifier: TextClassifier, word_counts: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` most discriminative buckets per ``label``, each with its most frequent word.

    Buckets are ranked by ``pull``: the coefficient times the class's occurrences in excess of those
    expected from its share of rows. A word therefore ranks highly only if the model gives it weight
    and it is overrepresented in the class. ``word_counts`` has columns ``(term, freq)``, and
    ``top_share`` is the word's fraction of the occurrences in its bucket.
    """
    buckets = classifier.learner.buckets
    observed = col("in_class")
    n_rows = F.sum(when(col("bucket") == INTERCEPT, observed))
    class_share = n_rows.over(Window.partitionBy("label")) / n_rows.over(
        Window.partitionBy()
    )
    surplus = observed - class_share * F.sum(observed).over(
        Window.partitionBy("bucket")
    )
    bucket_scores = (
        bucket_occurrences(examples, buckets)
        .withColumnRenamed("occurrences", "in_class")
        .withColumn("surplus", surplus)
        .join(
            coefficient_table(word_counts.sparkSession, classifier), ["label", "bucket"]
        )
        .join(bucket_profile(word_counts, [buckets]), "bucket")
        .where((col("coefficient") > 0) & (col("surplus") > 0))
        .withColumn("pull", col("coefficient") * col("surplus"))
    )
    return top_rows(bucket_scores, n, [desc("pull"), "bucket"], ["label"])


def node_table(examples: Examples, classifier: TextClassifier) -> DataFrame:
    """Return one row per node of a decision tree fitted on ``examples``.

    The root is node 1. Node ``n`` routes rows whose count in ``bucket`` is at most ``threshold`` to
    node ``2n`` and the rest to ``2n + 1``. Both columns are null for leaf nodes.
    """
    spark = examples.rows.sparkSession
    if classifier.model is None:
        n_rows = examples.rows.count()
        nodes = [(1, None, None, n_rows, 0.0, 0)] if n_rows else []
    else:
        # Spark ML exposes tree node statistics only in the saved model.
        path = f"{new_work_dir(spark, 'tree')}/model"
        classifier.model.save(path)
        nodes = _walk_tree(
            {row.id: row for row in spark.read.parquet(f"{path}/data").collect()}
        )
    nodes_df = create_literal_df(spark, nodes, _NODE_SCHEMA)
    return nodes_df.withColumn(
        "prediction", class_name(classifier.classes, "label")
    ).drop("label")


def _walk_tree(
    nodes: Mapping[int, Row], node_id: int = 0, heap_index: int = 1
) -> Iterator[tuple]:
    node = nodes[node_id]
    # Recompute Gini impurity, because the saved value is -1 for leaves that no split could improve.
    impurity = 1 - sum((count / node.rawCount) ** 2 for count in node.impurityStats)
    stats = (node.rawCount, impurity, int(node.prediction))
    if node.leftChild not in nodes:
        yield heap_index, None, None, *stats
        return
    yield heap_index, node.split.featureIndex, node.split.leftCategoriesOrThreshold[
        0
    ], *stats
    yield from _walk_tree(nodes, node.leftChild, 2 * heap_index)
    yield from _walk_tree(nodes, node.rightChild, 2 * heap_index + 1)
