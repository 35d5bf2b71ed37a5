"""Topic model evaluation and comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    desc,
    explode,
    lit,
    log,
    posexplode,
    row_number,
    split,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from aisleseat.operators.itemsets import count_itemsets
from aisleseat.operators.staging import materialize, run_concurrently, union_all
from aisleseat.operators.topic_passes import Corpus
from aisleseat.operators.topics import (
    FOCUSED_TOPICS,
    TopicModel,
    TopicSettings,
    fit_topics,
)

# Unrelated topics can reach roughly this similarity through generic terms found in any post.
MIN_TOPIC_SIMILARITY = 0.5


def select_topic_settings(
    train: DataFrame,
    test: DataFrame,
    topics: Sequence[int],
    iterations: Sequence[int],
    settings: TopicSettings = FOCUSED_TOPICS,
) -> DataFrame:
    """Run a grid search over ``topics`` and ``iterations``, scored by held-out ``perplexity``.

    The row with the lowest perplexity is flagged as ``chosen``. Longer fits warm-start from shorter
    ones, and all fits share one materialized copy of the documents.
    """
    corpus = Corpus(train)

    def fit_and_evaluate(n_topics: int) -> DataFrame:
        min_iterations, *remaining = sorted(iterations)
        models = [
            fit_topics(
                corpus, replace(settings, topics=n_topics, iterations=min_iterations)
            )
        ]
        for n_iterations in remaining:
            models.append(
                models[-1].refined(
                    corpus, n_iterations - models[-1].settings.iterations
                )
            )
        return union_all(
            model.perplexity(test).select(
                lit(n_topics).alias("topics"),
                lit(model.settings.iterations).alias("iterations"),
                "*",
            )
            for model in models
        )

    results = union_all(run_concurrently(fit_and_evaluate, topics))
    rank_window = Window.orderBy(asc_nulls_last("perplexity"), "topics", "iterations")
    return results.withColumn("chosen", row_number().over(rank_window) == 1)


def coherence(model: TopicModel, documents: DataFrame, n: int = 10) -> DataFrame:
    """Compute coherence per corpus and topic from the co-occurrence of its top ``n`` terms.

    ``coherence`` is their mean normalized pointwise mutual information (NPMI): 1 if they only occur
    together, 0 if they are independent and -1 if they never co-occur. ``documents`` is read twice.
    """
    top_terms = model.topic_labels(n).withColumn("leaders", split("top_terms", " "))
    itemsets = {
        "lighter": array("term"),
        "heavier": array("earlier"),
        "both": array("term", "earlier"),
    }
    pairs = materialize(
        top_terms.select("*", posexplode("leaders").alias("at", "term"))
        .withColumn("earlier", explode(F.slice("leaders", 1, col("at"))))
        .withColumns(itemsets)
    )
    candidates = pairs.select(explode(array(*itemsets)).alias("itemset"))
    supports = _itemset_document_support(documents, candidates)
    for name in itemsets:
        pairs = pairs.join(
            supports.toDF("corpus", name, f"p_{name}"), ["corpus", name], "left"
        )

    p_both = col("p_both")
    pmi = log(p_both / col("p_lighter") / col("p_heavier"))
    npmi = when(p_both < 1, pmi / -log(p_both)).when(p_both == 1, 1.0)
    by_topic = pairs.groupBy("corpus", "topic", "top_terms")
    return by_topic.agg(avg(npmi.otherwise(-1.0)).alias("coherence"))


def topic_similarities(model: TopicModel, corpus_a: str, corpus_b: str) -> DataFrame:
    """Compare each ``topic`` of ``corpus_a`` with each ``other_topic`` of ``corpus_b``.

    ``similarity`` is the Bhattacharyya coefficient of their term weights: 1 for identical topics
    and 0 for topics with no term in common. The corpora are aligned by grouping on the term.
    """
    topic_ids = range(model.settings.topics)
    sqrt_weights = transform("weights", lambda weight: sqrt(weight))
    by_term = (
        model.weight_vectors()
        .groupBy("term")
        .agg(
            F.max(when(col("corpus") == corpus_a, sqrt_weights)).alias("first"),
            F.max(when(col("corpus") == corpus_b, sqrt_weights)).alias("second"),
        )
    )
    exploded = by_term.select(posexplode("first").alias("topic", "root"), "second")
    overlaps = (
        zeroifnull(F.sum(col("root") * col("second")[other])) for other in topic_ids
    )
    by_topic = exploded.groupBy("topic").agg(array(*overlaps).alias("overlaps"))
    return by_topic.select(
        "topic", posexplode("overlaps").alias("other_topic", "similarity")
    )


def match_topics(
    model: TopicModel,
    corpus_a: str,
    corpus_b: str,
    min_similarity: float = MIN_TOPIC_SIMILARITY,
) -> DataFrame:
    """Match each topic in either corpus to the most similar topic in the other.

    ``is_shared`` is true for mutual best matches that meet ``min_similarity``. All other topics are
    specific to one corpus. The window functions process one row per pair of topics.
    """
    pairs = materialize(topic_similarities(model, corpus_a, corpus_b))
    symmetric_pairs = union_all(
        pairs.select(
            lit(corpus).alias("corpus"),
            col(topic_col).alias("topic"),
            lit(match_corpus).alias("match_corpus"),
            col(match_col).alias("match_topic"),
            "similarity",
        )
        for corpus, topic_col, match_corpus, match_col in [
            (corpus_a, "topic", corpus_b, "other_topic"),
            (corpus_b, "other_topic", corpus_a, "topic"),
        ]
    )
    is_shared = _is_closest("match_topic", "topic") & (
        col("similarity") >= min_similarity
    )
    flags = {"is_match": _is_closest("topic", "match_topic"), "is_shared": is_shared}
    labels = materialize(model.topic_labels())
    match_labels = labels.toDF("match_corpus", "match_topic", "match_terms")
    return (
        symmetric_pairs.withColumns(flags)
        .where("is_match")
        .join(labels, ["corpus", "topic"])
        .join(match_labels, ["match_corpus", "match_topic"])
        .select(
            "corpus",
            "topic",
            "top_terms",
            "match_topic",
            "match_terms",
            "similarity",
            "is_shared",
        )
    )


def _itemset_document_support(documents: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute the fraction of documents in each corpus that contain each ``itemset`` of terms."""
    baskets = documents.select("corpus", array_distinct("terms").alias("items"))
    counts = count_itemsets(
        baskets, itemsets.withColumn("anchor", col("itemset")[0]), ["corpus"]
    )
    with_totals = counts.join(documents.groupBy("corpus").count(), "corpus")
    return materialize(
        with_totals.select("corpus", "itemset", col("freq") / col("count"))
    )


def _is_closest(topic_col: str, match_col: str) -> Column:
    rank_window = Window.partitionBy("corpus", topic_col).orderBy(
        desc("similarity"), match_col
    )
    return row_number().over(rank_window) == 1
