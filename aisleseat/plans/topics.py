"""Topic modelling queries over posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size

from aisleseat.functions.times import utc_date, week_start
from aisleseat.jobs.topic_contrast import build_contrast_documents
from aisleseat.operators.features import Holdout
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.ratings import (
    BEST,
    WORST,
    contrast_sides,
    describe_sides,
    group_ratings,
    rate_posts,
)
from aisleseat.operators.staging import materialize, write_table
from aisleseat.operators.topic_analysis import (
    coherence,
    match_topics,
    select_topic_settings,
)
from aisleseat.operators.topics import (
    BROAD_TOPICS,
    FOCUSED_TOPICS,
    TopicModel,
    fit_topics,
)
from aisleseat.plans import inputs
from aisleseat.sources.storage import resolve_output_dir


def corpus_topic_model(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Fit a single topic model on all posts and write its full topic-term table."""
    model = fit_topics(_one_corpus(inputs.texts(spark, data_dir)), BROAD_TOPICS)
    topic_terms = model.ranked_terms().select("topic", "term", "freq", "weight", "rank")
    return write_table(topic_terms, resolve_output_dir(spark, store))


def post_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post its dominant topic so that posts can be looked up by topic."""
    documents = _one_corpus(inputs.texts(spark, data_dir), "tweet_id", "negativereason")
    assignments = fit_topics(documents, FOCUSED_TOPICS).assign(documents)
    n_terms = col("known_terms").alias("n_terms")
    return assignments.select(
        "tweet_id", "negativereason", n_terms, "top_topic", "top_share"
    )


def topics_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate topic model per airline, sharing each pass over the posts across models."""
    corpus = col("airline").alias("corpus")
    documents = inputs.documents(
        inputs.texts(spark, data_dir).dropna(subset=["airline"]), corpus
    )
    post_counts = (
        inputs.posts(spark, data_dir)
        .groupBy("airline")
        .agg(count("*").alias("documents"))
    )
    topics = (
        fit_topics(documents, BROAD_TOPICS)
        .top_terms()
        .withColumnRenamed("corpus", "airline")
    )
    return topics.join(post_counts, "airline").select(
        "airline", "topic", "rank", "documents", "vocabulary_size", "term", "weight"
    )


def airline_topic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and mean rating for each airline and topic."""
    documents = _one_corpus(
        rate_posts(inputs.texts(spark, data_dir)), "airline", "rating"
    )
    model = fit_topics(documents, FOCUSED_TOPICS)
    assignments = model.assign(documents).dropna(subset=["airline", "top_topic"])
    ratings = materialize(
        group_ratings(assignments, ["airline", col("top_topic").alias("topic")])
    )
    airline_topic_pairs = (
        ratings.groupBy("airline")
        .agg(F.sum("posts").alias("airline_total"))
        .withColumn("topic", explode(lit(list(range(model.settings.topics)))))
    )
    return (
        airline_topic_pairs.join(ratings, ["airline", "topic"], "left")
        .join(model.topic_labels(), "topic")
        .fillna(0, ["posts", "rated"])
        .select(
            "airline",
            "topic",
            "airline_total",
            "posts",
            "rated",
            "avg_rating",
            "top_terms",
        )
    )


def weekly_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of posts and mean rating by dominant topic."""
    week = week_start(utc_date(col("tweet_created"))).alias("week_start")
    documents = _one_corpus(rate_posts(inputs.texts(spark, data_dir)), week, "rating")
    model = fit_topics(documents, FOCUSED_TOPICS)
    assignments = model.assign(documents).dropna(subset=["week_start", "top_topic"])
    weekly = group_ratings(assignments, ["week_start", col("top_topic").alias("topic")])
    share = col("posts") / F.sum("posts").over(Window.partitionBy("week_start"))
    return weekly.join(model.topic_labels(), "topic").select(
        "week_start", "topic", "posts", share.alias("share"), "avg_rating", "top_terms"
    )


def incoming_post_topics(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Save a topic model fitted on historical posts and score incoming posts without refitting."""
    path = resolve_output_dir(spark, store)
    fit_topics(_one_corpus(inputs.texts(spark, data_dir)), FOCUSED_TOPICS).save(path)
    model = TopicModel.load(spark, path)

    incoming_posts = inputs.distinct_incoming_texts(spark, data_dir)
    assignments = model.assign(_one_corpus(incoming_posts, "tweet_id", "text"))
    labels = model.topic_labels().select(col("topic").alias("top_topic"), "top_terms")
    n_unknown_terms = (size("terms") - col("known_terms")).alias("unknown_terms")
    return join_lookup(assignments, labels, ["top_topic"], "left").select(
        "tweet_id",
        "text",
        "known_terms",
        n_unknown_terms,
        "top_topic",
        "top_share",
        "top_terms",
    )


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of topics and iterations by perplexity on held-out posts.

    The split is keyed on post text so that duplicates of a test post cannot leak into training.
    """
    split = Holdout(train_share=0.8, key="text").split().alias("split")
    documents = materialize(_one_corpus(inputs.texts(spark, data_dir), split))
    train, test = (documents.where(col("split") == name) for name in ("train", "test"))
    return select_topic_settings(train, test, topics=(5, 10, 20), iterations=(5, 10))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each topic's coherence by how often its top terms co-occur in posts."""
    documents = materialize(_one_corpus(inputs.texts(spark, data_dir)))
    return coherence(fit_topics(documents, FOCUSED_TOPICS), documents).drop("corpus")


def contrast_topic_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topics between the best-rated and worst-rated airlines to find those they share."""
    sides = contrast_sides(inputs.posts(spark, data_dir))
    model = fit_topics(
        build_contrast_documents(inputs.texts(spark, data_dir), sides), FOCUSED_TOPICS
    )
    matches = match_topics(model, BEST, WORST).withColumnRenamed("corpus", "side")
    return describe_sides(matches, sides).select(
        "side", "airline", *matches.columns[1:]
    )


def _one_corpus(rows: DataFrame, *keep: Column | str) -> DataFrame:
    return inputs.documents(rows, lit("posts").alias("corpus"), *keep)
