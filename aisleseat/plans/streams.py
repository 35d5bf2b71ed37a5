"""Streaming jobs, each run until it has processed all available data in its source table.

When called again with the same ``store``, a query resumes from its checkpoint and reads only the
files added since the previous run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from aisleseat.functions.arrays import join_as_string
from aisleseat.plans.classifiers import train_sentiment_classifier
from aisleseat.sources.storage import resolve_output_dir
from aisleseat.sources.tables import stream_table
from aisleseat.streaming.daily_ratings import DailyRatings
from aisleseat.streaming.daily_terms import DailyTopTerms
from aisleseat.streaming.file_baskets import FileBaskets
from aisleseat.streaming.latest_posts import LatestPosts
from aisleseat.streaming.pair_rules import PairRules
from aisleseat.streaming.sentiment_monitor import SentimentMonitor
from aisleseat.streaming.topic_updates import TopicUpdates


def stream_daily_airline_ratings(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Update each airline's daily mean rating as labelled posts arrive."""
    job = DailyRatings(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "airline_posts"))


def stream_daily_top_terms(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Track the top 10 terms per airline and day, excluding duplicate and late-arriving posts."""
    job = DailyTopTerms(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "incoming_posts"))


def stream_post_upsert(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert incoming posts, keeping the latest version of each."""
    job = LatestPosts(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "incoming_posts"))


def stream_sentiment_monitor(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Score the feed with a saved classifier and maintain hourly sentiment counts per airline."""
    train_fn = partial(train_sentiment_classifier, spark, data_dir)
    job = SentimentMonitor(spark, resolve_output_dir(spark, store), train_fn)
    return job.catch_up(stream_table(spark, data_dir, "incoming_posts"))


def stream_pair_rules(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Update association rules for product pairs as order lines arrive."""
    job = PairRules(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


def stream_order_file_baskets(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Ingest order exports as they arrive and merge their lines into a basket table."""
    job = FileBaskets(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "order_files")).select(
        "order_id",
        join_as_string("items").alias("basket"),
        size("items").alias("n_products"),
        "n_files",
    )


def stream_topic_updates(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Update a topic model from incoming posts and report each topic's new top terms by week."""
    job = TopicUpdates(spark, resolve_output_dir(spark, store))
    return job.catch_up(stream_table(spark, data_dir, "incoming_posts"))
