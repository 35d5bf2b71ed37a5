"""Compare the topics of the best-rated and worst-rated airlines in a CSV of labelled posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aisleseat.functions.text import topic_terms
from aisleseat.operators.ratings import (
    ContrastSide,
    contrast_corpus,
    contrast_sides,
    describe_sides,
    drop_null_text,
)
from aisleseat.operators.reports import topic_report
from aisleseat.operators.staging import materialize
from aisleseat.operators.topics import BROAD_TOPICS, TopicSettings, fit_topics
from aisleseat.sources.csv_files import read_csv
from aisleseat.sources.tables import LABELLED_POSTS
from aisleseat.sources.text_files import require_new_folder, write_report


def build_contrast_documents(
    posts: DataFrame, sides: Sequence[ContrastSide]
) -> DataFrame:
    """Tokenize posts for topic modelling, with one corpus per side of the contrast."""
    corpus = contrast_corpus(posts, sides)
    return corpus.select(
        col("side").alias("corpus"), topic_terms("text").alias("terms")
    )


def run_topic_contrast(
    spark: SparkSession,
    input_csv: str,
    output_dir: str,
    settings: TopicSettings = BROAD_TOPICS,
    terms_per_topic: int = 10,
    multiline: bool = True,
) -> DataFrame:
    """Write the report to a new directory and return one row per side, topic and top term.

    Each side has its own vocabulary and its own model. If ``multiline`` is false, each input line
    is parsed as one record.
    """
    require_new_folder(spark, output_dir)
    raw_posts = read_csv(
        spark, input_csv, LABELLED_POSTS, LABELLED_POSTS.names, multiline
    )
    posts = materialize(
        drop_null_text(raw_posts).select("airline", "airline_sentiment", "text")
    )
    sides = contrast_sides(posts)
    model = fit_topics(build_contrast_documents(posts, sides), settings)
    topics = materialize(
        model.top_terms(terms_per_topic).withColumnRenamed("corpus", "side")
    )
    write_report(topic_report(topics, sides), output_dir)
    return describe_sides(topics, sides).select(
        "side",
        "airline",
        "avg_rating",
        "vocabulary_size",
        "topic",
        "rank",
        "term",
        "weight",
    )
