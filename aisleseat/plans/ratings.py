"""Airline ratings and comparisons between the best-rated and worst-rated airlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, unix_date, when

from aisleseat.functions.ratings import recode_sentiment
from aisleseat.functions.times import utc_date, week_start
from aisleseat.operators.ordering import number_rows, top_rows
from aisleseat.operators.ratings import (
    BEST,
    WORST,
    best_and_worst,
    contrast_corpus,
    contrast_sides,
    describe_sides,
    group_ratings,
    rate_posts,
    rating_rank,
    share_profile,
)
from aisleseat.operators.staging import write_table
from aisleseat.operators.vocabulary import (
    most_frequent_terms,
    distinctive_terms,
    term_counts,
)
from aisleseat.plans import inputs
from aisleseat.plans.inputs import SENTIMENT_COL
from aisleseat.sources.storage import resolve_output_dir


def post_ratings(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rate every post and write the posts with the sentiment label replaced by the rating."""
    rated = rate_posts(inputs.posts(spark, data_dir))
    recoded_posts = rated.withColumn(SENTIMENT_COL, col("rating")).drop("rating")
    write_table(recoded_posts, resolve_output_dir(spark, store))
    return rated.select("tweet_id", "airline", SENTIMENT_COL, "rating")


def rating_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 recoded labels as a sanity check before a long run."""
    recoded = recode_sentiment(col(SENTIMENT_COL)).alias("recoded")
    labels = inputs.posts(spark, data_dir).select("tweet_id", recoded)
    preview = top_rows(labels, 20, ["tweet_id", asc_nulls_last("recoded")])
    return preview.select(col("rank").alias("row_no"), "tweet_id", "recoded")


def airline_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean post rating and flag the best and the worst."""
    ratings = group_ratings(rate_posts(inputs.posts(spark, data_dir)), ["airline"])
    rank = rating_rank(col("avg_rating"), col("airline"))
    reverse_rank = rating_rank(-col("avg_rating"), col("airline"))
    return ratings.withColumns(
        {
            "rank": rank,
            "is_best": rank.eqNullSafe(1),
            "is_worst": reverse_rank.eqNullSafe(1),
        }
    )


def weekly_best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's best-rated and worst-rated airline with its prior-week mean rating."""
    week = week_start(utc_date(col("tweet_created"))).alias("week_start")
    weekly = group_ratings(rate_posts(inputs.posts(spark, data_dir)), [week, "airline"])
    airline_window = Window.partitionBy("airline").orderBy(unix_date("week_start"))
    previous_avg = F.max("avg_rating").over(airline_window.rangeBetween(-7, -7))
    # A filter on week_start would be pushed down to the posts and parse every timestamp again.
    masked_avg = when(col("week_start").isNotNull(), col("avg_rating"))
    ratings = weekly.withColumn("previous_avg_rating", previous_avg).withColumn(
        "avg_rating", masked_avg
    )
    return best_and_worst(ratings, "airline", ["week_start"]).select(
        "week_start", "side", "airline", "rated", "avg_rating", "previous_avg_rating"
    )


def airline_complaint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airline's complaint reasons and compare their shares with the overall shares."""
    complaints = (
        inputs.posts(spark, data_dir)
        .where((col(SENTIMENT_COL) == "negative") & col("airline").isNotNull())
        .withColumn("reason", coalesce("negativereason", lit("Unstated")))
    )
    return share_profile(complaints, "airline", "reason")


def contrast_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and index the posts of the best-rated and worst-rated airlines."""
    posts = inputs.posts(spark, data_dir)
    columns = ["tweet_id", "airline", "text"]
    corpus = contrast_corpus(posts, contrast_sides(posts)).select("side", *columns)
    return number_rows(corpus, "doc_index", columns, ["side"]).select(
        "side", "doc_index", *columns
    )


def contrast_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the best-rated and the worst-rated airline, and the ten commonest terms of each."""
    posts = inputs.posts(spark, data_dir)
    sides = contrast_sides(posts)
    counts = term_counts(
        inputs.documents(contrast_corpus(posts, sides), "side"), ["side"]
    )
    return describe_sides(most_frequent_terms(counts, 10, ["side"]), sides).select(
        "side", "airline", "avg_rating", "rank", "term", "freq"
    )


def contrast_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each term by its relative frequency for the best-rated vs. the worst-rated airline."""
    posts = inputs.posts(spark, data_dir)
    documents = inputs.documents(contrast_corpus(posts, contrast_sides(posts)), "side")
    return distinctive_terms(documents, "side", BEST, WORST)
