"""Input DataFrames and helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from aisleseat.functions.ratings import SENTIMENTS
from aisleseat.functions.text import topic_terms
from aisleseat.operators.baskets import build_baskets
from aisleseat.operators.ratings import drop_null_text
from aisleseat.operators.staging import create_literal_df, materialize
from aisleseat.sources.tables import read_table, repartition_if_small

SENTIMENT_COL = "airline_sentiment"
SCOPE_COLUMNS = ["scope", "airline"]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived posts with non-null text, including duplicates."""
    return drop_null_text(read_table(spark, data_dir, "airline_posts"))


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``posts``, repartitioned for parallel text processing if the input is small."""
    return repartition_if_small(posts(spark, data_dir))


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``texts`` with a non-null sentiment label. Each spelling is a separate class."""
    return texts(spark, data_dir).where(col(SENTIMENT_COL).isNotNull())


def cleanly_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``texts`` whose label exactly matches one of the three sentiments."""
    return texts(spark, data_dir).where(col(SENTIMENT_COL).isin(*SENTIMENTS))


def distinct_incoming_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming posts with non-null text, deduplicated by ``tweet_id`` and ``text``."""
    incoming_posts = drop_null_text(read_table(spark, data_dir, "incoming_posts"))
    return incoming_posts.select("tweet_id", "text").distinct()


def stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the baskets for all orders."""
    return materialize(build_baskets(read_table(spark, data_dir, "order_lines")))


def documents(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols`` and the topic ``terms`` extracted from each text."""
    return df.select(*passthrough_cols, topic_terms("text").alias("terms"))


def expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row in scope ``all`` (empty airline) and, if it has an airline, scope ``airline``."""
    scoped_df = df.withColumn("scope", explode(lit(["all", "airline"])))
    airline = when(col("scope") == "all", "").otherwise(col("airline"))
    return scoped_df.withColumn("airline", airline).where(col("airline").isNotNull())


def with_overall_row(scoped_df: DataFrame, *count_cols: str) -> DataFrame:
    """Ensure a row exists for scope ``all``, filling null ``count_cols`` with zero."""
    overall_row = create_literal_df(
        scoped_df.sparkSession, [("all", "")], "scope string, airline string"
    )
    return scoped_df.join(overall_row, SCOPE_COLUMNS, "full").fillna(
        0, list(count_cols)
    )
