"""Feature engineering queries: tokens, vocabularies, vectors, label indices and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from aisleseat.functions.arrays import (
    format_sparse_entries,
    join_as_string,
    sparse_entries,
)
from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS
from aisleseat.functions.text import (
    classifier_words,
    drop_stop_words,
    whitespace_tokens,
    word_tokens,
)
from aisleseat.jobs.sentiment import LINEAR_SENTIMENT, POST_KEY_COLUMNS, TREE_SENTIMENT
from aisleseat.operators.features import (
    DEFAULT_BUCKETS,
    TUNING_BUCKETS,
    bucket_profile,
    features_column,
    hash_words,
    index_labels,
)
from aisleseat.operators.joins import join_lookup, join_totals
from aisleseat.operators.ordering import number_rows
from aisleseat.operators.staging import materialize
from aisleseat.operators.vocabulary import (
    build_vocabulary,
    count_vectors,
    term_counts,
    vocabulary_coverage,
)
from aisleseat.plans import inputs
from aisleseat.plans.inputs import SENTIMENT_COL
from aisleseat.sources.tables import read_table, repartition_if_small


def classifier_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post and remove stop words to produce the classifier input."""
    tokens = inputs.texts(spark, data_dir).select(
        "tweet_id", word_tokens("text").alias("tokens")
    )
    return tokens.withColumn(
        "words", drop_stop_words("tokens", ENGLISH_STOP_WORDS)
    ).select(
        "tweet_id",
        size("tokens").alias("n_tokens"),
        size("words").alias("n_words"),
        join_as_string("words", " ").alias("words"),
    )


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post into the terms used as topic model input."""
    token_count = size(whitespace_tokens("text")).alias("n_pieces")
    return inputs.documents(
        inputs.texts(spark, data_dir), "tweet_id", token_count
    ).select(
        "tweet_id",
        "n_pieces",
        size("terms").alias("n_terms"),
        join_as_string("terms", " ").alias("terms"),
    )


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every term in the corpus and index the full vocabulary by frequency."""
    return build_vocabulary(inputs.documents(inputs.texts(spark, data_dir)))


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix of the corpus, with indexed documents and terms."""
    sort_cols = ["tweet_id", "text"]
    indexed_posts = number_rows(
        inputs.posts(spark, data_dir).select(*sort_cols), "doc_index", sort_cols
    )
    key_cols = ["doc_index", "tweet_id"]
    documents = materialize(inputs.documents(indexed_posts, *key_cols))
    vocabulary = build_vocabulary(documents)
    vectors = count_vectors(documents, vocabulary, key_cols)
    vocabulary_size = vocabulary.agg(count("*").alias("vocabulary_size"))
    return join_totals(vectors, vocabulary_size).select(
        *key_cols, "vocabulary_size", format_sparse_entries("entries").alias("entries")
    )


def incoming_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the archive vocabulary's coverage of incoming posts, per day and airline."""
    incoming_posts = repartition_if_small(
        read_table(spark, data_dir, "incoming_posts")
    ).dropna(subset=["text", "airline"])
    received_date = col("received_at").cast("date").alias("received_on")
    known_terms = term_counts(inputs.documents(inputs.texts(spark, data_dir)))
    documents = inputs.documents(incoming_posts, received_date, "airline")
    return vocabulary_coverage(documents, known_terms, ["received_on", "airline"])


def sentiment_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label indices used by the classifiers, with the class distribution."""
    return index_labels(inputs.posts(spark, data_dir), SENTIMENT_COL)


def labelled_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled post as a label index and hashed word counts."""
    label_index = sentiment_label_index(spark, data_dir).select(SENTIMENT_COL, "label")
    labelled_posts = join_lookup(
        inputs.labelled_texts(spark, data_dir), label_index, [SENTIMENT_COL]
    )
    hashed_features = hash_words(
        labelled_posts.withColumn("words", classifier_words("text")), [DEFAULT_BUCKETS]
    )
    entries = format_sparse_entries(sparse_entries(features_column(DEFAULT_BUCKETS)))
    return hashed_features.select("tweet_id", "label", entries.alias("entries"))


def hash_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hash collisions: distinct words and top word per bucket, at each tuning size."""
    words = inputs.texts(spark, data_dir).select(
        classifier_words("text").alias("terms")
    )
    return bucket_profile(term_counts(words), TUNING_BUCKETS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's train/test splits and cross-validation fold, including duplicate rows."""
    linear_holdout = LINEAR_SENTIMENT.holdout
    tree_holdout = TREE_SENTIMENT.holdout
    posts = inputs.posts(spark, data_dir).select(
        *POST_KEY_COLUMNS, SENTIMENT_COL, "text"
    )
    return linear_holdout.with_lots(posts).select(
        *posts.columns,
        linear_holdout.split().alias("linear_split"),
        tree_holdout.split().alias("tree_split"),
        linear_holdout.fold().alias("fold"),
    )
