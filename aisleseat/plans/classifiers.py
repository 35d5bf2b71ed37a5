"""Training, tuning, inspection and inference queries for the text classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, zeroifnull

from aisleseat.functions.ratings import SENTIMENTS, sentiment_rating
from aisleseat.functions.text import classifier_words
from aisleseat.functions.times import format_month, utc_time
from aisleseat.jobs.retraining import RetrainingJob
from aisleseat.jobs.sentiment import (
    LINEAR_SENTIMENT,
    POST_KEY_COLUMNS,
    TREE_SENTIMENT,
    SentimentJob,
)
from aisleseat.operators.classifiers import (
    Learner,
    Logistic,
    TextClassifier,
    Tree,
    fit_classifier,
    out_of_fold_predictions,
)
from aisleseat.operators.comparisons import backtest, compare_learners
from aisleseat.operators.features import Holdout, class_name, prepare_examples
from aisleseat.operators.metrics import calibration
from aisleseat.operators.model_tables import (
    bucket_occurrences,
    coefficient_table,
    node_table,
    top_discriminative_words,
)
from aisleseat.operators.ratings import rating_rank
from aisleseat.operators.staging import DEFAULT_PARALLELISM, write_table
from aisleseat.operators.tuning import cross_validate
from aisleseat.operators.vocabulary import term_counts
from aisleseat.plans import inputs
from aisleseat.plans.inputs import SENTIMENT_COL
from aisleseat.sources.storage import resolve_output_dir
from aisleseat.sources.tables import read_table

# The solver converges to its tolerance well before this iteration limit.
CONVERGED_LOGISTIC = Logistic(iterations=500)

# Minimum predicted probability for flagging a conflicting label as suspect.
HIGH_CONFIDENCE_THRESHOLD = 0.9


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the three-class production classifier on all posts with a valid label."""
    posts = inputs.cleanly_labelled_texts(spark, data_dir)
    return fit_classifier(prepare_examples(posts, SENTIMENT_COL, classes=SENTIMENTS))


def linear_sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression prediction for each labelled post, for error analysis."""
    posts = inputs.labelled_texts(spark, data_dir)
    return _predictions(posts, SENTIMENT_COL, LINEAR_SENTIMENT.holdout, Logistic())


def tree_sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree prediction for each labelled post, for error analysis."""
    posts = inputs.labelled_texts(spark, data_dir)
    return _predictions(posts, SENTIMENT_COL, TREE_SENTIMENT.holdout, Tree())


def complaint_reason_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a complaint reason classifier and score all negative posts, with or without a reason."""
    complaints = inputs.texts(spark, data_dir).where(col(SENTIMENT_COL) == "negative")
    return _predictions(
        complaints, "negativereason", Holdout(train_share=0.8), Logistic()
    )


def linear_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's cross-validation AUC by feature size and regularization."""
    return _grid_search(inputs.posts(spark, data_dir), LINEAR_SENTIMENT, "auc")


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's cross-validation F1 score by feature size."""
    return _grid_search(inputs.posts(spark, data_dir), TREE_SENTIMENT, "f1")


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the converged logistic model. Bucket -1 is the intercept."""
    examples = prepare_examples(
        inputs.cleanly_labelled_texts(spark, data_dir), SENTIMENT_COL
    )
    classifier = fit_classifier(examples, CONVERGED_LOGISTIC)
    occurrences = bucket_occurrences(examples, CONVERGED_LOGISTIC.buckets)
    return (
        coefficient_table(spark, classifier)
        .join(occurrences, ["label", "bucket"], "left")
        .select(
            class_name(classifier.classes, "label").alias(SENTIMENT_COL),
            "bucket",
            zeroifnull("occurrences").alias("occurrences"),
            "coefficient",
        )
    )


def sentiment_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hash buckets back to words and return the 20 most discriminative per sentiment."""
    posts = inputs.cleanly_labelled_texts(spark, data_dir)
    examples = prepare_examples(posts, SENTIMENT_COL, classes=SENTIMENTS)
    counts = term_counts(posts.select(classifier_words("text").alias("terms")))
    return top_discriminative_words(
        examples, fit_classifier(examples), counts, 20
    ).select(
        class_name(examples.classes, "label").alias(SENTIMENT_COL),
        "rank",
        "top_word",
        "top_share",
        "bucket",
        "occurrences",
        "coefficient",
    )


def tree_model_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision tree on all labelled posts and return its nodes as readable splits."""
    examples = prepare_examples(inputs.labelled_texts(spark, data_dir), SENTIMENT_COL)
    return node_table(examples, fit_classifier(examples, Tree()))


def classifier_comparison_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model, tree and majority-class baseline on one test set, per airline."""
    posts = inputs.labelled_texts(spark, data_dir)
    examples = prepare_examples(
        posts, SENTIMENT_COL, LINEAR_SENTIMENT.holdout, keep=POST_KEY_COLUMNS
    )
    return compare_learners(examples, {"linear": Logistic(), "tree": Tree()}, "airline")


def classifier_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier by training on earlier months and evaluating on the next month."""
    month = format_month(utc_time(col("tweet_created")))
    posts = inputs.labelled_texts(spark, data_dir).withColumn("test_month", month)
    examples = prepare_examples(posts, SENTIMENT_COL, keep=["test_month"])
    return backtest(examples, Logistic(), "test_month")


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure probability calibration on held-out posts, to help choose a confidence threshold."""
    posts = inputs.cleanly_labelled_texts(spark, data_dir)
    holdout = Holdout(train_share=0.8, key="tweet_id")
    examples = prepare_examples(posts, SENTIMENT_COL, holdout, classes=SENTIMENTS)
    return calibration(fit_classifier(examples.train).predict(examples.test.rows))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts for expert review when a confident out-of-fold prediction contradicts the label."""
    passthrough_cols = ["tweet_id", "text", "airline_sentiment_gold"]
    predictions = _out_of_fold_sentiments(spark, data_dir, passthrough_cols)
    is_suspect = (col("prediction") != col(SENTIMENT_COL)) & (
        col("probability") >= HIGH_CONFIDENCE_THRESHOLD
    )
    return predictions.where(is_suspect).select(
        *passthrough_cols, SENTIMENT_COL, "prediction", "probability"
    )


def score_incoming_posts(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Train and save the classifier, then score all incoming posts with the saved model."""
    output_dir = resolve_output_dir(spark, store)
    train_sentiment_classifier(spark, data_dir).save(spark, f"{output_dir}/classifier")
    classifier = TextClassifier.load(spark, f"{output_dir}/classifier")
    probability_cols = (
        col("probabilities")[index].alias(f"p_{name}")
        for index, name in enumerate(classifier.classes)
    )
    predictions = classifier.classify(inputs.distinct_incoming_texts(spark, data_dir))
    output_df = predictions.select("tweet_id", "text", "prediction", *probability_cols)
    return write_table(output_df, f"{output_dir}/scored")


def sentiment_retraining_job(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Ingest the labelled exports, retrain, and promote the new model only if it scores better."""
    job = RetrainingJob(spark, resolve_output_dir(spark, store), parallelism)
    job.archive.seed(read_table(spark, data_dir, "airline_posts"))
    job.archive.apply(read_table(spark, data_dir, "post_files"))
    return job.run(partial(train_sentiment_classifier, spark, data_dir))


def predicted_airline_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airline rankings from predicted labels with those from manual labels."""
    label = col(SENTIMENT_COL)
    prediction = col("prediction")
    ratings = (
        _out_of_fold_sentiments(spark, data_dir, ["airline"])
        .where(col("airline").isNotNull())
        .groupBy("airline")
        .agg(
            count("*").alias("posts"),
            avg(sentiment_rating(label)).alias("labelled_rating"),
            avg(sentiment_rating(prediction)).alias("predicted_rating"),
            avg((label == prediction).cast("double")).alias("agreement"),
        )
    )
    return ratings.select(
        "airline",
        "posts",
        "labelled_rating",
        rating_rank(col("labelled_rating"), col("airline")).alias("labelled_rank"),
        "predicted_rating",
        rating_rank(col("predicted_rating"), col("airline")).alias("predicted_rank"),
        "agreement",
    )


def _out_of_fold_sentiments(
    spark: SparkSession, data_dir: str, keep: list[str]
) -> DataFrame:
    """Predict sentiment out of fold. Folds are keyed by ``tweet_id`` so duplicates cannot leak."""
    posts = inputs.cleanly_labelled_texts(spark, data_dir)
    holdout = Holdout(key="tweet_id")
    examples = prepare_examples(
        posts, SENTIMENT_COL, holdout, keep=keep, classes=SENTIMENTS
    )
    return out_of_fold_predictions(examples, [Logistic()])


def _predictions(
    posts: DataFrame, label: str, holdout: Holdout, learner: Learner
) -> DataFrame:
    examples = prepare_examples(posts, label, holdout, keep=POST_KEY_COLUMNS)
    predictions = fit_classifier(examples.train, learner).predict(examples.rows)
    return predictions.select("tweet_id", label, "split", "prediction", "probability")


def _grid_search(posts: DataFrame, job: SentimentJob, metric: str) -> DataFrame:
    scores = cross_validate(job.examples(posts).train, job.search).scores
    folds = range(job.holdout.folds)
    fold_score_cols = (
        col("fold_scores")[fold].alias(f"{metric}_fold_{fold}") for fold in folds
    )
    mean_score = col("mean_score").alias(f"mean_{metric}")
    return scores.select(*job.search.varied, *fold_score_cols, mean_score, "chosen")
