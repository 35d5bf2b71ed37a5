"""Hourly counts of predicted sentiment per airline, from the live feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from aisleseat.functions.ratings import SENTIMENT_RATINGS, SENTIMENTS
from aisleseat.functions.times import format_hour
from aisleseat.operators.classifiers import TextClassifier
from aisleseat.sources.merge_table import MergeTable, merge_by_max
from aisleseat.sources.storage import Folder
from aisleseat.streaming.base import StreamJob

_KEY = ["airline", "received_hour"]
_COUNTS_SCHEMA = """
    airline string, received_hour string, posts bigint,
    n_negative bigint, n_neutral bigint, n_positive bigint
"""


class SentimentMonitor(StreamJob):
    """Score every incoming record with a single persisted classifier.

    ``train`` is called only if ``state_dir`` has no saved classifier, so a restarted stream
    uses the same model that produced the existing counts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, state_dir: str, train: Callable[[], TextClassifier]
    ):
        super().__init__(spark, state_dir)
        self._train = train
        self.counts = MergeTable(
            spark, f"{state_dir}/counts", _COUNTS_SCHEMA, merge_by_max(_KEY, "posts")
        )

    def classifier(self) -> TextClassifier:
        model_dir = Folder(self.spark, f"{self.state_dir}/models")
        if not model_dir.published():
            model_dir.publish(
                "classifier", lambda path: self._train().save(self.spark, path)
            )
        return TextClassifier.load(
            self.spark, f"{model_dir.path}/{model_dir.published()[0]}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = stream.dropna(subset=["text", "airline"]).select(
            "airline", format_hour(col("received_at")).alias("received_hour"), "text"
        )
        class_counts = (
            count_if(col("prediction") == label).alias(f"n_{label}")
            for label in SENTIMENTS
        )
        predictions = self.classifier().classify(posts)
        return predictions.groupBy(*_KEY).agg(count("*").alias("posts"), *class_counts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        total = sum(
            col(f"n_{label}") * rating for label, rating in SENTIMENT_RATINGS.items()
        )
        return self.counts.read().withColumn("predicted_rating", total / col("posts"))
