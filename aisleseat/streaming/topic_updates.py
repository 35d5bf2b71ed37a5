"""Incremental topic model updates from the live feed, without refitting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, greatest, lag, lit, sha2, size, unhex

from aisleseat.functions.text import topic_terms
from aisleseat.functions.times import week_start
from aisleseat.operators.joins import build_range_filter
from aisleseat.operators.staging import materialize, union_all
from aisleseat.operators.topics import (
    FOCUSED_TOPICS,
    TopicModel,
    TopicSettings,
    fit_topics,
)
from aisleseat.sources.merge_table import MergeTable, merge_by_max
from aisleseat.sources.storage import Folder
from aisleseat.streaming.base import StreamJob

_HISTORY_SCHEMA = (
    "week_start date, topic int, rank int, term string, weight double, batch_id bigint"
)
_SEEN_SCHEMA = "tweet_id bigint, digest binary"


class TopicUpdates(StreamJob):
    """Update a topic model's counts with each batch, using stepwise expectation-maximisation.

    Existing counts decay by half every ``half_life_days`` of feed time, so a new complaint can
    dominate a topic. A backlog is therefore processed one week at a time, and late posts are
    assigned to the model's current week. Posts are deduplicated by ID and text across all
    batches, and counted in the week of their first delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: TopicSettings = FOCUSED_TOPICS,
        half_life_days: float = 7.0,
    ):
        super().__init__(spark, state_dir)
        self._settings = settings
        self._half_life_days = half_life_days
        self._models = Folder(spark, f"{state_dir}/models")
        keep_latest = merge_by_max(["week_start", "topic", "rank"], "batch_id")
        self.history = MergeTable(
            spark, f"{state_dir}/history", _HISTORY_SCHEMA, keep_latest
        )
        self.seen = MergeTable(
            spark, f"{state_dir}/seen", _SEEN_SCHEMA, sorted_by="tweet_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        week = week_start(col("received_at")).alias("week_start")
        return stream.dropna(subset=["text"]).select(week, "tweet_id", "text")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        model, model_week = self.latest_model(before=batch_id)
        new_posts = self._not_yet_learned(batch, batch_id)
        self.seen.upsert(new_posts, batch_id)
        documents = materialize(
            new_posts.select(
                greatest("week_start", lit(model_week).cast("date")).alias(
                    "week_start"
                ),
                lit("feed").alias("corpus"),
                topic_terms("text").alias("terms"),
            )
        ).where(size("terms") > 0)

        snapshots = []
        for (week,) in sorted(documents.select("week_start").distinct().collect()):
            posts = documents.where(col("week_start") == week)
            if model is None:
                model = fit_topics(posts, self._settings)
            else:
                decay_factor = 0.5 ** ((week - model_week).days / self._half_life_days)
                model = model.updated(posts, decay_factor)
            model_week = week
            snapshots.append(model.top_terms().withColumn("week_start", lit(week)))
        if snapshots:
            self._models.publish(f"{batch_id:010d}-{model_week:%Y%m%d}", model.save)
            top_terms = union_all(snapshots).withColumn("batch_id", lit(batch_id))
            self.history.upsert(top_terms, batch_id)

    def result(self) -> DataFrame:
        """Return each topic's top terms as of the end of each week.

        ``is_new`` flags terms that were not among the topic's top terms in the previous snapshot.
        """
        update_no = dense_rank().over(Window.partitionBy("topic").orderBy("week_start"))
        term_window = Window.partitionBy("topic", "term").orderBy("update_no")
        is_new = lag("update_no", default=0).over(term_window) != col("update_no") - 1
        terms = (
            self.history.read()
            .withColumn("update_no", update_no)
            .withColumn("is_new", is_new)
        )
        return terms.drop("update_no", "batch_id")

    def latest_model(
        self, before: int | None = None
    ) -> tuple[TopicModel | None, date | None]:
        """Return the latest model and its week, optionally as of just before batch ``before``."""
        for name in reversed(self._models.published()):
            batch_id, week, _ = name.split("-")
            if before is None or int(batch_id) < before:
                model = TopicModel.load(self.spark, f"{self._models.path}/{name}")
                return model, date.fromisoformat(week)
        return None, None

    def _not_yet_learned(self, batch: DataFrame, batch_id: int) -> DataFrame:
        deduped = batch.groupBy("tweet_id", "text").agg(
            F.min("week_start").alias("week_start")
        )
        posts = materialize(deduped.withColumn("digest", unhex(sha2("text", 256))))
        seen = self.seen.read(batch_id).where(build_range_filter(posts, "tweet_id"))
        return materialize(posts.join(seen, ["tweet_id", "digest"], "left_anti"))
