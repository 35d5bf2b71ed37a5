"""Daily average rating per airline, computed from a stream of labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aisleseat.functions.times import utc_date
from aisleseat.operators.ratings import group_ratings, rate_posts
from aisleseat.sources.merge_table import MergeTable, merge_by_max
from aisleseat.streaming.base import StreamJob

_KEY = ["created_on", "airline"]
_RATINGS_SCHEMA = (
    "created_on date, airline string, posts bigint, rated bigint, avg_rating double"
)


class DailyRatings(StreamJob):
    """Aggregate ratings by UTC date and airline, including arbitrarily late posts.

    No watermark is needed because the state holds only one row per date and airline.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        # A row is emitted only when its post count grows, so the highest count is the latest.
        self.ratings = MergeTable(
            spark, f"{state_dir}/ratings", _RATINGS_SCHEMA, merge_by_max(_KEY, "posts")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = stream.withColumn("created_on", utc_date(col("tweet_created")))
        return group_ratings(rate_posts(posts.dropna(subset=["text", "airline"])), _KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Drop null dates after aggregating; an earlier filter would parse each timestamp twice.
        self.ratings.upsert(batch.dropna(subset=["created_on"]), batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()
