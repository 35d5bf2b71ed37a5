"""Latest version of each post, from a feed that contains duplicates and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from aisleseat.sources.merge_table import MergeTable
from aisleseat.streaming.base import StreamJob

_POSTS_SCHEMA = """
    tweet_id bigint, airline string, retweet_count int, text string, deliveries bigint,
    first_received_at timestamp_ntz, received_at timestamp_ntz
"""


class LatestPosts(StreamJob):
    """Upsert posts into a table. No state store is used, as it would duplicate every post."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.posts = MergeTable(
            spark, f"{state_dir}/posts", _POSTS_SCHEMA, _merge_deliveries
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        initial_aggregates = {
            "deliveries": lit(1),
            "first_received_at": col("received_at"),
        }
        return stream.withColumns(initial_aggregates)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.posts.upsert(_merge_deliveries(batch), batch_id)

    def result(self) -> DataFrame:
        span = (col("received_at") - col("first_received_at")).cast("long")
        return self.posts.read().select(
            "tweet_id",
            "airline",
            "retweet_count",
            "text",
            "deliveries",
            span.alias("span_seconds"),
        )


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    """Return each post's latest record, delivery count and first received time.

    Records are compared by ``received_at``, regardless of processing order. Ties are broken by
    ``retweet_count``, ``text`` and ``airline``.
    """
    merged = rows.groupBy("tweet_id").agg(
        F.max(struct("received_at", "retweet_count", "text", "airline")).alias(
            "latest"
        ),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return merged.select("tweet_id", "latest.*", "deliveries", "first_received_at")
