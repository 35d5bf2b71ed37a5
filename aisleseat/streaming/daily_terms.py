"""Top terms per airline and day, computed from the live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex, when
from pyspark.sql.types import StructType

from aisleseat.functions.text import topic_terms
from aisleseat.functions.times import utc_time
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.staging import materialize
from aisleseat.operators.vocabulary import most_frequent_terms, term_counts
from aisleseat.sources.merge_table import MergeTable, merge_by_sum
from aisleseat.sources.tables import INCOMING_POSTS
from aisleseat.streaming.base import StreamJob

_DAY_KEY = ["created_on", "airline"]
_DEDUP_KEY = ["tweet_id", "airline", "tweet_created", "text"]


class DailyTopTerms(StreamJob):
    """Count terms in deduplicated posts, quarantining stale rows and invalid timestamps.

    A duplicate can arrive in any later batch, so a watermark cannot bound the deduplication
    state. Digests of processed posts are stored in a table instead, and each batch reads only
    the date range it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stale_after: timedelta = timedelta(hours=24),
        terms_per_day: int = 10,
    ):
        super().__init__(spark, state_dir)
        self._stale_after = stale_after
        self._terms_per_day = terms_per_day
        quarantine_schema = StructType(list(INCOMING_POSTS)).add("reason", "string")
        self.set_aside = MergeTable(spark, f"{state_dir}/set_aside", quarantine_schema)
        self.seen = MergeTable(
            spark, f"{state_dir}/seen", "created_on date, digest binary"
        )
        self.counts = MergeTable(
            spark,
            f"{state_dir}/term_counts",
            "created_on date, airline string, term string, freq bigint",
            merge_by_sum([*_DAY_KEY, "term"], "freq"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        created_at = col("created_at")
        reject_reason = when(created_at.isNull(), "no_valid_time").when(
            col("received_at") > created_at + lit(self._stale_after), "stale"
        )
        posts = stream.withColumn("created_at", utc_time(col("tweet_created")))
        return posts.withColumns(
            {"created_on": created_at.cast("date"), "reason": reject_reason}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.set_aside.upsert(batch.where(col("reason").isNotNull()), batch_id)
        valid_posts = batch.where(col("reason").isNull()).dropna(
            subset=["text", "airline"]
        )
        new_posts = self._not_yet_counted(valid_posts, batch_id)
        self.seen.upsert(new_posts, batch_id)
        documents = new_posts.withColumn("terms", topic_terms("text"))
        self.counts.upsert(term_counts(documents, _DAY_KEY), batch_id)

    def result(self) -> DataFrame:
        top_terms = most_frequent_terms(
            self.counts.read(), self._terms_per_day, _DAY_KEY
        )
        return top_terms.select(*_DAY_KEY, "rank", "term", "freq")

    def _not_yet_counted(self, batch: DataFrame, batch_id: int) -> DataFrame:
        digest = unhex(sha2(to_json(struct(*_DEDUP_KEY)), 256))
        posts = (
            batch.select("created_on", *_DEDUP_KEY)
            .distinct()
            .withColumn("digest", digest)
        )
        posts = materialize(posts)
        min_date, max_date = posts.agg(F.min("created_on"), F.max("created_on")).first()
        seen = self.seen.read(batch_id).where(
            col("created_on").between(min_date, max_date)
        )
        duplicates = join_lookup(seen, posts.select("digest"), ["digest"], "left_semi")
        return materialize(posts.join(duplicates, "digest", "left_anti"))
