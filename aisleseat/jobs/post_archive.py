"""The archive of labelled posts, with one current row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, bool_or, col, lit, struct, when
from pyspark.sql.types import StructType

from aisleseat.jobs.deliveries import DeliveryLog
from aisleseat.operators.staging import materialize
from aisleseat.sources.exports import LoadResult, parse_post_files, quarantine_table
from aisleseat.sources.merge_table import MergeTable
from aisleseat.sources.tables import LABELLED_POSTS

_LINEAGE_SCHEMA = "file_id bigint, landed_at timestamp_ntz, was_archived boolean"


class PostArchive:
    """A posts table upserted from exports, with a quarantine table for rejected records.

    Each row stores lineage alongside its 15 data columns. Version precedence is based on that
    lineage, so files can be applied in any order. A delivery writes only its own posts, and
    previously applied files are not read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*LABELLED_POSTS, *StructType.fromDDL(_LINEAGE_SCHEMA)])
        self.posts = MergeTable(spark, f"{path}/posts", schema, _select_latest_versions)
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self._deliveries = DeliveryLog(spark, f"{path}/deliveries")

    def seed(self, labelled_posts: DataFrame) -> None:
        """Initialize the archive with the existing labelled posts, unless already seeded."""
        if self.posts.next_version() > 0:
            return
        lineage = {
            "file_id": lit(None).cast("bigint"),
            "landed_at": lit(None).cast("timestamp_ntz"),
            "was_archived": lit(True),
        }
        self.posts.upsert(
            _select_latest_versions(labelled_posts.withColumns(lineage)), version=0
        )

    def apply(self, files: DataFrame) -> None:
        """Upsert valid records from unprocessed exports and quarantine the rest."""
        for delivery, new_files in self._deliveries.pending(files, done=self.version()):
            load_result = LoadResult(materialize(parse_post_files(new_files)))
            self.quarantine.upsert(load_result.quarantined, delivery)
            incoming_posts = load_result.accepted.withColumn("was_archived", lit(False))
            self.posts.upsert(_select_latest_versions(incoming_posts), delivery)

    def version(self) -> int:
        """Return the number of deliveries applied."""
        return max(self.posts.next_version() - 1, 0)

    def read(self) -> DataFrame:
        """Return the current posts with their merge ``action``: kept, updated or inserted."""
        action = (
            when(col("file_id").isNull(), "kept")
            .when(col("was_archived"), "updated")
            .otherwise("inserted")
        )
        return self.posts.read().select(
            *LABELLED_POSTS.names, "file_id", action.alias("action")
        )


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``tweet_id``, preferring the latest file, then the highest label confidence.

    Seed rows have no source file, so any export takes precedence over them. The remaining sort
    keys are deterministic tie-breakers.
    """
    landed_at_desc = lit("1970-01-01").cast("timestamp_ntz") - col("landed_at")
    sort_keys = [
        landed_at_desc,
        bitwise_not("file_id"),
        -col("airline_sentiment_confidence"),
    ]
    sort_keys += [col(name) for name in ("airline_sentiment", "airline", "text")]
    version = struct(*LABELLED_POSTS.names, "file_id", "landed_at").alias("version")
    latest_version = F.min(struct(*map(_nulls_last, sort_keys), version))["version"]
    deduplicated = versions.groupBy("tweet_id").agg(
        latest_version.alias("winner"), bool_or("was_archived").alias("was_archived")
    )
    return deduplicated.select("winner.*", "was_archived")


def _nulls_last(value: Column) -> Column:
    return struct(value.isNull(), value)
