"""Incremental basket table built from order export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aisleseat.operators.baskets import BASKET_SCHEMA, build_baskets, merge_baskets
from aisleseat.operators.staging import materialize
from aisleseat.sources.exports import LoadResult, parse_order_files, quarantine_table
from aisleseat.sources.merge_table import MergeTable
from aisleseat.streaming.base import StreamJob


class FileBaskets(StreamJob):
    """Load order files idempotently by deduplicating each order's items and source file names.

    Source file names are stored in a separate table because an order can span any number of files.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.baskets = MergeTable(
            spark, f"{state_dir}/baskets", BASKET_SCHEMA, merge_baskets
        )
        self.origins = MergeTable(
            spark,
            f"{state_dir}/origins",
            "order_id bigint, file_name string",
            lambda df: df.distinct(),
        )
        self.quarantine = quarantine_table(spark, f"{state_dir}/quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = LoadResult(materialize(parse_order_files(batch)))
        self.quarantine.upsert(parsed.quarantined, batch_id)
        self.origins.upsert(
            parsed.accepted.select("order_id", "file_name").distinct(), batch_id
        )
        self.baskets.upsert(build_baskets(parsed.accepted), batch_id)

    def result(self) -> DataFrame:
        """Return each order's ``items`` and ``n_files``, its number of distinct source files."""
        file_counts = (
            self.origins.read().groupBy("order_id").agg(count("*").alias("n_files"))
        )
        return self.baskets.read().join(file_counts, "order_id")
