"""Track the export files a store has ingested, so each is parsed and applied only once."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aisleseat.operators.joins import join_lookup, build_range_filter
from aisleseat.sources.merge_table import MergeTable


class DeliveryError(ValueError):
    """Raised when the input files are inconsistent with the delivery log."""


class DeliveryLog:
    """Write-ahead log of the files in each delivery. Deliveries are numbered from 1.

    An interrupted delivery resumes with exactly the same files, even if more have landed since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, "file_id bigint, delivery bigint")

    def pending(
        self, files: DataFrame, done: int, expected: int | None = None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the number and files of each delivery after ``done``.

        Unseen files are logged as a new delivery. ``expected`` is the delivery number the caller
        expects the latest of ``files`` to belong to.
        """
        file_ids = files.select("file_id")
        latest = max(self._table.next_version() - 1, 0)
        new_file_ids = file_ids.join(self._table.read(), "file_id", "left_anti")
        has_new_files = not new_file_ids.isEmpty()
        if expected is not None and has_new_files and expected <= latest:
            raise DeliveryError(f"delivery {expected} was applied with other files")
        if expected is not None and not 1 <= expected <= latest + has_new_files:
            raise DeliveryError(
                f"delivery {expected} does not follow those in the store"
            )
        if has_new_files:
            latest += 1
            self._table.upsert(new_file_ids.withColumn("delivery", lit(latest)), latest)

        for delivery in range(done + 1, latest + 1):
            logged_ids = (
                self._table.read().where(col("delivery") == delivery).select("file_id")
            )
            if not logged_ids.join(file_ids, "file_id", "left_anti").isEmpty():
                raise DeliveryError(
                    f"files of the interrupted delivery {delivery} are missing"
                )
            files_in_range = files.where(build_range_filter(logged_ids, "file_id"))
            yield delivery, join_lookup(
                files_in_range, logged_ids, ["file_id"], "left_semi"
            )
