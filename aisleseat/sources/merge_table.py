"""A keyed merge-on-read table on plain Parquet with atomic, idempotent upserts.

An upsert writes only its input rows, as a new *segment*. Reads merge the segments by key, so the
cost of a micro-batch scales with the size of the batch rather than the size of the table.

Files are never overwritten, renamed or deleted. A segment is committed by its completion marker,
so partial writes are invisible, and only one segment is live for each version, so replaying a
batch is idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from aisleseat.sources.storage import COMPLETION_MARKER, Folder

Merge = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory containing the merged changes for versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


class MergeTable:
    """A table that combines rows with the same key using ``merge``.

    ``merge`` reduces rows of the table's schema to one row per key. It must be commutative and
    associative, like sum, min, max and set union. By default all rows are kept. With ``sorted_by``,
    each segment's files are range-partitioned on that column, so a filter on it skips most of the
    data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge = lambda rows: rows,
        max_parts: int = 16,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._max_parts = max_parts
        self._sorted_by = sorted_by

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been written."""
        segments = self._live_parts()
        return segments[-1].last + 1 if segments else 0

    def read(self, before: int | None = None, narrow: Merge | None = None) -> DataFrame:
        """Return one row per key, as of the latest version or just prior to version ``before``.

        ``narrow`` is an optional filter on the key. It is applied before the merge so that
        excluded keys are never shuffled.
        """
        return self._merged(self._live_parts(before), narrow)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must have one row per key, as the given version."""
        self._write(changes, version, version)
        segments = self._live_parts()
        if len(segments) > self._max_parts:
            self._fold(self._small_tail(segments))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents with ``rows`` as of the given version."""
        self._write(rows, 0, version)

    def compact(self) -> None:
        """Compact all segments into one so that reads are a plain scan."""
        segments = self._live_parts()
        if len(segments) > 1:
            self._fold(segments)

    def superseded(self) -> list[str]:
        """Return the paths no longer needed for reads or for replaying the latest version.

        Deleting them is left to the storage owner's retention policy.
        """
        retained = self._live_parts() + self._live_parts(before=self.next_version() - 1)
        retained_names = {segment.name for segment in retained}
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names()
            if name.removesuffix(COMPLETION_MARKER) not in retained_names
        ]

    def _live_parts(self, before: int | None = None) -> list[_Segment]:
        """Return the widest committed segments that cover each version once, oldest first."""
        segments = [
            _Segment(*map(int, name.split("-")[:2]), name)
            for name in self._folder.published()
        ]
        live_segments = []
        for segment in sorted(
            segments, key=lambda segment: (-segment.last, segment.first)
        ):
            if before is None or segment.last < before:
                live_segments.insert(0, segment)
                before = segment.first
        return live_segments

    def _small_tail(self, segments: Sequence[_Segment]) -> Sequence[_Segment]:
        """Select the newest segments to compact, stopping before one larger than their total size.

        This limits write amplification, since large segments are rarely rewritten.
        """
        sizes = [self._folder.size_of(segment.name) for segment in segments]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return segments[start:]

    def _merged(
        self, segments: Sequence[_Segment], narrow: Merge | None = None
    ) -> DataFrame:
        paths = [f"{self._folder.path}/{segment.name}" for segment in segments]
        rows = self._spark.read.schema(self._schema).parquet(*paths)
        rows = narrow(rows) if narrow else rows
        return (
            self._merge(rows).select(*self._schema.names) if len(segments) > 1 else rows
        )

    def _fold(self, segments: Sequence[_Segment]) -> None:
        self._write(self._merged(segments), segments[0].first, segments[-1].last)

    def _write(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        typed_rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._sorted_by:
            typed_rows = typed_rows.sort(self._sorted_by)
        self._folder.publish(
            f"{first_version:010d}-{last_version:010d}", typed_rows.write.parquet
        )


def merge_by_sum(keys: Sequence[str], value_col: str) -> Merge:
    """Return a merge function that sums ``value_col`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def merge_by_max(keys: Sequence[str], order_col: str) -> Merge:
    """Return a merge function that keeps the row with the highest ``order_col`` per key."""
    max_row = max_by(struct("*"), order_col).alias("winner")
    return lambda rows: rows.groupBy(*keys).agg(max_row).select("winner.*")
