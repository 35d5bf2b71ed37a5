"""Ranks, row numbers and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from aisleseat.operators.joins import join_lookup, get_shuffle_partitions
from aisleseat.operators.staging import materialize

Order = Sequence[Column | str]

COPIES_PER_RUN = 10_000


@dataclass(frozen=True)
class RangePartitions:
    """Range partitioning by group and sort order, with each range sized for about one task.

    A cumulative sum is computed as a window sum within each range, plus an offset from a small
    aggregate over the preceding ranges.
    """

    order: Order
    within: Sequence[str] = ()

    @property
    def key(self) -> list[str]:
        """The columns that identify a range."""
        return [*self.within, "_range"]

    def partition(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` and add the partition ID as ``_range``.

        The input partition ID breaks ties, so duplicate rows can also be split across partitions.
        """
        tagged_df = df.withColumn("_range", spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            *self.within, *self.order, "_range"
        )
        return partitioned_df.withColumn("_range", spark_partition_id())

    def sum_within(self, column: str) -> Column:
        """Return the inclusive running sum within each range. Expects ``partition`` output."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def sum_before(self, column: str) -> Column:
        """Return the sum over the group's preceding ranges. Expects one row per range."""
        window = Window.partitionBy(*self.within).orderBy("_range")
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )


def top_rows(
    df: DataFrame, n: int, order: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    if not group_cols:
        df = df.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Order,
    group_cols: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add a ``bigint`` column of consecutive row numbers per group, in the given order.

    A row's number is its position within its sorted range plus the row count of the preceding
    ranges, so the data is shuffled only once. Ties get consecutive numbers in arbitrary order.
    """
    ranges = RangePartitions(order, group_cols)
    sorted_df = ranges.partition(df).sortWithinPartitions(*group_cols, *order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    range_stats = indexed_df.groupBy(*ranges.key).agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )

    join_key = struct(*ranges.key).alias("_key")
    offsets = range_stats.select(
        join_key, (ranges.sum_before("size") - col("first")).alias("_shift")
    )
    keyed_df = indexed_df.select("*", join_key)
    if group_cols:
        joined_df = join_lookup(keyed_df, offsets, ["_key"])
    else:
        # Without groups there is only one offset per partition, so it is safe to broadcast.
        joined_df = keyed_df.join(broadcast(offsets), "_key")
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift") + start).alias(output_col)
    )


def number_copies(df: DataFrame, output_col: str = "copy") -> DataFrame:
    """Add a 0-based index within each set of duplicate rows, making every row unique.

    The result is independent of partitioning. Duplicates are aggregated to counts before the
    shuffle and exploded after it; very large sets are exploded in chunks across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_count"))
    max_index = col("_count") - 1
    chunks = counts.withColumn(
        "_run", explode(sequence(lit(0), max_index, lit(COPIES_PER_RUN)))
    )
    is_skewed = col("_count") > COPIES_PER_RUN
    skewed_chunks = chunks.where(is_skewed).repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    indices = sequence("_run", least(col("_run") + COPIES_PER_RUN - 1, max_index))
    balanced_df = chunks.where(~is_skewed).unionByName(skewed_chunks)
    return balanced_df.select(*df.columns, explode(indices).alias(output_col))


def running_totals(df: DataFrame, totals: Mapping[str, str], order: Order) -> DataFrame:
    """Add cumulative sums over all rows up to and including the current row.

    ``totals`` maps each output column to the source column to sum.
    """
    ranges = RangePartitions(order)
    partitioned_df = materialize(ranges.partition(df))
    sums = partitioned_df.groupBy(*ranges.key).agg(
        *(F.sum(src).alias(name) for name, src in totals.items())
    )
    partition_offsets = sums.withColumns(
        {name: ranges.sum_before(name) for name in totals}
    )
    return partitioned_df.join(broadcast(partition_offsets), ranges.key).select(
        *df.columns,
        *(
            (col(name) + ranges.sum_within(src)).alias(name)
            for name, src in totals.items()
        ),
    )
