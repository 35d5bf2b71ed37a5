"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aisleseat.operators.staging import SizedDataFrame, materialize_with_size

BROADCAST_CONFIG_KEY = "spark.aisleseat.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_CELL_BITS = 12
_SLICES_PER_TASK = 4
_SLOTS_PER_SLICE = 8
_MIN_SLICE_ROWS = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of data to broadcast or hold on a single node."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(lookup: SizedDataFrame) -> bool:
    return lookup.size <= get_broadcast_threshold(lookup.rows.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a skewed key to one task.

    The lookup is broadcast if its measured size is within the broadcast threshold. Otherwise this
    falls back to a salted join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedDataFrame) else materialize_with_size(lookup)
    )
    if fits_broadcast(sized_lookup):
        return df.join(broadcast(sized_lookup.rows), list(on), how)
    return salted_join(df, sized_lookup.rows, on, how)


def join_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join the aggregates in ``totals`` to ``df`` on the grouping columns ``by``.

    With no grouping columns, ``totals`` is a single row and is read as a scalar subquery.
    """
    if by:
        return join_lookup(df, totals, by)
    with_totals_df = df.withColumn("_totals", totals.select(struct("*")).scalar())
    return with_totals_df.select(*df.columns, "_totals.*")


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a predicate that matches a superset of the values of an integer column in ``df``.

    The predicate is a union of ranges that can be pushed down to Parquet statistics. Ranges are
    split at the widest gaps between values, so an outlier does not force a scan of the whole gap.
    """
    value = col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return lit(False)
    bin_id = shiftright(
        value, max((max_value - min_value).bit_length() - _CELL_BITS, 0)
    )
    bins = sorted(
        row[1:] for row in df.groupBy(bin_id).agg(F.min(value), F.max(value)).collect()
    )
    gaps = [(prev_bin[1], next_bin[0]) for prev_bin, next_bin in pairwise(bins)]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    endpoints = [min_value, *chain.from_iterable(widest_gaps), max_value]
    return reduce(
        or_, (value.between(*bounds) for bounds in zip(endpoints[::2], endpoints[1::2]))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each skewed key of ``df`` to split it into small slices.

    Keys are counted per hash bucket. The bucket count is derived from the number of shuffle
    partitions, which bounds both the count's shuffle and the data collected to the driver. The salt
    comes from the ``spread_by`` column, or else the input partition ID. ``df`` is scanned twice.
    """
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    join_keys = [col(name).cast(dict(df.dtypes)[name]) for name in on]
    bucket = pmod(xxhash64(*join_keys), _SLOTS_PER_SLICE * n_slices).alias("_slot")
    n_salts = _salt_count(dict(df.groupBy(bucket).count().collect()), n_slices)

    salt_source = xxhash64(spread_by) if spread_by else spark_partition_id()
    salted_df = df.select("*", bucket).withColumn("_salt", pmod(salt_source, n_salts))
    replicated_df = lookup.select("*", bucket).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = salted_df.drop("_slot").join(
        replicated_df.drop("_slot").hint("merge"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def _salt_count(bucket_counts: Mapping[int, int], n_slices: int) -> Column:
    """Return the salt count per ``_slot``, rounded up to a power of two to limit CASE branches."""
    slice_size = max(sum(bucket_counts.values()) / n_slices, _MIN_SLICE_ROWS)
    skewed_buckets = defaultdict(list)
    for bucket, count in sorted(bucket_counts.items()):
        if count > slice_size:
            skewed_buckets[2 ** math.ceil(math.log2(count / slice_size))].append(
                str(bucket)
            )
    cases = (
        when(expr(f"_slot IN ({', '.join(ids)})"), n_salts)
        for n_salts, ids in skewed_buckets.items()
    )
    return coalesce(*cases, lit(1))
