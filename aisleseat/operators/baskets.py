"""Build, merge and match baskets. A basket is a row holding the distinct ``items`` of one order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
)

from aisleseat.functions.arrays import contains_all, collect_union
from aisleseat.operators.joins import fits_broadcast, join_lookup, build_range_filter
from aisleseat.operators.staging import materialize, materialize_with_size
from aisleseat.sources.merge_table import MergeTable

BASKET_SCHEMA = "order_id bigint, items array<bigint>"


def collect_basket_items(item: Column | str) -> Column:
    """Aggregate a group's distinct non-null items into an array in ascending order.

    Items are deduplicated before the shuffle, so even a skewed order holding a third of all lines
    is bounded by the number of distinct products.
    """
    return sort_array(collect_set(item))


def build_baskets(
    lines: DataFrame, order_col: str = "order_id", item: str = "product_id"
) -> DataFrame:
    """Build one basket per non-null order. An order with only null items gets an empty basket."""
    return (
        lines.dropna(subset=[order_col])
        .groupBy(order_col)
        .agg(collect_basket_items(item).alias("items"))
    )


def merge_baskets(baskets: DataFrame) -> DataFrame:
    """Merge each order's partial baskets into one. Assumes only a few per order."""
    return baskets.groupBy("order_id").agg(collect_union("items").alias("items"))


def basket_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the basket table, sorted by order id so each batch reads only nearby key ranges."""
    return MergeTable(spark, path, BASKET_SCHEMA, merge_baskets, sorted_by="order_id")


def basket_changes(table: MergeTable, lines: DataFrame, version: int) -> DataFrame:
    """Return the baskets that new lines insert or update, relative to the table before ``version``.

    ``items`` is the full updated basket. ``old_items`` is its previous value, or null if it is new.
    """
    incoming = materialize(build_baskets(lines))
    orders = materialize_with_size(incoming.select("order_id"))
    range_filter = build_range_filter(orders.rows, "order_id")

    def filter_affected(df: DataFrame) -> DataFrame:
        return join_lookup(df.where(range_filter), orders, ["order_id"], "left_semi")

    existing = table.read(before=version, narrow=filter_affected).withColumnRenamed(
        "items", "old_items"
    )
    merged_items = sort_array(array_union("items", coalesce("old_items", "items")))
    changes = incoming.join(existing, "order_id", "left").withColumn(
        "items", merged_items
    )
    return materialize(changes.where(~col("items").eqNullSafe(col("old_items"))))


def match_baskets(
    baskets: DataFrame, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each basket to the ``patterns`` whose ``pattern_col`` array is a subset of its items.

    Each pattern designates one of its items as ``anchor``, the join key, so it is tested only
    against baskets containing that item. Rarer anchors mean fewer comparisons.
    """
    exploded = baskets.withColumn("anchor", explode("items"))
    lookup = materialize_with_size(patterns)
    if not fits_broadcast(lookup):
        # The join shuffles each basket once per item, so drop non-anchor items first.
        anchors = lookup.rows.select("anchor").distinct()
        exploded = join_lookup(exploded, anchors, ["anchor"], "left_semi")
    return join_lookup(exploded, lookup, ["anchor"]).where(
        contains_all("items", pattern_col)
    )
