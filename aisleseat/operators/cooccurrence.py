"""Count item co-occurrences without a support threshold and without exploding baskets into pairs.

The counts form the matrix BᵀB of the basket-item matrix B, which is computed in tiles. Items are
partitioned into a fixed number of stripes, and each basket is replicated, as one array, to every
stripe containing one of its items. The shuffle is therefore linear in the input, even if one order
contains the whole catalogue.

A tile is a bounded group of similarly sized baskets within one stripe. Tiles are pre-aggregated to
one row per item, except for one tile per stripe and size bucket. Those are deferred and merged with
the partial sums in the final stage, which has complete counts and prunes pairs that cannot qualify.
As a result, a rare, very large order is never exploded into pairs, at any input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from aisleseat.operators.components import connected_components
from aisleseat.operators.itemsets import item_counts
from aisleseat.operators.joins import join_lookup, get_shuffle_partitions
from aisleseat.operators.ordering import top_rows
from aisleseat.operators.partner_counts import count_partners, packed_sums
from aisleseat.operators.staging import (
    create_literal_df,
    materialize,
    materialize_with_size,
    union_all,
)

# A prime, so that regularly spaced ids are still distributed across all stripes.
STRIPES = 31
LINES_PER_TILE = 1_000_000
MIN_BASKETS_PER_TILE = 16
MAX_TILES_PER_TASK = 16
MAX_TILES_PER_LANE = 64

# Basket sizes within a tile differ by less than this factor.
_SIZE_STEP = 8.0
_COUNTS_SCHEMA = "item bigint, partner bigint, together bigint"
_SUMS_SCHEMA = "item bigint, n_partners int, partners binary, together binary"


def pair_counts(
    baskets: DataFrame,
    min_together: int = 1,
    top: int | None = None,
    order_col: str = "order_id",
) -> DataFrame:
    """Count the baskets with an integer ``item`` and ``partner`` ``together``, in both directions.

    If ``top`` is set, return only that many of each item's most frequent partners, with their
    ``rank``; ties go to the smaller partner. ``baskets`` is read three times, so materialize it.
    """
    stripes = array_distinct(
        transform("items", lambda item: pmod(item, STRIPES).cast("int"))
    )
    multi_item = baskets.where(size("items") > 1).withColumn(
        "items", sort_array("items")
    )
    with_size = multi_item.select(order_col, "items", size("items").alias("size"))
    bucketed = with_size.withColumn("scale", floor(log(_SIZE_STEP, "size")))
    replicated = bucketed.withColumn("stripe", explode(stripes))

    shards_by_lines = F.sum("size") / LINES_PER_TILE
    shards = ceil(least(shards_by_lines, count("*") / MIN_BASKETS_PER_TILE)).alias(
        "shards"
    )
    # Safe to collect: one row per stripe and size bucket, so a few hundred at most.
    shard_plan = replicated.groupBy("stripe", "scale").agg(shards).collect()
    *offsets, num_preagg_tiles = accumulate(
        (row.shards - 1 for row in shard_plan), initial=0
    )
    plan_df = create_literal_df(
        baskets.sparkSession,
        [(*row, offset) for row, offset in zip(shard_plan, offsets)],
        "stripe int, scale bigint, shards bigint, offset bigint",
    )
    shard = pmod(xxhash64(order_col), "shards")
    tiled = replicated.join(broadcast(plan_df), ["stripe", "scale"]).withColumn(
        "shard", shard
    )

    max_shards = max((row.shards for row in shard_plan), default=1)
    deferred_df = tiled.where(col("shard") == 0)
    preagg_df = tiled.where(col("shard") > 0)
    sums = _aggregate_tiles(
        preagg_df if num_preagg_tiles else preagg_df.limit(0), num_preagg_tiles
    )
    num_tasks = max(
        get_shuffle_partitions(baskets.sparkSession),
        num_preagg_tiles / MAX_TILES_PER_LANE,
    )
    num_lanes = STRIPES * min(max_shards, math.ceil(num_tasks / STRIPES))
    counts = _merge_pair_counts(deferred_df, sums, num_lanes, min_together, top)
    if top is None:
        return counts
    return top_rows(counts, top, [desc("together"), "partner"], ["item"])


def _aggregate_tiles(tiled: DataFrame, num_tiles: int) -> DataFrame:
    """Compute partial co-occurrence counts per tile and ``item``, encoded with ``packed_sums``."""

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        stripe = tile["stripe"][0].as_py()
        yield from map(
            packed_sums, count_partners(tile["items"].combine_chunks(), stripe, STRIPES)
        )

    num_cores = tiled.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * max(
        math.ceil(num_tiles / (MAX_TILES_PER_TASK * num_cores)), 1
    )
    tile_id = (col("offset") + col("shard")).cast("int").alias("tile")
    partitioned = tiled.select(tile_id, "stripe", "items").repartitionById(
        num_tasks, "tile"
    )
    return partitioned.groupBy("tile").applyInArrow(count_tile, _SUMS_SCHEMA)


def _merge_pair_counts(
    baskets: DataFrame,
    sums: DataFrame,
    num_lanes: int,
    min_together: int,
    top: int | None,
) -> DataFrame:
    """Merge the deferred baskets with the partial sums to produce final pair counts.

    A lane is a partition covering a subset of one stripe's items. Each lane buffers its baskets in
    memory and streams the partial sums.
    """

    def count_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch["items"].filter(batch["item"].is_null()))
            if len(buffered[-1]) < len(batch):
                break
        if buffered:
            sums = (sum_batch.drop_null() for sum_batch in chain([batch], batches))
            deferred_baskets = pa.concat_arrays(buffered)
            buffered.clear()
            lane = batch["lane"][0].as_py()
            yield from count_partners(
                deferred_baskets, lane, num_lanes, min_together, top, sums
            )

    stripe_lanes = sequence("stripe", lit(num_lanes - 1), lit(STRIPES))
    replicated = baskets.select(explode(stripe_lanes).alias("lane"), "items")
    # Arrays must be non-null: converting consecutive null arrays to Arrow takes quadratic time.
    padded = sums.withColumn("items", array().cast(replicated.schema["items"].dataType))
    combined = union_all(
        [replicated, padded.withColumn("lane", pmod("item", num_lanes).cast("int"))]
    )
    sorted_df = combined.repartitionById(num_lanes, "lane").sortWithinPartitions(
        asc_nulls_first("item")
    )
    return sorted_df.mapInArrow(count_lane, _COUNTS_SCHEMA)


def with_lift(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``confidence`` and ``lift`` of item → partner, given the baskets' ``item_counts``."""
    items = materialize_with_size(counts)
    partners = items.select(
        col("item").alias("partner"), col("freq").alias("partner_freq")
    )
    pair_freq = col("together").cast("double")
    freq_product = col("freq").cast("double") * col("partner_freq")
    return join_lookup(
        join_lookup(pairs, items, ["item"]), partners, ["partner"]
    ).select(
        *pairs.columns,
        (pair_freq / col("freq")).alias("confidence"),
        (pair_freq * col("n_baskets") / freq_product).alias("lift"),
    )


def item_families(baskets: DataFrame, min_together: int, min_lift: float) -> DataFrame:
    """Return each ``item`` with its degree (``n_links``) and its connected component, or family.

    Two items share an edge if they meet both the co-occurrence and lift thresholds. ``family_id``
    is the smallest item in the component, and ``family_size`` is its number of items.
    """
    items = item_counts(baskets)
    pairs = with_lift(pair_counts(baskets, min_together), items)
    edges = materialize(pairs.where(col("lift") >= min_lift).select("item", "partner"))

    members = connected_components(edges, "item", "partner").withColumnRenamed(
        "node", "item"
    )
    sizes = members.groupBy("component").agg(count("*").alias("size"))
    degrees = edges.groupBy("item").agg(count("*").alias("degree"))
    connected_items = join_lookup(members, sizes, ["component"]).join(degrees, "item")
    return items.join(connected_items, "item", "left").select(
        "item",
        coalesce("component", "item").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
        zeroifnull("degree").alias("n_links"),
    )
