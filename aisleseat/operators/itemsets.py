"""Exact frequent itemset mining with the two-pass Partition algorithm (Savasere et al., 1995).

Baskets are hash-partitioned into shards of bounded size, and each shard is mined at the same
relative support. A globally frequent itemset must be locally frequent in at least one shard. If
every shard reports an itemset, its local counts are summed; the few remaining candidates are
recounted with a join against all baskets.

No step is sensitive to item skew. By contrast, Spark ML's ``FPGrowth`` holds all baskets containing
an item in one task's memory, runs at most one task per frequent item, and mines one group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from aisleseat.operators.baskets import match_baskets
from aisleseat.operators.joins import join_totals, get_shuffle_partitions
from aisleseat.operators.ordering import top_rows
from aisleseat.operators.shard_mining import ShardMiner
from aisleseat.operators.staging import materialize

MIN_SUPPORT = 0.005

# Smaller shards produce many false-positive candidates; larger ones cause task memory pressure.
# A shard exceeds the target item count only if it would otherwise have too few baskets.
MIN_BASKETS_PER_SHARD = 20_000
TARGET_ITEMS_PER_SHARD = 1_000_000
MAX_ITEMS_PER_SHARD = 4_000_000


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_count: int = 1,
    by: Sequence[str] = (),
    id_col: str = "order_id",
) -> DataFrame:
    """Find all itemsets that meet both ``min_support`` (a fraction of baskets) and ``min_count``.

    Each group is mined independently. The ``by`` columns must be non-null, and ``id_col``
    identifies a basket within its group. Empty baskets count towards the total. ``baskets`` is
    scanned up to three times, so consider materializing it first.

    The result contains the sorted ``itemset``, its ``freq``, the group's ``n_baskets``, the
    ``support`` and an ``anchor``: one of the itemset's rarer items, used by ``match_baskets``.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    candidates = materialize(
        _mine_candidates(baskets, ShardMiner(min_support, min_count), by, id_col)
    )
    uncounted_df = candidates.where(col("freq").isNull())
    if not uncounted_df.isEmpty():
        recounted_df = uncounted_df.drop("freq").join(
            count_itemsets(baskets, uncounted_df, by), [*by, "itemset"]
        )
        candidates = materialize(
            candidates.dropna(subset=["freq"]).unionByName(recounted_df)
        )

    support = col("freq") / col("n_baskets")
    return candidates.where(
        (support >= min_support) & (col("freq") >= min_count)
    ).select(*by, "itemset", "freq", "n_baskets", support.alias("support"), "anchor")


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with its basket count (``freq``) and the total (``n_baskets``)."""
    # Append a null sentinel to every basket to get the total basket count in the same pass.
    exploded_df = baskets.select(
        explode(array_append("items", lit(None))).alias("item")
    )
    counts = materialize(exploded_df.groupBy("item").agg(count("*").alias("freq")))
    total_df = counts.where(col("item").isNull()).select(col("freq").alias("n_baskets"))
    return join_totals(counts.where(col("item").isNotNull()), total_df)


def count_itemsets(
    baskets: DataFrame,
    itemsets: DataFrame,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute the ``freq`` of the given itemsets per basket group, omitting those with no match."""
    distinct_itemsets = itemsets.groupBy("itemset").agg(F.min("anchor").alias("anchor"))
    freq = count("*") if weight is None else F.sum(weight)
    matched_df = match_baskets(baskets, distinct_itemsets, "itemset")
    return matched_df.groupBy(*by, "itemset").agg(freq.alias("freq"))


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent itemsets, including single items, with their ``rank``."""
    return top_rows(itemsets, n, [desc("freq"), "itemset"])


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode multi-item itemsets to one row per item (``left_out``), with the others in ``rest``."""
    exploded_df = itemsets.where(size("itemset") > 1).withColumn(
        "left_out", explode("itemset")
    )
    return exploded_df.withColumn("rest", array_remove("itemset", col("left_out")))


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    subsets = leave_one_out(itemsets).select(col("rest").alias("itemset"))
    return itemsets.join(subsets.distinct(), "itemset", "left_anti")


def _mine_candidates(
    baskets: DataFrame, miner: ShardMiner, by: Sequence[str], id_col: str
) -> DataFrame:
    """Find itemsets frequent in at least one shard. ``freq`` is null unless frequent in all."""
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    n_items = F.sum(size("items") + 1)
    target_shards = greatest(ceil(n_items / TARGET_ITEMS_PER_SHARD), lit(parallelism))
    capped_shards = least(floor(count("*") / MIN_BASKETS_PER_SHARD), target_shards)
    min_shards = ceil(n_items / MAX_ITEMS_PER_SHARD)
    group_sizes = baskets.groupBy(*by).agg(
        count("*").alias("n_baskets"),
        greatest(capped_shards, min_shards).alias("shards"),
    )
    group_cols = [*by, "n_baskets", "shards"]
    # Use consecutive shard IDs within a group so that its shards go to different tasks.
    first_shard = pmod(xxhash64(lit(0), *by), 2**30)
    shard = (first_shard + pmod(xxhash64(id_col), "shards")).cast("int").alias("shard")
    sharded_df = join_totals(baskets, group_sizes, by).select(
        *group_cols, shard, "items"
    )

    def mine_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from miner.mine(batches, keep=group_cols).to_batches()

    items_type = sharded_df.schema["items"].dataType
    schema = sharded_df.select(*group_cols).schema.toNullable()
    schema = schema.add("itemset", items_type.toNullable()).add(
        "anchor", items_type.elementType
    )
    local_itemsets = (
        sharded_df.repartitionById(
            get_shuffle_partitions(baskets.sparkSession), "shard"
        )
        .groupBy("shard", *by)
        .applyInArrow(mine_shard, schema.add("count", "long"))
    )
    in_all_shards = count("*") == col("shards")
    return local_itemsets.groupBy(*group_cols, "itemset").agg(
        when(in_all_shards, F.sum("count")).alias("freq"),
        F.min("anchor").alias("anchor"),
    )
