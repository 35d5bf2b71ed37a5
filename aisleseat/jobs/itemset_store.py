"""Incrementally maintain stored baskets and their frequent itemsets from order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from aisleseat.functions.arrays import contains_all
from aisleseat.jobs.deliveries import DeliveryLog
from aisleseat.operators.baskets import basket_changes, basket_table, build_baskets
from aisleseat.operators.itemsets import MIN_SUPPORT, count_itemsets, frequent_itemsets
from aisleseat.operators.shard_mining import min_support_count
from aisleseat.operators.staging import materialize, union_all
from aisleseat.sources.exports import LoadResult, parse_order_files, quarantine_table
from aisleseat.sources.merge_table import MergeTable

# Track itemsets that reach this fraction of the minimum support. On a small history that would
# admit chance combinations, and re-mining is cheap, so the margin also has a minimum basket count.
TRACKED_SUPPORT_RATIO = 0.8
MIN_TRACKED_COUNT = 100
# Mine a delivery incrementally only if the gain threshold reaches both this count and this
# fraction of the minimum support count.
MIN_GAIN = 20
MIN_GAIN_RATIO = 0.05

_ITEMSETS_SCHEMA = "itemset array<bigint>, freq bigint, n_baskets bigint, anchor bigint"
_CHANGES_SCHEMA = "items array<bigint>, old_items array<bigint>, delivery bigint"


class ItemsetStore:
    """Versioned baskets and itemsets: version 0 is the order history, and each delivery adds one.

    Files are identified by ``file_id``. Applying them is idempotent, even after an interruption.

    Besides the frequent ``itemsets``, the store keeps a ``tracked`` table that includes
    near-frequent itemsets and an upper bound on the count of any untracked itemset. An untracked
    itemset can become frequent only if a delivery closes the margin between that bound and the
    support threshold. Therefore only changed baskets are mined, and the resulting candidates are
    counted against the history (Cheung et al., 1996). A full recompute is needed only once many
    small deliveries have exhausted the margin.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_support: float = MIN_SUPPORT
    ):
        self.baskets = basket_table(spark, f"{path}/baskets")
        self.tracked = MergeTable(
            spark, f"{path}/tracked", f"{_ITEMSETS_SCHEMA}, max_other bigint"
        )
        self.itemsets = MergeTable(spark, f"{path}/itemsets", _ITEMSETS_SCHEMA)
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self._changes = MergeTable(spark, f"{path}/changes", _CHANGES_SCHEMA)
        self._history = MergeTable(
            spark, f"{path}/history", f"{_ITEMSETS_SCHEMA}, delivery bigint"
        )
        self._deliveries = DeliveryLog(spark, f"{path}/deliveries")
        self._min_support = min_support

    def seed(self, order_lines: DataFrame) -> None:
        """Initialize the baskets and itemsets from the order history, unless already seeded."""
        if self.baskets.next_version() == 0:
            self.baskets.upsert(build_baskets(order_lines), version=0)
        if self.itemsets.next_version() == 0:
            self._store(self._mine(self.baskets.read(before=1)), version=0)

    def apply(self, files: DataFrame, delivery: int | None = None) -> None:
        """Merge unprocessed order exports into the seeded store as its next delivery.

        If ``delivery`` is given, it is an error for the files to belong to a different delivery.
        """
        for version, new_files in self._deliveries.pending(
            files, self.version(), delivery
        ):
            load_result = LoadResult(materialize(parse_order_files(new_files)))
            changes = basket_changes(self.baskets, load_result.accepted, version)
            self.quarantine.upsert(load_result.quarantined, version)
            self.baskets.upsert(changes, version)
            self._changes.upsert(changes.withColumn("delivery", lit(version)), version)
            self._store(self._tracked_after(changes, version), version)

    def version(self) -> int:
        """Return the number of deliveries applied."""
        return self.itemsets.next_version() - 1

    def changes_since(self, version: int) -> DataFrame:
        """Compare the itemsets of an earlier version with the current ones.

        Returns each ``itemset`` that is frequent in either version with its ``old_freq``, its
        ``new_freq`` and a ``status`` of entered, left or kept.
        """
        old = self._history.read().where(col("delivery") == version).drop("delivery")
        changes = self._changes.read().where(
            col("delivery").between(version + 1, self.version())
        )
        return _compare(old, self.itemsets.read(), changes)

    def _tracked_after(self, changes: DataFrame, delivery: int) -> DataFrame:
        tracked = self.tracked.read(before=delivery)
        prev_stats = tracked.first()
        if prev_stats is None:
            return self._mine(materialize(self.baskets.read()))
        n_changed, n_updated = changes.agg(count("*"), count("old_items")).first()
        n_baskets = prev_stats.n_baskets + n_changed - n_updated
        min_count = min_support_count(self._min_support, n_baskets)
        freq = col("freq") + zeroifnull("gain")
        counts = tracked.join(
            _count_itemset_gains(changes, tracked), "itemset", "left"
        ).withColumn("freq", freq)

        # Exclusive upper bound on the count increase of any itemset that stays untracked.
        gain_threshold = n_changed + 1
        if prev_stats.max_other + n_changed >= min_count:
            proportional_gain = min_support_count(
                TRACKED_SUPPORT_RATIO * self._min_support, n_changed - n_updated
            )
            gain_threshold = max(
                proportional_gain, (min_count - prev_stats.max_other) // 2
            )
            if gain_threshold < max(MIN_GAIN, MIN_GAIN_RATIO * min_count):
                return self._mine(materialize(self.baskets.read()))
            counts = union_all(
                [counts, self._risers(changes, n_changed, gain_threshold, tracked)]
            )
        new_stats = {
            "n_baskets": lit(n_baskets),
            "max_other": lit(prev_stats.max_other + gain_threshold - 1),
        }
        return counts.withColumns(new_stats)

    def _risers(
        self,
        changes: DataFrame,
        n_changed: int,
        gain_threshold: int,
        tracked: DataFrame,
    ) -> DataFrame:
        """Return total counts of untracked itemsets in at least ``gain_threshold`` changed baskets."""
        frequent = frequent_itemsets(
            changes, (gain_threshold - 1) / n_changed, min_count=gain_threshold
        )
        candidates = materialize(
            frequent.select("itemset", "anchor").join(tracked, "itemset", "left_anti")
        )
        if candidates.isEmpty():
            return candidates
        return candidates.join(
            count_itemsets(self.baskets.read(), candidates), "itemset"
        )

    def _mine(self, baskets: DataFrame) -> DataFrame:
        n_baskets = baskets.count()
        support = TRACKED_SUPPORT_RATIO * self._min_support
        count_floor = min(
            MIN_TRACKED_COUNT, min_support_count(self._min_support, n_baskets)
        )
        max_untracked_count = (
            max(min_support_count(support, n_baskets), count_floor) - 1
        )
        return frequent_itemsets(baskets, support, count_floor).withColumn(
            "max_other", lit(max_untracked_count)
        )

    def _store(self, tracked: DataFrame, version: int) -> None:
        """Persist a version, writing the frequent itemsets last as the commit marker."""
        self.tracked.replace(tracked, version)
        support = col("freq") / col("n_baskets")
        frequent = self.tracked.read().where(support >= self._min_support)
        self._history.upsert(frequent.withColumn("delivery", lit(version)), version)
        self.itemsets.replace(frequent, version)


def _count_itemset_gains(changes: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Count the changed baskets that newly contain each itemset, as ``gain``."""
    was_present = coalesce(contains_all("old_items", "itemset"), lit(False))
    gains = count_itemsets(changes, itemsets, weight=(~was_present).cast("long"))
    return gains.withColumnRenamed("freq", "gain")


def _compare(old: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """Diff two versions of the frequent itemsets, deriving missing counts from changed baskets."""
    joined = old.select("itemset", col("freq").alias("old")).join(
        new.select("itemset", col("freq").alias("new")), "itemset", "full"
    )
    old_freq = col("old")
    new_freq = col("new")
    gain = zeroifnull("gain")
    status = (
        when(old_freq.isNull(), "entered")
        .when(new_freq.isNull(), "left")
        .otherwise("kept")
    )
    return joined.join(
        _count_itemset_gains(changes, old.unionByName(new)), "itemset", "left"
    ).select(
        "itemset",
        coalesce(old_freq, new_freq - gain).alias("old_freq"),
        coalesce(new_freq, old_freq + gain).alias("new_freq"),
        status.alias("status"),
    )
