"""Association rules for product pairs, mined from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    count,
    explode,
    lit,
    when,
)

from aisleseat.operators.baskets import basket_changes, basket_table, build_baskets
from aisleseat.operators.cooccurrence import pair_counts
from aisleseat.operators.itemsets import MIN_SUPPORT
from aisleseat.operators.joins import join_lookup, join_totals
from aisleseat.operators.rules import MIN_CONFIDENCE
from aisleseat.operators.staging import (
    SizedDataFrame,
    materialize,
    materialize_with_size,
)
from aisleseat.sources.merge_table import MergeTable, merge_by_sum
from aisleseat.streaming.base import StreamJob

_PAIRS_SCHEMA = "item bigint, partner bigint, together bigint"
_RULES_SCHEMA = "antecedent bigint, consequent bigint, freq bigint, confidence double, n_baskets bigint"

_sum_pairs = merge_by_sum(["item", "partner"], "together")


class PairRules(StreamJob):
    """Maintain exact association rules after every batch, even with late-arriving order lines.

    Only frequent products can form a frequent pair, so pairs are counted only for the tracked
    products in ``watched``: those with at least half the minimum support at the last full recount.
    A batch normally applies only the deltas from its own baskets. If an untracked product becomes
    frequent, counts are recomputed from all stored baskets so that no earlier pairs are missed.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        min_support: float = MIN_SUPPORT,
        min_confidence: float = MIN_CONFIDENCE,
    ):
        super().__init__(spark, state_dir)
        self._min_support = min_support
        self._min_confidence = min_confidence
        self.baskets = basket_table(spark, f"{state_dir}/baskets")
        self.items = MergeTable(
            spark,
            f"{state_dir}/items",
            "item bigint, freq bigint",
            merge_by_sum(["item"], "freq"),
        )
        self.watched = MergeTable(
            spark, f"{state_dir}/watched", "item bigint, freq bigint"
        )
        self.pairs = MergeTable(spark, f"{state_dir}/pairs", _PAIRS_SCHEMA, _sum_pairs)
        self.rules = MergeTable(spark, f"{state_dir}/rules", _RULES_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = basket_changes(self.baskets, batch, batch_id)
        self.baskets.upsert(changes, batch_id)
        self.items.upsert(_item_count_deltas(changes), batch_id)
        candidates = self._common_items()

        tracked = self.watched.read(batch_id)
        frequent = candidates.rows.where(
            col("freq") / col("n_baskets") >= self._min_support
        )
        if frequent.join(tracked, "item", "left_anti").isEmpty():
            self.pairs.upsert(
                _pair_count_deltas(changes, materialize_with_size(tracked)), batch_id
            )
        else:
            self.watched.replace(candidates.rows, batch_id)
            self.pairs.replace(
                _count_tracked_pairs(self.baskets.read(), "items", candidates), batch_id
            )
        self.rules.replace(self._rules(candidates.rows), batch_id)

    def result(self) -> DataFrame:
        return self.rules.read()

    def _common_items(self) -> SizedDataFrame:
        """Return the products with at least half the minimum support."""
        counts = self.items.read()
        total = counts.where(col("item").isNull()).agg(F.sum("freq").alias("n_baskets"))
        items = join_totals(counts.where(col("item").isNotNull()), total)
        return materialize_with_size(
            items.where(col("freq") / col("n_baskets") >= self._min_support / 2)
        )

    def _rules(self, item_counts: DataFrame) -> DataFrame:
        rules = (
            self.pairs.read()
            .join(item_counts, "item")
            .select(
                col("item").alias("antecedent"),
                col("partner").alias("consequent"),
                col("together").alias("freq"),
                (col("together") / col("freq")).alias("confidence"),
                "n_baskets",
            )
        )
        meets_min_support = col("freq") / col("n_baskets") >= self._min_support
        return rules.where(
            meets_min_support & (col("confidence") >= self._min_confidence)
        )


def _item_count_deltas(changes: DataFrame) -> DataFrame:
    """Count the baskets each item was added to. The null item holds the number of new baskets."""
    added = when(col("old_items").isNull(), array_append("items", lit(None))).otherwise(
        array_except("items", "old_items")
    )
    added_items = changes.select(explode(added).alias("item"))
    return added_items.groupBy("item").agg(count("*").alias("freq"))


def _pair_count_deltas(changes: DataFrame, tracked: SizedDataFrame) -> DataFrame:
    new_counts = _count_tracked_pairs(changes, "items", tracked)
    retractions = _count_tracked_pairs(changes, "old_items", tracked).withColumn(
        "together", -col("together")
    )
    return _sum_pairs(new_counts.unionByName(retractions))


def _count_tracked_pairs(
    baskets: DataFrame, items_col: str, tracked: SizedDataFrame
) -> DataFrame:
    order_lines = baskets.select("order_id", explode(items_col).alias("item"))
    tracked_lines = join_lookup(order_lines, tracked, ["item"], "left_semi")
    return pair_counts(materialize(build_baskets(tracked_lines, item="item")))
