"""Generate, prune and apply single-consequent association rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from aisleseat.operators.baskets import match_baskets
from aisleseat.operators.itemsets import MIN_SUPPORT, frequent_itemsets, leave_one_out
from aisleseat.operators.joins import join_totals
from aisleseat.operators.ordering import top_rows
from aisleseat.operators.staging import materialize

MIN_CONFIDENCE = 0.3

_BITS_IN_MASK = 63

# Distinguishes class labels from the words and terms in a basket, which never contain a space.
_CLASS_PREFIX = "class "


def association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE, by: Sequence[str] = ()
) -> DataFrame:
    """Generate ``antecedent`` -> ``consequent`` rules from the output of ``frequent_itemsets``.

    ``freq`` and ``support`` refer to the union of both sides. ``confidence`` is the fraction of
    baskets with the antecedent that also contain the consequent, ``base_rate`` is the same fraction
    over all baskets, and ``lift`` is their ratio. ``anchor`` is the rarest item of the antecedent.
    """
    candidates = leave_one_out(itemsets).select(
        *by,
        col("rest").alias("antecedent"),
        col("left_out").alias("consequent"),
        "freq",
        "support",
    )
    antecedents = itemsets.select(
        *by, col("itemset").alias("antecedent"), col("freq").alias("matches"), "anchor"
    )
    consequents = itemsets.where(size("itemset") == 1).select(
        *by, col("anchor").alias("consequent"), col("support").alias("base_rate")
    )
    return (
        candidates.join(antecedents, [*by, "antecedent"])
        .withColumn("confidence", col("freq") / col("matches"))
        .where(col("confidence") >= min_confidence)
        .join(consequents, [*by, "consequent"])
        .withColumn("lift", col("confidence") / col("base_rate"))
        .select(*candidates.columns, "confidence", "base_rate", "lift", "anchor")
    )


def class_rules(
    df: DataFrame,
    label_col: str,
    min_support: float = MIN_SUPPORT,
    min_count: int = 1,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine class association rules that predict ``label_col`` from the string array ``items``.

    The class label is appended to each row as an extra item before mining.
    """
    items = array_append(array_distinct("items"), concat(lit(_CLASS_PREFIX), label_col))
    row_id = monotonically_increasing_id()
    baskets = materialize(df.select(row_id.alias("order_id"), items.alias("items")))
    rules = association_rules(
        frequent_itemsets(baskets, min_support, min_count), min_confidence
    )
    label = substr("consequent", lit(len(_CLASS_PREFIX) + 1))
    return rules.where(col("consequent").startswith(_CLASS_PREFIX)).withColumn(
        label_col, label
    )


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rules by confidence, with their ``rank``."""
    return top_rows(rules, n, [desc("confidence"), "antecedent", "consequent"])


def productive_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rules with higher confidence than all of their sub-rules.

    A sub-rule has the same consequent and a proper subset of the antecedent, including the empty
    set. ``simpler_confidence`` is the highest confidence among them.
    """
    all_rules = association_rules(itemsets, min_confidence=0.0)
    sub_rules = all_rules.select(
        col("antecedent").alias("part"),
        "consequent",
        col("confidence").alias("simpler"),
    )
    # Each bitmask selects a proper subset. All subsets are frequent, so their number stays small.
    masks = sequence(lit(0), expr("shiftleft(1L, size(antecedent))") - 2)
    subsets = (
        all_rules.where(col("confidence") >= min_confidence)
        .withColumn("mask", explode(masks))
        .withColumn("part", F.filter("antecedent", lambda _, i: getbit("mask", i) == 1))
    )
    return (
        subsets.join(sub_rules, ["part", "consequent"], "left")
        .groupBy("antecedent", "consequent", "freq", "confidence")
        .agg(F.max(coalesce("simpler", "base_rate")).alias("simpler_confidence"))
        .where(col("confidence") > col("simpler_confidence"))
    )


def match_applicable_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each rule to the baskets that contain its antecedent but not its consequent."""
    matched = match_baskets(baskets, rules, "antecedent")
    return matched.where(~array_contains("items", col("consequent")))


def recommend(
    baskets: DataFrame, rules: DataFrame, id_col: str = "order_id"
) -> DataFrame:
    """Return ``n_rules``, max ``confidence`` and ``rank`` per order and recommended ``consequent``."""
    recommendations = (
        match_applicable_rules(baskets, rules)
        .groupBy(id_col, "consequent")
        .agg(count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
    )
    rank_window = Window.partitionBy(id_col).orderBy(desc("confidence"), "consequent")
    return recommendations.withColumn("rank", row_number().over(rank_window))


def evaluate_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Evaluate materialized rules on test baskets.

    Adds ``test_matches``, ``test_hits`` and ``test_confidence`` (hits divided by matches).
    """
    test_counts = (
        match_baskets(
            baskets, rules.select("antecedent", "consequent", "anchor"), "antecedent"
        )
        .groupBy("antecedent", "consequent")
        .agg(
            count("*").alias("test_matches"),
            count_if(array_contains("items", col("consequent"))).alias("test_hits"),
        )
    )
    return (
        rules.join(test_counts, ["antecedent", "consequent"], "left")
        .withColumn("test_confidence", col("test_hits") / col("test_matches"))
        .fillna(0, ["test_matches", "test_hits"])
    )


def evaluate_leave_one_out(
    baskets: DataFrame,
    rules: DataFrame,
    depths: Sequence[int],
    id_col: str = "order_id",
) -> DataFrame:
    """Compute hit rate at k by holding out a pseudorandom item from each multi-item basket.

    Returns one row per cutoff k (``shown``), with the number of ``orders`` evaluated, those with any
    recommendation (``reached``), the ``hits`` among them, and the ``hit_rate`` over all ``orders``.
    """
    hashed = transform(
        "items", lambda item: struct(xxhash64(id_col, item), item.alias("item"))
    )
    trials = baskets.where(size("items") > 1).withColumn(
        "hidden", array_min(hashed)["item"]
    )
    observed = trials.select(
        id_col, array_remove("items", col("hidden")).alias("items")
    )
    hit_rank = F.min(when(col("consequent") == col("hidden"), col("rank")))
    outcomes = (
        trials.join(recommend(observed, rules, id_col), id_col, "left")
        .groupBy(id_col)
        .agg(count("consequent").alias("suggestions"), hit_rank.alias("found_at"))
    )
    hits = count_if(col("found_at") <= col("shown"))
    return (
        outcomes.withColumn("shown", explode(lit(list(depths))))
        .groupBy("shown")
        .agg(
            count("*").alias("orders"),
            count_if(col("suggestions") > 0).alias("reached"),
            hits.alias("hits"),
            (hits / count("*")).alias("hit_rate"),
        )
    )


def threshold_sweep(
    baskets: DataFrame,
    itemsets: DataFrame,
    thresholds: Sequence[tuple[float, float]],
    id_col: str = "order_id",
) -> DataFrame:
    """Compute ``n_itemsets``, ``n_rules`` and ``orders_reached`` for each threshold pair.

    Each pair is ``(min_support, min_confidence)``, and ``itemsets`` must have been mined at the
    lowest support. Every rule gets a bitmask of the thresholds it meets, so a single pass over the
    baskets covers all thresholds.
    """
    if len(thresholds) > _BITS_IN_MASK:
        raise ValueError(f"at most {_BITS_IN_MASK} thresholds fit into one sweep")
    bits = range(len(thresholds))
    conditions = [
        (col("support") >= support) & (col("confidence") >= confidence)
        for support, confidence in thresholds
    ]
    mask = sum(
        shiftleft(condition.cast("long"), bit)
        for bit, condition in enumerate(conditions)
    )
    lowest_confidence = min(confidence for _, confidence in thresholds)
    rules = association_rules(itemsets, lowest_confidence).withColumn("mask", mask)
    reached = (
        match_applicable_rules(baskets, rules)
        .groupBy(id_col)
        .agg(bit_or("mask").alias("mask"))
    )

    bit_counts = array(*(count_if(getbit("mask", lit(bit)) == 1) for bit in bits))
    itemset_counts = array(
        *(count_if(col("support") >= support) for support, _ in thresholds)
    )
    totals = reached.agg(bit_counts.alias("orders_reached"))
    totals = join_totals(totals, rules.agg(bit_counts.alias("n_rules")))
    totals = join_totals(totals, itemsets.agg(itemset_counts.alias("n_itemsets")))
    supports, confidences = (lit(list(values)) for values in zip(*thresholds))
    columns = [
        supports.alias("min_support"),
        confidences.alias("min_confidence"),
        *totals.columns,
    ]
    return totals.select(inline(arrays_zip(*columns)))
