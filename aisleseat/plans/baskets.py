"""Market basket analysis queries.

Unless stated otherwise, the minimum support is 0.5% of all baskets and the minimum rule confidence
is 0.3. Itemsets are formatted as comma-separated ids in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    zeroifnull,
)

from aisleseat.functions.arrays import join_as_string
from aisleseat.functions.text import topic_terms
from aisleseat.functions.times import format_month
from aisleseat.operators import itemsets, rules
from aisleseat.operators.baskets import collect_basket_items, build_baskets
from aisleseat.operators.cooccurrence import item_families, pair_counts, with_lift
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.staging import materialize
from aisleseat.plans import inputs
from aisleseat.plans.inputs import SENTIMENT_COL
from aisleseat.sources.tables import read_table

# Patterns found in fewer baskets or posts than this are treated as noise, even in small datasets.
MIN_SUPPORT_COUNT = 5
MIN_FAMILY_LIFT = 20

SWEEP_SUPPORTS = (0.002, 0.005, 0.01, 0.02)
SWEEP_CONFIDENCES = (0.1, 0.3, 0.5, 0.7)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one basket per order."""
    orders = read_table(spark, data_dir, "order_lines").groupBy("order_id")
    baskets = orders.agg(
        collect_basket_items("product_id").alias("items"), count("*").alias("n_lines")
    )
    return baskets.select(
        "order_id",
        join_as_string("items").alias("basket"),
        size("items").alias("n_products"),
        "n_lines",
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every set of products that is frequently bought together."""
    freq_itemsets = _mine_product_itemsets(spark, data_dir)
    return freq_itemsets.select(
        join_as_string("itemset").alias("itemset"),
        size("itemset").alias("n_products"),
        "freq",
        "support",
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product association rules that meet the support and confidence thresholds, with lift."""
    rules_df = rules.association_rules(_mine_product_itemsets(spark, data_dir))
    return _format_rules(rules_df, "freq", "support", "confidence", "lift")


def nonredundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only rules with higher confidence than every simpler rule for the same consequent."""
    rules_df = rules.productive_rules(_mine_product_itemsets(spark, data_dir))
    return _format_rules(rules_df, "freq", "confidence", "simpler_confidence")


def named_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List maximal frequent itemsets with product names, as bundle candidates."""
    freq_itemsets = _mine_product_itemsets(spark, data_dir)
    bundles = itemsets.maximal_itemsets(freq_itemsets).where(size("itemset") > 1)
    bundle_products = bundles.withColumn("product_id", explode("itemset")).join(
        read_table(spark, data_dir, "product_catalog"), "product_id", "left"
    )
    product = struct(
        "product_id", coalesce("product_name", lit("unlisted")).alias("name")
    )
    return bundle_products.groupBy(join_as_string("itemset").alias("itemset")).agg(
        count("*").cast("int").alias("n_products"),
        F.max("freq").alias("freq"),
        array_join(sort_array(collect_list(product))["name"], " + ").alias(
            "product_names"
        ),
        size(collect_set("aisle")).alias("n_aisles"),
    )


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply association rules to each order to recommend products not already in its basket."""
    baskets = inputs.stored_baskets(spark, data_dir)
    rules_df = rules.association_rules(itemsets.frequent_itemsets(baskets))
    return rules.recommend(baskets, rules_df).withColumnRenamed(
        "consequent", "product_id"
    )


def aisle_and_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at the aisle and category levels, for when product-level data is too sparse."""
    levels = ["aisle", "category"]
    hierarchy = read_table(spark, data_dir, "product_catalog").select(
        "product_id", *levels
    )
    lines = join_lookup(
        read_table(spark, data_dir, "order_lines"), hierarchy, ["product_id"], "left"
    )
    orders = lines.groupBy("order_id").agg(
        *(collect_basket_items(level).alias(level) for level in levels)
    )
    baskets = materialize(orders.unpivot("order_id", levels, "level", "items"))
    rules_df = rules.association_rules(
        itemsets.frequent_itemsets(baskets, by=["level"]), by=["level"]
    )
    antecedent = join_as_string("antecedent", "|").alias("antecedent")
    return rules_df.select(
        "level", antecedent, "consequent", "freq", "confidence", "lift"
    )


def product_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten co-purchased products for each product, with no minimum support."""
    baskets = inputs.stored_baskets(spark, data_dir)
    top_pairs = with_lift(pair_counts(baskets, top=10), itemsets.item_counts(baskets))
    return top_pairs.withColumnsRenamed(
        {"item": "product_id", "partner": "partner_id"}
    ).select("product_id", "rank", "partner_id", "together", "confidence", "lift")


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by high-lift pairs."""
    baskets = inputs.stored_baskets(spark, data_dir)
    families = item_families(baskets, MIN_SUPPORT_COUNT, MIN_FAMILY_LIFT)
    return families.withColumnRenamed("item", "product_id")


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets, rules and covered orders at each support and confidence threshold."""
    baskets = inputs.stored_baskets(spark, data_dir)
    freq_itemsets = itemsets.frequent_itemsets(baskets, min(SWEEP_SUPPORTS))
    grid = [
        (support, confidence)
        for support in SWEEP_SUPPORTS
        for confidence in SWEEP_CONFIDENCES
    ]
    return rules.threshold_sweep(baskets, freq_itemsets, grid).select(
        F.round(col("min_support") * 1000).cast("int").alias("support_per_mille"),
        F.round(col("min_confidence") * 100).cast("int").alias("confidence_percent"),
        "n_itemsets",
        "n_rules",
        "orders_reached",
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on earlier orders and evaluate each rule on the latest month."""
    rule_metrics = rules.evaluate_rules(
        *_earlier_rules_and_latest_baskets(spark, data_dir)
    )
    train_confidence = col("confidence").alias("train_confidence")
    return _format_rules(
        rule_metrics, train_confidence, "test_matches", "test_hits", "test_confidence"
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rates on the latest month, using rules from earlier orders."""
    rules_df, test_baskets = _earlier_rules_and_latest_baskets(spark, data_dir)
    return rules.evaluate_leave_one_out(test_baskets, rules_df, depths=(1, 3, 5, 10))


def monthly_itemset_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per month and add each itemset's support in the previous month."""
    baskets = _monthly_baskets(spark, data_dir)
    freq_itemsets = itemsets.frequent_itemsets(
        baskets, min_count=MIN_SUPPORT_COUNT, by=["month"]
    )

    lagged_baskets = baskets.withColumn("month", add_months("month", 1))
    counts = itemsets.count_itemsets(lagged_baskets, freq_itemsets, ["month"])
    basket_totals = lagged_baskets.groupBy("month").agg(
        count("*").alias("previous_baskets")
    )
    return (
        freq_itemsets.join(
            counts.withColumnRenamed("freq", "previous"), ["month", "itemset"], "left"
        )
        .join(basket_totals, "month", "left")
        .select(
            format_month(col("month")).alias("order_month"),
            join_as_string("itemset").alias("itemset"),
            "freq",
            "support",
            (zeroifnull("previous") / col("previous_baskets")).alias(
                "previous_support"
            ),
        )
    )


def term_sentiment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine term combinations that predict each sentiment, treating each post as a basket."""
    posts = inputs.labelled_texts(spark, data_dir).withColumn(
        "items", topic_terms("text")
    )
    rules_df = rules.class_rules(posts, SENTIMENT_COL, min_count=MIN_SUPPORT_COUNT)
    terms = join_as_string("antecedent", " ").alias("terms")
    return rules_df.select(terms, SENTIMENT_COL, "freq", "confidence", "lift")


def _mine_product_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.frequent_itemsets(inputs.stored_baskets(spark, data_dir))


def _monthly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize baskets for orders that have a header, with the date truncated to ``month``."""
    month = trunc(col("placed_at").cast("date"), "month").alias("month")
    headers = read_table(spark, data_dir, "order_headers").select("order_id", month)
    baskets = build_baskets(read_table(spark, data_dir, "order_lines"))
    return materialize(
        baskets.join(headers, "order_id").select("order_id", "month", "items")
    )


def _earlier_rules_and_latest_baskets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized rules mined from all but the latest month, and that month's baskets."""
    baskets = _monthly_baskets(spark, data_dir)
    is_latest = col("month") == lit(baskets.agg(F.max("month")).first()[0])
    freq_itemsets = itemsets.frequent_itemsets(baskets.where(~is_latest))
    return materialize(rules.association_rules(freq_itemsets)), baskets.where(is_latest)


def _format_rules(rules_df: DataFrame, *metrics: Column | str) -> DataFrame:
    return rules_df.select(
        join_as_string("antecedent").alias("antecedent"), "consequent", *metrics
    )
