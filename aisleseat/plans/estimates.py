"""Low-cost approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count_if,
    hll_sketch_estimate,
    posexplode_outer,
    zeroifnull,
)

from aisleseat.functions.arrays import join_as_string
from aisleseat.functions.text import classifier_words
from aisleseat.operators.baskets import match_baskets, build_baskets
from aisleseat.operators.estimates import (
    distinct_estimate,
    distinct_sketch,
    heavy_hitter_terms,
    sample_size,
    sampled_itemsets,
)
from aisleseat.operators.itemsets import frequent_itemsets
from aisleseat.operators.staging import materialize
from aisleseat.plans import inputs
from aisleseat.plans.inputs import SCOPE_COLUMNS, SENTIMENT_COL
from aisleseat.sources.tables import read_table


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms and words, overall and per airline, within 5%."""
    words = classifier_words("text").alias("words")
    documents = inputs.documents(inputs.texts(spark, data_dir), "airline", words)
    zipped_tokens = documents.select(
        "airline", posexplode_outer(arrays_zip("terms", "words")).alias("at", "token")
    )
    sketches = zipped_tokens.groupBy("airline").agg(
        count_if(zeroifnull("at") == 0).alias("posts"),
        distinct_sketch("token.terms").alias("terms"),
        distinct_sketch("token.words").alias("words"),
    )
    sizes = (
        inputs.expand_scopes(sketches)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            F.sum("posts").alias("posts"),
            distinct_estimate("terms").alias("distinct_terms"),
            distinct_estimate("words").alias("distinct_words"),
        )
    )
    return inputs.with_overall_row(sizes, "posts", "distinct_terms", "distinct_words")


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.5% of a sentiment's term occurrences) in fixed memory."""
    documents = inputs.documents(
        inputs.cleanly_labelled_texts(spark, data_dir), SENTIMENT_COL
    )
    return heavy_hitter_terms(documents, [SENTIMENT_COL]).select(
        SENTIMENT_COL, "term", "total", "estimated_freq"
    )


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a sample of orders, with support within 0.001 or 5%."""
    target_size = sample_size(absolute_error=0.001, relative_error=0.05)
    itemsets = sampled_itemsets(read_table(spark, data_dir, "order_lines"), target_size)
    return itemsets.withColumn("itemset", join_as_string("itemset"))


def approx_itemset_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shoppers who bought each frequent itemset, within 5%."""
    shoppers = read_table(spark, data_dir, "order_headers").select(
        "order_id", "user_id"
    )
    orders = build_baskets(read_table(spark, data_dir, "order_lines"))
    baskets = materialize(orders.join(shoppers, "order_id", "left"))
    itemsets = frequent_itemsets(baskets).select("itemset", "freq", "anchor")
    estimates = (
        match_baskets(baskets, itemsets, "itemset")
        .groupBy("itemset", "freq")
        .agg(hll_sketch_estimate(distinct_sketch("user_id")).alias("shoppers"))
    )
    return estimates.withColumn("itemset", join_as_string("itemset"))
