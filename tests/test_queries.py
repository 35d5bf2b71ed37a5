"""Tests shared across catalog queries. Model-specific tests are in separate modules."""

import pytest

from aisleseat.operators.staging import materialize, write_work_table
from aisleseat.plans import (
    baskets_sql,
    features_sql,
    ingest_sql,
    label_quality_sql,
    ratings_sql,
    streams_sql,
)
from aisleseat.plans.catalog import all_queries
from tests.support import assert_matches_sql, assert_scalable, get_physical_plan

QUERIES = all_queries()
REFERENCE_SQL = {
    "order_csv_load": ingest_sql.ORDER_CSV_LOAD,
    "incremental_itemsets": ingest_sql.INCREMENTAL_ITEMSETS,
    "post_ratings": ratings_sql.POST_RATINGS,
    "rating_preview": ratings_sql.RATING_PREVIEW,
    "airline_ratings": ratings_sql.AIRLINE_RATINGS,
    "weekly_best_and_worst": ratings_sql.WEEKLY_BEST_AND_WORST,
    "airline_complaint_profile": ratings_sql.AIRLINE_COMPLAINT_PROFILE,
    "contrast_corpora": ratings_sql.CONTRAST_CORPORA,
    "contrast_top_terms": ratings_sql.CONTRAST_TOP_TERMS,
    "contrast_distinctive_terms": ratings_sql.CONTRAST_DISTINCTIVE_TERMS,
    "classifier_tokens": features_sql.CLASSIFIER_TOKENS,
    "topic_tokens": features_sql.TOPIC_TOKENS,
    "topic_vocabulary": features_sql.TOPIC_VOCABULARY,
    "term_count_vectors": features_sql.TERM_COUNT_VECTORS,
    "incoming_vocabulary_coverage": features_sql.INCOMING_VOCABULARY_COVERAGE,
    "sentiment_label_index": features_sql.SENTIMENT_LABEL_INDEX,
    "gold_confusion_matrix": label_quality_sql.GOLD_CONFUSION_MATRIX,
    "gold_class_metrics": label_quality_sql.GOLD_CLASS_METRICS,
    "gold_summary_by_airline": label_quality_sql.GOLD_SUMMARY_BY_AIRLINE,
    "gold_agreement_by_airline": label_quality_sql.GOLD_AGREEMENT_BY_AIRLINE,
    "gold_classification_report": label_quality_sql.GOLD_CLASSIFICATION_REPORT,
    "confidence_roc_auc": label_quality_sql.CONFIDENCE_ROC_AUC,
    "confidence_roc_curve": label_quality_sql.CONFIDENCE_ROC_CURVE,
    "order_baskets": baskets_sql.ORDER_BASKETS,
    "frequent_itemsets": baskets_sql.FREQUENT_ITEMSETS,
    "association_rules": baskets_sql.ASSOCIATION_RULES,
    "nonredundant_rules": baskets_sql.NONREDUNDANT_RULES,
    "named_product_bundles": baskets_sql.NAMED_PRODUCT_BUNDLES,
    "basket_recommendations": baskets_sql.BASKET_RECOMMENDATIONS,
    "aisle_and_category_rules": baskets_sql.AISLE_AND_CATEGORY_RULES,
    "product_partners": baskets_sql.PRODUCT_PARTNERS,
    "product_families": baskets_sql.PRODUCT_FAMILIES,
    "rule_threshold_sweep": baskets_sql.RULE_THRESHOLD_SWEEP,
    "rule_backtest": baskets_sql.RULE_BACKTEST,
    "monthly_itemset_trends": baskets_sql.MONTHLY_ITEMSET_TRENDS,
    "term_sentiment_rules": baskets_sql.TERM_SENTIMENT_RULES,
    "stream_daily_airline_ratings": streams_sql.STREAM_DAILY_AIRLINE_RATINGS,
    "stream_daily_top_terms": streams_sql.STREAM_DAILY_TOP_TERMS,
    "stream_post_upsert": streams_sql.STREAM_POST_UPSERT,
    "stream_pair_rules": streams_sql.STREAM_PAIR_RULES,
    "stream_order_file_baskets": streams_sql.STREAM_ORDER_FILE_BASKETS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, name, data_dir, stored_plans):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL[name])
    assert_scalable([*stored_plans, get_physical_plan(result)])


@pytest.mark.parametrize(
    "store", [materialize, lambda df: write_work_table(df, "pairs")]
)
def test_plan_check_detects_cross_join_upstream_of_materialization(
    spark, stored_plans, store
):
    result = store(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert_scalable([get_physical_plan(result)])
    with pytest.raises(AssertionError):
        assert_scalable(stored_plans)


@pytest.mark.parametrize(
    "name",
    [
        "contrast_corpora",
        "term_count_vectors",
        "incoming_vocabulary_coverage",
        "confidence_roc_curve",
        "basket_recommendations",
        "aisle_and_category_rules",
        "product_partners",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, name, odd_dir, as_if_large
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, name, empty_dir):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == {"approx_vocabulary_sizes": 1, "topic_count_selection": 6}.get(
        name, 0
    )
