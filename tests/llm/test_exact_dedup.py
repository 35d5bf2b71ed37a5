import hashlib
import re

import pytest
from pyspark.sql.functions import col, length, when

from aisleseat.llm import exact_dedup, queries, queries_sql
from aisleseat.llm.exact_dedup import ExactDedup
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    max_partition_size,
    get_physical_plan,
)

CASES = [
    (1, "Tea"),
    (2, "tea"),
    (3, "Tea"),
    (4, "TÉA"),
    (5, "téa"),
    (6, "tÉa"),
    (7, None),
    (8, ""),
]


def _groups(dedup, docs_df):
    return {
        row.doc_id: (row.keep_id, row.group_size)
        for row in dedup.groups(docs_df).collect()
    }


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.exact_copy_groups(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.EXACT_COPY_GROUPS)


def test_keeps_smallest_id_among_exact_duplicates(spark):
    expected = {1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
    assert _groups(ExactDedup(), documents(spark, CASES)) == expected | {
        7: (7, 2),
        8: (7, 2),
    }


@pytest.mark.parametrize("collide", [False, True])
def test_folds_only_ascii_case_and_handles_hash_collisions(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(
            exact_dedup, "content_hash", lambda content: length(content) * 0
        )
    actual = _groups(ExactDedup("largest", fold_case=True), documents(spark, CASES))
    expected = {1: (3, 3), 2: (3, 3), 3: (3, 3), 4: (6, 2), 5: (5, 1), 6: (6, 2)}
    assert actual == expected | {7: (8, 2), 8: (8, 2)}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_prefers_non_null_ids_and_counts_duplicate_rows_once(spark, keep):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (5, "c")]
    a, b, c = (hashlib.sha256(text).hexdigest() for text in (b"a", b"b", b"c"))
    assert_same_rows(
        ExactDedup(keep).groups(documents(spark, rows)).collect(),
        [
            (None, 5, 2, False, a),
            (5, 5, 2, True, a),
            (None, None, 1, True, b),
            (5, 5, 1, True, c),
        ],
    )


def test_drop_copies_deduplicates_texts_and_preserves_schema(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    deduped_df = ExactDedup(fold_case=True).drop_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    texts = [(row.text or "").encode().lower() for row in deduped_df.collect()]
    assert sorted(texts) == sorted(
        {(row[1] or "").encode().lower() for row in EDGE_CASE_DOCUMENTS}
    )


def test_drop_copies_shuffles_texts_only_once(spark, small_dir):
    deduped_df = ExactDedup().drop_copies(
        queries.read_corpus_table(spark, small_dir, "documents")
    )
    deduped_df.collect()
    plan = get_physical_plan(deduped_df).split("Initial Plan")[0]
    assert plan.count("FileScan parquet [doc_id") == 1
    assert not re.search(r"Exchange .*\n.*SortAggregate.*functions=\[min_by\(row", plan)


def test_skewed_group_is_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    text = when(col("id") % 3 == 0, "again").otherwise(col("id").cast("string"))
    docs_df = spark.range(6000).select(col("id").alias("doc_id"), text.alias("text"))
    duplicates_df = (
        ExactDedup().groups(docs_df).where("group_size = 2000 AND keep_id = 0")
    )
    assert duplicates_df.count() == 2000 and max_partition_size(duplicates_df) < 500


def test_rejects_invalid_keep_option():
    with pytest.raises(ValueError, match="keep"):
        ExactDedup("first")
