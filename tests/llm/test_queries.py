"""Tests common to all corpus queries, and tests for the pipeline that chains five of them."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from aisleseat.llm import queries
from aisleseat.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, write_corpus
from tests.llm.test_packing import assert_contiguous
from tests.support import assert_same_rows, assert_scalable, get_physical_plan

# Expected schema of each query and its row count on the edge-case corpus.
EXPECTED_RESULTS = {
    queries.texts_without_repeats: (
        "doc_id bigint, text string, n_removed_lines bigint, removed_lines string",
        13,
    ),
    queries.exact_copy_groups: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
        12,
    ),
    queries.url_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string",
        12,
    ),
    queries.source_mix_quotas: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint,"
        " source string, copies int",
        13,
    ),
    queries.predicted_languages: (
        "doc_id bigint, held_out boolean, lang_pred string, score double, fit double",
        13,
    ),
    queries.quality_scores: (
        "doc_id bigint, held_out boolean, score double, predicted int",
        13,
    ),
    queries.page_texts: ("page_id bigint, url string, text string, n_chars bigint", 13),
    queries.embedding_groups: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
        13,
    ),
    queries.simhash_groups: (
        "doc_id bigint, fingerprint string, component_id bigint, kept boolean",
        13,
    ),
}
JVM_ONLY_QUERIES = {
    queries.texts_without_repeats,
    queries.exact_copy_groups,
    queries.url_verdicts,
}


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_handles_edge_case_and_empty_tables(
    spark, tmp_path, stored_plans, query, rows
):
    expected_schema, expected_count = EXPECTED_RESULTS[query]
    result_df = query(spark, write_corpus(tmp_path, rows))
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert len(result_df.collect()) == (expected_count if rows else 0)
    plans = [*stored_plans, get_physical_plan(result_df)]
    assert_scalable(plans)
    assert query not in JVM_ONLY_QUERIES or not re.search(
        "Python|Arrow|Pandas", "".join(plans)
    )


def _stage_tables(spark, output_dir):
    return [
        spark.read.parquet(f"{output_dir}/{name}/*/*.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage_and_skips_them_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean = [
        (100 + i, prose(i + 100, 2000), "aa", ["web", "books"][i % 2])
        for i in range(20)
    ]
    duplicates = [
        (200, clean[0][1].upper(), "aa", "web"),
        (201, clean[1][1] + " ka", "aa", "web"),
    ]
    unknown = [(202, "привет мир", None, "web")]
    data_dir = write_corpus(
        tmp_path, EDGE_CASE_DOCUMENTS + clean + duplicates + unknown
    )
    output_dir = tmp_path / "out"
    pieces = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    *stage_dfs, _ = _stage_tables(spark, output_dir)
    source_df = queries.read_corpus_table(spark, data_dir, "documents")
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    original, lang_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in [source_df, *stage_dfs]
    )
    assert original - lang_filtered == Counter([None, 6, 7, 8, 9, 202])
    assert lang_filtered - exact_deduped == Counter([1, 1, 100])
    assert exact_deduped - near_deduped == Counter([201])
    assert (
        set(mixed) < set(near_deduped)
        and 1 < max(mixed[doc] / near_deduped[doc] for doc in near_deduped) <= 3
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed
    assert_contiguous(pieces, 4096)

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, str(output_dir)).collect(), pieces
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, stored_plans):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
    assert_scalable(stored_plans)


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        output_df.collect(), queries.page_texts(spark, small_dir).collect()
    )
