from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import size
from xxhash import xxh64_intdigest

from aisleseat.llm import line_dedup, queries
from aisleseat.llm.line_dedup import LineDedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table_rows

PASSAGE = [prose(f"shared {line}", 8) for line in range(40)]


def _chunks(lines, dedup):
    nonblank = [i for i, line in enumerate(lines) if line.encode().strip()]
    hashes = [xxh64_intdigest(lines[i].encode(), 42) for i in nonblank]
    rolling_hashes = []
    for end in range(1, len(hashes) + 1):
        value = 0
        for shift, line_hash in enumerate(
            reversed(hashes[max(end - dedup.window, 0) : end])
        ):
            value ^= (line_hash << shift | line_hash >> (64 - shift)) % 2**64
        rolling_hashes.append(value - 2**64 * (value >= 2**63))
    radius = dedup.min_lines - 1
    boundaries = [
        nonblank[i + 1]
        for i in range(radius, len(nonblank) - dedup.min_lines)
        if min(range(i - radius, i + radius + 1), key=rolling_hashes.__getitem__) == i
    ]
    is_long_enough = (
        len(nonblank) > radius
        or len("\n".join(lines).encode().split()) > dedup.passage_words
    )
    return pairwise(
        [nonblank[0], *boundaries, nonblank[-1] + 1] if is_long_enough else []
    )


def _slivers(lines, dedup):
    nonblank = [i for i, line in enumerate(lines) if line.encode().strip()]
    long_line_spans = [
        (i, i) for i in nonblank if len(lines[i].encode().split()) > dedup.passage_words
    ]
    spans = {*zip(nonblank, nonblank[dedup.min_lines - 1 :]), *long_line_spans}
    return [(first, last + 1) for first, last in sorted(spans)]


def _find_repeated(rows, dedup, get_spans):
    occurrences_by_content = defaultdict(list)
    duplicate_lines = defaultdict(set)
    for doc in sorted({row[:2] for row in rows if row[1]}, key=lambda doc: doc[0] or 0):
        lines = doc[1].split("\n")
        for start, end in get_spans(lines, dedup):
            occurrences_by_content[tuple(lines[start:end])].append(
                (doc, range(start, end))
            )
    for occurrences in occurrences_by_content.values():
        for doc, line_numbers in occurrences[
            dedup.keep_first or len(occurrences) == 1 :
        ]:
            duplicate_lines[doc].update(line_numbers)
    return duplicate_lines


def _reference_dedup(rows, dedup):
    """Deduplicate lines by comparing all chunks and sliding windows by content, not by hash."""
    removed_by_doc = _find_repeated(rows, dedup, _chunks)
    for doc, line_numbers in _find_repeated(rows, dedup, _slivers).items():
        lines, duplicate_lines = (
            doc[1].encode().split(b"\n"),
            line_numbers | removed_by_doc[doc],
        )
        for is_duplicate, run in groupby(
            range(len(lines)), duplicate_lines.__contains__
        ):
            run = list(run)
            if (
                is_duplicate
                and sum(len(lines[i].split()) for i in run) > dedup.passage_words
            ):
                removed_by_doc[doc].update(run)
    for doc_id, text, *_ in rows:
        removed = removed_by_doc[doc_id, text]
        cleaned = text and "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in removed
        )
        yield doc_id, cleaned, sorted(removed)


def _make_docs_with_shared_passage():
    def make_unique_lines(doc_id, count):
        return [prose(f"{doc_id} {count} {line}", 8) for line in range(count)]

    return [
        (i, "\n".join(make_unique_lines(i, i) + PASSAGE + make_unique_lines(i, 9)))
        for i in range(8)
    ]


def test_query_matches_reference_implementation(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(medium_dir, "documents")]
    expected = [
        (doc_id, text, len(removed), ",".join(map(str, removed)))
        for doc_id, text, removed in _reference_dedup(rows, LineDedup())
    ]
    assert sum(row[2] for row in expected) > 100
    assert_same_rows(
        queries.texts_without_repeats(spark, medium_dir).collect(), expected
    )


def test_removes_duplicate_passage_at_any_offset_and_keeps_other_lines(spark):
    rows = _make_docs_with_shared_passage()
    deduped_df = LineDedup().remove_repeats(documents(spark, rows))
    cleaned = dict(deduped_df.select("doc_id", "text").collect())
    assert cleaned[0] == rows[0][1]
    for doc_id, text in rows[1:]:
        remaining_lines = set(cleaned[doc_id].split("\n"))
        assert remaining_lines.isdisjoint(PASSAGE)
        assert remaining_lines >= set(text.split("\n")) - set(PASSAGE)


def test_removes_duplicate_passage_over_fifty_words_regardless_of_line_count(spark):
    word_count_cases = [
        [51],
        [50, 1],
        [1, 50],
        [17] * 3,
        [8, 30, 5, 8],
        [9] * 6,
        [3] * 17,
    ]
    rows, expected = [], {}
    for word_counts in word_count_cases:
        passage = [
            prose(f"{word_counts} {line}", words)
            for line, words in enumerate(word_counts)
        ]
        for offset in range(7):
            doc_id = len(rows)
            unique_lines = [prose(f"own {doc_id} {line}", 12) for line in range(6)]
            rows.append(
                (
                    doc_id,
                    "\n".join(unique_lines[:offset] + passage + unique_lines[offset:]),
                )
            )
            expected[doc_id] = "\n".join(unique_lines) if offset else rows[-1][1]
    deduped_df = LineDedup().remove_repeats(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_keeps_duplicate_line_of_exactly_fifty_words(spark):
    rows = [
        (i, f"{prose(i)}\n{prose('common', 50)}\n{prose(-i)}") for i in range(1, 20)
    ]
    deduped_df = LineDedup().remove_repeats(documents(spark, rows))
    assert_same_rows(deduped_df.collect(), [(*row, []) for row in rows])


def test_sliding_window_hash_collisions_do_not_remove_distinct_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "sliver_hash", lambda *hashes: hashes[0] % 2)
    actual = (
        LineDedup()
        .remove_repeats(documents(spark, _make_docs_with_shared_passage()))
        .collect()
    )
    assert_same_rows(
        actual, _reference_dedup(_make_docs_with_shared_passage(), LineDedup())
    )


@pytest.mark.parametrize("dedup", [LineDedup(), LineDedup(3, 4, keep_first=False)])
def test_chunk_hash_collisions_do_not_remove_distinct_lines(
    spark, monkeypatch, as_if_large, dedup
):
    monkeypatch.setattr(line_dedup, "chunk_hash", lambda lines: size(lines) % 2)
    actual = dedup.remove_repeats(
        documents(spark, _make_docs_with_shared_passage())
    ).collect()
    assert_same_rows(actual, _reference_dedup(_make_docs_with_shared_passage(), dedup))


def test_handles_edge_cases_and_duplicates_within_a_document(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "\n".join(PASSAGE * 3)),
        (21, "\n" * 50),
        (22, "\n" * 50),
    ]
    rows.append((23, LONG_TEXT + "\r\n"))
    actual = (
        LineDedup()
        .remove_repeats(with_clashing_columns(documents(spark, rows)))
        .collect()
    )
    assert_same_rows(actual, _reference_dedup(rows, LineDedup()))
    assert {row.doc_id for row in actual if row.removed_lines} == {20, 2**62}


def test_removes_all_lines_of_duplicate_with_many_paragraphs(spark):
    text = "\n\n".join(map(str, range(100_000)))
    deduped_df = LineDedup().remove_repeats(documents(spark, [(1, text), (2, text)]))
    assert dict(deduped_df.select("doc_id", "text").collect()) == {1: text, 2: ""}


def test_shuffles_texts_only_once(spark, small_dir, as_if_large):
    result_df = queries.texts_without_repeats(spark, small_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .split("Initial Plan")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )
