import os
import zlib
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aisleseat.llm import queries, settings, tokenizing
from aisleseat.llm.packing import best_fit
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table_rows

EDGE_CASE_FRAGMENTS = [
    *" \n.,JéΣ×\u030c",
    "'s",
    " Word",
    "ÉTÉ. ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def packing():
    return settings.build_packing()


@pytest.fixture(scope="module", params=[settings.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request, packing):
    """Return the library encoder and reference tokenizer; only one definition drops whitespace."""
    definition = Path(os.path.dirname(packing.tokenizer_file), request.param).read_text(
        "utf-8"
    )
    return tokenizing._Encoder(definition), Tokenizer.from_str(definition)


def _token_bytes(packing, texts):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def assert_contiguous(pieces, window_size):
    """Assert that pieces are contiguous and fit the window; return each sequence's token count."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values(), default=0) <= window_size
    return list(token_counts.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_selects_fullest_bin_with_room(case):
    window_size, lengths = case
    bin_sizes = []
    for length, (bin_index, offset) in zip(
        lengths, best_fit(lengths, window_size), strict=True
    ):
        assert offset == max(
            (size for size in bin_sizes if size + length <= window_size), default=0
        )
        bin_sizes += [0] * (offset == 0)
        assert bin_sizes[bin_index] == offset
        bin_sizes[bin_index] += length


@hypothesis_settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_word_cache_matches_full_text_tokenization(encoders, parts):
    (encoder, tokenizer), text = encoders, "".join(parts)
    ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    encoder, tokenizer = encoders
    for text in map(prose, range(30)):
        ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_query_packs_every_token_once_with_little_padding(spark, medium_dir, packing):
    rows = table_rows(medium_dir, "documents")
    expected = [
        (
            row["doc_id"],
            byte_offset // 4,
            len(chunk) // 4,
            zlib.crc32(chunk),
            len(ids) // 4,
        )
        for row, ids in zip(rows, _token_bytes(packing, [row["text"] for row in rows]))
        for byte_offset in range(0, len(ids), 4 * 4096)
        for chunk in [ids[byte_offset : byte_offset + 4 * 4096]]
    ]
    result_df = queries.packed_pieces(spark, medium_dir)
    pieces = result_df.collect()
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("MapInArrow") == 1
    )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert np.mean(assert_contiguous(pieces, 4096)) > 0.99 * 4096


def test_edge_case_documents_round_trip_through_sequences(spark, packing):
    small_packing = replace(packing, window=100, pieces_per_shard=500)
    pieces_df = small_packing.pack(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    actual = []
    for sequence in small_packing.sequences(pieces_df, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        for piece in sequence.pieces:
            chunk = ids[piece.offset : piece.offset + piece.length].tobytes()
            actual.append((piece.doc_id, piece.start, chunk))
    expected = [
        (row[0], byte_offset // 4, ids[byte_offset : byte_offset + 400])
        for row, ids in zip(
            EDGE_CASE_DOCUMENTS,
            _token_bytes(packing, [row[1] for row in EDGE_CASE_DOCUMENTS]),
        )
        for byte_offset in range(0, len(ids), 400)
    ]
    assert_same_rows(actual, expected)


def test_duplicate_rows_spread_across_all_shards_regardless_of_partitioning(
    spark, packing
):
    small_packing = replace(packing, window=64, pieces_per_shard=100)
    rows = [(0, "again and again")] * 300 + [
        (i, prose(i, i % 9)) for i in range(1, 301)
    ]
    single_partition, multi_partition = (
        small_packing.pack(documents(spark, rows, n)).collect() for n in (1, 5)
    )
    assert_same_rows(single_partition, multi_partition)
    assert_contiguous(single_partition, 64)
    assert {piece.copy for piece in single_partition if piece.doc_id == 0} == set(
        range(300)
    )
    assert {
        piece.sequence_id % 6 for piece in single_partition if piece.doc_id == 0
    } == set(range(6))
