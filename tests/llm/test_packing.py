"""Tests that sequence packing places each token exactly once with little unused capacity."""

from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from reelmart.llm.queries import packed_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS


def compute_expected_pieces(library_tokenizer, texts):
    pieces = {}
    for doc_id, text in texts.items():
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            pieces[doc_id, piece_index] = (
                start,
                end - start,
                np.array(token_ids[start:end], "<u4").tobytes(),
            )
    return pieces


def validate_sequence_lengths(rows, capacity):
    """Assert that sequences have no gaps or overlaps and fit `capacity`; return their lengths."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_placement_matches_brute_force_best_fit(sizes, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    free_spaces = []
    for size in sizes:
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=12
        )
        if best_fit_space < 12:
            free_spaces.remove(best_fit_space)
        elif size < 12 and len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        if best_fit_space > size:
            free_spaces.append(best_fit_space - size)
        assert bins.place(size)[1] == 12 - best_fit_space


def test_edge_cases_are_packed_and_assembled(odd_docs, tokenizer, library_tokenizer):
    packed_df = pack_pieces(tokenize_into_pieces(odd_docs, tokenizer, 2, 1024), 1024)
    rows = packed_df.collect()
    actual = {(row.doc_id, row.piece): (row.start, row.length, row.ids) for row in rows}
    assert len(actual) == len(rows) and actual == compute_expected_pieces(
        library_tokenizer, EDGE_CASE_TEXTS
    )
    validate_sequence_lengths(rows, 1024)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id].ids.startswith(row.ids, row.offset * 4)
        assert row.offset in sequences[row.sequence_id].offsets


def test_empty_input(odd_docs, tokenizer):
    assert (
        pack_pieces(
            tokenize_into_pieces(odd_docs.limit(0), tokenizer, 2, 1024), 1024
        ).collect()
        == []
    )


def test_full_table_matches_reference_with_high_utilization(
    spark, source_dir, source_texts, library_tokenizer
):
    rows = packed_sequences(spark, source_dir).collect()
    expected = compute_expected_pieces(library_tokenizer, source_texts)
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, start, length, crc32(token_bytes))
        for key, (start, length, token_bytes) in expected.items()
    )
    lengths = validate_sequence_lengths(rows, 1024)
    assert sum(lengths.values()) > 0.99 * 1024 * len(lengths)


def test_packing_with_ties_and_duplicates_is_independent_of_partitioning(spark):
    columns = (
        "id % 2500 AS doc_id",
        "0 AS piece",
        "id * 7 % 50 + 1 AS length",
        "'old' AS offset",
    )
    first, second = (
        pack_pieces(
            spark.range(0, 3000, 1, num_partitions).selectExpr(*columns), 50, 32, 500
        ).collect()
        for num_partitions in (1, 5)
    )
    assert len(first) == 3000 and sorted(first) == sorted(second)
    lengths = validate_sequence_lengths(first, 50)
    assert len({sequence_id >> 32 for sequence_id in lengths}) == 6
    assert sum(lengths.values()) > 0.9 * 50 * len(lengths)
