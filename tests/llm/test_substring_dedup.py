"""Tests substring deduplication against a brute-force comparison of all word windows."""

import pytest

from reelmart.llm.shards import Shards
from reelmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    split_words,
)


def reference_substring_dedup(texts, window):
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = list(zip(*(words[offset:] for offset in range(window))))
        removed_positions = {
            start + i
            for start, w in enumerate(windows)
            if w in seen_windows
            for i in range(window)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id] = len(words), len(removed_positions), retained_words
        seen_windows.update(windows)
    return results


def collect_dedup_results(result):
    rows = collect_by_doc_id(result, "n_words", "n_removed", "text")
    return {
        doc_id: (n_words, n_removed, split_words(text))
        for doc_id, (n_words, n_removed, text) in rows.items()
    }


def test_edge_cases_match_reference(odd_docs):
    assert collect_dedup_results(
        remove_repeated_passages(odd_docs)
    ) == reference_substring_dedup(EDGE_CASE_TEXTS, 13)


def test_empty_input(odd_docs):
    assert remove_repeated_passages(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("window, shards", [(1, None), (4, Shards(4, bits_per_hop=2))])
def test_overlapping_small_vocabulary_texts_match_reference(spark, window, shards):
    texts = {(-1) ** n * n: generate_text(n, n % 40, vocabulary=7) for n in range(120)}
    result = remove_repeated_passages(create_documents_df(spark, texts), window, shards)
    assert collect_dedup_results(result) == reference_substring_dedup(texts, window)


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    docs = create_documents_df(
        spark, ["a b c", "d e f", "Title\n\na b  c d e f x\ty a b c", "x y a"]
    )
    assert collect_by_doc_id(
        remove_repeated_passages(docs, window=3), "removed", "text"
    ) == {
        0: ([], "a b c"),
        1: ([], "d e f"),
        2: ([(1, 7), (9, 12)], "Title\n\nx\ty "),
        3: ([(0, 3)], ""),
    }
