"""Tests that exact deduplication groups identical texts and handles fingerprint collisions."""

import re
from collections import defaultdict

import pytest

from reelmart.llm.exact_dedup import (
    POLYNOMIAL_HASH_PARAMS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
)

RESULT_COLUMNS = "keep_id", "group_size", "kept"


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids
    }


def test_edge_cases_match_reference(odd_docs):
    assert collect_by_doc_id(
        find_exact_duplicates(odd_docs), *RESULT_COLUMNS
    ) == reference_exact_dedup(EDGE_CASE_TEXTS)


def test_empty_input(odd_docs):
    assert find_exact_duplicates(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    content = "größer als ein Stück 漢字".encode()
    hashes = (
        sum(b * base**i for i, b in enumerate(content)) % p
        for base, p in POLYNOMIAL_HASH_PARAMS
    )
    actual = compute_fingerprints(
        create_documents_df(spark, [content.decode()]), chunk_bytes
    ).first()
    assert actual.fingerprint == ":".join(map(str, [len(content), *hashes]))


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    texts = dict(enumerate(["abcd", "abdc", "abcd", "badc", "abdc", "badc", "dcba"]))
    byte_sum_hash_params = [(1, 251)]
    result = find_exact_duplicates(
        create_documents_df(spark, texts),
        chunk_bytes=2,
        polynomials=byte_sum_hash_params,
    )
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == reference_exact_dedup(texts)


def test_skewed_group_and_large_duplicates_without_broadcast(spark, no_broadcast):
    texts = {n: "the same" if n % 2 else f"text {n}" for n in range(12_000)}
    texts |= {
        -1: LONG_TEXT,
        -2: LONG_TEXT.replace("\n", "\t "),
        -3: LONG_TEXT[:-1] + "!",
    }
    assert collect_by_doc_id(
        find_exact_duplicates(create_documents_df(spark, texts)), *RESULT_COLUMNS
    ) == reference_exact_dedup(texts)
