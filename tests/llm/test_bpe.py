"""Tests that BPE token ids and decoded text match the ``tokenizers`` library."""

import os
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.llm.bpe import ByteLevelBpe, serialize_token_ids
from reelmart.llm.merging import BacktrackingEncoder, CompiledEncoder
from reelmart.llm.pretokens import pretokenize
from reelmart.llm.queries import token_round_trip
from tests.llm.corpora import collect_by_doc_id

# Fragments covering every kind of pre-token boundary. U+088F is a letter only in recent Unicode versions.
FRAGMENTS = [
    *"abst1²!' \n\t\x1c\x85\u00a0\u2003\u3000\u088f\u0301é漢\U0001f600\x00",
    *("  ", "'s", "'re", "'LL", " the", "<|endoftext|>", "<|end", "oftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def encode_with_library(library_tokenizer, text):
    return library_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BacktrackingEncoder, CompiledEncoder])
def each_tokenizer(tokenizer, request):
    return replace(tokenizer, encoder=request.param)


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_pretokenize_matches_library(library_tokenizer, texts):
    split = library_tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [
        text[start:end].encode() for text in texts for _, (start, end) in split(text)
    ]
    assert pretokenize(pa.array(texts), ())[0].to_pylist() == expected


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_encode_matches_library(each_tokenizer, library_tokenizer, texts):
    actual = each_tokenizer.encode_block(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert list(map(ids_of, actual)) == [
        encode_with_library(library_tokenizer, text) for text in texts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_decode_handles_invalid_utf8_and_unknown_ids(tokenizer, library_tokenizer, ids):
    actual = tokenizer.decode_block(
        pa.array([serialize_token_ids(ids), None])
    ).to_pylist()
    assert actual == [library_tokenizer.decode(ids, skip_special_tokens=False), ""]


@settings(max_examples=500)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab"),
)
def test_backtracking_matches_naive_bpe_for_arbitrary_merges(candidate_pairs, text):
    tokens, merges = [b"a", b"b"], {}
    for left, right in candidate_pairs:
        pair = left % len(tokens), right % len(tokens)
        if (merged_token := tokens[pair[0]] + tokens[pair[1]]) not in tokens:
            merges[len(tokens)] = pair
            tokens.append(merged_token)
    expected = ["ab".index(letter) for letter in text]
    for token_id, pair in merges.items():
        for index in range(len(expected)):
            if tuple(expected[index : index + 2]) == pair:
                expected[index : index + 2] = [token_id]
    assert BacktrackingEncoder(tokens, merges)(text.encode()) == expected


@pytest.mark.parametrize("unit", ["a", "-", " ", "\n", "0", "ab", "thein", "漢字"])
def test_encodes_very_long_pretoken(tokenizer, library_tokenizer, unit):
    text = unit * 50_001
    actual = replace(tokenizer).encode_block(pa.array([text]))[0].as_py()
    assert ids_of(actual) == encode_with_library(library_tokenizer, text)


def test_edge_case_rows_round_trip(spark, odd_docs, tokenizer, library_tokenizer):
    ids = tokenizer.encode(spark, F.col("text"))
    columns = "text", ids, tokenizer.decode(spark, ids)
    rows = odd_docs.select(*columns).collect()
    assert len(rows) == odd_docs.count()
    for text, packed, decoded in rows:
        assert (ids_of(packed), decoded) == (
            encode_with_library(library_tokenizer, text),
            text or "",
        )
    assert odd_docs.limit(0).select(*columns).collect() == []


def test_full_table_round_trip_matches_library(
    spark, source_dir, source_texts, library_tokenizer
):
    def compute_expected_row(text):
        ids = np.array(encode_with_library(library_tokenizer, text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    actual = collect_by_doc_id(
        token_round_trip(spark, source_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == {
        doc_id: compute_expected_row(text) for doc_id, text in source_texts.items()
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.read(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
