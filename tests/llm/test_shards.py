"""Tests that packed records are routed unchanged to their key's shard in one or more shuffles."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm.arrays import factorize_hashes
from reelmart.llm.shards import (
    PACKET_SCHEMA,
    RECORDS_PER_SHARD,
    Shards,
    sort_by_key,
    pack_records,
    unpack_records,
)
from reelmart.llm.tasks import ship_package, iter_text_blocks
from reelmart.llm.words import Words
from tests.llm.corpora import split_words

UINT64_VALUES = st.integers(0, 2**64 - 1)
TEXTS = st.lists(
    st.none() | st.text("ab \n\x0b\x1c\u00a0é", max_size=30), min_size=1, max_size=6
)


@given(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES)), st.integers(1, 20))
def test_pack_unpack_round_trip(pairs, bits):
    records = sort_by_key(np.array(pairs, np.uint64).reshape(-1, 2).T)
    assert np.array_equal(
        unpack_records(pa.table(pack_records(records, bits)), 2), records
    )


def test_packet_routing_is_independent_of_order_within_equal_keys():
    original, reordered = (
        np.array([[5, 5, 9], values], np.uint64) for values in ([1, 2, 3], [2, 1, 3])
    )
    assert pack_records(original, 3)["lot"] == pack_records(reordered, 3)["lot"]


@pytest.mark.parametrize("shards", [Shards(3), Shards(5, bits_per_hop=2)])
def test_records_are_routed_to_shard_by_key(spark, shards):
    blocks = np.random.default_rng(0).integers(0, 2**64, (4, 2, 500), np.uint64)
    packets = pa.Table.from_batches(shards.send(sort_by_key(block)) for block in blocks)
    ship_package(spark)
    routed = shards.route(spark.createDataFrame(packets, PACKET_SCHEMA), 2).toArrow()
    for row_index, shard in enumerate(routed["shard"].to_pylist()):
        assert set(
            unpack_records(routed.slice(row_index, 1), 2)[0] >> (64 - shards.bits)
        ) == {shard}
    assert np.array_equal(
        sort_by_key(unpack_records(routed, 2)),
        sort_by_key(np.concatenate(blocks, axis=1)),
    )


@given(st.lists(UINT64_VALUES | st.integers(0, 9)))
def test_factorize_is_exact_for_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    for actual, expected in zip(
        factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**13])
def test_shard_size_is_bounded_for_any_record_count(count):
    assert count / 2 ** Shards.holding(count).bits <= RECORDS_PER_SHARD


@given(TEXTS, st.integers(1, 40))
def test_text_blocks_preserve_rows_and_have_bounded_size(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks(iter([batch]), max_bytes)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(
        len("".join(filter(None, block[1:])).encode()) <= max_bytes for block in blocks
    )


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    hashes, _ = Words.of(pa.array(texts, pa.string())).windows(width)
    windows = [
        w for text in texts for w in zip(*(split_words(text)[i:] for i in range(width)))
    ]
    pairs = set(zip(windows, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(windows)) == len(set(hashes.tolist()))
