"""Substring deduplication: remove passages that already occur in an earlier document.

Every sliding window of a fixed number of words gets a 64-bit Rabin-Karp hash. Spark groups the
windows by hash to find the first document containing each one. Windows in later documents are
grouped by document and merged into maximal intervals, which are then removed from the texts.

Each block of documents is deduplicated locally before the shuffle, so a passage shared by a
third of the corpus is sent to its hash group once per block rather than once per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    HASH_MULTIPLIER,
    HASH_MULTIPLIER_INVERSE,
    extend_hash,
    positions_in_runs,
    find_runs,
)
from reelmart.llm.corpus import get_document_texts, join_by_id, total_text_bytes
from reelmart.llm.shards import (
    PACKED_BLOCK_BYTES,
    PACKET_SCHEMA,
    Shards,
    as_records,
    sort_by_key,
    unpack_records,
)
from reelmart.llm.tasks import to_list_array, map_blocks
from reelmart.llm.words import Words

INTERVALS_TYPE = "array<struct<start: long, end: long>>"
# Only used to size shards. Texts of one-letter words make shards three times the planned size.
TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shards: Shards | None = None
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Windows are compared by hash on the original input: with n distinct windows, each has a
    collision probability of n / 2**64. Matching is case-sensitive and treats all whitespace alike.

    Returns:
        One row per document with ``doc_id``, ``n_words``, the ``removed`` word intervals
        (zero-based, end exclusive), ``n_removed`` and the remaining ``text``, formatting intact.

    Null text is treated as empty and left unchanged, as are texts shorter than a window and
    repeats within a passage's first document. Texts are never truncated. Rows with a null id are
    dropped, rows sharing an id are deduplicated (see ``deduplicate_by_doc_id``), other columns
    are ignored, and empty input yields empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = get_document_texts(docs)
    shards = shards or Shards.holding(total_text_bytes(texts) / TYPICAL_WORD_BYTES)

    def emit_repeated_spans(packets: pa.Table) -> pa.Table:
        return pa.table(
            shards.send(_find_repeated_spans(unpack_records(packets, 4), window))
        )

    emit_windows = partial(_emit_window_packets, window=window, shards=shards)
    # A retried task must form the same blocks, or its local deduplication would differ.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    windows = shards.route(
        map_blocks(sorted_texts, emit_windows, PACKET_SCHEMA, PACKED_BLOCK_BYTES), 4
    )
    spans = shards.route(
        windows.groupBy("shard").applyInArrow(emit_repeated_spans, PACKET_SCHEMA), 3
    )
    removals = spans.groupBy("shard").applyInArrow(
        _build_removal_intervals, f"doc_id long, removed {INTERVALS_TYPE}"
    )

    schema = f"doc_id long, n_words long, removed {INTERVALS_TYPE}, n_removed long, text string"
    return map_blocks(
        join_by_id(texts, removals, "left"), _remove_block_intervals, schema
    )


def _emit_window_packets(
    block: pa.RecordBatch, window: int, shards: Shards
) -> pa.RecordBatch:
    """Emit (hash, doc id, start word, length) records. Length 0 marks a window still to be checked.

    Duplicates within the block are already resolved and are sent as intervals under random keys.
    """
    hashes, window_counts = Words.of(block["text"]).windows(window)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)
    records = sort_by_key(
        as_records(
            hashes, doc_ids, positions_in_runs(window_counts), np.zeros_like(hashes)
        )
    )
    del hashes, doc_ids
    is_repeated = _occurs_in_earlier_document(records)

    _, span_doc_ids, positions, _ = records[:, is_repeated]
    span_doc_ids, starts, ends = _merge_intervals(
        span_doc_ids, positions, positions + window
    )
    resolved = sort_by_key(
        as_records(
            extend_hash(span_doc_ids, starts), span_doc_ids, starts, ends - starts
        )
    )
    records = records[:, ~is_repeated]
    return shards.send(
        np.insert(records, np.searchsorted(records[0], resolved[0]), resolved, axis=1)
    )


def _occurs_in_earlier_document(windows: np.ndarray) -> np.ndarray:
    """Return a mask of windows that also occur under a lower doc id. Input must be hash-sorted."""
    doc_ids = windows[1].view(np.int64)
    starts, sizes = find_runs(windows[0])
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)


def _find_repeated_spans(records: np.ndarray, window: int) -> np.ndarray:
    """Return a shard's spans to remove as (hashed doc id, start word, length) records."""
    is_resolved = records[3] > 0
    windows = sort_by_key(records[:, ~is_resolved])
    repeated = windows[:, _occurs_in_earlier_document(windows)]
    repeated[3] = window
    _, doc_ids, starts, lengths = np.concatenate(
        [repeated, records[:, is_resolved]], axis=1
    )
    return sort_by_key(as_records(doc_ids * HASH_MULTIPLIER, starts, lengths))


def _build_removal_intervals(packets: pa.Table) -> pa.Table:
    keys, starts, lengths = unpack_records(packets, 3)
    doc_ids, starts, ends = _merge_intervals(
        keys * HASH_MULTIPLIER_INVERSE, starts, starts + lengths
    )
    first_indices, sizes = find_runs(doc_ids)
    bounds = [starts.view(np.int64), ends.view(np.int64)]
    removed = to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), sizes)
    return pa.table(
        {"doc_id": doc_ids[first_indices].view(np.int64), "removed": removed}
    )


def _merge_intervals(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each document."""
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    # Offset each document into a disjoint range so that a single sweep handles all of them.
    doc_offsets = doc_indices.astype(np.uint64) << 32
    starts = np.sort(doc_offsets + starts)
    ends = np.sort(doc_offsets + ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.r_[starts[:1], starts[gaps + 1]]
    ends = np.r_[ends[gaps], ends[-1:]]
    return unique_doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_block_intervals(block: pa.RecordBatch) -> pa.RecordBatch:
    removed = block["removed"].fill_null([])
    texts = block["text"].cast(pa.binary()).to_pylist()
    word_counts, removed_counts, remaining_texts = zip(
        *map(_remove_word_intervals, texts, removed.to_pylist())
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": pa.array(word_counts, pa.int64()),
            "removed": removed,
            "n_removed": pa.array(removed_counts, pa.int64()),
            "text": pa.array(remaining_texts, pa.binary()).view(pa.string()),
        }
    )


def _remove_word_intervals(
    text: bytes, intervals: list[dict[str, int]]
) -> tuple[int, int, bytes]:
    """Return the word count, the removed word count and the remaining text.

    Each word is removed together with its trailing whitespace.
    """
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    parts, position, removed_count = [], 0, 0
    for interval in intervals:
        parts.append(text[position : offsets[interval["start"]]])
        position = offsets[interval["end"]]
        removed_count += interval["end"] - interval["start"]
    return len(offsets) - 1, removed_count, b"".join([*parts, text[position:]])
