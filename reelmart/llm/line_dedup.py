"""Line-level deduplication: drop lines, such as menus and footers, seen in an earlier document.

A line's deduplication key is the line with surrounding whitespace stripped and ASCII letters
lowercased. Keys are identified by a 128-bit hash. Each document is joined to the keys it owns
(those it contains first) and drops its other lines, so the many documents that share a line never
have to be shuffled to the same partition.
"""

from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelmart.llm.corpus import get_document_texts, join_by_id
from reelmart.llm.line_runs import LINE_HASH_SCHEMA, LineHashIndex
from reelmart.llm.storage import stored
from reelmart.llm.tasks import map_blocks
from reelmart.operators.joins import union_all
from reelmart.runtime.scratch import create_scratch_folder

# Shorter keys, such as blank lines and closing brackets, repeat legitimately and are always kept.
MIN_KEY_CHARS = 10


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = 6
) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that contains its key.

    Keys shorter than ``min_chars`` code points are not deduplicated. The corpus is added to a new
    :class:`LineHashIndex` in ``batches`` ascending id ranges. The number of batches limits how
    many lines are shuffled at once and does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``.

    Null or empty text counts as one empty line. All occurrences of a key within its first document
    are kept, and texts are never truncated. Rows with a null id are dropped, duplicate ids count
    once (see ``deduplicate_by_doc_id``), and other columns are ignored. Empty input produces empty
    output.
    """
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    line_hashes = stored(_compute_line_hashes(texts, min_chars), "lines")
    index = LineHashIndex(spark, create_scratch_folder(spark, "line-runs"))
    owners_by_batch = [
        index.add(batch_id, batch)
        for batch_id, batch in enumerate(_split_by_id_range(line_hashes, batches))
    ]
    return _drop_duplicate_lines(texts, union_all(owners_by_batch), min_chars)


def dedup_batch(
    docs: DataFrame, index: LineHashIndex, batch_id: int, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Apply :func:`dedup_lines` incrementally to a new batch. Earlier batches take precedence."""
    texts = get_document_texts(docs)
    return _drop_duplicate_lines(
        texts, index.add(batch_id, _compute_line_hashes(texts, min_chars)), min_chars
    )


def _split_by_id_range(line_hashes: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split the rows into at most ``num_ranges`` ascending ``doc_id`` ranges of similar size."""
    fractions = [step / num_ranges for step in range(1, num_ranges + 1)]
    quantiles = (
        line_hashes.agg(F.percentile_approx("doc_id", fractions)).first()[0] or []
    )
    starts = sorted({-(2**63), *quantiles[:-1]})
    ranges = pairwise([*starts, 2**63])
    return [
        line_hashes.filter(F.col("doc_id").between(start, end - 1))
        for start, end in ranges
    ]


def _hash_line_key(line: bytes, min_chars: int) -> bytes | None:
    """Return the hash of the line's key, or None if the key is shorter than ``min_chars``."""
    key = line.strip().lower()
    return (
        xxh3_128_digest(key) if len(key.decode(errors="replace")) >= min_chars else None
    )


def _compute_line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_block(block: pa.RecordBatch) -> pa.RecordBatch:
        min_doc_ids: dict[bytes, int] = {}
        for doc_id, lines in zip(block["doc_id"].to_pylist(), _split_lines(block)):
            for line in lines:
                if line_hash := _hash_line_key(line, min_chars):
                    min_doc_ids[line_hash] = min(
                        doc_id, min_doc_ids.get(line_hash, doc_id)
                    )
        hashes = pa.array(min_doc_ids.keys(), pa.binary())
        doc_ids = list(min_doc_ids.values())
        return pa.record_batch(
            {"line_hash": hashes, "doc_id": pa.array(doc_ids, pa.int64())}
        )

    return map_blocks(texts, hash_block, LINE_HASH_SCHEMA)


def _drop_duplicate_lines(
    texts: DataFrame, line_owners: DataFrame, min_chars: int
) -> DataFrame:
    hashes_by_doc = line_owners.groupBy("doc_id").agg(
        F.collect_list("line_hash").alias("owned")
    )
    texts_with_hashes = join_by_id(texts, hashes_by_doc, "left")
    schema = "doc_id long, n_lines long, n_dropped long, text string"
    return map_blocks(
        texts_with_hashes, partial(_filter_block, min_chars=min_chars), schema
    )


def _filter_block(block: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    line_counts, dropped_counts, texts = [], [], []
    for lines, owned_hashes in zip(_split_lines(block), block["owned"].to_pylist()):
        hashes_to_keep = {None, *(owned_hashes or ())}
        kept_lines = [
            line for line in lines if _hash_line_key(line, min_chars) in hashes_to_keep
        ]
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(kept_lines))
        texts.append(b"\n".join(kept_lines))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_lines": line_counts,
            "n_dropped": dropped_counts,
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def _split_lines(block: pa.RecordBatch) -> list[list[bytes]]:
    return [text.split(b"\n") for text in block["text"].cast(pa.binary()).to_pylist()]
