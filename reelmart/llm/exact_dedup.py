"""Exact deduplication using polynomial fingerprints, verified byte for byte.

A text's fingerprint is the polynomial whose coefficients are its bytes, evaluated modulo two
primes. The hash is composable: a chunk at byte offset n contributes its own hash times
``base**n``. Chunks of a large document can therefore be hashed by separate tasks and then summed.

Fingerprints only identify candidates. Each candidate is compared, chunk by chunk, with the first
document that has the same fingerprint, so no task has to hold a whole duplicate group or two full
texts for comparison.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import get_document_texts, collapse_whitespace
from reelmart.llm.storage import stored
from reelmart.llm.tasks import map_blocks
from reelmart.operators.joins import lookup_join, union_all

# The (base, prime modulus) of each polynomial hash. Moduli must stay below 2**31.
POLYNOMIAL_HASH_PARAMS = (
    (1_103_515_245, 2_147_483_647),
    (1_664_525_003, 2_147_483_629),
)
# Up to this size, the sum of a chunk's terms cannot overflow 64 bits.
MAX_CHUNK_BYTES = 2**24

PolynomialHashParams = Sequence[tuple[int, int]]


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 2**16,
    polynomials: PolynomialHashParams = POLYNOMIAL_HASH_PARAMS,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    The result is independent of ``chunk_bytes`` and ``polynomials``: hash collisions are
    detected, and the colliding texts are compared with each other in another pass.

    Returns:
        One row per document with ``doc_id``, ``keep_id`` (the smallest id with identical text),
        ``group_size`` and ``kept``.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    duplicate ids count once (see ``deduplicate_by_doc_id``), and other columns are ignored. Empty
    input produces empty output.
    """
    texts = get_document_texts(docs)
    fingerprints = stored(
        compute_fingerprints(texts, chunk_bytes, polynomials), "fingerprints"
    )
    candidates = _find_duplicate_candidates(fingerprints)
    candidate_texts = texts.join(candidates.select("doc_id"), "doc_id", "left_semi")
    chunks = stored(_split_into_chunks(candidate_texts, chunk_bytes), "chunks")

    verified = []
    while not (collisions := _find_hash_collisions(candidates, chunks)).isEmpty():
        verified.append(candidates.join(collisions, "doc_id", "left_anti"))
        candidates = _find_duplicate_candidates(
            candidates.join(collisions, "doc_id", "left_semi").drop("keep_id")
        )
    duplicates = union_all([*verified, candidates]).select("doc_id", "keep_id")

    group_sizes = duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    groups = lookup_join(duplicates, group_sizes, "keep_id", row_id="doc_id")
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def compute_fingerprints(
    texts: DataFrame,
    chunk_bytes: int,
    polynomials: PolynomialHashParams = POLYNOMIAL_HASH_PARAMS,
) -> DataFrame:
    """Compute a ``fingerprint`` (length and hashes) per ``doc_id``, after collapsing whitespace."""
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"a chunk has 1 to {MAX_CHUNK_BYTES} bytes")
    is_large = F.octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).unionByName(
        large_doc_chunks
    )

    moduli = {
        f"hash_{index}": modulus for index, (_, modulus) in enumerate(polynomials)
    }
    schema = ", ".join(f"{name} long" for name in ["doc_id", "length", *moduli])
    hash_chunks = partial(
        _compute_partial_hashes, polynomials=polynomials, chunk_bytes=chunk_bytes
    )
    hash_sums = [F.sum(name) % modulus for name, modulus in moduli.items()]
    fingerprint = F.concat_ws(":", F.sum("length"), *hash_sums).alias("fingerprint")
    return map_blocks(chunks, hash_chunks, schema).groupBy("doc_id").agg(fingerprint)


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Collapse whitespace and explode each text into binary chunks with their ``offset``.

    An empty text produces one empty chunk.
    """
    normalised = texts.select(
        "doc_id", collapse_whitespace(F.col("text")).cast("binary").alias("text")
    )
    last_byte = F.greatest(F.length("text") - 1, F.lit(0))
    offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(chunk_bytes)))
    chunk = F.substring("text", F.col("offset") + 1, chunk_bytes)
    return normalised.withColumn("offset", offsets).withColumn("text", chunk)


def _compute_partial_hashes(
    chunks: pa.RecordBatch, polynomials: PolynomialHashParams, chunk_bytes: int
) -> pa.RecordBatch:
    """Compute each chunk's contribution to the length and hashes of its document."""
    contents = [np.frombuffer(chunk, np.uint8) for chunk in chunks["text"].to_pylist()]
    offsets = chunks["offset"].to_pylist()
    columns = {
        "doc_id": chunks["doc_id"],
        "length": [len(content) for content in contents],
    }
    for index, (base, modulus) in enumerate(polynomials):
        powers = _modular_powers(base, modulus, chunk_bytes)
        columns[f"hash_{index}"] = [
            int(content @ powers[: len(content)]) * pow(base, offset, modulus) % modulus
            for content, offset in zip(contents, offsets)
        ]
    return pa.record_batch(columns)


@cache
def _modular_powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, with the group's smallest id as ``keep_id``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("size")
    )
    duplicate_groups = groups.filter("size > 1").drop("size")
    return stored(
        lookup_join(fingerprints, duplicate_groups, "fingerprint", row_id="doc_id"),
        "suspects",
    )


def _find_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ids of candidates that differ from their ``keep_id`` document in any chunk."""
    candidate_chunks = (
        candidates.filter("doc_id != keep_id")
        .select("doc_id", "keep_id")
        .join(chunks, "doc_id")
    )
    original_chunks = chunks.withColumnsRenamed(
        {"doc_id": "keep_id", "text": "original"}
    )
    chunk_pairs = lookup_join(
        candidate_chunks, original_chunks, ["keep_id", "offset"], row_id="doc_id"
    )
    return stored(chunk_pairs.filter("text != original").select("doc_id"), "differing")
