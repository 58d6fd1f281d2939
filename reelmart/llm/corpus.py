"""Word and document definitions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.storage import stored
from reelmart.operators.joins import fits_broadcast, shuffle_hint
from reelmart.operators.key_sets import count_rows_and_keys

# A word is a run of any characters other than the six ASCII whitespace characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Fold assignment is deterministic."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest text
    is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    row_count, distinct_id_count = count_rows_and_keys(
        docs_with_id.select("doc_id"), ["doc_id"]
    )
    if row_count == distinct_id_count:
        return docs_with_id
    sort_key = F.struct("text", F.md5(F.to_json(F.struct("*"))))
    deduped = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return deduped.select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` via :func:`deduplicate_by_doc_id`, with null text as empty."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return deduplicate_by_doc_id(texts)


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join documents to a lookup table with at most one row per key.

    A small lookup table is broadcast to avoid shuffling the texts. It is materialised first, so
    the join strategy is chosen from its actual size.
    """
    lookup_df = stored(lookup_df, "findings")
    hint = "broadcast" if fits_broadcast(lookup_df) else shuffle_hint(lookup_df)
    return docs.join(lookup_df.hint(hint), key, how)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
