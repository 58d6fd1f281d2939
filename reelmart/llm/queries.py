"""Queries that run each corpus operator on the full ``documents`` table in a source directory.

Text and token ids are replaced with digests so that results are cheap to compare across runs.
"""

import os
from dataclasses import replace
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.bpe import ByteLevelBpe, count_token_ids
from reelmart.llm.classifier import QualityClassifier, train_classifier
from reelmart.llm.corpus import get_document_texts, in_fold, collapse_whitespace
from reelmart.llm.exact_dedup import find_exact_duplicates
from reelmart.llm.katz import train_katz
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.merging import CompiledEncoder
from reelmart.llm.near_dedup import find_near_duplicates
from reelmart.llm.packing import pack_pieces, tokenize_into_pieces
from reelmart.llm.quality_rules import apply_quality_rules
from reelmart.llm.secret_scan import DETECTORS, scan_secrets
from reelmart.llm.substring_dedup import remove_repeated_passages

# Minimum score for a good document. Favors recall, since dropping a good one is the costlier error.
QUALITY_THRESHOLD = 0.3
# Held-out fold for each model, as (fold index, number of folds).
QUALITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 7)
# Input format of the target model: vocabulary, context length and end-of-document token id.
VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(join(source_dir, "documents.parquet"))


def read_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteLevelBpe:
    """Load the tokenizer from a directory, defaulting to the local path in ``TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return ByteLevelBpe.read(spark, join(tokenizer_dir, VOCABULARY_FILE))


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with a checksum of the ids."""
    tokenizer = replace(read_tokenizer(docs.sparkSession), encoder=CompiledEncoder)
    pieces = tokenize_into_pieces(docs, tokenizer, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def fit_quality_classifier(docs: DataFrame, source_dir: str) -> QualityClassifier:
    """Train the quality classifier on the ``labels`` table, excluding the test fold."""
    labels = docs.sparkSession.read.parquet(join(source_dir, "labels.parquet"))
    train_labels = labels.filter(~in_fold(*QUALITY_TEST_FOLD))
    return train_classifier(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return find_near_duplicates(read_documents(spark, source_dir))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with the quality classifier and flag those in the held-out fold."""
    docs = read_documents(spark, source_dir)
    score = fit_quality_classifier(docs, source_dir).score(spark, F.col("text"))
    held_out = in_fold(*QUALITY_TEST_FOLD)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained without the test fold."""
    docs = read_documents(spark, source_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    model = train_katz(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalized text."""
    texts = get_document_texts(read_documents(spark, source_dir))
    digest = F.sha2(collapse_whitespace(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(texts).join(texts.select("doc_id", digest), "doc_id")


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, source_dir))
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    pieces = build_sequence_pieces(read_documents(spark, source_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and a digest of the rest."""
    deduplicated = dedup_lines(read_documents(spark, source_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus a list of all findings."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_strong_spans(kind: str) -> Column:
        return F.size(F.filter(strong_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strong_spans = F.filter("spans", lambda span: span["strong"])
    return scan_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            count_strong_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if detector.strong
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = read_tokenizer(spark).round_trip(spark, F.col("text"))
    return read_documents(spark, source_dir).select(
        "doc_id",
        count_token_ids(round_trip["ids"]).alias("n_tokens"),
        F.sha2(round_trip["ids"], 256).alias("ids_sha256"),
        F.sha2(round_trip["text"], 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using language profiles from the full table."""
    return apply_quality_rules(read_documents(spark, source_dir))
