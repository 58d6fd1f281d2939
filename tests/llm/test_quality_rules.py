"""Tests quality metrics against a Python reference, and rejection of language profile outliers."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from reelmart.llm.queries import quality_rule_verdicts
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    split_words,
)

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_documents_with_lang(spark, texts, lang="xx"):
    return create_documents_df(spark, texts).withColumn("lang", F.lit(lang))


def test_edge_cases_match_reference(odd_docs):
    actual = apply_quality_rules(odd_docs).select("doc_id", *RESULT_COLUMNS).collect()
    expected = [
        (row.doc_id, *reference_quality_metrics(row.text)) for row in odd_docs.collect()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input(odd_docs):
    assert apply_quality_rules(odd_docs.limit(0)).collect() == []


def test_random_repetitive_texts_match_reference(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "é<", "\n", " \n", "c\r\n", "#\t"]
    texts = {n: "".join(rng.choices(fragments, k=n % 150)) for n in range(300)}
    actual = collect_by_doc_id(
        apply_quality_rules(create_documents_with_lang(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }


def test_jensen_shannon_distance(spark):
    def entropy(probs):
        return -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()

    p = np.array([3, 0, 1, 0]) / 4
    q = np.array([1, 2, 7, 0]) / 10
    expected_distance = np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
    pairs = [
        ([1, 2], [2, 4]),
        ([5, 0], [0, 1]),
        ([3, 0, 1, 0], [1, 2, 7, 0]),
        ([0, 0], [1, 1]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs)
    )
    assert tuple(distances_df.first()) == (0, 1, pytest.approx(expected_distance), None)


def test_language_profile_counts_character_classes_and_common_words(spark):
    docs = create_documents_with_lang(spark, ["The b a\nthe é 42, x!"])
    profile = build_language_profiles(docs, common_words=2).first()
    assert profile.common_words == ["the", "a"]
    assert profile.word_histogram == [2, 1, 4]
    assert profile.class_histogram == [6, 8, 1, 1, 2, 1, 1]


def test_outliers_are_rejected_unless_too_short_to_evaluate(spark):
    profiles = build_language_profiles(
        create_documents_with_lang(spark, [generate_text(n, 400) for n in range(30)])
    )
    rare_words = [word for word in generate_text(50, 2000).split() if len(word) > 2]
    texts = [
        generate_text(51, 300),
        generate_text(52, 300).upper(),
        generate_text(53, 300).replace(" ", "$$$ "),
        " ".join(rare_words[:300]),
        " ".join(rare_words[:60]),
    ]
    results = collect_by_doc_id(
        apply_quality_rules(create_documents_with_lang(spark, texts), profiles), "kept"
    )
    assert [results[n][0] for n in range(5)] == [True, False, False, False, True]
    unprofiled_df = apply_quality_rules(
        create_documents_with_lang(spark, texts, "yy"), profiles
    )
    assert set(collect_by_doc_id(unprofiled_df, "kept", "class_distance").values()) == {
        (True, None)
    }


def test_null_language_uses_only_character_distribution(spark):
    texts = [
        *(generate_text(n, 400) for n in range(20)),
        generate_text(20, 400).replace("e", "u"),
    ]
    docs = create_documents_with_lang(
        spark, [*texts, generate_text(21, 400).upper()], lang=None
    )
    results = collect_by_doc_id(apply_quality_rules(docs), "kept", "word_distance")
    assert (results[20], results[21]) == ((True, None), (False, None))


def test_full_table_matches_reference_and_labels(spark, source_dir, source_texts):
    result_df = quality_rule_verdicts(spark, source_dir)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == {
        i: reference_quality_metrics(text) for i, text in source_texts.items()
    }
    labeled_rows = result_df.join(
        spark.read.parquet(f"{source_dir}/labels.parquet"), "doc_id"
    ).collect()
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
