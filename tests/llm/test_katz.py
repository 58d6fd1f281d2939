"""Tests Katz backoff scores against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from reelmart.llm import ngram_blocks
from reelmart.llm.katz import RESERVED_PROBABILITY_MASS, KatzModel, train_katz
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    split_words,
)

END_TOKEN = ""


def extract_ngrams(text, order):
    """Return the longest n-gram of at most `order` tokens ending at each token."""
    tokens = (END_TOKEN, *split_words(ascii_lower(text)), END_TOKEN)
    return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]


def build_reference_scorer(texts, order):
    counts = Counter(
        g[i:]
        for text in texts
        for g in extract_ngrams(text, order)
        for i in range(len(g))
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    ngrams_by_context = defaultdict(list)
    for ngram in counts:
        ngrams_by_context[ngram[:-1]].append(ngram)
    context_totals = {
        context: sum(map(counts.get, ngrams))
        for context, ngrams in ngrams_by_context.items()
    }

    def discount(length, r):
        try:
            a = 6 * count_of_counts[length, 6] / count_of_counts[length, 1]
            d = (
                (r + 1)
                * count_of_counts[length, r + 1]
                / count_of_counts[length, r]
                / r
                - a
            ) / (1 - a)
        except ZeroDivisionError:
            return 1
        return d if r <= 5 and 0 < d < 1 else 1

    @cache
    def backoff_weight(context):
        remaining_mass = 1 - sum(map(probability, ngrams_by_context[context]))
        lower_order_mass = (
            sum(probability(ngram[1:]) for ngram in ngrams_by_context[context])
            if context
            else 0
        )
        return remaining_mass / (1 - lower_order_mass)

    def probability(ngram):
        if count := counts[ngram]:
            return (
                discount(len(ngram), count)
                * count
                / (context_totals[ngram[:-1]] + RESERVED_PROBABILITY_MASS)
            )
        return backoff_weight(ngram[:-1]) * (probability(ngram[1:]) if ngram[1:] else 1)

    return lambda text: sum(
        log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def assert_scores(result, texts, reference_scorer):
    actual = {
        doc_id: score for doc_id, (score,) in collect_by_doc_id(result, "score").items()
    }
    assert actual == pytest.approx(
        {i: reference_scorer(text) for i, text in texts.items()}, rel=1e-7
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_training_and_held_out_scores_match_reference(spark, order):
    texts = {n: generate_text(n, n % 90, vocabulary=2000) for n in range(240)}
    training_texts = [texts[n] for n in range(200)]
    model = train_katz(create_documents_df(spark, training_texts), order)
    assert (model.summary.discounts(order) < 1).any()
    assert_scores(
        model.score(create_documents_df(spark, texts)),
        texts,
        build_reference_scorer(training_texts, order),
    )


def test_edge_cases_match_reference(odd_docs):
    result = train_katz(odd_docs).score(odd_docs)
    assert_scores(
        result, EDGE_CASE_TEXTS, build_reference_scorer(EDGE_CASE_TEXTS.values(), 2)
    )


def test_empty_training_and_scoring_input(odd_docs):
    model = train_katz(odd_docs.limit(0))
    assert set(
        collect_by_doc_id(model.score(odd_docs), "n_known", "score").values()
    ) == {(0, 0.0)}
    assert model.score(odd_docs.limit(0)).collect() == []


def test_text_probabilities_sum_to_one(spark):
    model = train_katz(
        create_documents_df(
            spark, [""] * 300 + ["a"] * 40 + ["b"] * 30 + ["a b", "b b"]
        ),
        3,
    )
    all_texts = frontier = [""]
    for _ in range(7):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        all_texts = all_texts + frontier
    scores = collect_by_doc_id(
        model.score(create_documents_df(spark, all_texts)), "score"
    )
    assert sum(10**score for (score,) in scores.values()) == pytest.approx(1, abs=1e-6)


def test_saved_model_scores_larger_corpus_in_multiple_waves(
    spark, tmp_path, monkeypatch
):
    training_texts = [generate_text(n, 50) for n in range(20)]
    train_katz(create_documents_df(spark, training_texts), location=str(tmp_path))
    with pytest.raises(FileExistsError):
        train_katz(create_documents_df(spark, training_texts), location=str(tmp_path))

    monkeypatch.setattr(ngram_blocks, "MIN_BLOCKS_PER_WAVE", 3)
    monkeypatch.setattr(ngram_blocks, "RECORDS_PER_SHARD", 100)
    texts = {n: generate_text(n, 60) for n in range(150)}
    result = KatzModel.load(spark, str(tmp_path)).score(
        create_documents_df(spark, texts).repartition(10)
    )
    assert_scores(result, texts, build_reference_scorer(training_texts, 2))
