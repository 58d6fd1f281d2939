"""Tests near-duplicate groups against brute-force Jaccard similarity on full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm.components import label_components
from reelmart.llm.minhash import MinHash
from reelmart.llm.near_dedup import find_near_duplicates
from reelmart.llm.queries import near_duplicate_groups
from reelmart.llm.screening import CandidateFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)

RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def extract_shingles(text):
    words = split_words(ascii_lower(text))
    return set(zip(*(words[offset:] for offset in range(min(len(words), 5)))))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(texts):
    shingle_sets = {
        doc_id: set(map(hash, extract_shingles(text))) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b])
    )
    component_ids = find_connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    }


def test_edge_cases_match_reference(odd_docs):
    assert collect_by_doc_id(
        find_near_duplicates(odd_docs), *RESULT_COLUMNS
    ) == reference_near_dedup(EDGE_CASE_TEXTS)


def test_empty_input(odd_docs):
    assert find_near_duplicates(odd_docs.limit(0)).collect() == []


def test_full_table_matches_reference(spark, source_dir, source_texts):
    assert collect_by_doc_id(
        near_duplicate_groups(spark, source_dir), *RESULT_COLUMNS
    ) == reference_near_dedup(source_texts)


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        make_text("a", 400),
        make_text("a", 300),
        make_text("b", 400),
        make_text("b", 299),
    ]
    docs = create_documents_df(spark, texts)
    assert collect_by_doc_id(find_near_duplicates(docs), "component_id") == {
        0: (0,),
        1: (0,),
        2: (2,),
        3: (3,),
    }


def test_variants_near_threshold_across_many_tiles(spark, no_broadcast):
    rng = random.Random(0)
    variants = [generate_text(1, 150)]
    for n in range(300):
        variants.append(
            apply_random_edits(
                rng.choice(variants[: 1 + n // 3]), n, rng.choice([1, 2, 4, 5, 6])
            )
        )
    texts = dict(zip(rng.sample(range(10**6), len(variants)), variants))
    expected = reference_near_dedup(texts)
    assert 10 < len({component_id for _, component_id, _ in expected.values()}) < 200
    result = find_near_duplicates(
        create_documents_df(spark, texts), tile_documents=16, slice_shingles=1000
    )
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == expected


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text(0, 100)
    texts = {n: f"{passage} {generate_text(n, 50)}" for n in range(1, 300)}
    texts |= {
        300: apply_random_edits(texts[7], 0, 2),
        301: passage,
        302: f"{passage} {generate_text(302, 32)}",
    }
    max_rows_per_call = []

    def spy_trials(self, members, undecided, original_trials=CandidateFilter.trials):
        max_rows_per_call.append(undecided.agg(F.zeroifnull(F.max("rows"))).first()[0])
        return original_trials(self, members, undecided)

    monkeypatch.setattr(CandidateFilter, "trials", spy_trials)
    result = find_near_duplicates(create_documents_df(spark, texts), tile_documents=8)
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == reference_near_dedup(texts)
    assert max(max_rows_per_call) <= 1


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_minhash_estimates_are_corrected_for_collisions(spark, bits):
    minhash = MinHash(bits=bits)
    shingle_hashes = np.random.default_rng(bits).integers(
        0, 2**64, (200, 400), np.uint64
    )
    left, right = (
        minhash.signatures(minhash.minima(list(shingle_sets)))
        for shingle_sets in (shingle_hashes[:, :350], shingle_hashes[:, 50:])
    )
    estimates = minhash.estimate_table(left, right)
    assert left.shape == (200, 256 * bits // 64)
    assert estimates.diagonal().mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.diagonal().min() > minhash.least_estimate(0.75)
    assert estimates.diagonal(1).mean() == pytest.approx(0, abs=0.015)
    columns = (
        F.lit(signatures[0].view(np.int64).tolist()) for signatures in (left, right)
    )
    assert (
        spark.range(1).select(minhash.estimate(*columns)).first()[0] == estimates[0, 0]
    )


@pytest.mark.parametrize("links_per_batch", [1, 7, 1000])
def test_components_are_independent_of_arrow_batch_size(
    spark, settings, links_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)})
    nodes = random.Random(1).sample(range(-500, 500), 120)
    edges = [(a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:])) if n % 40 != 20]
    edges_df = spark.createDataFrame(edges, "doc_id long, other_id long")
    assert dict(label_components(edges_df).collect()) == find_connected_components(
        nodes, edges
    )


def test_large_star_graph_is_labeled_with_min_id_instead_of_hub(spark, no_broadcast):
    hub = F.lit(15_000).cast("long").alias("other_id")
    edges_df = spark.range(0, 30_000, numPartitions=6).select(
        F.col("id").alias("doc_id"), hub
    )
    assert label_components(edges_df).groupBy("component_id").count().collect() == [
        (0, 30_000)
    ]
