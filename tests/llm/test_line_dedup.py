"""Tests that duplicate lines are kept only in their first document, regardless of batching."""

import pytest

from reelmart.llm.line_dedup import dedup_batch, dedup_lines
from reelmart.llm.line_runs import LINE_HASH_SCHEMA, LineHashIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    create_documents_df,
)

RESULT_COLUMNS = "n_lines", "n_dropped", "text"


def reference_line_dedup(texts):
    first_doc_by_key, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        for line in lines:
            key = ascii_lower(line).strip(" \t\n\x0b\x0c\r")
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return results


def generate_pages(count):
    return {
        n: f"same footer\nline number {n * 7 % 31}\nline number {n}\n--"
        for n in range(count)
    }


def test_edge_cases_match_reference(odd_docs):
    assert collect_by_doc_id(
        dedup_lines(odd_docs), *RESULT_COLUMNS
    ) == reference_line_dedup(EDGE_CASE_TEXTS)


def test_empty_input(odd_docs):
    assert dedup_lines(odd_docs.limit(0)).collect() == []


def test_line_key_normalization(spark):
    first = "Ten points\nten points\nnine only\nÉlan vital\nééééééééé"
    second = (
        "\t TEN POINTS\r\nten  points\nnine only\nélan vital\nééééééééé\nTen points"
    )
    result = collect_by_doc_id(
        dedup_lines(create_documents_df(spark, [first, second]), batches=1), "text"
    )
    assert result == {
        0: (first,),
        1: ("ten  points\nnine only\nélan vital\nééééééééé",),
    }


def test_incremental_dedup_compacts_index_and_supports_batch_replay(spark, tmp_path):
    texts, actual = generate_pages(60), {}
    batches = [
        {n: texts[n] for n in range(start, start + 12)} for start in range(0, 60, 12)
    ]
    for batch_id in [0, 1, 2, 1, 3, 4]:
        index = LineHashIndex(spark, str(tmp_path), buckets=3, runs_per_level=2)
        actual |= collect_by_doc_id(
            dedup_batch(create_documents_df(spark, batches[batch_id]), index, batch_id),
            *RESULT_COLUMNS,
        )
    assert actual == reference_line_dedup(texts)
    assert [len(list(tmp_path.glob(f"level-{level}/*"))) for level in range(3)] == [
        5,
        2,
        1,
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(LookupError):
        dedup_batch(create_documents_df(spark, batches[0]), index, 6)


def test_index_lookup_shuffles_only_incoming_batch(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path))
    lines_df = spark.createDataFrame(
        [(bytes([n]), n) for n in range(99)], LINE_HASH_SCHEMA
    )
    index.add(0, lines_df.filter("doc_id < 30"))
    index.add(1, lines_df.filter("doc_id < 60"))
    plan = index.unseen(2, lines_df)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
