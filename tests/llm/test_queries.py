"""Tests full-table queries against SQL or Python references and checks their physical plans."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import duckdb
import pytest

from reelmart.llm import queries, queries_sql, storage
from tests.llm.corpora import ascii_lower, split_words
from tests.support import get_physical_plan, collect_sorted_rows

EXPECTED_SQL = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.repeated_line_removal: queries_sql.REPEATED_LINE_REMOVAL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, source_dir, no_broadcast, query):
    result = query(spark, source_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXPECTED_SQL[query])
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == sorted(expected.fetchall())


def test_language_model_counts_and_base_scores(spark, source_dir, source_texts):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), ""]
        for doc_id, text in source_texts.items()
    }
    held_out = {doc_id for doc_id in tokens if crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id):
        token_counts = [counts[token] for token in tokens[doc_id]]
        base_score = pytest.approx(
            sum(
                log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
            )
        )
        return (
            doc_id,
            doc_id in held_out,
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total,
            base_score,
        )

    scores_df = queries.language_model_scores(spark, source_dir)
    assert collect_sorted_rows(scores_df.drop("score")) == [
        build_expected_row(doc_id) for doc_id in sorted(tokens)
    ]


@pytest.mark.parametrize(
    "query", [queries.secret_findings, queries.quality_rule_verdicts]
)
def test_secret_scan_and_quality_rules_avoid_python_udfs_and_cross_joins(
    spark, source_dir, monkeypatch, query
):
    plans = []

    def spy_write(df, location, original_write=storage.write_parquet):
        plans.append(get_physical_plan(df))
        original_write(df, location)

    monkeypatch.setattr(storage, "write_parquet", spy_write)
    storage.stored(query(spark, source_dir), "result")
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
