"""Tests for the actor leaderboard, which aggregates by numeric key and reports by name."""

from decimal import Decimal

import pytest

from reelmart.plans.tables import DIM_CAST_CREW, DIM_DATE, FACT_TABLE
from reelmart.reports.catalogue import actor_leaderboard
from reelmart.reports.star import StoredStar
from reelmart.sources.extracts import DataFrameSource
from tests.support import create_df, make_records, collect_sorted_rows

CAST = make_records(
    "cast_id actor1_name actor2_name",
    (1, "A", "B"),
    (2, "B", "B"),
    (3, None, "A"),
    (4, "", "Unknown"),
    (5, "Unknown", None),
    (6, "A", "Unwatched"),
)
FACTS = make_records(
    "diary_entry_id user_id film_id rating",
    (1, 1, 1, Decimal(4)),
    (1, 1, 1, Decimal(4)),
    (2, 1, 2, Decimal(1)),
    (3, 2, 3, None),
    (4, 2, 4, None),
    (5, 2, 5, Decimal(5)),
    (6, 2, None, Decimal(5)),
)


def build_star_schema(spark, facts):
    tables = [(DIM_CAST_CREW, CAST), (DIM_DATE, [{}]), (FACT_TABLE, facts)]
    dataframes = {
        table.name: create_df(spark, table.ddl, [{**row, "date_id": 1} for row in rows])
        for table, rows in tables
    }
    return StoredStar(DataFrameSource(dataframes), DataFrameSource(dataframes))


@pytest.mark.parametrize(
    ("facts", "expected"),
    [
        (
            FACTS,
            [("", 1, 1, 1, 1, None), ("A", 2, 1, 3, 2, 4.0), ("B", 2, 1, 3, 1, 3.0)],
        ),
        ([], []),
    ],
    ids=["odd rows", "no facts"],
)
def test_returns_one_row_per_billed_actor_with_facts(spark, facts, expected):
    assert (
        collect_sorted_rows(actor_leaderboard(build_star_schema(spark, facts)))
        == expected
    )


def test_by_member_receives_no_string_columns(spark, monkeypatch):
    star = build_star_schema(spark, FACTS)
    column_types = []

    def spy_by_member(facts_df, by_member=star.by_member):
        column_types.extend(dtype for _, dtype in facts_df.dtypes)
        return by_member(facts_df)

    monkeypatch.setattr(star, "by_member", spy_by_member)
    actor_leaderboard(star)
    assert column_types and not any("string" in dtype for dtype in column_types)
