"""Test reports and audits on the small site dataset against hand-computed values.

The fact table holds entries 100 to 105; the first four are also in the snapshot.
"""

from datetime import date

import pytest

from reelmart.queries import quality, reporting
from tests.small_site import SMALL_SITE
from tests.support import make_records, collect_sorted_rows, write_extracts


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source_dir = write_extracts(tmp_path_factory.mktemp("small"), SMALL_SITE)
    return lambda query: query(spark, source_dir)


def test_calendar_rollup(run):
    rollup_df = (
        run(reporting.calendar_rollup).filter("grain IN ('year', 'all')").drop("grain")
    )
    assert collect_sorted_rows(rollup_df) == [
        ("2021", 2, 2, 2, 1, 4.5),
        ("2023", 3, 2, 3, 1, 2.0),
        ("2024", 1, 1, 1, 1, 5.0),
        ("all", 6, 4, 6, 3, 3.1),
    ]


def test_weekly_trend_fills_in_empty_weeks(run):
    weeks = collect_sorted_rows(run(reporting.weekly_activity_trend))
    assert len(weeks) == 210
    assert weeks[:2] == [
        (date(2020, 12, 28), 2020, 53, 2, 2, None, 2.0),
        (date(2021, 1, 4), 2021, 1, 0, 0, -2, 1.0),
    ]


def test_dashboard_totals_count_only_snapshot_rows(run):
    totals = collect_sorted_rows(
        run(reporting.dashboard_totals), "entries", "avg_rating"
    )
    assert sorted(totals) == [
        (1, 3.0),
        (1, 5.0),
        (2, 4.5),
        (4, pytest.approx(12.5 / 3)),
    ]


def test_studio_and_actor_leaderboards(run):
    studios = collect_sorted_rows(
        run(reporting.studio_leaderboard), "studio_name", "entries", "viewers"
    )
    assert studios == [("North", 4, 3), ("Unknown", 1, 1)]
    actors = collect_sorted_rows(
        run(reporting.actor_leaderboard), "actor_name", "entries", "viewers"
    )
    assert actors == [
        ("Ari", 2, 1),
        ("Bo", 3, 3),
        ("Cy", 2, 2),
        ("Di", 1, 1),
        ("Ed", 1, 1),
    ]


def test_load_attrition_accounts_for_every_entry(run):
    assert dict(
        collect_sorted_rows(run(quality.load_attrition), "outcome", "entries")
    ) == {
        "in_snapshot": 4,
        **dict.fromkeys(
            ["no_cast", "no_studio", "no_date", "no_member", "no_film_id"], 1
        ),
    }


def test_orphan_films_report_missing_dimensions(run):
    assert collect_sorted_rows(run(quality.star_orphan_films)) == [
        (5, True, True, 1, 1, 1, 1),
        (6, True, False, 1, 2, 1, 1),
    ]


def test_calendar_gaps(run):
    assert collect_sorted_rows(run(quality.calendar_gaps)) == [
        (date(2021, 1, 2), date(2023, 5, 9), 858, 1, 1),
        (date(2023, 5, 11), date(2024, 12, 29), 599, 0, 0),
    ]


def test_review_key_audit_flags_only_references_to_missing_reviews(spark, tmp_path):
    site = {
        "reviews": make_records(
            "review_id review", (1, None), (2, "named by no entry")
        ),
        "log_entries": make_records(
            "diary_entry_id review_id", (1, 1), (2, None), (3, 9), (4, 9)
        ),
    }
    violations_df = quality.review_key_audit(spark, write_extracts(tmp_path, site))
    assert collect_sorted_rows(violations_df) == [
        (3, 9, None, None, 2),
        (4, 9, None, None, 2),
    ]
