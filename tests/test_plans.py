"""Physical plan checks for regressions that would otherwise only show at scale."""

import re
from datetime import date
from posixpath import dirname

import pytest

from reelmart.queries import cleaning, ingest, quality, reporting, steps
from tests.messy_site import generate_messy_site
from tests.small_site import YEAR_END
from tests.support import get_physical_plan, collect_sorted_rows, write_extracts


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda query: get_physical_plan(query(spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        steps.snapshot_rows,
        steps.billing_order,
        ingest.assign_identity,
        ingest.dedupe_by_key,
        cleaning.impute_median_by_group,
        quality.load_attrition,
        quality.watched_diary_reconciliation,
        reporting.dashboard_totals,
        reporting.plan_at_watch_date,
        reporting.popularity_decile_ratings,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [steps.staged_members, steps.staged_films, steps.staged_cast]
)
def test_long_text_columns_are_pruned(plan_of, query):
    assert not re.search(r"\b(bio|overview|description)#", plan_of(query))


def test_role_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(role" in plan_of(steps.staged_cast)


def test_flags_use_shuffle_join_even_when_small(plan_of):
    assert re.search(
        r"(ShuffledHash|SortMerge)Join \[diary_entry_id", plan_of(steps.snapshot_rows)
    )


def test_report_without_plan_name_does_not_scan_subscriptions(plan_of):
    assert "subscription" not in plan_of(reporting.audience_cube)


def test_dashboard_totals_expand_facts_only_for_member_and_film(plan_of):
    plan = plan_of(reporting.dashboard_totals)
    (projections,) = re.findall(r"Expand \[\[(.*?)\]\]", plan)
    assert len(projections.split("], [")) == 2


def test_snapshot_is_independent_of_source_row_order(spark, tmp_path):
    source_tables = generate_messy_site(seed=3)
    original_dir = write_extracts(tmp_path / "forward", source_tables)
    reversed_dir = write_extracts(
        tmp_path / "backward",
        {name: rows[::-1] for name, rows in source_tables.items()},
    )
    snapshot = collect_sorted_rows(steps.snapshot_rows(spark, original_dir))
    assert snapshot
    assert collect_sorted_rows(steps.snapshot_rows(spark, reversed_dir)) == snapshot


@pytest.mark.usefixtures("no_broadcast")
def test_calendar_rollup_reads_single_materialized_fact_table(spark, data_dir):
    rollup_df = reporting.calendar_rollup(spark, str(data_dir / "sf0.001"))
    (input_dir,) = {dirname(file) for file in rollup_df.inputFiles()}
    assert "reelmart-facts" in input_dir


def test_far_future_date_yields_single_gap_without_date_sequence(spark, tmp_path):
    watched_records = [
        {"watched_id": 9, "date": date.max},
        {"watched_id": 8, "date": YEAR_END},
    ]
    entries = [{"diary_entry_id": 1, "user_id": 1, "watched_date": date(5000, 1, 1)}]
    source_dir = write_extracts(
        tmp_path, {"watched": watched_records, "log_entries": entries}
    )
    gaps_df = quality.calendar_gaps(spark, source_dir)
    assert "sequence(" not in get_physical_plan(gaps_df)
    assert collect_sorted_rows(gaps_df) == [
        (date(2024, 12, 31), date(9999, 12, 30), 2_912_808, 1, 1)
    ]
