"""Test that streams write each row exactly once, regardless of batch order or restarts."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.queries.loads_sql import CALENDAR
from reelmart.queries.streams import stream_calendar_upkeep
from reelmart.queries.workspace import Workspace
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import LOG_ENTRIES, LOG_INBOX, WATCHED
from reelmart.streaming import loads, totals
from reelmart.streaming.delivery import run_available_now, read_parquet_stream
from reelmart.warehouse.dimensions import refresh_dimensions
from tests.small_site import SMALL_SITE
from tests.support import (
    assert_matches_sql,
    create_df,
    make_records,
    collect_sorted_rows,
    write_extracts,
)

DAY = date(2024, 3, 9)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows as a new input file and runs the job on all available data."""
    batch_ids = count()

    def write_and_process_batch(table, job, rows):
        input_dir = tmp_path / "arrived"
        create_df(spark, table.ddl, rows).write.parquet(
            str(input_dir / str(next(batch_ids)))
        )
        run_available_now(
            job(read_parquet_stream(spark, table, str(input_dir))),
            str(tmp_path / "progress"),
        )

    return write_and_process_batch


@pytest.fixture
def known(spark):
    """Return member and calendar lookup DataFrames with one row each."""
    calendar_df = create_df(spark, "date date, date_id int", [(DAY, 1)])
    return create_df(spark, "user_id bigint", [(1,)]), calendar_df


def entries(*entry_film_pairs):
    rows = (
        (entry_id, 1, film_id, DAY, Decimal(entry_id))
        for entry_id, film_id in entry_film_pairs
    )
    return make_records("diary_entry_id user_id film_id watched_date rating", *rows)


def make_insert_records(*arrivals):
    rows = (
        (arrival_id, datetime(2025, 2, 1, 9, arrival_id), 7, film_id)
        for arrival_id, film_id in arrivals
    )
    return make_records("arrival_id received_at diary_entry_id film_id", *rows)


def test_date_id_is_stable_when_earlier_date_arrives_late(store, deliver):
    earlier_date = date(2001, 1, 1)
    for days in ([DAY, None], [earlier_date, DAY, earlier_date]):
        watched_rows = [{"date": day} for day in days]
        deliver(
            WATCHED,
            lambda stream_df: loads.calendar_stream(stream_df, store),
            watched_rows,
        )
    assert collect_sorted_rows(store.read("dim_date"), "date_id", "date") == [
        (1, DAY),
        (2, earlier_date),
    ]


def test_streamed_calendar_matches_batch_load_except_id_order(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    calendar_df = stream_calendar_upkeep(spark, source_dir)
    expected_sql = f"SELECT * EXCLUDE (date_id) FROM ({CALENDAR})"
    assert_matches_sql(calendar_df.drop("date_id"), expected_sql, source_dir)
    assert collect_sorted_rows(calendar_df, "date_id") == [
        (index + 1,) for index in range(calendar_df.count())
    ]


def test_redelivered_entries_are_deduplicated_in_facts_and_rejects(
    store, deliver, known
):
    for batch in (
        entries((1, 5), (1, 5), (2, None)),
        entries((1, 5), (2, None), (3, 5)),
    ):
        deliver(
            LOG_ENTRIES,
            lambda stream_df: loads.fact_stream(stream_df, store, *known),
            batch,
        )
    assert collect_sorted_rows(store.read("fact_table"), "diary_entry_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(store.read("fact_rejects"), "diary_entry_id") == [(2,)]


@pytest.mark.parametrize("published", [False, True])
def test_totals_recover_from_crash_before_or_after_commit(
    store, deliver, known, monkeypatch, published
):
    def build_stream(stream_df):
        return totals.film_totals_stream(stream_df, store, *known)

    def simulate_crash(original_publish=store._publish):
        if published:
            original_publish()
        raise RuntimeError("the stream dies")

    deliver(LOG_ENTRIES, build_stream, entries((1, 5)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "_publish", simulate_crash)
        deliver(LOG_ENTRIES, build_stream, entries((2, 5)))
    deliver(LOG_ENTRIES, build_stream, entries((3, 5)))
    assert collect_sorted_rows(totals.read_film_totals(store)) == [
        (5, date(2024, 3, 1), 3, 3, 0, 2.0)
    ]


def test_snapshot_stream_appends_new_entries_once_and_fills_null_flags(
    spark, deliver, tmp_path
):
    source = Extracts(spark, write_extracts(tmp_path / "site", SMALL_SITE))
    workspace = Workspace.empty(spark)
    refresh_dimensions(source, workspace.staging, workspace.warehouse, DAY)
    existing_entry = {**SMALL_SITE["log_entries"][0], "liked": False}
    null_flags_entry = {
        **existing_entry,
        "diary_entry_id": 900,
        "rewatch": None,
        "liked": None,
    }
    flagged_entry = {**existing_entry, "diary_entry_id": 901, "rewatch": True}
    for batch in (
        [existing_entry, null_flags_entry],
        [null_flags_entry, flagged_entry],
    ):
        deliver(
            LOG_ENTRIES,
            lambda stream_df: loads.snapshot_stream(
                stream_df, workspace.warehouse, DAY
            ),
            batch,
        )
    snapshot = collect_sorted_rows(
        workspace.warehouse.read("fact_snapshot"), "diary_entry_id", "rewatch", "liked"
    )
    assert snapshot == [(100, False, True), (900, False, True), (901, True, False)]
    assert workspace.warehouse.read("dim_watched").count() == len(
        SMALL_SITE["log_entries"]
    )


def test_single_month_increment_rewrites_few_totals_files(spark, store, settings):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    measure_exprs = (
        f"1 AS {name}" for name in ("entries", "rated", "liked_entries", "rating_sum")
    )
    month_expr = "add_months(DATE '2015-01-01', int(id % 100)) AS month_start"
    increments_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS film_id", month_expr, *measure_exprs
    )
    store.create(totals.FILM_MONTH_TOTALS)
    totals.add_to_totals(store, totals.FILM_MONTH_TOTALS, increments_df)
    files_before = set(store.read(totals.FILM_MONTH_TOTALS).inputFiles())
    for _ in range(2):
        late_df = increments_df.filter("month_start = '2020-03-01'")
        totals.add_to_totals(store, totals.FILM_MONTH_TOTALS, late_df)
    stored_df = store.read(totals.FILM_MONTH_TOTALS)
    assert (
        len(files_before) == 16
        and len(files_before & set(stored_df.inputFiles())) >= 14
    )
    assert collect_sorted_rows(stored_df.groupBy("entries").count()) == [
        (1, 19_800),
        (3, 200),
    ]


def test_late_arriving_earlier_insert_replaces_entire_row(store, deliver):
    for arrival, expected in [
        ((5, 50), (5, 50)),
        ((9, 90), (5, 50)),
        ((2, None), (2, None)),
    ]:
        deliver(
            LOG_INBOX,
            lambda stream_df: loads.first_insert_stream(stream_df, store),
            make_insert_records(arrival),
        )
        assert collect_sorted_rows(
            store.read(loads.FIRST_INSERTS), "arrival_id", "film_id"
        ) == [expected]


def test_duplicate_in_later_batch_counts_as_delivery_but_not_insert(
    spark, store, deliver, known
):
    def build_stream(stream_df):
        return totals.inbox_quality_stream(
            stream_df, store, known[0], spark.range(9).toDF("film_id")
        )

    deliver(LOG_INBOX, build_stream, make_insert_records((1, 99), (1, 99)))
    deliver(LOG_INBOX, build_stream, make_insert_records((1, 99), (2, 3)))
    assert collect_sorted_rows(store.read(totals.INBOX_HOURLY_COUNTS)) == [
        (datetime(2025, 2, 1, 9), 4, 2, 0, 0, 1)
    ]
