"""Tests for idempotency and conflict handling in inbox inserts and upserts."""

from dataclasses import replace
from datetime import date

from reelmart.plans.facts import ENTRY_ID
from reelmart.plans.inbox import EDITABLE_COLUMNS
from reelmart.sources.site import LOG_ENTRIES, LOG_INBOX
from reelmart.warehouse.inbox import QUARANTINE, upsert_entries, ingest_inbox
from tests.support import create_df, make_records, collect_sorted_rows


def test_invalid_insert_is_quarantined_unmodified_and_does_not_reserve_key(
    spark, store
):
    inbox_records = make_records(
        "arrival_id diary_entry_id user_id film_id watched_date",
        (1, None, 99, 99, "n/a"),
        (2, 20, 99, 99, "2/30/2025"),
        (3, 20, 99, 99, None),
        (4, 20, 1, 99, None),
        (5, 10, 1, 1, None),
        (6, 20, None, None, " 2/7/2025"),
        (6, 20, None, None, " 2/7/2025"),
        (7, 20, 1, 1, None),
    )
    inbox_df = create_df(spark, LOG_INBOX.ddl, inbox_records)
    ids_df = spark.range(5)
    store.insert_absent(
        LOG_ENTRIES, create_df(spark, LOG_ENTRIES.ddl, [{ENTRY_ID: 10}])
    )

    for expected_inserts in (1, 0):
        assert (
            ingest_inbox(
                store, inbox_df, ids_df.toDF("user_id"), ids_df.toDF("film_id")
            )
            == expected_inserts
        )
        diary_rows = collect_sorted_rows(
            store.read(LOG_ENTRIES), ENTRY_ID, "watched_date", "liked"
        )
        assert diary_rows == [(10, None, None), (20, date(2025, 2, 7), False)]
        assert collect_sorted_rows(
            store.read(QUARANTINE), "arrival_id", "outcome", "watched_date"
        ) == [
            (1, "null_key", "n/a"),
            (2, "bad_date", "2/30/2025"),
            (3, "unknown_member", None),
            (4, "unknown_film", None),
            (5, "stored_key", None),
            (7, "repeated_key", None),
        ]


def test_omitted_flags_are_preserved_on_update_and_defaulted_on_insert(spark, store):
    columns = LOG_ENTRIES.types_of(ENTRY_ID, *EDITABLE_COLUMNS)
    diary_table = replace(LOG_ENTRIES, columns=columns).extended(action="string")
    existing_records = make_records(
        "diary_entry_id film_id liked", (1, 5, True), (2, 5, True), (3, 5, True)
    )
    store.insert_absent(
        diary_table, create_df(spark, diary_table.ddl, existing_records)
    )
    inbox_records = make_records(
        "arrival_id diary_entry_id film_id flags",
        (1, 1, 9, {"liked": False}),
        (2, 1, 6, None),
        (3, 2, 5, {"rewatch": None, "liked": None}),
        (4, 3, 5, None),
        (5, 4, None, None),
    )

    for expected_changes in (3, 0):
        assert (
            upsert_entries(
                store, diary_table, create_df(spark, LOG_INBOX.ddl, inbox_records)
            )
            == expected_changes
        )
        assert collect_sorted_rows(
            store.read(diary_table), ENTRY_ID, "film_id", "rewatch", "liked", "action"
        ) == [
            (1, 6, None, True, "updated"),
            (2, 5, None, None, "updated"),
            (3, 5, None, True, None),
            (4, None, False, False, "inserted"),
        ]
