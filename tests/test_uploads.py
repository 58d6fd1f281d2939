"""Test that upload batches are validated against all declared constraints and inserted atomically."""

from collections import Counter, defaultdict
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from reelmart.operators.constraints import ConstraintError
from reelmart.queries.ingest import checked_insert
from reelmart.sources.site import (
    FILM_GENRES,
    FILMS,
    GENRES,
    MEMBERS,
    REVIEWS,
    SOURCE_INSERTS,
)
from reelmart.warehouse.uploads import UPLOAD_RECEIPTS, apply_uploads, insert_checked
from tests.support import (
    with_read_counter,
    create_df,
    sort_rows,
    make_records,
    collect_sorted_rows,
)

PRIMARY_KEYS = {
    "members": "user_id",
    "reviews": "review_id",
    "log_entries": "diary_entry_id",
}
PARENT_TABLES = {"user_id": "members", "review_id": "reviews", "film_id": "films"}
TABLE_BY_FLAG = {"spoiler": "reviews", "rewatch": "log_entries", "liked": "log_entries"}


def compute_expected_outcomes(source_dir):
    """Yield the expected outcome of each uploaded row, using a pure-Python reference implementation."""
    table_names = [*PRIMARY_KEYS, "films", "source_inserts"]
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    batches = defaultdict(list)
    for row in sorted(tables["source_inserts"], key=lambda row: row["insert_id"]):
        batches[list(PRIMARY_KEYS).index(row["table_name"]), row["batch_date"]].append(
            row
        )

    def get_stored_values(table, column):
        return {row[column] for row in tables[table]}

    def find_duplicates(table, column, batch):
        counts = Counter(row[column] for row in batch) + Counter(
            get_stored_values(table, column)
        )
        return {value for value, occurrences in counts.items() if occurrences > 1} - {
            None
        }

    for (_, batch_date), batch in sorted(batches.items()):
        table = batch[0]["table_name"]
        key = PRIMARY_KEYS[table]
        if table == "reviews":
            id_sequence = count(
                max(row[key] or 0 for row in [*tables[table], *batch]) + 1
            )
            batch = [
                {**row, key: next(id_sequence)} if row[key] is None else row
                for row in batch
            ]
        checks = [("primary_key", key, {None} | find_duplicates(table, key, batch))]
        if table == "members":
            checks += [
                ("unique", c, find_duplicates(table, c, batch))
                for c in ("username", "email")
            ]
        if table == "log_entries":
            for column, parent in PARENT_TABLES.items():
                orphan_keys = (
                    {row[column] for row in batch}
                    - get_stored_values(parent, column)
                    - {None}
                )
                checks.append(("foreign_key", column, orphan_keys))
        violations = [
            next((kind for kind, c, invalid in checks if row[c] in invalid), None)
            for row in batch
        ]
        accepted = not any(violations)
        tables[table] += batch * accepted
        for row, violation in zip(batch, violations, strict=True):
            input_flags = row["flags"] or dict.fromkeys(TABLE_BY_FLAG, False)
            flags = (
                input_flags[name] if flag_table == table else None
                for name, flag_table in TABLE_BY_FLAG.items()
            )
            values = [row[key], *flags] if accepted else [None] * 4
            yield table, row["insert_id"], batch_date, violation, accepted, *values


def test_upload_outcomes_match_reference_implementation(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    outcomes = collect_sorted_rows(checked_insert(spark, source_dir))
    assert outcomes == sort_rows(compute_expected_outcomes(source_dir))
    assert {outcome[4] for outcome in outcomes} == {True, False}


def test_rejected_batch_consumes_no_ids_and_rerun_is_idempotent(spark, store):
    day1, day2 = date(2025, 4, 1), date(2025, 4, 2)
    uploads = make_records(
        "insert_id table_name batch_date review_id flags",
        (1, "reviews", day2, None, {"spoiler": None}),
        (2, "reviews", day1, 50, None),
        (3, "reviews", day1, 50, None),
        (4, "reviews", day1, None, None),
        (5, "reviews", day2, None, None),
        (6, "Reviews", day2, 7, None),
    )
    for _ in range(2):
        apply_uploads(store, create_df(spark, SOURCE_INSERTS.ddl, uploads), [REVIEWS])
    assert collect_sorted_rows(store.read(REVIEWS), "review_id", "spoiler") == [
        (1, None),
        (2, False),
    ]
    assert collect_sorted_rows(
        store.read(UPLOAD_RECEIPTS), "insert_id", "problem", "stored_id"
    ) == [
        (1, None, 1),
        (2, "primary_key", None),
        (3, "primary_key", None),
        (4, None, None),
        (5, None, 2),
    ]


def test_parent_table_is_scanned_once_for_all_batches(spark, store, monkeypatch):
    films_df, read_counter = with_read_counter(
        spark.range(0, 5, numPartitions=1).toDF("film_id")
    )
    original_read = store.read
    monkeypatch.setattr(
        store,
        "read",
        lambda table: films_df if table is FILMS else original_read(table),
    )
    uploads = make_records(
        "insert_id table_name batch_date diary_entry_id film_id",
        (1, "log_entries", date(2025, 4, 1), 1, 9),
        (2, "log_entries", date(2025, 4, 2), 1, 4),
    )
    apply_uploads(store, create_df(spark, SOURCE_INSERTS.ddl, uploads))
    assert collect_sorted_rows(
        original_read(UPLOAD_RECEIPTS), "insert_id", "problem"
    ) == [(1, "foreign_key"), (2, None)]
    assert read_counter.value == 5


def test_uniqueness_is_checked_only_against_current_and_accepted_batches(spark, store):
    day1, day2, day3 = (date(2025, 4, day) for day in (1, 2, 3))
    uploads = make_records(
        "insert_id table_name batch_date user_id username problem",
        (1, "members", day1, 1, "a", "unique"),
        (2, "members", day1, None, "a", "primary_key"),
        (3, "members", day2, 1, "a", None),
        (4, "members", day2, 2, None, None),
        (5, "members", day3, 2, None, "primary_key"),
        (6, "members", day3, 3, "a", "unique"),
        (7, "members", day3, 4, None, None),
    )
    apply_uploads(store, create_df(spark, SOURCE_INSERTS.ddl, uploads))
    expected = [(row["insert_id"], row["problem"]) for row in uploads]
    assert (
        collect_sorted_rows(store.read(UPLOAD_RECEIPTS), "insert_id", "problem")
        == expected
    )
    assert collect_sorted_rows(store.read(MEMBERS), "user_id", "username") == [
        (1, "a"),
        (2, None),
    ]


def test_insert_checked_generates_ids_and_applies_defaults(spark, store):
    insert_checked(
        store, REVIEWS, create_df(spark, "review_id int, review string", [(7, "a")])
    )
    insert_checked(store, REVIEWS, create_df(spark, "review string", [("c",), ("b",)]))
    stored_rows = collect_sorted_rows(
        store.read(REVIEWS), "review_id", "review", "spoiler"
    )
    assert stored_rows == [(7, "a", False), (8, "b", False), (9, "c", False)]


def test_insert_checked_rejects_duplicates_and_foreign_key_violations(spark, store):
    insert_checked(
        store, GENRES, create_df(spark, GENRES.ddl, [(1, "Noir"), (2, None), (3, None)])
    )
    with pytest.raises(ConstraintError, match="genre_name repeats"):
        insert_checked(
            store, GENRES, create_df(spark, GENRES.ddl, [(4, "Noir"), (5, "Western")])
        )
    with pytest.raises(ConstraintError, match="the key is null or repeats"):
        insert_checked(
            store, GENRES, create_df(spark, GENRES.ddl, [(1, "Epic"), (5, "Western")])
        )
    film_genres_df = create_df(spark, FILM_GENRES.ddl, [(1, 1), (1, 5)])
    with pytest.raises(ConstraintError, match="genre_id is not in genres"):
        insert_checked(store, FILM_GENRES, film_genres_df, unchecked=["film_id"])
    with pytest.raises(LookupError, match="no table films"):
        insert_checked(store, FILM_GENRES, film_genres_df.limit(1))
    assert store.table_names() == ["genres"]
    assert store.read(GENRES).count() == 3
