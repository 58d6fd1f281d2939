"""Test that table store writes are atomic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelmart.operators.constraints import ConstraintError
from reelmart.sources.store import TableStore
from reelmart.sources.table import Table
from tests.support import create_df, get_physical_plan, collect_sorted_rows

NOTES_TABLE = Table(
    "notes",
    {"id": "bigint", "text": "string", "pinned": "boolean"},
    key=("id",),
    required=("text",),
    defaults={"pinned": False},
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, "id bigint, text string", rows)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens the same path as ``store``, simulating another process."""
    return lambda: TableStore(spark, str(tmp_path / "store"))


def test_create_makes_empty_table_with_schema_only_if_not_exists(store, reopen, notes):
    store.create(NOTES_TABLE)
    assert reopen().read("notes").dtypes == list(NOTES_TABLE.columns.items())
    store.insert_absent(NOTES_TABLE, notes((1, "a")))
    store.create(NOTES_TABLE.extended(extra="int"))
    assert collect_sorted_rows(reopen().read("notes")) == [(1, "a", False)]


def test_read_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no table notes"):
        store.read(NOTES_TABLE)


def test_insert_absent_skips_existing_keys_and_deduplicates(store, notes):
    assert store.insert_absent(NOTES_TABLE, notes((1, "first"))) == 1
    assert (
        store.insert_absent(NOTES_TABLE, notes((1, "edited"), (2, "new"), (2, "new")))
        == 1
    )
    stored_df = store.read(NOTES_TABLE, with_load_number=True)
    assert collect_sorted_rows(stored_df, "id", "text", "load_number") == [
        (1, "first", 1),
        (2, "new", 2),
    ]


def test_default_applies_to_omitted_column_but_not_explicit_null(spark, store, notes):
    store.insert_absent(NOTES_TABLE, notes((1, "a")))
    store.insert_absent(
        NOTES_TABLE, create_df(spark, NOTES_TABLE.ddl, [(2, "b", None)])
    )
    assert collect_sorted_rows(store.read(NOTES_TABLE), "id", "pinned") == [
        (1, False),
        (2, None),
    ]


@pytest.mark.parametrize("bad_row", [(2, "other"), (None, "no key"), (3, None)])
def test_constraint_violation_rejects_entire_load(store, reopen, notes, bad_row):
    store.insert_absent(NOTES_TABLE, notes((1, "a")))
    with pytest.raises(ConstraintError):
        store.insert_absent(NOTES_TABLE, notes((2, "b"), bad_row))
    assert (
        collect_sorted_rows(store.read(NOTES_TABLE))
        == collect_sorted_rows(reopen().read(NOTES_TABLE))
        == [(1, "a", False)]
    )


def test_failed_write_exposes_no_partial_rows(spark, store, reopen):
    store.create(NOTES_TABLE)
    df = spark.range(0, 1000, numPartitions=4).withColumn("text", F.lit("a"))
    failing_df = df.withColumn(
        "text", F.when(F.col("id") < 990, "a").otherwise(F.raise_error("lost"))
    )
    with pytest.raises(SparkRuntimeException):
        store.insert_absent(NOTES_TABLE, failing_df)
    assert reopen().read(NOTES_TABLE).isEmpty()
    assert (
        reopen().insert_absent(NOTES_TABLE, df)
        == store.read(NOTES_TABLE).count()
        == 1000
    )


def test_transaction_is_invisible_to_other_readers_until_commit(store, reopen, notes):
    reader = reopen()
    with store.transaction():
        store.insert_absent(NOTES_TABLE, notes((1, "a")))
        assert store.read(NOTES_TABLE).count() == 1
        assert reader.table_names() == []
    assert reader.read(NOTES_TABLE).count() == 1


def test_second_concurrent_commit_fails(store, reopen, notes):
    with pytest.raises(FileExistsError), store.transaction():
        store.insert_absent(NOTES_TABLE, notes((1, "slow")))
        reopen().insert_absent(NOTES_TABLE, notes((1, "quick")))
    assert collect_sorted_rows(store.read(NOTES_TABLE), "text") == [("quick",)]


def test_upsert_rewrites_only_files_with_changed_keys(spark, store, notes):
    store.insert_absent(
        NOTES_TABLE, spark.range(0, 6, numPartitions=3).withColumn("text", F.lit("old"))
    )
    before_df = store.read(NOTES_TABLE)
    assert store.upsert(NOTES_TABLE, notes((0, "new"), (9, "new"))) == 2
    store.upsert(NOTES_TABLE, notes((2, "new")))

    after_df = store.read(NOTES_TABLE)
    assert collect_sorted_rows(after_df.filter("text = 'new'"), "id") == [
        (0,),
        (2,),
        (9,),
    ]
    assert collect_sorted_rows(after_df.filter("text = 'old'"), "id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert collect_sorted_rows(before_df.select("text").distinct()) == [("old",)]


def test_delete_rewrites_only_files_with_deleted_keys(spark, store):
    store.insert_absent(
        NOTES_TABLE, spark.range(0, 6, numPartitions=3).withColumn("text", F.lit("a"))
    )
    files_before = set(store.read(NOTES_TABLE).inputFiles())
    store.delete(NOTES_TABLE, spark.range(5, 9))
    assert collect_sorted_rows(store.read(NOTES_TABLE), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len(files_before & set(store.read(NOTES_TABLE).inputFiles())) == 2


def test_add_column_and_backfill_are_idempotent(store, notes):
    extended_table = NOTES_TABLE.extended(length="int")
    store.insert_absent(NOTES_TABLE, notes((1, "a"), (2, "bb")))
    assert not store.has_column(extended_table, "length")
    store.add_column(extended_table, "length")
    assert collect_sorted_rows(store.read(extended_table), "length") == [
        (None,),
        (None,),
    ]

    store.update_column(extended_table, "length", F.length("text"))
    files_before = store.read(extended_table).inputFiles()
    store.add_column(extended_table, "length")
    store.update_column(extended_table, "length", F.length("text"))
    assert collect_sorted_rows(store.read(extended_table)) == [
        (1, "a", False, 1),
        (2, "bb", False, 2),
    ]
    assert store.read(extended_table).inputFiles() == files_before


def test_failed_update_leaves_table_readable(store, reopen, notes):
    store.insert_absent(NOTES_TABLE, notes((1, "a"), (2, "b")))
    with pytest.raises(ConstraintError):
        store.update_column(NOTES_TABLE, "text", F.when(F.col("id") == 1, "changed"))
    assert collect_sorted_rows(reopen().read(NOTES_TABLE), "text") == [("a",), ("b",)]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(store, notes):
    for note_id in (2, 1, 3):
        store.insert_absent(NOTES_TABLE, notes((note_id, "a")))
    before_df = store.read(NOTES_TABLE, with_load_number=True)
    assert store.unused_folders() == []

    store.compact(NOTES_TABLE)
    after_df = store.read(NOTES_TABLE, with_load_number=True)
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)
    (file,) = after_df.inputFiles()
    assert len(store.unused_folders()) == 3
    assert not any(folder in file for folder in store.unused_folders())


def test_compaction_clusters_by_year_and_splits_skewed_year(spark, store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table(
        "viewings", {"id": "bigint", "year": "int"}, key=("id",), clustered_by=("year",)
    )
    year_expr = F.when(F.col("id") % 3 == 0, 2024).otherwise(2010 + F.col("id") % 10)
    store.insert_absent(
        table, spark.range(0, 3000, numPartitions=8).withColumn("year", year_expr)
    )
    store.compact(table)

    def count_files_for_year(year):
        df = store.read(table).filter(F.col("year") == year)
        assert f"EqualTo(year,{year})" in get_physical_plan(df)
        return df.select(F.input_file_name()).distinct().count()

    assert len(store.read(table).inputFiles()) == 8
    assert count_files_for_year(2013) <= 2 < count_files_for_year(2024)


def test_batch_is_claimed_once_and_only_on_commit(store, reopen):
    with pytest.raises(InterruptedError), store.transaction():
        store.claim_batch("stream", 0)
        raise InterruptedError
    assert store.claim_batch("stream", 0)
    assert not reopen().claim_batch("stream", 0)
    assert reopen().claim_batch("another stream", 0)
