"""Ingestion of raw diary inserts: keys, type parsing, defaults, deduplication and upserts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.audits.reconciliation import find_unapplied_updates
from reelmart.functions.dates import detect_date_format, parse_day
from reelmart.operators import ranking
from reelmart.operators.changes import INSERTED
from reelmart.operators.joins import union_all, union_all_labelled
from reelmart.plans.facts import ENTRY_ID
from reelmart.plans.inbox import EDITABLE_COLUMNS, as_diary_rows
from reelmart.queries.workspace import create_scratch_store
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import (
    FILMS,
    LOG_ENTRIES,
    LOG_INBOX,
    MEMBERS,
    SOURCE_INSERTS,
    WATCHED,
)
from reelmart.sources.store import LOAD_NUMBER
from reelmart.warehouse.inbox import (
    QUARANTINE,
    RECEIPTS,
    upsert_entries,
    ingest_inbox,
    insert_new_entries,
)
from reelmart.warehouse.landing import copy_table, land_extracts
from reelmart.warehouse.uploads import UPLOAD_RECEIPTS, UPLOAD_TARGETS, apply_uploads


def inbox_validated_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the inbox into a copy of the diary and return the outcome of each insert."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "diary")
    copy_table(LOG_ENTRIES, source, store)
    ingest_inbox(
        store, source.read(LOG_INBOX), source.read(MEMBERS), source.read(FILMS)
    )
    entries = store.read(LOG_ENTRIES).select(
        ENTRY_ID, "watched_date", "rating", "rewatch", "liked"
    )
    inserted = (
        store.read(RECEIPTS)
        .withColumn("outcome", F.lit(INSERTED))
        .join(entries, ENTRY_ID)
    )
    return union_all(
        [store.read(QUARANTINE).select("arrival_id", ENTRY_ID, "outcome"), inserted]
    )


def checked_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply bulk uploads to copies of their target tables and return the outcome of each row."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "site")
    land_extracts(source, store, [*UPLOAD_TARGETS, FILMS])
    apply_uploads(store, source.read(SOURCE_INSERTS))
    flags_by_table = {
        table.name: store.read(table).select(
            F.col(*table.key).alias("stored_id"), *table.defaults
        )
        for table in UPLOAD_TARGETS
    }
    receipts = store.read(UPLOAD_RECEIPTS)
    stored_flags = union_all_labelled(flags_by_table, "table_name")
    accepted = receipts.filter("stored").join(stored_flags, ["table_name", "stored_id"])
    return union_all([receipts.filter("NOT stored"), accepted])


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an insert-only merge of the inbox into a copy of the diary, twice.

    Existing rows take precedence, followed by the earliest insert for each entry.
    """
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "diary")
    columns = LOG_ENTRIES.types_of(
        ENTRY_ID, "user_id", "film_id", "review_id", "rating"
    )
    diary_table = replace(LOG_ENTRIES, columns=columns)
    copy_table(diary_table, source, store)
    for _ in range(2):
        insert_new_entries(store, diary_table, source.read(LOG_INBOX))
    stored = store.read(diary_table, with_load_number=True)
    return stored.select(*columns, (F.col(LOAD_NUMBER) > 1).alias("inserted"))


def diary_edits_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the inbox into a copy of the diary, applying the latest insert for each entry."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "diary")
    editable_table = replace(
        LOG_ENTRIES, columns=LOG_ENTRIES.types_of(ENTRY_ID, *EDITABLE_COLUMNS)
    )
    diary_table = editable_table.extended(action="string")
    store.insert_absent(
        diary_table, source.read(LOG_ENTRIES).withColumn("action", F.lit("unchanged"))
    )
    upsert_entries(store, diary_table, source.read(LOG_INBOX))
    return store.read(diary_table)


def skipped_edits_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report entries whose latest insert differs from the stored row, with the changed columns."""
    source = Extracts(spark, source_dir)
    return find_unapplied_updates(source.read(LOG_INBOX), source.read(LOG_ENTRIES))


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform inserts and watched records to the diary schema.

    Omitted columns take their defaults; explicit nulls are preserved.
    """
    source = Extracts(spark, source_dir)
    editable_schema = LOG_ENTRIES.types_of(*EDITABLE_COLUMNS)
    output_schema = {
        "batch": "string",
        "row_id": "bigint",
        **editable_schema,
        "defaulted": "boolean",
    }
    output_table = replace(LOG_ENTRIES, columns=output_schema)
    inserts = as_diary_rows(source.read(LOG_INBOX)).withColumns(
        {
            "batch": F.lit(LOG_INBOX.name),
            "row_id": "arrival_id",
            "defaulted": F.isnull("flags"),
        }
    )
    watched = source.read(WATCHED).withColumns(
        {"batch": F.lit(WATCHED.name), "row_id": "watched_id", "defaulted": F.lit(True)}
    )
    return output_table.conform(inserts).distinct().union(output_table.conform(watched))


def assign_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each insert an entry id: the supplied one, or else the next unused surrogate key."""
    source = Extracts(spark, source_dir)
    inserts = source.read(LOG_INBOX).select("arrival_id", ENTRY_ID).distinct()
    flagged = inserts.withColumns(
        {"supplied_id": F.col(ENTRY_ID), "generated": F.isnull(ENTRY_ID)}
    )
    with_ids = ranking.assign_surrogate_keys(
        flagged, ENTRY_ID, ["arrival_id"], source.read(LOG_ENTRIES)
    )
    assigned_id = F.col(ENTRY_ID).alias("assigned_id")
    return with_ids.select("arrival_id", "supplied_id", "generated", assigned_id)


def parse_mdy_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the ``watched_date`` string of each insert and flag invalid values."""
    inbox = Extracts(spark, source_dir).read(LOG_INBOX)
    raw_text = F.col("raw_text")
    return (
        inbox.select("arrival_id", F.col("watched_date").alias("raw_text"))
        .distinct()
        .withColumns(
            {"status": detect_date_format(raw_text), "parsed_date": parse_day(raw_text)}
        )
    )


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the diary by member, film and date, keeping the first entry and a row count."""
    diary = Extracts(spark, source_dir).read(LOG_ENTRIES).drop("review_id", "date")
    return ranking.deduplicate_with_counts(
        diary, ["user_id", "film_id", "watched_date"], ENTRY_ID
    )
