"""Strategies for loading the inbox into a diary table: validated insert, insert-only and upsert."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.changes import INSERTED, UPDATED
from reelmart.operators.joins import prune_to_batch_keys
from reelmart.plans.facts import ENTRY_ID
from reelmart.plans.inbox import (
    as_diary_rows,
    compare_latest_versions,
    get_earliest_versions,
    validate_inserts,
)
from reelmart.runtime.session import run_concurrently
from reelmart.sources.site import LOG_ENTRIES, LOG_INBOX
from reelmart.sources.store import TableStore
from reelmart.sources.table import Table

# Rejected inserts, unmodified, with the rejection reason.
QUARANTINE = Table(
    "inbox_quarantine", {**LOG_INBOX.columns, "outcome": "string"}, key=("arrival_id",)
)
# Maps each accepted insert to its entry, so a redelivery is not mistaken for a key conflict.
RECEIPTS = Table(
    "inbox_receipts", LOG_INBOX.types_of("arrival_id", ENTRY_ID), key=("arrival_id",)
)


def ingest_inbox(
    store: TableStore, inbox_df: DataFrame, members_df: DataFrame, films_df: DataFrame
) -> int:
    """Load valid inserts into the diary table and quarantine the rest, in one transaction.

    Each insert is validated once, even if it is redelivered. Returns the number of entries added.
    """
    with store.transaction():
        store.create(LOG_ENTRIES, QUARANTINE, RECEIPTS)
        processed_df = store.read(RECEIPTS).union(
            store.read(QUARANTINE).select(*RECEIPTS.columns)
        )
        processed_df = prune_to_batch_keys(processed_df, inbox_df, RECEIPTS.key)
        pending_df = inbox_df.distinct().join(processed_df, "arrival_id", "left_anti")
        validated_df = validate_inserts(
            pending_df, store.read(LOG_ENTRIES), members_df, films_df, skew_of=inbox_df
        )
        accepted_df = validated_df.filter(F.col("outcome") == INSERTED)
        rejected_df = validated_df.filter(F.col("outcome") != INSERTED)
        writes = (
            (LOG_ENTRIES, as_diary_rows(accepted_df)),
            (RECEIPTS, accepted_df),
            (QUARANTINE, rejected_df),
        )
        insert_counts = run_concurrently(
            store.spark,
            {
                table.name: partial(store.insert_absent, table, df)
                for table, df in writes
            },
        )
    return insert_counts[LOG_ENTRIES.name]


def insert_new_entries(
    store: TableStore, diary_table: Table, inbox_df: DataFrame
) -> int:
    """Insert the earliest version of each new entry without validation. Return the insert count."""
    return store.insert_absent(
        diary_table, get_earliest_versions(inbox_df), then=as_diary_rows
    )


def upsert_entries(store: TableStore, diary_table: Table, inbox_df: DataFrame) -> int:
    """Upsert the latest version of each entry and return the number of entries changed.

    ``diary_table`` contains the key, the editable columns and ``action``, which records whether
    the last change ``inserted`` or ``updated`` the entry.
    """
    with store.transaction():
        store.create(diary_table)
        is_new = F.isnull("stored")
        action = F.when(is_new, INSERTED).otherwise(UPDATED).alias("action")
        changes_df = (
            compare_latest_versions(inbox_df, store.read(diary_table))
            .filter(is_new | (F.size("changed_columns") > 0))
            .select(ENTRY_ID, "edited.*", action)
        )
        return store.upsert(diary_table, changes_df)
