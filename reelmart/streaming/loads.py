"""Streaming warehouse loads. They share code with the batch loads, so the results match.

Each function returns a writer; the caller chooses the trigger and the checkpoint. State is kept
in the stored tables rather than on the executors, so there is no watermark and late data is
never dropped.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.impute import fill_nulls
from reelmart.operators.joins import prune_to_batch_keys
from reelmart.plans.calendar import get_distinct_dates, join_calendar
from reelmart.plans.facts import ENTRY_ID, FACT_COLUMNS, FLAG_FILL_RULES, FLAGS
from reelmart.plans.inbox import get_earliest_versions
from reelmart.plans.tables import (
    DIM_DATE,
    DIM_MEMBER,
    DIM_WATCHED,
    FACT_REJECTS,
    FACT_SNAPSHOT,
    FACT_TABLE,
)
from reelmart.sources.site import LOG_ENTRIES, LOG_INBOX
from reelmart.sources.store import TableStore
from reelmart.sources.table import Table
from reelmart.streaming.delivery import exactly_once_writer
from reelmart.warehouse.dimensions import extend_calendar
from reelmart.warehouse.facts import extend_snapshot, load_facts

FIRST_INSERTS = Table(
    "first_inserts",
    LOG_INBOX.types_of(
        ENTRY_ID, "arrival_id", "received_at", "user_id", "film_id", "rating"
    ),
    key=(ENTRY_ID,),
)


def calendar_stream(watched_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Add each new watched date to the date dimension with a stable surrogate key."""
    store.create(DIM_DATE)
    return exactly_once_writer(
        watched_df,
        store,
        lambda batch_df: extend_calendar(store, get_distinct_dates(batch_df)),
    )


def fact_stream(
    entries_df: DataFrame,
    store: TableStore,
    members_df: DataFrame,
    calendar_df: DataFrame,
) -> DataStreamWriter:
    """Append incoming diary entries to the fact table, or to the rejects table if they lack a film.

    Entries whose member or date is not in the dimensions yet are left for the next full batch run.
    """
    store.create(FACT_TABLE, FACT_REJECTS)
    return exactly_once_writer(
        entries_df,
        store,
        lambda batch_df: load_facts(store, batch_df, members_df, calendar_df),
    )


def snapshot_stream(
    entries_df: DataFrame, warehouse: TableStore, run_date: date
) -> DataStreamWriter:
    """Join incoming diary entries to the stored dimensions and append them to the snapshot.

    The dimensions are not modified. An entry with no stored flags falls back to its own values.
    """
    fill_values = _get_flag_fill_values(warehouse)
    warehouse.create(FACT_SNAPSHOT)
    return exactly_once_writer(
        entries_df,
        warehouse,
        lambda batch_df: _append_to_snapshot(
            warehouse, batch_df, run_date, fill_values
        ),
    )


def diary_stream(
    entries_df: DataFrame, staging: TableStore, warehouse: TableStore, run_date: date
) -> DataStreamWriter:
    """Write the flag, fact and snapshot rows for incoming diary entries in one transaction.

    This keeps all reports consistent at any point in time. Rejects go to staging, as they do in
    the full batch job.
    """
    fill_values = _get_flag_fill_values(warehouse)

    def load_batch(batch_df: DataFrame) -> None:
        warehouse.insert_absent(DIM_WATCHED, fill_nulls(batch_df, fill_values))
        members_df = warehouse.read(DIM_MEMBER)
        calendar_df = warehouse.read(DIM_DATE)
        load_facts(warehouse, batch_df, members_df, calendar_df, rejects=staging)
        _append_to_snapshot(warehouse, batch_df, run_date, fill_values)

    return exactly_once_writer(entries_df, warehouse, load_batch)


def first_insert_stream(inbox_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Keep the earliest insert for each entry, even if inserts arrive out of order."""

    def upsert_batch(batch_df: DataFrame) -> None:
        existing_df = prune_to_batch_keys(
            store.read(FIRST_INSERTS), batch_df, [ENTRY_ID]
        )
        existing_arrivals_df = existing_df.select(
            ENTRY_ID, F.col("arrival_id").alias("holder")
        )
        updates_df = (
            get_earliest_versions(batch_df.select(*FIRST_INSERTS.columns))
            .join(existing_arrivals_df, ENTRY_ID, "left")
            .filter(F.isnull("holder") | (F.col("arrival_id") < F.col("holder")))
        )
        store.upsert(FIRST_INSERTS, updates_df)

    store.create(FIRST_INSERTS)
    return exactly_once_writer(inbox_df, store, upsert_batch)


def _get_flag_fill_values(warehouse: TableStore) -> dict[str, bool]:
    """Return the mode of each stored flag at stream start, falling back to its default."""
    modes = FLAG_FILL_RULES.fill_values(warehouse.read(DIM_WATCHED))
    return {
        **LOG_ENTRIES.defaults,
        **{flag: mode for flag, mode in modes.items() if mode is not None},
    }


def _append_to_snapshot(
    warehouse: TableStore,
    entries_df: DataFrame,
    run_date: date,
    flag_fill_values: dict[str, bool],
) -> None:
    calendar_df = warehouse.read(DIM_DATE).select("date", "date_id")
    dated_df = join_calendar(entries_df.select(*FACT_COLUMNS, *FLAGS), calendar_df)
    extend_snapshot(warehouse, dated_df, run_date, flag_fill_values, offered_once=True)
