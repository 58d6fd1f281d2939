"""Queries that backfill each streaming job by replaying a full extract across several restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.plans.tables import DIM_DATE, FACT_SNAPSHOT, FACT_TABLE
from reelmart.queries.workspace import (
    RUN_DATE,
    Workspace,
    create_scratch_store,
    load_calendar,
)
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import FILMS, LOG_ENTRIES, LOG_INBOX, MEMBERS, WATCHED
from reelmart.streaming import loads, totals
from reelmart.streaming.delivery import replay
from reelmart.warehouse.dimensions import refresh_dimensions


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table from a stream of diary entries with exactly-once semantics."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "facts")
    members = source.read(MEMBERS)
    calendar = load_calendar(store, source)
    replay(
        source, LOG_ENTRIES, lambda df: loads.fact_stream(df, store, members, calendar)
    )
    date_lookup = calendar.select("date_id", F.col("date").alias("watched_date"))
    return lookup_join(store.read(FACT_TABLE), date_lookup, "date_id").select(
        "diary_entry_id",
        "user_id",
        "film_id",
        "cast_id",
        "date_id",
        "watched_date",
        "rating",
    )


def stream_snapshot_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize a stream of diary entries and append them to the snapshot."""
    source = Extracts(spark, source_dir)
    workspace = Workspace.empty(spark)
    refresh_dimensions(source, workspace.staging, workspace.warehouse, RUN_DATE)
    replay(
        source,
        LOG_ENTRIES,
        lambda df: loads.snapshot_stream(df, workspace.warehouse, RUN_DATE),
    )
    return workspace.warehouse.read(FACT_SNAPSHOT)


def stream_calendar_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the calendar dimension incrementally from a stream of watched records."""
    store = create_scratch_store(spark, "calendar")
    replay(
        Extracts(spark, source_dir),
        WATCHED,
        lambda df: loads.calendar_stream(df, store),
    )
    return store.read(DIM_DATE)


def stream_inbox_first_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the out-of-order inbox stream, keeping the earliest insert for each entry."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "inbox")
    replay(source, LOG_INBOX, lambda df: loads.first_insert_stream(df, store))
    return store.read(loads.FIRST_INSERTS)


def stream_inbox_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count inbox redeliveries, null keys and unknown members or films per hour."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "inbox")
    members = source.read(MEMBERS)
    films = source.read(FILMS)
    replay(
        source,
        LOG_INBOX,
        lambda df: totals.inbox_quality_stream(df, store, members, films),
    )
    return store.read(totals.INBOX_HOURLY_COUNTS)


def stream_film_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly totals per film, updating them with late-arriving entries."""
    source = Extracts(spark, source_dir)
    store = create_scratch_store(spark, "totals")
    members = source.read(MEMBERS)
    calendar = load_calendar(store, source)
    replay(
        source,
        LOG_ENTRIES,
        lambda df: totals.film_totals_stream(df, store, members, calendar),
    )
    return totals.read_film_totals(store)
