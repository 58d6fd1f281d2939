"""Running totals that are updated on every micro-batch and include late-arriving data.

Each batch is aggregated independently and added to the stored totals for the affected keys. The
totals are therefore the only state, and they are kept in shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.dates import hour_start
from reelmart.operators.joins import flag_known, prune_to_batch_keys
from reelmart.plans.calendar import join_calendar
from reelmart.plans.facts import filter_known_members
from reelmart.reports.measures import entries, mean_rating
from reelmart.runtime.session import run_concurrently
from reelmart.sources.store import TableStore
from reelmart.sources.table import Table
from reelmart.streaming.delivery import exactly_once_writer

FILM_MONTH_TOTALS = Table(
    "film_month_totals",
    {
        "film_id": "bigint",
        "month_start": "date",
        "entries": "bigint",
        "rated": "bigint",
        "liked_entries": "bigint",
        # Use an exact decimal so the mean does not depend on batch boundaries.
        "rating_sum": "decimal(36,6)",
    },
    key=("month_start", "film_id"),
)

INBOX_HOURLY_COUNTS = Table(
    "inbox_hours",
    {
        "hour_start": "timestamp_ntz",
        "deliveries": "bigint",
        "inserts": "bigint",
        "null_keys": "bigint",
        "unknown_members": "bigint",
        "unknown_films": "bigint",
    },
    key=("hour_start",),
)
SEEN_ARRIVALS = Table("seen_arrivals", {"arrival_id": "bigint"}, key=("arrival_id",))


def film_totals_stream(
    diary_df: DataFrame,
    store: TableStore,
    members_df: DataFrame,
    calendar_df: DataFrame,
) -> DataStreamWriter:
    """Maintain running fact totals by film and month watched."""

    def update_totals(batch_df: DataFrame) -> None:
        dated_df = join_calendar(
            batch_df.dropna(subset=["film_id"]), calendar_df.select("date")
        )
        increments_df = (
            filter_known_members(dated_df, members_df, skew_of=batch_df)
            .groupBy("film_id", F.trunc("watched_date", "month").alias("month_start"))
            .agg(
                entries(),
                F.count("rating").alias("rated"),
                F.count_if("liked").alias("liked_entries"),
                F.sum("rating").alias("rating_sum"),
            )
        )
        add_to_totals(store, FILM_MONTH_TOTALS, increments_df)

    store.create(FILM_MONTH_TOTALS)
    return exactly_once_writer(diary_df, store, update_totals)


def read_film_totals(store: TableStore) -> DataFrame:
    """Return the current monthly totals, with the mean rating in place of the rating sum."""
    mean_col = mean_rating(F.col("rating_sum"), F.col("rated"))
    return store.read(FILM_MONTH_TOTALS).select("*", mean_col).drop("rating_sum")


def inbox_quality_stream(
    inbox_df: DataFrame, store: TableStore, members_df: DataFrame, films_df: DataFrame
) -> DataStreamWriter:
    """Maintain hourly counts of deliveries, distinct inserts and their data quality violations."""

    def update_counts(batch_df: DataFrame) -> None:
        group_columns = (
            "arrival_id",
            "received_at",
            "diary_entry_id",
            "user_id",
            "film_id",
        )
        inserts_df = batch_df.groupBy(*group_columns).agg(
            F.count("*").alias("deliveries")
        )
        seen_df = prune_to_batch_keys(
            store.read(SEEN_ARRIVALS), batch_df, SEEN_ARRIVALS.key
        )
        inserts_df = flag_known(
            inserts_df, seen_df, "arrival_id", "was_seen", skew_of=batch_df
        )
        inserts_df = flag_known(
            inserts_df, members_df, "user_id", "has_member", skew_of=batch_df
        )
        inserts_df = flag_known(
            inserts_df, films_df, "film_id", "has_film", skew_of=batch_df
        )
        conditions = {
            "inserts": F.lit(True),
            "null_keys": F.isnull("diary_entry_id"),
            "unknown_members": F.isnotnull("user_id") & ~F.col("has_member"),
            "unknown_films": F.isnotnull("film_id") & ~F.col("has_film"),
        }
        increments_df = inserts_df.groupBy(
            hour_start(F.col("received_at")).alias("hour_start")
        ).agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.count_if(condition & ~F.col("was_seen")).alias(name)
                for name, condition in conditions.items()
            ),
        )
        arrivals_df = batch_df.select("arrival_id").distinct()
        write_tasks = {
            INBOX_HOURLY_COUNTS.name: lambda: add_to_totals(
                store, INBOX_HOURLY_COUNTS, increments_df
            ),
            SEEN_ARRIVALS.name: lambda: store.insert_absent(SEEN_ARRIVALS, arrivals_df),
        }
        run_concurrently(store.spark, write_tasks)

    store.create(INBOX_HOURLY_COUNTS, SEEN_ARRIVALS)
    return exactly_once_writer(inbox_df, store, update_counts)


def add_to_totals(store: TableStore, table: Table, increments_df: DataFrame) -> None:
    """Add increments (one row per key) to a stored table whose non-key columns are sums."""
    key_columns = list(table.key)
    existing_df = prune_to_batch_keys(store.read(table), increments_df, key_columns)
    sum_exprs = [
        (F.zeroifnull(f"added.{name}") + F.zeroifnull(f"stored.{name}")).alias(name)
        for name in table.columns
        if name not in key_columns
    ]
    joined_df = increments_df.alias("added").join(
        existing_df.alias("stored"), key_columns, "left"
    )
    store.upsert(table, joined_df.select(*key_columns, *sum_exprs))
