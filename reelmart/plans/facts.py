"""The fact table and the flags dimension, which both have one row per diary entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.impute import FillRules
from reelmart.operators.joins import flag_known, lookup_join
from reelmart.plans.calendar import join_calendar
from reelmart.sources.site import LOG_ENTRIES
from reelmart.sources.table import Source

ENTRY_ID = "diary_entry_id"
# The diary entry columns that the fact table uses.
FACT_COLUMNS = ("diary_entry_id", "user_id", "film_id", "watched_date", "rating")
FLAGS = ("rewatch", "liked")
FLAG_FILL_RULES = FillRules(mode=FLAGS)


def stage_flags(source: Source) -> DataFrame:
    """Select the uncleaned flags of every diary entry."""
    return source.read(LOG_ENTRIES).select("diary_entry_id", *FLAGS)


def with_cast_id(entries_df: DataFrame) -> DataFrame:
    """Add the foreign key to the cast dimension, which equals the film id."""
    return entries_df.withColumn("cast_id", F.col("film_id"))


def filter_known_members(
    entries_df: DataFrame, members_df: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Keep the entries whose ``user_id`` exists in ``members_df``."""
    member_ids_df = members_df.select("user_id")
    return lookup_join(
        entries_df,
        member_ids_df,
        "user_id",
        "left_semi",
        skew_of=skew_of,
        row_id=ENTRY_ID,
    )


def with_fact_checks(
    entries_df: DataFrame, members_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Add the referential integrity checks an entry must pass: ``has_member`` and ``has_date``."""
    dates_df = calendar_df.select("date", F.lit(True).alias("has_date"))
    flagged_df = flag_known(
        entries_df, members_df, "user_id", "has_member", row_id=ENTRY_ID
    )
    return join_calendar(flagged_df, dates_df, "left").fillna({"has_date": False})


def filter_qualifying_entries(
    entries_df: DataFrame,
    members_df: DataFrame,
    calendar_df: DataFrame,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Keep entries that match a member and a calendar date, adding ``date_id`` and ``cast_id``.

    ``film_id`` is not validated. The film need not exist, and the caller decides how to handle
    entries with a null ``film_id``.
    """
    dated_df = join_calendar(entries_df, calendar_df.select("date", "date_id"))
    return with_cast_id(
        filter_known_members(
            dated_df, members_df, entries_df if skew_of is None else skew_of
        )
    )
