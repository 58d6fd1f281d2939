"""Audits of the diary entries silently dropped by the warehouse's inner joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.conditions import first_matching_label
from reelmart.operators.joins import flag_known, lookup_join
from reelmart.plans.calendar import get_watched_dates
from reelmart.plans.cast import GENDER_COLUMN_BY_NAME_COLUMN, get_acting_credits
from reelmart.plans.facts import ENTRY_ID, with_fact_checks
from reelmart.plans.films import genre_links
from reelmart.reports.measures import entries, total, distinct_viewers
from reelmart.runtime.scratch import materialize
from reelmart.sources.site import FILMS, LOG_ENTRIES, MEMBERS, STUDIOS
from reelmart.sources.table import Source

IN_SNAPSHOT = "in_snapshot"


def audit_load_attrition(source: Source) -> DataFrame:
    """Count entries by entry year and outcome: loaded into the snapshot, or the drop reason."""
    diary = source.read(LOG_ENTRIES)
    entry_drop_reason = first_matching_label(
        {
            "no_member": ~F.col("has_member"),
            "no_date": ~F.col("has_date"),
            "no_film_id": F.isnull("film_id"),
        }
    )
    film_counts = (
        with_fact_checks(diary, source.read(MEMBERS), get_watched_dates(source))
        .withColumns(
            {
                "entry_year": F.zeroifnull(F.year("date")),
                "entry_fault": entry_drop_reason,
            }
        )
        .groupBy("entry_year", "entry_fault", "film_id")
        .agg(entries())
    )
    outcome = F.coalesce("entry_fault", "film_fault", F.lit(IN_SNAPSHOT)).alias(
        "outcome"
    )
    year_total = F.sum("entries").over(Window.partitionBy("entry_year"))
    return (
        _add_film_drop_reason(film_counts, source)
        .groupBy("entry_year", outcome)
        .agg(total("entries"))
        .withColumn("share", F.col("entries") / year_total)
    )


def find_orphan_films(facts: DataFrame, source: Source) -> DataFrame:
    """Return films whose facts have no match in the film or cast dimension, and what is missing."""
    film_counts = facts.groupBy("film_id").agg(
        F.count("*").alias("lost_entries"), distinct_viewers()
    )
    return (
        _add_film_drop_reason(film_counts, source)
        .dropna(subset=["film_fault"])
        .select(
            "film_id",
            "in_films",
            "has_studio",
            "genre_links",
            "acting_credits",
            "lost_entries",
            "viewers",
        )
    )


def calendar_gaps(source: Source) -> DataFrame:
    """Return the date ranges missing from the calendar and the number of diary entries in each.

    Each diary date is assigned to a gap using the closest preceding date in the calendar. Gaps are
    never expanded into individual days, so the single-partition window only processes one row per
    date present in either table.
    """
    diary = source.read(LOG_ENTRIES)
    calendar_dates = get_watched_dates(source).select(
        F.col("date").alias("watched_date"), "date"
    )
    diary_dates = diary.select("watched_date").dropna().distinct()
    preceding_window = Window.orderBy("watched_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap_start = F.date_add(F.max("date").over(preceding_window), 1)
    days = calendar_dates.join(diary_dates, "watched_date", "full").withColumn(
        "gap_start", gap_start
    )
    days = materialize(days.dropna(subset=["gap_start"]), "days")

    gaps = days.filter(F.col("date") > F.col("gap_start")).select(
        "gap_start",
        F.date_sub("date", 1).alias("gap_end"),
        F.datediff("date", "gap_start").alias("days"),
    )
    dropped_counts = (
        lookup_join(
            diary,
            days.filter(F.isnull("date")).drop("date"),
            "watched_date",
            row_id=ENTRY_ID,
        )
        .groupBy("gap_start")
        .agg(F.count("*").alias("lost_entries"), distinct_viewers())
    )
    return gaps.join(dropped_counts, "gap_start", "left").fillna(0)


def _add_film_drop_reason(film_counts: DataFrame, source: Source) -> DataFrame:
    """Add each film's lookup flags, genre and acting credit counts, and first failed check."""
    films = source.read(FILMS).select(
        "film_id", "studio_id", F.lit(True).alias("in_films")
    )
    films = flag_known(films, source.read(STUDIOS), "studio_id", "has_studio")
    genre_counts = (
        genre_links(source).groupBy("film_id").agg(F.count("*").alias("genre_links"))
    )
    credit_counts = (
        get_acting_credits(source)
        .groupBy("film_id")
        .agg(F.count("*").alias("acting_credits"))
    )
    film_drop_reason = first_matching_label(
        {
            "unknown_film": ~F.col("in_films"),
            "no_studio": ~F.col("has_studio"),
            "no_genre": F.col("genre_links") == 0,
            "no_cast": F.col("acting_credits") < len(GENDER_COLUMN_BY_NAME_COLUMN),
        }
    )
    return (
        film_counts.join(films, "film_id", "left")
        .join(genre_counts, "film_id", "left")
        .join(credit_counts, "film_id", "left")
        .fillna(
            {
                "in_films": False,
                "has_studio": False,
                "genre_links": 0,
                "acting_credits": 0,
            }
        )
        .withColumn("film_fault", film_drop_reason)
    )
