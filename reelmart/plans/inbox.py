"""Parsing, validation and change detection for raw diary inserts.

Delivery is at-least-once, so rows that share an ``arrival_id`` are duplicates of one insert.
Among inserts for the same entry, a higher ``arrival_id`` means a later version.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.conditions import all_matching_labels, first_matching_label
from reelmart.functions.dates import is_invalid_date, parse_day
from reelmart.operators.changes import INSERTED
from reelmart.operators.joins import (
    flag_known,
    repartition_by_row_count,
    lookup_join,
    materialize_if_large,
    prune_to_batch_keys,
)
from reelmart.operators.ranking import first_per_key, last_per_key
from reelmart.plans.facts import ENTRY_ID, FLAGS
from reelmart.runtime.scratch import materialize
from reelmart.sources.site import LOG_ENTRIES

DATE_COLUMNS = ("date", "watched_date")
# Columns of an existing entry that a later insert can update.
EDITABLE_COLUMNS = ("user_id", "film_id", "rating", *FLAGS)


def flag_or_default(name: str, omitted: Column | None = None) -> Column:
    """Return the supplied flag, even if null, or its default when the insert omits ``flags``."""
    omitted = F.lit(LOG_ENTRIES.defaults[name]) if omitted is None else omitted
    return F.when(F.isnull("flags"), omitted).otherwise(F.col("flags")[name])


def as_diary_rows(inserts: DataFrame) -> DataFrame:
    """Parse the date columns of inserts and flatten their flags into top-level columns."""
    parsed_dates = {name: parse_day(F.col(name)) for name in DATE_COLUMNS}
    return inserts.withColumns(
        {**parsed_dates, **{name: flag_or_default(name) for name in FLAGS}}
    )


def get_earliest_versions(inbox: DataFrame) -> DataFrame:
    """Return the earliest insert for each entry, dropping inserts with a null entry id."""
    return first_per_key(inbox.dropna(subset=[ENTRY_ID]), [ENTRY_ID], "arrival_id")


def validate_inserts(
    inserts: DataFrame,
    diary: DataFrame,
    members: DataFrame,
    films: DataFrame,
    skew_of: DataFrame,
) -> DataFrame:
    """Validate each distinct insert against the diary's constraints and add an ``outcome``.

    The outcome is the first match among ``null_key``, ``bad_date``, ``unknown_member``,
    ``unknown_film``, ``stored_key`` and ``repeated_key``, or ``inserted`` if none applies.
    """
    flag_exists = partial(flag_known, skew_of=skew_of, row_id="arrival_id")
    flagged = flag_exists(
        flag_exists(inserts, members, "user_id", "has_member"),
        films,
        "film_id",
        "has_film",
    )
    flagged = flag_exists(
        flagged, prune_to_batch_keys(diary, inserts, [ENTRY_ID]), ENTRY_ID, "is_stored"
    )
    has_invalid_date = is_invalid_date(F.col("date")) | is_invalid_date(
        F.col("watched_date")
    )
    violation = first_matching_label(
        {
            "null_key": F.isnull(ENTRY_ID),
            "bad_date": has_invalid_date,
            "unknown_member": F.isnotnull("user_id") & ~F.col("has_member"),
            "unknown_film": F.isnotnull("film_id") & ~F.col("has_film"),
            "stored_key": F.col("is_stored"),
        }
    )
    validated = materialize(
        flagged.select(*inserts.columns, violation.alias("fault")), "screened-inserts"
    )

    # A rejected insert does not reserve its key, so check for duplicates among valid inserts only.
    duplicate_keys = materialize_if_large(
        validated.filter(F.isnull("fault"))
        .groupBy(ENTRY_ID)
        .agg(F.min("arrival_id").alias("winner"), F.count("*").alias("inserts"))
        .filter(F.col("inserts") > 1)
    )
    dedup_outcome = F.when(
        F.col("arrival_id") > F.col("winner"), "repeated_key"
    ).otherwise(INSERTED)
    outcome = F.coalesce("fault", dedup_outcome).alias("outcome")
    return lookup_join(validated, duplicate_keys, ENTRY_ID, "left").select(
        *inserts.columns, outcome
    )


def compare_latest_versions(inbox: DataFrame, diary: DataFrame) -> DataFrame:
    """Compare the latest insert for each entry with the stored row, if one exists.

    Returns the ``arrival_id``, the editable columns as ``stored`` and ``edited`` structs, and
    the ``changed_columns`` between them. Flags omitted from the insert keep their stored values.
    """
    versions = inbox.select(
        ENTRY_ID, "arrival_id", "user_id", "film_id", "rating", "flags"
    )
    latest = last_per_key(versions.dropna(subset=[ENTRY_ID]), [ENTRY_ID], "arrival_id")
    diary = prune_to_batch_keys(diary, inbox, [ENTRY_ID])
    diary = repartition_by_row_count(diary, [ENTRY_ID], diary.count())
    stored, edited = F.col("stored"), F.col("edited")

    def resolve_edited_value(name: str) -> Column:
        if name not in FLAGS:
            return F.col(name)
        flag_or_stored = flag_or_default(name, omitted=stored[name])
        return (
            F.when(stored.isNull(), flag_or_default(name))
            .otherwise(flag_or_stored)
            .alias(name)
        )

    changed_columns = all_matching_labels(
        {name: ~edited[name].eqNullSafe(stored[name]) for name in EDITABLE_COLUMNS}
    )
    return (
        latest.join(
            diary.select(ENTRY_ID, F.struct(*EDITABLE_COLUMNS).alias("stored")),
            ENTRY_ID,
            "left",
        )
        .withColumn("edited", F.struct(*map(resolve_edited_value, EDITABLE_COLUMNS)))
        .select(
            ENTRY_ID,
            "arrival_id",
            "stored",
            "edited",
            changed_columns.alias("changed_columns"),
        )
    )
