"""The cast dimension: the two top-billed actors of each film, pivoted into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.attributes import UNKNOWN
from reelmart.operators.impute import (
    fill_nulls,
    standardize_to_first_seen,
    replace_placeholder_with_mode,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.site import CAST_CREW, PERSONS
from reelmart.sources.table import Source

# The roles that count as acting, in billing order, which is also their alphabetical order.
ACTING_ROLES = ("Lead Actor", "Lead Actress", "Supporting Actor", "Supporting Actress")
BILLING_ORDER = ("role", "person_id")

# The name and gender columns of the two actor slots.
GENDER_COLUMN_BY_NAME_COLUMN = {
    "actor1_name": "actor1_gender",
    "actor2_name": "actor2_gender",
}


def get_acting_roles(source: Source) -> DataFrame:
    """Return the credits whose role exactly matches one of ``ACTING_ROLES``."""
    credits_df = source.read(CAST_CREW).select("film_id", "person_id", "role")
    return credits_df.filter(F.col("role").isin(*ACTING_ROLES))


def get_acting_credits(source: Source) -> DataFrame:
    """Join acting roles to persons to add name and gender, dropping unmatched credits."""
    persons_df = source.read(PERSONS).select("person_id", "name", "gender")
    return lookup_join(get_acting_roles(source), persons_df, "person_id")


def get_top_billed_cast(source: Source) -> DataFrame:
    """Return the first two acting credits of each film, ranked in the ``slot`` column."""
    return top_n_per_group(
        get_acting_credits(source),
        ["film_id"],
        BILLING_ORDER,
        len(GENDER_COLUMN_BY_NAME_COLUMN),
        "slot",
    )


def stage_cast(source: Source) -> DataFrame:
    """Build the uncleaned actor pairs for films with at least two acting credits."""
    pivot_exprs = [
        F.first(
            F.when(F.col("slot") == slot, F.col(attribute)), ignorenulls=True
        ).alias(column)
        for slot, columns in enumerate(GENDER_COLUMN_BY_NAME_COLUMN.items(), start=1)
        for attribute, column in zip(("name", "gender"), columns, strict=True)
    ]
    return (
        get_top_billed_cast(source)
        .groupBy(F.col("film_id").alias("cast_id"))
        .agg(F.count("*").alias("filled_slots"), *pivot_exprs)
        .filter(F.col("filled_slots") == len(GENDER_COLUMN_BY_NAME_COLUMN))
        .drop("filled_slots")
    )


def fill_cast(staged: DataFrame) -> DataFrame:
    """Fill null names with ``UNKNOWN``, and null or unknown genders with the slot's mode."""
    names_filled_df = fill_nulls(
        staged, dict.fromkeys(GENDER_COLUMN_BY_NAME_COLUMN, UNKNOWN)
    )
    return replace_placeholder_with_mode(
        names_filled_df, list(GENDER_COLUMN_BY_NAME_COLUMN.values()), UNKNOWN
    )


def standardize_cast_genders(filled_df: DataFrame) -> DataFrame:
    """Assign one gender per name. The slots have different modes, so imputed values can conflict."""
    return standardize_to_first_seen(
        filled_df, GENDER_COLUMN_BY_NAME_COLUMN, order="cast_id", exempt=UNKNOWN
    )


def clean_cast(staged: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Fill missing names and genders, and standardize each name to one gender.

    If ``among``, a superset of ``staged``, is given, genders are derived from all of its rows.
    """
    if among is None or among is staged:
        return standardize_cast_genders(fill_cast(staged))
    return clean_cast(among).join(staged.select("cast_id"), "cast_id", "left_semi")
