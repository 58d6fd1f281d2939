"""Queries that expose each step of the warehouse build without persisting a warehouse.

Use them to trace an incorrect snapshot value to the join, imputation or derivation behind it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import attributes, dates
from reelmart.operators import impute
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import add_group_row_number
from reelmart.operators.statistics import column_medians, column_modes
from reelmart.plans import calendar, cast, facts, films, members
from reelmart.plans.dimensions import (
    CALENDAR,
    CAST,
    DIMENSIONS,
    ENTRY_FLAGS,
    FILM,
    MEMBER,
    Dimension,
)
from reelmart.plans.snapshot import widen_facts
from reelmart.plans.tables import FACT_TABLE
from reelmart.queries.workspace import RUN_DATE
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import run_concurrently
from reelmart.sources.extracts import Extracts, DataFrameSource
from reelmart.sources.site import FILMS, LOG_ENTRIES, MEMBERS, WATCHED


def diary_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all diary entries using the declared schema."""
    return Extracts(spark, source_dir).read(LOG_ENTRIES)


def member_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left-join members to their subscriptions and plans.

    Members without a subscription keep a single row. Matched and unmatched rows are computed
    separately so that a skewed member with many subscriptions is spread across tasks.
    """
    source = Extracts(spark, source_dir)
    subscriptions = members.join_subscription_plans(source)
    member_ids = source.read(MEMBERS).select("user_id")
    matched_df = facts.filter_known_members(subscriptions, member_ids)
    unmatched_df = member_ids.join(
        subscriptions.select("user_id").distinct(), "user_id", "left_anti"
    )
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return combined_df.select("user_id", "subscription_id", "plan_name")


def staged_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the member dimension before cleaning."""
    return members.stage_members(Extracts(spark, source_dir))


def member_plan_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's plan name, which is empty unless they are flagged as subscribed."""
    return staged_members(spark, source_dir).select(
        "user_id", "is_subscribed", "plan_name"
    )


def member_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of staged member modes: gender, country, state, subscribed flag and plan."""
    columns = members.MEMBER_FILL_RULES.mode
    modes_df = column_modes(staged_members(spark, source_dir), columns)
    return modes_df.select(
        *(F.col(column)["value"].alias(column) for column in columns)
    )


def members_with_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mode-imputed member columns."""
    return cleaned_members(spark, source_dir).select(
        "user_id", *members.MEMBER_FILL_RULES.mode
    )


def members_with_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's birth and join dates, with nulls replaced by the default dates."""
    filled_df = impute.fill_nulls(
        Extracts(spark, source_dir).read(MEMBERS), members.DEFAULT_DATES
    )
    return filled_df.select("user_id", *members.DEFAULT_DATES)


def cleaned_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the member dimension with all missing values imputed."""
    return MEMBER.clean(staged_members(spark, source_dir))


def member_year_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the age each member reaches in the calendar year of the run date."""
    age = dates.calendar_years_since(F.col("dob"), RUN_DATE).alias("year_age")
    return Extracts(spark, source_dir).read(MEMBERS).select("user_id", "dob", age)


def member_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's age in completed years as of the run date."""
    age = dates.completed_years_since(F.col("dob"), RUN_DATE).alias("age")
    return Extracts(spark, source_dir).read(MEMBERS).select("user_id", "dob", age)


def member_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each member's age group from their raw date of birth."""
    birth_dates = Extracts(spark, source_dir).read(MEMBERS).select("user_id", "dob")
    return birth_dates.withColumns(MEMBER.derived_columns(RUN_DATE))


def film_studios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the films that match a studio, with the studio name."""
    joined_df = films.join_film_studios(Extracts(spark, source_dir))
    return joined_df.select("film_id", "studio_id", "studio_name")


def film_genre_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per film-genre link where both the film and the genre exist."""
    source = Extracts(spark, source_dir)
    film_names = source.read(FILMS).select("film_id", "name")
    joined_df = lookup_join(films.genre_links(source), film_names, "film_id")
    return joined_df.select("film_id", "name", "genre_id", "genre_name")


def unquoted_film_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return film names before and after applying the quote stripping used for genre names."""
    unquoted_name = attributes.strip_quotes(F.col("name")).alias("unquoted_name")
    return (
        Extracts(spark, source_dir).read(FILMS).select("film_id", "name", unquoted_name)
    )


def film_genre_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the list of genre names for each film that has genre links."""
    return films.build_genre_lists(Extracts(spark, source_dir))


def staged_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the film dimension before cleaning."""
    return films.stage_films(Extracts(spark, source_dir))


def film_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact median runtime and popularity of the staged films."""
    medians_df = column_medians(
        _materialize_staged(spark, source_dir, FILM), films.FILM_FILL_RULES.median
    )
    return medians_df.withColumn("median", F.col("median").cast("double"))


def films_with_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged film's popularity, imputing missing values with the median."""
    return _impute_film_columns(spark, source_dir, "popularity")


def films_with_whole_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged film's runtime, defaulting to the median truncated to whole minutes."""
    return _impute_film_columns(spark, source_dir, "runtime")


def films_with_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged film's name, director, studio and genres, defaulting to ``Unknown``."""
    return _impute_film_columns(spark, source_dir, *films.UNKNOWN_LABELS)


def films_with_chart_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged film's chart position, defaulting to 0."""
    return _impute_film_columns(spark, source_dir, *films.UNRANKED_DEFAULTS)


def cleaned_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the film dimension with all missing values imputed."""
    return FILM.clean(_materialize_staged(spark, source_dir, FILM))


def film_runtime_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each film's runtime category from its raw runtime."""
    runtimes = Extracts(spark, source_dir).read(FILMS).select("film_id", "runtime")
    return runtimes.withColumns(FILM.derived_columns(RUN_DATE))


def acting_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the credits that have an acting role."""
    return cast.get_acting_roles(Extracts(spark, source_dir))


def billing_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every acting credit with its billing position within the film."""
    credits = cast.get_acting_credits(Extracts(spark, source_dir))
    credit_keys = credits.select("film_id", "person_id", "role")
    return add_group_row_number(credit_keys, ["film_id"], cast.BILLING_ORDER, "billing")


def top_billed_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the two top-billed acting credits of each film."""
    top_billed_df = cast.get_top_billed_cast(Extracts(spark, source_dir))
    return top_billed_df.select("film_id", "slot", "person_id", "role")


def staged_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cast dimension before cleaning."""
    return cast.stage_cast(Extracts(spark, source_dir))


def billed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first- and second-billed names as columns, for films that have both credits."""
    return staged_cast(spark, source_dir).select(
        "cast_id", *cast.GENDER_COLUMN_BY_NAME_COLUMN
    )


def filled_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cast with unknown genders imputed with the mode of their billing slot."""
    return cast.fill_cast(_materialize_staged(spark, source_dir, CAST))


def cleaned_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cast dimension with missing values imputed and one gender per actor name."""
    return CAST.clean(_materialize_staged(spark, source_dir, CAST))


def actor_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the resolved gender and number of billing slots for each actor name."""
    slot_structs = (
        F.struct(F.col(name_col).alias("name"), F.col(gender_col).alias("gender"))
        for name_col, gender_col in cast.GENDER_COLUMN_BY_NAME_COLUMN.items()
    )
    return (
        cleaned_cast(spark, source_dir)
        .select(F.inline(F.array(*slot_structs)))
        .filter(F.col("name") != attributes.UNKNOWN)
        .groupBy("name", "gender")
        .agg(F.count("*").alias("slots"))
    )


def recorded_women_led(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each film's women-led flag from its raw genders, without imputation."""
    genders = staged_cast(spark, source_dir).select(
        "cast_id", *cast.GENDER_COLUMN_BY_NAME_COLUMN.values()
    )
    return genders.withColumns(CAST.derived_columns(RUN_DATE))


def staged_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rewatch and liked flags of every entry before cleaning."""
    return facts.stage_flags(Extracts(spark, source_dir))


def cleaned_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entry flags with missing values imputed with the mode."""
    return ENTRY_FLAGS.clean(staged_flags(spark, source_dir))


def watched_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct dates in the watched table, including one null if any are missing."""
    return Extracts(spark, source_dir).read(WATCHED).select("date").distinct()


def calendar_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar dimension produced by an initial load."""
    return calendar.stage_calendar(Extracts(spark, source_dir))


def day_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the surrogate key that an initial load assigns to each date."""
    return calendar_rows(spark, source_dir).select("date", "date_id")


def day_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the year, quarter and day of month for each calendar date."""
    return calendar_rows(spark, source_dir).select("date", "year", "quarter", "day")


def day_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each date's ISO week, which may belong to an adjacent year around New Year."""
    return calendar_rows(spark, source_dir).select("date", "year", "week")


def day_month_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the padded month name for each calendar date."""
    return calendar_rows(spark, source_dir).select("date", "month")


def entry_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each diary entry's fact keys and rating. ``cast_id`` equals ``film_id``."""
    keyed_df = facts.with_cast_id(diary_entries(spark, source_dir))
    return keyed_df.select("diary_entry_id", "user_id", "film_id", "cast_id", "rating")


def entries_of_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the diary entries that reference an existing member."""
    source = Extracts(spark, source_dir)
    matched_df = facts.filter_known_members(
        source.read(LOG_ENTRIES), source.read(MEMBERS)
    )
    return matched_df.select(*LOG_ENTRIES.columns)


def entry_date_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the diary entries whose watched date is in the calendar, with their ``date_id``."""
    calendar_df = day_ids(spark, source_dir)
    dated_entries = calendar.join_calendar(
        diary_entries(spark, source_dir), calendar_df
    )
    return dated_entries.select("diary_entry_id", "watched_date", "date_id")


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table produced by an initial load."""
    return _build_fact_rows(
        Extracts(spark, source_dir), calendar_rows(spark, source_dir)
    )


def snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the snapshot produced by an initial load without persisting a warehouse."""
    source = Extracts(spark, source_dir)
    build_tasks = {dim.name: partial(dim.build, source, RUN_DATE) for dim in DIMENSIONS}
    dim_tables = run_concurrently(spark, build_tasks)
    facts_df = _build_fact_rows(source, dim_tables[CALENDAR.name])
    dated_entries = calendar.join_calendar(
        source.read(LOG_ENTRIES), dim_tables[CALENDAR.name]
    )
    return widen_facts(
        facts_df, DataFrameSource(dim_tables), RUN_DATE, skew_of=dated_entries
    )


def _materialize_staged(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    """Materialize a staged dimension to scratch storage, since cleaning reads it repeatedly."""
    return materialize(dimension.stage(Extracts(spark, source_dir)), dimension.name)


def _impute_film_columns(
    spark: SparkSession, source_dir: str, *columns: str
) -> DataFrame:
    imputed_df = films.FILM_FILL_RULES.only(columns).apply(
        staged_films(spark, source_dir)
    )
    return imputed_df.select("film_id", *columns)


def _build_fact_rows(source: Extracts, calendar_df: DataFrame) -> DataFrame:
    entries_with_film = source.read(LOG_ENTRIES).dropna(subset=["film_id"])
    return FACT_TABLE.conform(
        facts.filter_qualifying_entries(
            entries_with_film, source.read(MEMBERS), calendar_df
        )
    )
