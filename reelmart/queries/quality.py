"""Data quality checks on the extracts' keys and values, and audits of rows dropped on load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.audits import attrition, keys, reconciliation
from reelmart.functions.attributes import UNKNOWN
from reelmart.operators.constraints import find_incomplete_rows
from reelmart.operators.joins import union_all, union_all_labelled
from reelmart.operators.profile import (
    frequent_values,
    profile_columns,
    spelling_variants,
)
from reelmart.queries.workspace import RUN_DATE, build_source_star
from reelmart.sources import site
from reelmart.sources.extracts import Extracts

# Minimum fraction of rows for a value to be reported as a potential hot key or mode.
DOMINANT_SHARE = 0.004


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report violations for every declared primary key, unique and foreign key constraint."""
    return keys.audit_constraints(Extracts(spark, source_dir), site.WAREHOUSE_SOURCES)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null or duplicate values in three candidate primary keys."""
    source = Extracts(spark, source_dir)
    candidates = [
        (site.LOG_INBOX, ["diary_entry_id"]),
        (site.WATCHED, ["user_id", "film_id"]),
        (site.FILM_GENRES, site.FILM_GENRES.key),
    ]
    return union_all(keys.broken_keys(source, table, key) for table, key in candidates)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate values in the declared unique columns and in film and studio names."""
    source = Extracts(spark, source_dir)
    unique_columns = [
        (table, column) for table in site.WAREHOUSE_SOURCES for column in table.unique
    ]
    candidates = [*unique_columns, (site.FILMS, "name"), (site.STUDIOS, "name")]
    return union_all(
        keys.repeated_values(source, table, column) for table, column in candidates
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values in the extracts or inbox that are missing from the parent table."""
    return keys.orphans(
        Extracts(spark, source_dir), [*site.WAREHOUSE_SOURCES, site.LOG_INBOX]
    )


def review_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find diary entries with an orphaned ``review_id`` and count the entries sharing each id."""
    orphaned = keys.orphaned_rows(
        Extracts(spark, source_dir), site.LOG_ENTRIES, "review_id"
    )
    entries_affected = F.col("row_count").alias("entries_affected")
    return orphaned.select(
        "diary_entry_id", "review_id", "user_id", "film_id", entries_affected
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find diary entries with nulls in columns required by the fact table or snapshot."""
    diary = Extracts(spark, source_dir).read(site.LOG_ENTRIES)
    incomplete = find_incomplete_rows(
        diary, ["user_id", "film_id", "watched_date", "rewatch", "liked"]
    )
    missing_count = F.size("missing_columns").alias("missing_count")
    return incomplete.select("diary_entry_id", "missing_columns", missing_count)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, cardinality, blanks, placeholders and max length in the tables to clean."""
    source = Extracts(spark, source_dir)
    tables = (site.MEMBERS, site.FILMS, site.PERSONS, site.LOG_ENTRIES)
    profiles = {
        table.name: profile_columns(source.read(table), UNKNOWN) for table in tables
    }
    return union_all_labelled(profiles, "table_name")


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find inconsistent spellings of genders, locations, languages and roles.

    The warehouse uses exact string matching, so a variant can split a dashboard category, lower
    a mode's frequency or exclude a credit.
    """
    source = Extracts(spark, source_dir)
    categorical_columns = [
        (site.MEMBERS, ["gender", "country", "state"]),
        (site.FILMS, ["original_language"]),
        (site.PERSONS, ["gender"]),
        (site.CAST_CREW, ["role"]),
    ]
    variants = {
        t.name: spelling_variants(source.read(t), columns)
        for t, columns in categorical_columns
    }
    return union_all_labelled(variants, "table_name")


def approx_frequent_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequent members, films and ratings in the diary, with approximate counts."""
    diary = Extracts(spark, source_dir).read(site.LOG_ENTRIES)
    return frequent_values(diary, ["user_id", "film_id", "rating"], DOMINANT_SHARE)


def load_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many diary entries per year reach the snapshot and why the rest are dropped."""
    return attrition.audit_load_attrition(Extracts(spark, source_dir))


def star_orphan_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find films whose fact rows are dropped from the snapshot, and the data each is missing."""
    facts = build_source_star(spark, source_dir).facts()
    return attrition.find_orphan_films(facts, Extracts(spark, source_dir))


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report date ranges missing from the date dimension and the diary entries dropped in each."""
    return attrition.calendar_gaps(Extracts(spark, source_dir))


def watched_diary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each member's watched records with their diary entries."""
    source = Extracts(spark, source_dir)
    watched = source.read(site.WATCHED)
    diary = source.read(site.LOG_ENTRIES)
    return reconciliation.reconcile_viewings(watched, diary)


def subscription_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find members whose subscribed flag or plan does not match their active subscriptions."""
    source = Extracts(spark, source_dir)
    members = source.read(site.MEMBERS)
    subscriptions = source.read(site.SUBSCRIPTIONS)
    return reconciliation.audit_subscription_flags(members, subscriptions, RUN_DATE)
