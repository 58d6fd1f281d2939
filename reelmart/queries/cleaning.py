"""Audits of the warehouse's null imputation, plus finer-grained or cheaper alternatives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.audits import cleaning
from reelmart.operators import impute
from reelmart.operators.joins import union_all_labelled
from reelmart.operators.statistics import group_medians, group_modes
from reelmart.plans.cast import stage_cast
from reelmart.plans.facts import FLAG_FILL_RULES, stage_flags
from reelmart.plans.films import FILM_FILL_RULES, UNKNOWN_LABELS, stage_films
from reelmart.plans.members import MEMBER_FILL_RULES
from reelmart.plans.tables import DIM_FILM, DIM_MEMBER, DIM_WATCHED
from reelmart.runtime.scratch import materialize
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import FILMS, LOG_ENTRIES, MEMBERS


def imputation_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the modes and medians used to impute source columns, and the nulls each fills."""
    source = Extracts(spark, source_dir)
    films = stage_films(source).select(*FILM_FILL_RULES.mode, *FILM_FILL_RULES.median)
    member_rules = MEMBER_FILL_RULES.only(MEMBERS.columns)
    statistics = {
        DIM_MEMBER.name: cleaning.compute_imputation_stats(
            source.read(MEMBERS), member_rules
        ),
        DIM_WATCHED.name: cleaning.compute_imputation_stats(
            stage_flags(source), FLAG_FILL_RULES
        ),
        DIM_FILM.name: cleaning.compute_imputation_stats(
            materialize(films, "staged-films"), FILM_FILL_RULES
        ),
    }
    return union_all_labelled(statistics, "dimension")


def cast_gender_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the actor slots whose gender is imputed or overridden during cleaning."""
    staged = materialize(stage_cast(Extracts(spark, source_dir)), "staged-cast")
    return cleaning.audit_cast_gender_changes(staged)


def impute_unknown_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null text with ``Unknown`` for all films, including those with no studio or genre."""
    films = stage_films(Extracts(spark, source_dir), how="left")
    return impute.fill_nulls(films, UNKNOWN_LABELS).select("film_id", *UNKNOWN_LABELS)


def impute_mode_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute each member's country with the global mode, then state with the per-country mode."""
    members = (
        Extracts(spark, source_dir).read(MEMBERS).select("user_id", "country", "state")
    )
    global_modes = impute.compute_modes(members, ["country", "state"])
    imputed = impute.fill_by_group(
        impute.fill_nulls(members, {"country": global_modes["country"]}),
        "state",
        by="country",
        group_values=group_modes(members, "state", ["country"]),
        overall=global_modes["state"],
        group_label="country",
    )
    return imputed.withColumnRenamed("fill_source", "state_source")


def impute_median_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute null diary ratings with the per-film median, falling back to the global median."""
    diary = Extracts(spark, source_dir).read(LOG_ENTRIES)
    ratings = diary.select("diary_entry_id", "film_id", F.col("rating").cast("double"))
    imputed = impute.fill_by_group(
        ratings,
        "rating",
        by="film_id",
        group_values=group_medians(ratings, "rating", ["film_id"]),
        overall=impute.compute_medians(ratings, ["rating"])["rating"],
        group_label="film",
    )
    return imputed.withColumnsRenamed(
        {"rating": "filled_rating", "fill_source": "rating_source"}
    )


def approx_median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute film popularity and runtime with single-pass approximate medians."""
    films = Extracts(spark, source_dir).read(FILMS)
    columns = ["popularity", "runtime"]
    fill_values = {
        f"filled_{c}": v
        for c, v in impute.compute_approximate_medians(films, columns).items()
    }
    copied_columns = (F.col(column).alias(f"filled_{column}") for column in columns)
    return impute.fill_nulls(
        films.select("film_id", *columns, *copied_columns), fill_values
    )
