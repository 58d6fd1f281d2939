"""Model queries. Time-based splits train on earlier rows and hold out later ones for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import costars
from reelmart.models.likes import predict_likes
from reelmart.models.ratings import impute_ratings, predict_ratings
from reelmart.models.recommendations import recommend_films
from reelmart.models.runtimes import predict_runtimes
from reelmart.models.segments import segment_members_by_taste
from reelmart.models.splits import is_held_out, split_label
from reelmart.plans.cast import get_acting_credits
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import FILM_GENRES, FILMS, LOG_ENTRIES

# Diary entries created and films released on or after these dates form the holdout sets.
ENTRY_HOLDOUT_START = date(2024, 10, 1)
FILM_HOLDOUT_START = date(2022, 1, 1)


def iterative_rating_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing ratings from per-film and per-member bias terms."""
    return impute_ratings(Extracts(spark, source_dir).read(LOG_ENTRIES))


def learned_rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return holdout ratings with predictions from a model trained on earlier diary entries."""
    columns = ["diary_entry_id", "user_id", "film_id", "rating"]
    ratings = Extracts(spark, source_dir).read(LOG_ENTRIES).dropna(subset=columns)
    is_holdout = is_held_out("date", ENTRY_HOLDOUT_START)
    return predict_ratings(
        ratings.filter(~is_holdout), ratings.filter(is_holdout).select(*columns)
    )


def learned_runtime_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each film's runtime with a prediction based on its genres and language."""
    source = Extracts(spark, source_dir)
    split = split_label("runtime", "release_date", FILM_HOLDOUT_START)
    return predict_runtimes(
        source.read(FILMS).withColumn("split", split), source.read(FILM_GENRES)
    )


def learned_liked_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each entry's ``liked`` flag with its predicted probability and imputed value."""
    split = split_label("liked", "date", ENTRY_HOLDOUT_START)
    return predict_likes(
        Extracts(spark, source_dir).read(LOG_ENTRIES).withColumn("split", split)
    )


def member_taste_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster members into six segments by the genres they log."""
    source = Extracts(spark, source_dir)
    return segment_members_by_taste(source.read(LOG_ENTRIES), source.read(FILM_GENRES))


def film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten films per member, excluding films they logged before the holdout period."""
    diary = Extracts(spark, source_dir).read(LOG_ENTRIES)
    return recommend_films(diary.filter(~is_held_out("date", ENTRY_HOLDOUT_START)))


def costar_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph to identify isolated groups of actors."""
    return costars.costar_components(get_acting_credits(Extracts(spark, source_dir)))


def costar_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each actor's shortest-path distance to the most-credited actor."""
    return costars.costar_distances(get_acting_credits(Extracts(spark, source_dir)))
