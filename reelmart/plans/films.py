"""Film dimension: one row per film that has a studio and a genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.attributes import UNKNOWN, strip_quotes
from reelmart.operators.impute import FillRules
from reelmart.operators.joins import lookup_join
from reelmart.sources.site import FILM_GENRES, FILMS, GENRES, STUDIOS
from reelmart.sources.table import Source

# Placeholders for null text columns, and the default position for films outside the top 250.
UNKNOWN_LABELS = {
    "name": UNKNOWN,
    "director": UNKNOWN,
    "studio_name": UNKNOWN,
    "genre_name": [UNKNOWN],
}
UNRANKED_DEFAULTS = {"top250pos": 0}

FILM_FILL_RULES = FillRules(
    mode=("original_language", "release_year"),
    median=("runtime", "popularity"),
    constant={**UNKNOWN_LABELS, **UNRANKED_DEFAULTS},
)


def join_film_studios(source: Source, how: str = "inner") -> DataFrame:
    """Add ``studio_name`` to films. A left join keeps films with no matching studio."""
    studios = source.read(STUDIOS).select(
        "studio_id", F.col("name").alias("studio_name")
    )
    return lookup_join(source.read(FILMS), studios, "studio_id", how, row_id="film_id")


def genre_links(source: Source) -> DataFrame:
    """Join the film-genre bridge table to genres, stripping outer quotes from genre names."""
    genres = source.read(GENRES).withColumn(
        "genre_name", strip_quotes(F.col("genre_name"))
    )
    return lookup_join(source.read(FILM_GENRES), genres, "genre_id")


def build_genre_lists(source: Source) -> DataFrame:
    """Collect genre names per film, ordered by genre id and keeping nulls and duplicates.

    Film-genre pairs are unique, so array size is bounded by the row count of the genres table.
    """
    sorted_genres = F.sort_array(F.collect_list(F.struct("genre_id", "genre_name")))
    return (
        genre_links(source)
        .groupBy("film_id")
        .agg(sorted_genres["genre_name"].alias("genre_name"))
    )


def stage_films(source: Source, how: str = "inner") -> DataFrame:
    """Stage films for cleaning. A left join keeps films with no studio or no genre."""
    return (
        join_film_studios(source, how)
        .join(build_genre_lists(source), "film_id", how)
        .select(
            "film_id",
            "name",
            "original_language",
            "director",
            "runtime",
            F.year("release_date").alias("release_year"),
            "top250pos",
            "popularity",
            "studio_name",
            "genre_name",
        )
    )
