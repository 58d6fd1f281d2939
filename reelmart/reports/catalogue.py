"""Reports about films, genres, studios and actors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.attributes import UNKNOWN
from reelmart.functions.conditions import any_of
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import add_global_row_number, top_n_per_group
from reelmart.operators.statistics import medians_from_counts, most_frequent
from reelmart.plans.cast import GENDER_COLUMN_BY_NAME_COLUMN
from reelmart.reports.measures import (
    aggregate_audience,
    avg_rating,
    combined_avg_rating,
    entries,
    partial_totals,
    total,
    distinct_viewers,
    watched_year,
)
from reelmart.reports.star import Star
from reelmart.runtime.scratch import materialize


def genre_trends(star: Star) -> DataFrame:
    """Compute yearly viewing activity and rank per genre. A fact counts once in each genre."""
    # Append a null genre to every film so that the null group holds the yearly total.
    genres = F.array_append(F.array_distinct(F.array_compact("genre_name")), None)
    films = star.films("genre_name").select("film_id", genres.alias("genres"))
    year_window = Window.partitionBy("year")
    facts = star.attach(star.facts(), films, "film_id").select("*", watched_year())
    genre_facts = star.by_member(facts).withColumn("genre", F.explode("genres"))
    return (
        aggregate_audience(genre_facts, ["year", "genre"])
        .withColumn("share", F.col("entries") / F.max("entries").over(year_window))
        .dropna(subset=["genre"])
        .withColumn("genre_rank", F.rank().over(year_window.orderBy(F.desc("entries"))))
    )


def women_led_trend(star: Star) -> DataFrame:
    """Compute the yearly women-led share of entries and count those with an imputed gender."""
    flags = star.cast().select("cast_id", "women_led")
    is_imputed = any_of(
        F.coalesce(gender_col, F.lit(UNKNOWN)) == UNKNOWN
        for gender_col in GENDER_COLUMN_BY_NAME_COLUMN.values()
    )
    cast = flags.join(
        star.recorded_cast().select("cast_id", is_imputed.alias("filled")), "cast_id"
    )
    yearly_totals = (
        star.facts()
        .groupBy(watched_year(), F.col("film_id").alias("cast_id"))
        .agg(*partial_totals())
        .join(cast, "cast_id")
        .withColumn("imputed_entries", F.when(F.col("filled"), F.col("entries")))
        .groupBy("year", "women_led")
        .agg(
            total("entries"),
            F.count("*").alias("film_count"),
            combined_avg_rating(),
            total("imputed_entries"),
        )
    )
    share = F.col("entries") / F.sum("entries").over(Window.partitionBy("year"))
    return yearly_totals.withColumn("share", share).select(
        "year",
        "women_led",
        "entries",
        "film_count",
        "avg_rating",
        "share",
        "imputed_entries",
    )


def runtime_category_engagement(star: Star) -> DataFrame:
    """Aggregate viewing time, likes, rewatches and ratings by year and runtime category."""
    return (
        star.facts(with_flags=True)
        .groupBy(watched_year(), "film_id")
        .agg(
            *partial_totals(),
            F.count_if("liked").alias("liked_entries"),
            F.count_if("rewatch").alias("rewatch_entries"),
        )
        .join(star.films("runtime", "runtime_category"), "film_id")
        .withColumn("minutes", F.col("entries") * F.col("runtime"))
        .groupBy("year", "runtime_category")
        .agg(
            *map(total, ("entries", "minutes", "liked_entries", "rewatch_entries")),
            combined_avg_rating(),
        )
    )


def top_films_per_country(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` films in each country, ranked by distinct viewers."""
    film_metrics = (
        star.facts("country")
        .groupBy("country", "film_id")
        .agg(distinct_viewers(), entries(), avg_rating())
        .join(star.films("name").withColumnRenamed("name", "film_name"), "film_id")
    )
    sort_order = [F.desc("viewers"), "film_id"]
    return top_n_per_group(
        film_metrics, ["country"], sort_order, count, "position"
    ).select(
        "country",
        "position",
        "film_id",
        "film_name",
        "viewers",
        "entries",
        "avg_rating",
    )


def studio_leaderboard(star: Star) -> DataFrame:
    """Compute film count, audience, average rating and most-logged film per studio name."""
    films = star.films("studio_name")
    top_film = F.min(
        F.when(F.isnotnull("film_id"), F.struct(-F.col("entries"), "film_id"))
    )
    studio_metrics = (
        _aggregate_by_film_and_member(
            star.attach(star.facts(), films, "film_id"), "studio_name"
        )
        .groupBy("studio_name")
        .agg(
            total("entries"),
            F.count("user_id").alias("viewers"),
            combined_avg_rating(),
            top_film["film_id"].alias("top_film_id"),
        )
    )
    film_counts = films.groupBy("studio_name").agg(F.count("*").alias("film_count"))
    return film_counts.join(studio_metrics, "studio_name", "left").fillna(
        0, ["entries", "viewers"]
    )


def actor_leaderboard(star: Star) -> DataFrame:
    """Compute audience and ratings per named actor, over films that bill them first or second.

    Facts are shuffled with numeric actor IDs; names are joined back only after aggregation.
    """
    actor_names = F.array_remove(
        F.array_distinct(F.array_compact(F.array(*GENDER_COLUMN_BY_NAME_COLUMN))),
        UNKNOWN,
    )
    cast = star.recorded_cast().withColumns(
        {"film_id": "cast_id", "names": actor_names}
    )
    facts = star.facts()
    actor_name = F.explode("names").alias("actor_name")
    film_counts = (
        cast.join(facts.select("film_id").distinct(), "film_id", "left_semi")
        .select(actor_name, "actor1_name")
        .groupBy("actor_name")
        .agg(
            F.count("*").alias("film_count"),
            F.count_if(F.col("actor_name") == F.col("actor1_name")).alias(
                "first_billed"
            ),
        )
    )
    # Materialize the nondeterministic IDs so that all readers and task retries see the same values.
    actors = materialize(
        film_counts.withColumn("actor_id", F.monotonically_increasing_id()), "actors"
    )
    actor_pairs = _actor_id_pairs(cast.select("film_id", actor_name), actors)
    actor_facts = (
        star.by_member(star.attach(facts, actor_pairs, "film_id"))
        .withColumn("actor_id", F.explode(F.array("one_actor", "other_actor")))
        .dropna(subset=["actor_id"])
    )
    return actors.join(aggregate_audience(actor_facts, ["actor_id"]), "actor_id").drop(
        "actor_id"
    )


def film_rating_summary(star: Star, catalogue: DataFrame) -> DataFrame:
    """Return each logged film's exact mean, median and mode rating, plus its catalogue rating."""
    by_rating = star.facts().groupBy("film_id", F.col("rating").alias("value"))
    rating_counts = materialize(by_rating.agg(*partial_totals()), "rating-counts")
    rating_counts = rating_counts.withColumn("frequency", F.col("entries"))
    medians = medians_from_counts(rating_counts.dropna(subset=["value"]), ["film_id"])
    return (
        rating_counts.groupBy("film_id")
        .agg(
            total("entries"),
            total("rated"),
            combined_avg_rating(),
            most_frequent().alias("mode"),
        )
        .join(medians, "film_id", "left")
        .join(catalogue.select("film_id", "rating"), "film_id", "left")
        .select(
            "film_id",
            "entries",
            "rated",
            "avg_rating",
            F.col("median").cast("double").alias("median_rating"),
            F.col("mode.value").alias("mode_rating"),
            F.col("rating").alias("catalogue_rating"),
        )
    )


def popularity_decile_ratings(star: Star, catalogue: DataFrame) -> DataFrame:
    """Aggregate viewing activity by film popularity decile.

    Decile 1 is the most popular. Films with null popularity are assigned to decile 0.
    """
    films = catalogue.select("film_id", "popularity", "top250pos")
    ranked_films = add_global_row_number(
        films.filter(F.isnotnull("popularity")),
        [F.desc("popularity"), "film_id"],
        "position",
    )
    decile = F.expr(f"1 + 10 * (position - 1) div {max(ranked_films.count(), 1)}")
    film_totals = star.facts().groupBy("film_id").agg(*partial_totals())
    return (
        ranked_films.unionByName(
            films.filter(F.isnull("popularity")), allowMissingColumns=True
        )
        .join(film_totals, "film_id", "left")
        .groupBy(F.zeroifnull(decile).cast("int").alias("decile"))
        .agg(
            F.count("*").alias("film_count"),
            F.count_if(F.col("top250pos") > 0).alias("chart_films"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
            total("entries"),
            combined_avg_rating(),
        )
    )


def _actor_id_pairs(film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each film's two actor IDs. ``other_actor`` is null if only one name is billed."""
    min_id = F.min("actor_id")
    max_id = F.max("actor_id")
    return (
        lookup_join(
            film_actors,
            actors.select("actor_name", "actor_id"),
            "actor_name",
            row_id="film_id",
        )
        .groupBy("film_id")
        .agg(
            min_id.alias("one_actor"),
            F.when(max_id > min_id, max_id).alias("other_actor"),
        )
    )


def _aggregate_by_film_and_member(
    facts: DataFrame, group_col: str, *film_columns: str
) -> DataFrame:
    """Aggregate each group by film and by member in a single pass using grouping sets.

    Film rows hold the totals; member rows have null measures and are used to count viewers.
    """
    film_keys = (group_col, "film_id", *film_columns)
    aggregated_df = facts.groupingSets(
        [film_keys, (group_col, "user_id")], *film_keys, "user_id"
    ).agg(*partial_totals())
    is_film_row = F.isnotnull("film_id")
    return aggregated_df.withColumns(
        {
            name: F.when(is_film_row, F.col(name))
            for name in ("entries", "rated", "rating_sum")
        }
    )
