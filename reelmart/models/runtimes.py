"""Predict a film's runtime from its genres and language.

The prediction is the global mean plus the language coefficient plus the mean genre coefficient.
Coefficients are stored as table rows, so any number of genres and languages is supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import clamp
from reelmart.models.splits import TRAIN
from reelmart.operators.joins import JoinStrategy, lookup_join
from reelmart.runtime.scratch import materialize

# Regularization: shrinks each coefficient toward zero as if it had this many extra average films.
DAMPING = 5
# Language and genre coefficients are updated simultaneously, so a full step would overshoot.
LEARNING_RATE = 0.8
# Training runtimes are clipped to these quantiles so that data entry errors cannot distort the fit.
OUTLIER_QUANTILES = [0.01, 0.99]


def predict_runtimes(
    films: DataFrame, film_genres: DataFrame, num_iterations: int = 5
) -> DataFrame:
    """Return a ``predicted_runtime`` for every film, training on rows whose ``split`` is train."""
    train_df = films.filter(F.col("split") == TRAIN)
    base_df = films.select("film_id", "split", "runtime")
    bounds = train_df.agg(F.percentile_approx("runtime", OUTLIER_QUANTILES)).first()[0]
    if bounds is None:
        return base_df.withColumn("predicted_runtime", F.lit(None).cast("double"))

    clipped_runtime = clamp(F.col("runtime"), *bounds)
    mean = train_df.agg(F.avg(clipped_runtime)).first()[0]
    targets = train_df.select("film_id", (clipped_runtime - mean).alias("target"))
    features = materialize(_build_features(films, film_genres), "film-traits")
    coefficients = _fit_coefficients(features, targets, num_iterations)
    prediction = F.greatest(mean + F.col("explained"), F.lit(0.0)).alias(
        "predicted_runtime"
    )
    film_effects = _sum_feature_effects(
        lookup_join(features, coefficients, "trait", "left")
    )
    return base_df.join(film_effects, "film_id").select(*base_df.columns, prediction)


def _build_features(films: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Return each film's language and genre features. Its genres' ``weight`` values sum to 1.

    A missing language or genre is treated as its own category.
    """

    def build_feature_name(prefix: str, value: Column) -> Column:
        return F.concat_ws(":", F.lit(prefix), value).alias("trait")

    weights = film_genres.groupBy("film_id").agg((1 / F.count("*")).alias("weight"))
    weighted_genres = lookup_join(film_genres, weights, "film_id")
    films_without_genre = films.join(weights, "film_id", "left_anti")
    language = F.lower(F.trim("original_language"))
    return (
        weighted_genres.select(
            "film_id", build_feature_name("genre", F.col("genre_id")), "weight"
        )
        .union(films_without_genre.select("film_id", F.lit("genre"), F.lit(1.0)))
        .union(
            films.select(
                "film_id", build_feature_name("language", language), F.lit(1.0)
            )
        )
    )


def _fit_coefficients(
    features: DataFrame, targets: DataFrame, num_iterations: int
) -> DataFrame:
    """Fit ridge regression iteratively, updating each coefficient by its films' mean residual."""
    coefficients = features.select("trait", F.lit(0.0).alias("effect")).distinct()
    coefficients = materialize(coefficients, "effects")
    feature_strategy = JoinStrategy.choose(features, coefficients, "trait")
    film_strategy = JoinStrategy.choose(features, targets, "film_id")
    coefficient = F.max("effect")
    residual = F.col("target") - F.col("explained")
    negative_gradient = F.sum(F.col("weight") * residual) - DAMPING * coefficient
    updated = (
        coefficient + LEARNING_RATE * negative_gradient / (F.sum("weight") + DAMPING)
    ).alias("effect")
    for _ in range(num_iterations):
        with_coefficients = feature_strategy.join(features, coefficients)
        with_targets = film_strategy.join(
            with_coefficients,
            targets.join(_sum_feature_effects(with_coefficients), "film_id"),
        )
        coefficients = materialize(
            with_targets.groupBy("trait").agg(updated), "effects"
        )
    return coefficients


def _sum_feature_effects(features_with_coefficients: DataFrame) -> DataFrame:
    total = F.zeroifnull(F.sum(F.col("weight") * F.col("effect")))
    return features_with_coefficients.groupBy("film_id").agg(total.alias("explained"))
