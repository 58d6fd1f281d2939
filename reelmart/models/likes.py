"""Predict whether a diary entry was liked from its rating and its member and film history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import clamp
from reelmart.models.ratings import DAMPING, HIGHEST_RATING, LOWEST_RATING
from reelmart.models.splits import TRAIN
from reelmart.operators.joins import lookup_join, materialize_if_large
from reelmart.plans.facts import ENTRY_ID
from reelmart.runtime.scratch import materialize

FEATURES = [
    "own_stars",
    "unrated",
    "member_likes",
    "member_stars",
    "film_likes",
    "film_stars",
]
# Training stops when an iteration's relative improvement falls below this value.
TOLERANCE = 1e-6
RIDGE_PENALTY = 0.001


def predict_likes(diary: DataFrame) -> DataFrame:
    """Predict a ``like_probability`` for every entry, training on rows whose ``split`` is train.

    ``filled_liked`` is the recorded flag if present, and the predicted class otherwise.
    """
    entries = diary.select(
        "diary_entry_id",
        "split",
        "liked",
        "user_id",
        "film_id",
        clamp(F.col("rating").cast("double"), LOWEST_RATING, HIGHEST_RATING).alias(
            "stars"
        ),
    )
    like_rate, mean_stars = entries.agg(
        F.avg(_training_label()), F.avg("stars")
    ).first()
    if like_rate in (None, 0, 1):
        probability = F.lit(0.5 if like_rate is None else like_rate)
    else:
        entries = materialize(
            _add_features(entries, like_rate, mean_stars), "like-features"
        )
        labelled = entries.select(_training_label().alias("label"), *FEATURES)
        probability = _fit_logistic_regression(labelled.dropna(subset=["label"]))
    return entries.select(
        "diary_entry_id",
        "split",
        "liked",
        probability.alias("like_probability"),
        F.coalesce("liked", probability > 0.5).alias("filled_liked"),
    )


def _training_label() -> Column:
    """Return ``liked`` as a double for training rows, and null for all others."""
    return F.when(F.col("split") == TRAIN, F.col("liked").cast("double"))


def _add_features(
    entries: DataFrame, like_rate: float, mean_stars: float | None
) -> DataFrame:
    """Add the centred rating and the leave-one-out member and film deviations from the mean.

    Each join key and its aggregates are dropped right after use to keep shuffled rows narrow.
    """
    deviations = {
        "likes": _training_label() - like_rate,
        "stars": F.col("stars") - F.lit(mean_stars),
    }
    enriched = entries
    for prefix, key in (("member", "user_id"), ("film", "film_id")):
        aggregates, features = [], {}
        for name, deviation in deviations.items():
            total_col = f"{prefix}_{name}_total"
            count_col = f"{prefix}_{name}_count"
            aggregates += [
                F.sum(deviation).alias(total_col),
                F.count(deviation).alias(count_col),
            ]
            features[f"{prefix}_{name}"] = _leave_one_out_mean(
                deviation, F.col(total_col), F.col(count_col)
            )
        group_stats = materialize_if_large(entries.groupBy(key).agg(*aggregates))
        joined = lookup_join(
            enriched,
            group_stats,
            key,
            "left",
            skew_of=entries,
            row_id=ENTRY_ID,
            in_key_order=True,
        )
        enriched = joined.withColumns(features).drop(*group_stats.columns)
    entry_features = {
        "own_stars": F.zeroifnull(deviations["stars"]),
        "unrated": F.isnull("stars").cast("double"),
    }
    return enriched.withColumns(entry_features).drop("stars")


def _leave_one_out_mean(value: Column, total: Column, count: Column) -> Column:
    """Return the damped group mean excluding the current row, to prevent target leakage."""
    other_count = count - value.isNotNull().cast("int")
    return F.zeroifnull((total - F.zeroifnull(value)) / (other_count + DAMPING))


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression on all rows and return its probability as a column expression."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(tol=TOLERANCE, regParam=RIDGE_PENALTY).fit(assembled)
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = model.intercept + sum(F.col(name) * weight for name, weight in weights)
    return 1 / (1 + F.exp(-log_odds))
