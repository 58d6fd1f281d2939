"""Tests that models beat simple baselines on holdout data, without data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from reelmart.models.recommendations import count_film_cooccurrences, recommend_films
from reelmart.models.runtimes import predict_runtimes
from reelmart.models.segments import segment_members_by_taste
from reelmart.queries import learning
from tests.messy_site import generate_messy_site
from tests.support import (
    connect_duckdb,
    create_df,
    make_records,
    collect_sorted_rows,
    write_extracts,
)


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return str(data_dir / "sf0.01")


def query_duckdb(source_dir, sql) -> pd.DataFrame:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).df()


def test_runtime_model_beats_median_baseline(spark, source_dir):
    films = learning.learned_runtime_imputation(spark, source_dir).toPandas()
    train = films[films.split == "train"]
    test = films[films.split == "test"]
    assert len(films) == len(query_duckdb(source_dir, "FROM films"))
    assert (films.predicted_runtime >= 0).all()
    baseline_mae = (test.runtime - train.runtime.median()).abs().mean()
    assert (test.runtime - test.predicted_runtime).abs().mean() < 0.8 * baseline_mae


def test_runtime_model_distinguishes_genres_and_rare_languages(spark):
    languages = [i % 299 for i in range(17_940)] + [299] * 50
    genres = [510 if film_id % 2 else 1 for film_id in range(len(languages))]
    films = [
        (
            film_id,
            "train",
            f"l{language}",
            80 + 40 * (genre == 510) + 30 * (language == 299),
        )
        for film_id, (language, genre) in enumerate(zip(languages, genres, strict=True))
    ]
    predictions_df = predict_runtimes(
        create_df(
            spark,
            "film_id int, split string, original_language string, runtime int",
            films,
        ),
        create_df(spark, "film_id int, genre_id int", enumerate(genres)),
    )
    mean_predictions = dict(
        predictions_df.groupBy("runtime").avg("predicted_runtime").collect()
    )
    assert (mean_predictions[80], mean_predictions[120]) == pytest.approx(
        (80, 120), abs=1
    )
    assert mean_predictions[110] > 90


def test_like_model_ranks_liked_entries_higher(spark, source_dir):
    entries = learning.learned_liked_imputation(spark, source_dir).toPandas()
    assert len(entries) == len(query_duckdb(source_dir, "FROM log_entries"))
    assert entries.like_probability.between(0, 1).all()
    expected_liked = entries.liked.where(
        entries.split != "missing", entries.like_probability > 0.5
    )
    assert (entries.filled_liked == expected_liked).all()

    test = entries[entries.split == "test"]
    is_liked = test.liked.astype(bool)
    mean_rank = test.like_probability.rank()[is_liked].mean()
    roc_auc = (mean_rank - (is_liked.sum() + 1) / 2) / (~is_liked).sum()
    assert roc_auc > 0.75


def test_rating_model_beats_mean_baseline_and_flags_cold_starts(spark, source_dir):
    predictions = learning.learned_rating_prediction(spark, source_dir).toPandas()
    ratings = query_duckdb(source_dir, "FROM log_entries").dropna(
        subset=["user_id", "film_id", "rating"]
    )
    train = ratings[~(ratings.date >= "2024-10-01")]
    assert len(predictions) == len(ratings) - len(train)
    seen_in_train = predictions.user_id.isin(train.user_id) & predictions.film_id.isin(
        train.film_id
    )
    assert (predictions.cold_start == ~seen_in_train).all()
    assert predictions.predicted_rating.between(0.5, 5).all()

    def rmse(prediction):
        return np.sqrt(((predictions.rating.astype(float) - prediction) ** 2).mean())

    assert rmse(predictions.predicted_rating) < 0.85 * rmse(train.rating.mean())


def test_segments_are_compact_with_exact_centroid_distances(spark, source_dir):
    members = (
        learning.member_taste_segments(spark, source_dir)
        .toPandas()
        .set_index("user_id")
    )
    genre_links = query_duckdb(
        source_dir,
        """SELECT DISTINCT user_id, film_id, genre_id
           FROM log_entries JOIN film_genres USING (film_id) WHERE user_id IS NOT NULL""",
    )
    counts = pd.crosstab(genre_links.user_id, genre_links.genre_id)
    members = members.sort_index()
    assert members.genre_links.to_dict() == counts.sum(axis=1).to_dict()
    assert set(members.segment) == set(range(6))

    profiles = counts.div(members.genre_links, axis=0)
    centroids = profiles.groupby(members.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(members)), members.segment]
    assert members.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert (distances.argmin(axis=1) == members.segment).mean() > 0.95
    assert (assigned_distances**2).sum() < 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segmentation_recovers_six_clusters_with_over_1000_genres(spark):
    rng = np.random.default_rng(0)
    diary = [
        (user_id, user_id % 6 * 220 + film_offset)
        for user_id in range(600)
        for film_offset in rng.choice(220, 28, replace=False).tolist()
    ]
    genres_df = spark.range(1320).selectExpr("id AS film_id", "id AS genre_id")
    members = segment_members_by_taste(
        create_df(spark, "user_id long, film_id long", diary), genres_df
    ).toPandas()
    assert len(set(zip(members.user_id % 6, members.segment, strict=True))) == 6
    assert (members.distance**2).mean() < 0.9 * (1 / 28 - 1 / 1320)


def test_cooccurrences_are_exact_for_long_diaries(spark):
    diary_df = spark.range(10_001).selectExpr(
        "1 AS user_id", "id * 7 AS entry", "id AS rank"
    )
    offsets_df = count_film_cooccurrences(diary_df).selectExpr(
        "abs(rank - neighbour) AS places"
    )
    assert collect_sorted_rows(offsets_df.groupBy("places").count()) == [
        (1, 20_000),
        (2, 19_998),
        (3, 19_996),
    ]


def test_recommendations_are_unseen_personalized_and_comparable_to_popularity_baseline(
    spark, source_dir
):
    recs = (
        learning.film_recommendations(spark, source_dir)
        .toPandas()
        .sort_values("position")
    )
    diary = query_duckdb(source_dir, "FROM log_entries").dropna(
        subset=["user_id", "film_id"]
    )
    is_holdout = diary.date >= "2024-10-01"
    train_films = diary[~is_holdout].groupby("user_id").film_id.agg(set)
    holdout_films = diary[is_holdout].groupby("user_id").film_id.agg(set)
    viewer_counts = diary[~is_holdout].groupby("film_id").user_id.nunique()
    popular_films = list(
        viewer_counts.sort_values(ascending=False, kind="stable").index
    )
    assert set(recs.user_id) == set(train_films.index)

    hits = baseline_hits = personalized_count = 0
    for user_id, user_recs in recs.groupby("user_id"):
        assert list(user_recs.position) == list(range(1, 11))
        assert user_recs.score.is_monotonic_decreasing
        assert len(set(user_recs.film_id) - train_films[user_id]) == 10
        baseline_recs = set(
            [
                film_id
                for film_id in popular_films
                if film_id not in train_films[user_id]
            ][:10]
        )
        personalized_count += set(user_recs.film_id) != baseline_recs
        hits += len(set(user_recs.film_id) & holdout_films.get(user_id, set()))
        baseline_hits += len(baseline_recs & holdout_films.get(user_id, set()))
    assert personalized_count > 0.5 * len(train_films)
    assert hits > 0.9 * baseline_hits


def test_recommends_all_unseen_films_when_few_remain(spark):
    viewings = [
        (user_id, film_id) for user_id in range(40) for film_id in range(user_id + 1)
    ]
    rows = [(entry_id, *viewing) for entry_id, viewing in enumerate(viewings)]
    recs_df = recommend_films(
        create_df(spark, "diary_entry_id int, user_id int, film_id int", rows)
    )
    rec_counts = dict(recs_df.groupBy("user_id").count().collect())
    assert rec_counts == {user_id: min(10, 39 - user_id) for user_id in range(39)}
    assert recs_df.where("film_id <= user_id").isEmpty()


@pytest.mark.parametrize(
    ("query", "outputs", "table", "day", "change"),
    [
        (
            learning.learned_runtime_imputation,
            ("film_id", "predicted_runtime"),
            "films",
            "release_date",
            {"runtime": 500},
        ),
        (
            learning.learned_liked_imputation,
            ("diary_entry_id", "like_probability"),
            "log_entries",
            "date",
            {"liked": True},
        ),
        (
            learning.learned_rating_prediction,
            ("diary_entry_id", "predicted_rating"),
            "log_entries",
            "date",
            {"rating": Decimal(1)},
        ),
        (
            learning.film_recommendations,
            ("user_id", "position", "score"),
            "log_entries",
            "date",
            {"film_id": 3},
        ),
    ],
    ids=["runtimes", "likes", "ratings", "recommendations"],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, tmp_path, query, outputs, table, day, change
):
    source_tables, (column,) = generate_messy_site(seed=2), change
    before = collect_sorted_rows(
        query(spark, write_extracts(tmp_path / "before", source_tables)), *outputs
    )
    for row in source_tables[table]:
        if (
            row[column] is not None
            and (row[day] or date.min) >= learning.ENTRY_HOLDOUT_START
        ):
            row.update(change)
    after = collect_sorted_rows(
        query(spark, write_extracts(tmp_path / "after", source_tables)), *outputs
    )
    assert before
    assert np.array(after, float) == pytest.approx(np.array(before, float), rel=1e-5)


def test_models_handle_single_training_row(spark, tmp_path):
    source_tables = {
        "films": make_records("film_id runtime", (1, 90), (2, None)),
        "film_genres": make_records("film_id genre_id", (1, 1)),
        "log_entries": make_records(
            "diary_entry_id user_id film_id date rating liked",
            (1, 1, 1, None, None, True),
            (2, 2, 2, date(2025, 1, 1), Decimal(4), None),
        ),
    }
    extract_dir = write_extracts(tmp_path, source_tables)
    runtimes_df = learning.learned_runtime_imputation(spark, extract_dir)
    assert collect_sorted_rows(runtimes_df) == [
        (1, "train", 90, 90.0),
        (2, "missing", None, 90.0),
    ]
    likes_df = learning.learned_liked_imputation(spark, extract_dir)
    assert collect_sorted_rows(likes_df, "filled_liked") == [(True,), (True,)]
    assert collect_sorted_rows(
        learning.learned_rating_prediction(spark, extract_dir)
    ) == [(2, 2, 2, 4, True, 2.75)]
    assert collect_sorted_rows(learning.member_taste_segments(spark, extract_dir)) == [
        (1, 1, 0, 0.0)
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_runtime_imputation,
        learning.learned_liked_imputation,
        learning.member_taste_segments,
        learning.film_recommendations,
    ],
    ids=lambda query: query.__name__,
)
def test_models_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
