"""Cluster members by the genres they log.

Runs k-means on long-format (member, genre, share) rows. Profiles are never assembled into vectors
and centroids are stored with one row per genre, so any number of genres is supported.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import JoinStrategy, lookup_join
from reelmart.runtime.scratch import materialize

# With one seed per segment, k-means often splits one true cluster and merges two others. To avoid
# this, start with extra seeds and merge the most similar clusters after a few iterations.
SEEDS_PER_SEGMENT = 5
ITERATIONS_BEFORE_MERGE = 3
# Stop when an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.002


def segment_members_by_taste(
    diary: DataFrame, film_genres: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return each member's k-means ``segment`` and their profile's ``distance`` to its centroid.

    A profile holds each genre's share of the ``genre_links`` across the member's distinct films.
    """
    logged_films = diary.select("user_id", "film_id").dropna().distinct()
    logged_genres = lookup_join(logged_films, film_genres, "film_id", skew_of=diary)
    genre_counts = materialize(
        logged_genres.groupBy("user_id", "genre_id").count(), "genre-links"
    )
    members = genre_counts.groupBy("user_id").agg(F.sum("count").alias("genre_links"))
    if genre_counts.isEmpty():
        return members.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    profiles = _GenreProfiles(genre_counts, members)
    clusters = profiles.clusters(profiles.seeds(num_segments * SEEDS_PER_SEGMENT))
    for _ in range(ITERATIONS_BEFORE_MERGE):
        clusters = profiles.step(clusters)
    clusters = profiles.clusters(clusters.merged_into(num_segments))
    while len((updated := profiles.step(clusters)).labels) == len(clusters.labels):
        improvement = updated.explained - clusters.explained
        clusters = updated
        if improvement <= TOLERANCE * abs(profiles.squared_length - clusters.explained):
            break

    segment = (F.array_position(F.lit(clusters.labels), F.col("label")) - 1).cast("int")
    distance = F.sqrt(F.greatest(F.col("squared_distances")[segment], F.lit(0.0)))
    return (
        profiles.distances(clusters)
        .join(clusters.members, "user_id")
        .select(
            "user_id",
            "genre_links",
            segment.alias("segment"),
            distance.alias("distance"),
        )
    )


@dataclass(frozen=True)
class _Clusters:
    """Members' cluster ``label`` assignments. All arrays follow the order of the active ``labels``.

    Attributes:
        means: One row per genre with its share in each cluster's centroid.
        products: The Gram matrix (pairwise dot products) of the centroids.
    """

    members: DataFrame
    labels: list[int]
    sizes: np.ndarray
    means: DataFrame
    products: np.ndarray

    @property
    def explained(self) -> float:
        """The part of the profiles' total squared norm that is explained by the centroids."""
        return float(self.sizes @ self.products.diagonal())

    def merged_into(self, num_clusters: int) -> DataFrame:
        """Relabel members by repeatedly merging the cluster pair with the lowest Ward cost."""

        def ward_cost(pair: tuple[int, int]) -> float:
            sizes_a, sizes_b = (self.sizes * (groups == group) for group in pair)
            weight_diff = sizes_a / sizes_a.sum() - sizes_b / sizes_b.sum()
            return (
                weight_diff
                @ self.products
                @ weight_diff
                / (1 / sizes_a.sum() + 1 / sizes_b.sum())
            )

        groups = np.arange(len(self.labels))
        while len(remaining := np.unique(groups)) > num_clusters:
            target, source = min(combinations(remaining, 2), key=ward_cost)
            groups[groups == source] = target
        label_map = F.map_from_arrays(F.lit(self.labels), F.lit(groups.tolist()))
        return self.members.withColumn("label", label_map[F.col("label")])


class _GenreProfiles:
    """Per-member genre shares and the k-means operations on them."""

    def __init__(self, genre_counts: DataFrame, members: DataFrame) -> None:
        self._by_member = JoinStrategy.choose(genre_counts, members, "user_id")
        share = F.col("count") / F.col("genre_links")
        shares = self._by_member.join(genre_counts, members).withColumn("share", share)
        self._shares = materialize(shares, "taste-profiles")
        self.squared_length = self._shares.agg(F.sum(F.col("share") ** 2)).first()[0]

    def seeds(self, num_seeds: int) -> DataFrame:
        """Select up to ``num_seeds`` members with distinct profiles, each with a unique label."""
        profile_hash = F.bit_xor(F.xxhash64("genre_id", "share")).alias("lot")
        candidates = (
            self._shares.groupBy("user_id")
            .agg(profile_hash)
            .groupBy("lot")
            .min("user_id")
        )
        seed_ids = F.lit(
            [user_id for _, user_id in candidates.orderBy("lot").take(num_seeds)]
        )
        labelled_seeds = F.posexplode(seed_ids.cast("array<bigint>")).alias(
            "label", "user_id"
        )
        return self._shares.sparkSession.range(1, numPartitions=1).select(
            labelled_seeds
        )

    def clusters(self, members: DataFrame) -> _Clusters:
        sizes = dict(sorted(members.groupBy("label").count().collect()))
        contributions = [
            F.when(F.col("label") == label, F.col("share") / n)
            for label, n in sizes.items()
        ]
        by_genre = self._by_member.join(self._shares, members).groupBy("genre_id")
        centroids = materialize(
            by_genre.agg(_elementwise_sum(contributions).alias("means")), "taste-means"
        )
        exploded = centroids.select(
            "means", F.posexplode("means").alias("index", "share")
        )
        products = sorted(
            exploded.groupBy("index").agg(_dot_products(len(sizes))).collect()
        )
        gram_matrix = np.array([row for _, row in products])
        return _Clusters(
            members, list(sizes), np.array(list(sizes.values())), centroids, gram_matrix
        )

    def distances(self, clusters: _Clusters) -> DataFrame:
        """Return each member's ``squared_distances`` to all centroids."""
        with_centroids = lookup_join(
            self._shares, clusters.means, "genre_id", "left", row_id="user_id"
        )
        sums = with_centroids.groupBy("user_id", "genre_links").agg(
            F.sum(F.col("share") ** 2).alias("own"),
            _dot_products(len(clusters.labels)).alias("products"),
        )
        squared_norms = F.lit(clusters.products.diagonal().tolist())
        squared_distances = F.zip_with(
            "products",
            squared_norms,
            lambda dot, sq_norm: F.col("own") - 2 * dot + sq_norm,
        )
        return sums.withColumn("squared_distances", squared_distances)

    def step(self, clusters: _Clusters) -> _Clusters:
        """Reassign each member to the nearest centroid. Rounding keeps equal profiles together."""
        rounded = F.col("squared_distances").cast("array<float>")
        nearest = F.array_position(rounded, F.array_min(rounded)).cast("int")
        assignments = self.distances(clusters).select("user_id", nearest.alias("label"))
        return self.clusters(materialize(assignments, "taste-clusters"))


def _dot_products(num_clusters: int) -> Column:
    return _elementwise_sum(
        [F.col("share") * F.col("means")[index] for index in range(num_clusters)]
    )


def _elementwise_sum(values: list[Column]) -> Column:
    return F.array(*(F.zeroifnull(F.sum(value)) for value in values))
