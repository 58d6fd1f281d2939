"""Film recommendations based on co-occurrence in members' diaries.

A film's score for a member is its popularity (its share of all viewings) plus the mean confidence
of the association rules "members who log A log B nearby" from the member's films to that film.
A film with no matching rule scores on popularity alone, so the exact top N is always among the
rule consequents and the most popular films the member has not logged. Only those are scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import repartition_by_row_count, lookup_join, union_all
from reelmart.operators.ranking import (
    add_global_row_number,
    add_group_row_number,
    top_n_per_group,
)
from reelmart.runtime.scratch import materialize

# Two films co-occur if they are at most this many positions apart in a member's diary.
COOCCURRENCE_WINDOW = 3
# Rule thresholds. Support is the co-occurrence count, and confidence is its share of all the
# antecedent's co-occurrences. The denominator is smoothed to discount films with very few.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.02
MAX_UNSEEN_NEIGHBOURS = 20


def recommend_films(diary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring unlogged films per member, ranked by ``position``."""
    viewings = diary.dropna(subset=["user_id", "film_id"]).groupBy("user_id", "film_id")
    viewings = materialize(
        viewings.agg(F.min("diary_entry_id").alias("entry")), "viewings"
    )
    viewing_count = viewings.count()
    popularity = (F.count("*") / max(viewing_count, 1)).alias("popularity")
    films = viewings.groupBy("film_id").agg(popularity)
    ranked_films = add_global_row_number(
        films, [F.desc("popularity"), "film_id"], "rank"
    )

    # From here on, films are keyed by popularity rank instead of film_id.
    history_lengths = viewings.groupBy("user_id").agg(F.count("*").alias("length"))
    ranked_viewings = lookup_join(
        viewings, ranked_films.select("film_id", "rank"), "film_id"
    ).drop("film_id")
    histories = materialize(
        lookup_join(ranked_viewings, history_lengths, "user_id", skew_of=viewings),
        "histories",
    )

    rule_candidates = lookup_join(
        histories, _build_association_rules(histories), "rank"
    ).select(
        "user_id",
        F.col("neighbour").alias("rank"),
        (F.col("confidence") / F.col("length")).alias("affinity"),
    )
    logged_films = histories.select("user_id", "rank", F.lit(True).alias("logged"))
    popular_candidates = _get_popularity_candidates(histories, top_n)
    candidates = (
        repartition_by_row_count(
            union_all([rule_candidates, popular_candidates, logged_films]),
            ["user_id", "rank"],
            viewing_count,
        )
        .groupBy("user_id", "rank")
        .agg(
            F.zeroifnull(F.sum("affinity")).alias("affinity"),
            F.count("logged").alias("logged"),
        )
        .filter(F.col("logged") == 0)
    )
    scored = lookup_join(
        candidates, ranked_films, "rank", skew_of=popular_candidates
    ).select(
        "user_id", "film_id", (F.col("popularity") + F.col("affinity")).alias("score")
    )
    top_films = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "film_id"], top_n, "position"
    )
    return top_films.select("user_id", "position", "film_id", "score")


def count_film_cooccurrences(histories: DataFrame) -> DataFrame:
    """Count the diaries in which each (``rank``, ``neighbour``) pair co-occurs, as ``support``.

    Pairs come from a self-join on position, so no diary has to fit in a single task. Each pair
    is aggregated once and then expanded to both directions.
    """
    diaries = histories.select("user_id", "entry", "rank")
    row_count = diaries.count()
    join_keys = ["user_id", "place"]
    numbered = add_group_row_number(diaries, ["user_id"], ["entry"], "place")
    next_positions = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + COOCCURRENCE_WINDOW)
    )
    earlier = numbered.select(
        "user_id", F.col("rank").alias("earlier"), next_positions.alias("place")
    )
    pairs = earlier.join(
        repartition_by_row_count(numbered, join_keys, row_count), join_keys
    ).select(
        F.least("earlier", "rank").alias("low"),
        F.greatest("earlier", "rank").alias("high"),
    )
    return (
        repartition_by_row_count(pairs, ["low", "high"], row_count)
        .groupBy("low", "high")
        .agg(F.count("*").alias("support"))
        .selectExpr("stack(2, low, high, high, low) AS (rank, neighbour)", "support")
    )


def _build_association_rules(histories: DataFrame) -> DataFrame:
    """Build association rules from each film to a ``neighbour``, with their ``confidence``."""
    cooccurrences = materialize(count_film_cooccurrences(histories), "neighbours")
    totals = cooccurrences.groupBy("rank").agg(F.sum("support").alias("total"))
    confidence = (F.col("support") / (F.col("total") + MAX_UNSEEN_NEIGHBOURS)).alias(
        "confidence"
    )
    rules = (
        lookup_join(
            cooccurrences.filter(F.col("support") >= MIN_SUPPORT), totals, "rank"
        )
        .select("rank", "neighbour", confidence)
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )
    return materialize(rules, "rules")


def _get_popularity_candidates(histories: DataFrame, top_n: int) -> DataFrame:
    """Return candidate ranks that include each member's ``top_n`` most popular unlogged films.

    Each such film is within ``top_n`` positions after the top of the ranking or a logged film,
    and its rank is at most the member's history length plus ``top_n``.
    """
    popular_logged = histories.filter(F.col("rank") < F.col("length") + top_n)
    zero_ranks = histories.select("user_id").distinct().withColumn("rank", F.lit(0))
    next_ranks = F.sequence(F.col("rank") + 1, F.col("rank") + top_n)
    start_ranks = zero_ranks.union(popular_logged.select("user_id", "rank"))
    return start_ranks.select("user_id", F.explode(next_ranks).alias("rank"))
