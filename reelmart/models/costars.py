"""The co-star graph, in which actors are connected if they appear in the same film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graph import connected_components, hop_distances
from reelmart.runtime.scratch import materialize


def costar_components(credits: DataFrame) -> DataFrame:
    """Return each actor with the id and size of their connected component."""
    return connected_components(credits, node="person_id", group="film_id")


def costar_distances(credits: DataFrame) -> DataFrame:
    """Return each actor's hop distance from the actor with the most films; null if unreachable."""
    roles = materialize(credits.select("person_id", "film_id").distinct(), "roles")
    actors = roles.groupBy("person_id").agg(F.count("*").alias("film_count"))
    top_actor = materialize(
        actors.orderBy(F.desc("film_count"), "person_id").limit(1), "centre"
    )
    distances = hop_distances(
        roles, node="person_id", group="film_id", origins=top_actor
    )
    top_actor_id = top_actor.select("person_id").scalar()
    return actors.withColumn("centre_id", top_actor_id).join(
        distances, "person_id", "left"
    )
