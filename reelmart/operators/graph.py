"""Connected components and hop distances for nodes that are linked by a shared group.

The input stays a bipartite list of (node, group) memberships. Groups are never expanded into all
pairs, so cost is linear in group size. Every iteration is checkpointed to scratch storage, which
keeps query plans short and limits recomputation after an executor loss to one step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join, materialize_if_large
from reelmart.runtime.files import write_parquet
from reelmart.runtime.scratch import materialize, create_scratch_folder

# Most pointer chains end within this many hops after the first. The rest merge in a later step.
EXTRA_POINTER_HOPS = 3


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Return each node with its ``component_id`` (the minimum node id) and ``component_size``.

    The graph is contracted as in Boruvka's algorithm, with random weights. It shrinks by a
    constant factor per step regardless of topology, so even a long chain converges quickly.
    """
    node_groups = materialize(
        memberships.select(F.col(node).alias("node"), group), "memberships"
    )
    representatives = node_groups.groupBy(group).agg(F.min("node").alias("other"))
    edges = _canonicalize_edges(lookup_join(node_groups, representatives, group))

    contractions = []
    while not edges.isEmpty():
        merges = _choose_merges(edges, seed=len(contractions))
        contractions.append(merges)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", merges), "other", merges, skew_of=edges
        )
        edges = _canonicalize_edges(relabelled)

    roots = node_groups.select("node").distinct().withColumn("root", F.col("node"))
    if contractions:
        roots = materialize(
            _relabel_nodes(roots, "root", _compose_contractions(contractions)), "roots"
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    labelled = lookup_join(roots, materialize_if_large(components), "root")
    return labelled.select(F.col("node").alias(node), "component_id", "component_size")


def hop_distances(
    memberships: DataFrame, node: str, group: str, origins: DataFrame
) -> DataFrame:
    """Return the ``distance`` in hops from the nearest origin to each reachable node.

    Runs a breadth-first search until the frontier is empty. ``memberships`` is scanned in every
    iteration, so it should be materialized.
    """
    spark = memberships.sparkSession
    folder = create_scratch_folder(spark, "distances")
    new_nodes = origins.select(node).distinct()
    reader = spark.read.schema(new_nodes.withColumn("distance", F.lit(0)).schema)
    previous_frontier = new_nodes.limit(0)
    for distance in count():
        partition_path = f"{folder}/distance={distance}"
        write_parquet(new_nodes, partition_path)
        frontier = reader.parquet(partition_path).select(node)
        if frontier.isEmpty():
            return reader.parquet(folder)
        groups = (
            lookup_join(memberships, frontier, node, "left_semi")
            .select(group)
            .distinct()
        )
        neighbours = lookup_join(
            memberships, materialize_if_large(groups), group, "left_semi"
        ).select(node)
        # The graph is undirected, so any visited neighbour is in the current or previous frontier.
        new_nodes = neighbours.distinct().join(
            frontier.union(previous_frontier), node, "left_anti"
        )
        previous_frontier = frontier


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.filter("node != other").select(*endpoints).distinct(), "edges"
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-hash neighbour and follow the pointers to a merge target.

    Hashes decrease along a pointer chain, so it soon reaches two nodes that point to each other.
    All nodes whose chains end in the same pair are merged into the smaller node of that pair.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, to)"
    )
    min_hash_neighbour = F.min_by("to", F.xxhash64("to", F.lit(seed))).alias("to")
    pointers = materialize(
        symmetric_edges.groupBy("node").agg(min_hash_neighbour), "pointers"
    )
    chains = pointers
    for _ in range(EXTRA_POINTER_HOPS):
        chains = _relabel_nodes(chains.withColumn("via", F.col("to")), "to", pointers)
    return materialize(
        chains.select("node", F.least("via", "to").alias("to")), "merges"
    )


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = lookup_join(
        df, merges.toDF(column, "_merged"), column, "left", skew_of=skew_of
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)


def _compose_contractions(contractions: list[DataFrame]) -> DataFrame:
    """Map each node to its final root, composing contractions from the last and smallest one."""
    *earlier_contractions, root_mapping = contractions
    for merges in reversed(earlier_contractions):
        root_mapping = _relabel_nodes(merges, "to", root_mapping)
    return root_mapping
