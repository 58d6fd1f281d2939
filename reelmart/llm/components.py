"""Connected components over links between documents.

Each task first merges its own links into local clusters, one bounded batch at a time. This
collapses the links from a group of duplicates to its first document before any shuffle, so Spark
only has to contract the remaining graph of clusters that share a document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.storage import stored
from reelmart.llm.tasks import ship_package
from reelmart.operators.graph import connected_components
from reelmart.operators.joins import lookup_join


def label_components(links: DataFrame) -> DataFrame:
    """Label each linked ``doc_id`` with its ``component_id``, the smallest reachable id.

    ``links`` must have non-null ``doc_id`` and ``other_id`` columns. The result is independent
    of link direction, duplicate links and partitioning. Empty input produces empty output.
    """
    ship_package(links.sparkSession)
    local_clusters = links.mapInArrow(
        lambda batches: map(_find_local_components, batches),
        "doc_id long, cluster long",
    )
    memberships = stored(local_clusters, "clusters")
    cluster_ranges = memberships.groupBy("doc_id").agg(
        F.min("cluster").alias("cluster"), F.max("cluster").alias("last_cluster")
    )
    linked_docs = stored(cluster_ranges, "linked")
    multi_cluster_ids = linked_docs.filter("cluster != last_cluster").select("doc_id")
    cluster_edges = lookup_join(
        memberships, multi_cluster_ids, "doc_id", "left_semi", row_id="cluster"
    )
    cluster_components = stored(
        connected_components(cluster_edges, "cluster", "doc_id"), "united"
    )

    labelled = lookup_join(
        linked_docs, cluster_components, "cluster", "left", row_id="doc_id"
    )
    component_id = F.coalesce("component_id", "cluster").alias("component_id")
    return stored(labelled.select("doc_id", component_id), "components")


def _find_local_components(links: pa.RecordBatch) -> pa.RecordBatch:
    """Map each document to the smallest id reachable within this batch, using union-find."""
    doc_ids, nodes = np.unique(
        np.stack([links["doc_id"], links["other_id"]]), return_inverse=True
    )
    left, right = nodes.reshape(2, len(links))
    parents = np.arange(len(doc_ids))
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return pa.record_batch({"doc_id": doc_ids, "cluster": doc_ids[parents]})
