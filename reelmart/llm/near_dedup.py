"""Near-duplicate clustering with MinHash LSH, b-bit signature filtering and exact verification.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Documents that share an LSH bucket are candidates. Each is compared with the anchors (smallest
   ids) of its buckets, which connects nearly all of a cluster of any size at linear cost.
3. Only buckets that still span several connected components need further work. In those, each
   document outside the largest component is compared with all others by signature, in tiles of
   bounded size, and the remaining pairs are verified on their full shingle sets. Candidates are
   never capped, and pairs within a component are skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelmart.llm.components import label_components
from reelmart.llm.corpus import get_document_texts, join_by_id
from reelmart.llm.minhash import MinHash
from reelmart.llm.screening import CandidateFilter
from reelmart.llm.storage import stored
from reelmart.llm.tasks import to_list_array, map_blocks
from reelmart.operators.joins import lookup_join


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    tile_documents: int = 512,
    slice_shingles: int = 2**15,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Args:
        tile_documents: Approximate maximum number of documents on each side of a comparison tile.
        slice_shingles: Approximate maximum number of shingles in a slice, the part of a component
            that a document is compared with at once. Neither size affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its connected component) and ``kept``, which is true for the document with that id.

    The threshold is inclusive. Texts that are null, empty or contain no words match nothing.
    Texts are never truncated. Rows with a null id are dropped, duplicate ids are deduplicated
    (see ``deduplicate_by_doc_id``), other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    search = _NearDuplicateSearch(threshold, minhash, tile_documents, slice_shingles)
    texts = get_document_texts(docs)
    sketches = search.sketches(texts)
    grouped = sketches.filter("n_shingles > 0").groupBy("set_key")
    deduped = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")
    )
    deduped = stored(deduped, "sets")

    memberships = _find_candidate_buckets(deduped)
    candidate_ids = memberships.select("doc_id").distinct()
    candidates = search.candidates(join_by_id(texts, candidate_ids, "left_semi"))
    anchor_links = search.links_to_anchors(memberships, candidates)
    cross_links = search.links_between(
        label_components(anchor_links), memberships, candidates
    )
    components = label_components(anchor_links.unionByName(cross_links))

    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    set_labels = deduped.join(components, "doc_id", "left").select(
        "set_key", component_id
    )
    labelled = lookup_join(
        sketches.drop("buckets"), set_labels, "set_key", "left", row_id="doc_id"
    )
    result = labelled.select("doc_id", "n_shingles", component_id)
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``anchor`` (smallest id) for multi-document buckets."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("size")
    )
    shared_buckets = stored(buckets.filter("size > 1").drop("size"), "buckets")
    return stored(
        lookup_join(entries, shared_buckets, "bucket", row_id="doc_id"), "memberships"
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of :func:`find_near_duplicates` and their shared parameters."""

    threshold: float
    minhash: MinHash
    tile_documents: int
    slice_shingles: int

    def sketches(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
        return stored(map_blocks(texts, self._sketch, schema), "sketches")

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Compute signatures and shingle sets, for candidates only as they exceed the text size."""
        array_fields = "signature array<long>, bands array<int>, shingles array<long>"
        schema = f"doc_id long, n_shingles long, {array_fields}"
        return stored(map_blocks(texts, self._describe, schema), "candidates")

    def links_to_anchors(
        self, memberships: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return verified links from documents to the anchors of their buckets.

        Each document is checked against at most two anchors: the one with the highest estimated
        similarity, and the one with the smallest id whose estimate meets the threshold.
        """
        anchors = candidates.select(
            F.col("doc_id").alias("anchor"),
            F.col("signature").alias("anchor_signature"),
            F.col("shingles").alias("anchor_shingles"),
        )
        pairs = memberships.filter("doc_id != anchor").select("doc_id", "anchor")
        with_signatures = pairs.distinct().join(
            candidates.select("doc_id", "signature"), "doc_id"
        )
        signatures = anchors.drop("anchor_shingles")
        estimate = self.minhash.estimate(F.col("signature"), F.col("anchor_signature"))
        likely_pairs = (
            lookup_join(
                with_signatures, signatures, "anchor", skew_of=pairs, row_id="doc_id"
            )
            .select("doc_id", "anchor", estimate.alias("estimate"))
            .filter(F.col("estimate") >= self._least_estimate)
        )
        best_anchor = F.max_by("anchor", F.struct("estimate", "anchor"))
        min_anchor = F.min(F.when(F.col("estimate") >= self.threshold, F.col("anchor")))
        choices = F.array_distinct(
            F.array_compact(F.array(best_anchor, min_anchor))
        ).alias("anchors")
        selected = likely_pairs.groupBy("doc_id").agg(choices)
        probes = stored(
            selected.select("doc_id", F.explode("anchors").alias("anchor")), "trials"
        )

        with_sets = probes.join(candidates.select("doc_id", "shingles"), "doc_id")
        anchor_sets = anchors.drop("anchor_signature")
        joined = lookup_join(
            with_sets, anchor_sets, "anchor", skew_of=probes, row_id="doc_id"
        )
        verified = joined.filter(
            self._similar(F.col("shingles"), F.col("anchor_shingles"))
        )
        return stored(
            verified.select("doc_id", F.col("anchor").alias("other_id")), "links"
        )

    def links_between(
        self, components: DataFrame, memberships: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return all verified links from documents to other components in the same bucket."""
        sliced = self._sliced(candidates, components)
        members = memberships.select("bucket", "doc_id").join(sliced, "doc_id")
        prefilter = CandidateFilter(
            self.minhash, self._least_estimate, self.tile_documents
        )
        unresolved = prefilter.undecided(members)
        if not (hot_buckets := unresolved.filter("rows > 1")).isEmpty():
            unmatchable = self._loners(memberships, hot_buckets, candidates)
            members = members.join(unmatchable, ["doc_id", "bucket"], "left_anti")
            unresolved = prefilter.undecided(members)
        return self._confirmed(
            prefilter.trials(members, unresolved), sliced, candidates
        )

    def _confirmed(
        self, probes: DataFrame, sliced: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """For each document-slice pair, link to the first member that passes the exact check."""
        probed_slices = sliced.join(
            probes.select("slice").distinct(), "slice", "left_semi"
        )
        members = probed_slices.select("doc_id", "slice").join(candidates, "doc_id")
        member_list = F.collect_list(F.struct("doc_id", "signature", "shingles")).alias(
            "members"
        )
        slices = stored(members.groupBy("slice").agg(member_list), "slice-members")
        probe_docs = probes.join(candidates, "doc_id")
        joined = lookup_join(
            probe_docs, slices, "slice", skew_of=probes, row_id="doc_id"
        )

        def keep_first_match(acc: Column, member: Column) -> Column:
            estimate = self.minhash.estimate(F.col("signature"), member["signature"])
            is_similar = self._similar(F.col("shingles"), member["shingles"])
            is_match = (estimate >= self._least_estimate) & is_similar
            return F.coalesce(acc, F.when(is_match, member["doc_id"]))

        other_id = F.aggregate("members", F.lit(None).cast("long"), keep_first_match)
        # Filter after the write, or predicate pushdown into the join would compare the sets twice.
        return stored(
            joined.select("doc_id", other_id.alias("other_id")), "links"
        ).dropna()

    @property
    def _least_estimate(self) -> float:
        return self.minhash.least_estimate(self.threshold)

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _similar(self, left: Column, right: Column) -> Column:
        """Check the exact Jaccard threshold using integer arithmetic and a single intersection."""
        numer, denom = self._ratio
        overlap = F.size(F.array_intersect(left, right)).cast("long")
        return (denom + numer) * overlap >= numer * (
            F.size(left).cast("long") + F.size(right)
        )

    def _sketch(self, block: pa.RecordBatch) -> pa.RecordBatch:
        sets = self.minhash.shingle_sets(block["text"])
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_key": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                "buckets": _to_list_array(
                    self.minhash.band_keys(self.minhash.minima(sets))
                ),
            }
        )

    def _describe(self, block: pa.RecordBatch) -> pa.RecordBatch:
        sets = self.minhash.shingle_sets(block["text"])
        minima = self.minhash.minima(sets)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "signature": _to_list_array(self.minhash.signatures(minima)),
                "bands": _to_list_array(self.minhash.band_keys(minima), np.int32),
                "shingles": _to_list_array(sets),
            }
        )

    def _sliced(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Assign each candidate a component, its ``weight`` (total shingles) and a slice of it."""
        labelled = candidates.drop("shingles").join(components, "doc_id", "left")
        labelled = labelled.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        weights = labelled.groupBy("component_id").agg(
            F.sum("n_shingles").alias("weight")
        )
        weights = stored(weights, "weights")
        weighted = lookup_join(
            labelled, weights, "component_id", skew_of=components, row_id="doc_id"
        )
        salt = F.pmod(
            F.xxhash64("doc_id"), F.ceil(F.col("weight") / self.slice_shingles)
        )
        return stored(
            weighted.withColumn("slice", F.xxhash64("component_id", salt)), "slices"
        )

    def _loners(
        self, members: DataFrame, hot_buckets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return hot-bucket members that share too few shingles with all the others to match any.

        Shared boilerplate can put any number of otherwise different documents in one bucket. This
        prunes them without false negatives, in linear rather than quadratic time.
        """
        members = stored(
            lookup_join(members, hot_buckets, "bucket", "left_semi", row_id="doc_id"),
            "crowd",
        )
        member_docs = candidates.join(members, "doc_id", "left_semi")
        doc_freqs = (
            member_docs.select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        )
        unique_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("doc_id")
            .count()
            .join(candidates, "doc_id")
        )
        numer, denom = self._ratio
        size = F.col("n_shingles")
        unmatchable = unique_counts.filter(
            denom * (size - F.col("count")) < numer * size
        )
        return stored(members.join(unmatchable, "doc_id", "left_semi"), "loners")


def _to_list_array(
    rows: np.ndarray | list[np.ndarray], dtype: type = np.int64
) -> pa.ListArray:
    """Convert hashes to signed integer lists, keeping only the low bits for a narrower dtype."""
    return to_list_array(
        np.concatenate(rows).astype(dtype), np.array([len(row) for row in rows])
    )
