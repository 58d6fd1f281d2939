"""Filter candidate pairs within each MinHash bucket by comparing signatures.

Only pairs that could merge two connected components matter, so members outside a bucket's largest
component (``outsiders``) are compared with all of its members (``everyone``). This comparison
matrix is split into tiles of bounded size, so pairs exist only as boolean masks within a task and
are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import distinct
from reelmart.llm.minhash import MinHash
from reelmart.llm.storage import stored
from reelmart.operators.joins import lookup_join

# Fields of a bucket member. ``bands`` holds the low 32 bits of each of its bucket ids, ``weight``
# is the size of its component, and ``slice`` is the partition of that component it belongs to.
SCALAR_FIELDS = ("doc_id", "component_id", "weight", "slice")
ARRAY_FIELDS = ("signature", "bands")

# The members on one side of a tile, in columnar form.
TileSide = dict[str, np.ndarray]


@dataclass(frozen=True)
class CandidateFilter:
    """Keeps candidate pairs whose estimated similarity is at least ``least_estimate``."""

    minhash: MinHash
    least_estimate: float
    tile_documents: int

    def undecided(self, members: DataFrame) -> DataFrame:
        """Return each multi-component ``bucket`` with its tile grid's ``rows`` and ``columns``."""
        component_sizes = members.groupBy("bucket", "component_id").agg(
            F.count("*").alias("size")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max_by("component_id", F.struct("size", "component_id")).alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / self.tile_documents).alias("rows"),
            F.ceil(F.sum("size") / self.tile_documents).alias("columns"),
        )
        return stored(buckets.filter("rows > 0"), "undecided")

    def trials(self, members: DataFrame, unresolved_buckets: DataFrame) -> DataFrame:
        """Return the distinct (``doc_id``, ``slice``) pairs that need an exact comparison."""
        tiles = _build_tiles(
            lookup_join(members, unresolved_buckets, "bucket", row_id="doc_id")
        )
        candidates = tiles.mapInArrow(self._screen, "doc_id long, slice long")
        return stored(candidates.distinct(), "trials")

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy().astype(np.int32)
            sides = _iter_tile_sides(batch["outsiders"]), _iter_tile_sides(
                batch["everyone"]
            )
            for bucket, left, right in zip(buckets, *sides):
                i, j = self._plausible_pairs(bucket, left, right)
                if len(i):
                    yield _route_pairs_to_slices(left, right, i, j)

    def _plausible_pairs(
        self, bucket: int, left: TileSide, right: TileSide
    ) -> np.ndarray:
        """Return (left, right) indexes of candidate pairs, each only in its first shared bucket."""
        estimates = self.minhash.estimate_table(left["signature"], right["signature"])
        is_cross_component = left["component_id"][:, None] != right["component_id"]
        i, j = pairs = np.array(
            np.nonzero(is_cross_component & (estimates >= self.least_estimate))
        )
        first_band = (left["bands"][i] == right["bands"][j]).argmax(axis=1)
        return pairs[:, left["bands"][i, first_band] == bucket]


def _build_tiles(members: DataFrame) -> DataFrame:
    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def assign_tile(row: Column, column: Column, is_outsider: bool) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(is_outsider).alias("outsider"),
        )

    row, column = (
        F.pmod(F.xxhash64("doc_id"), F.col(axis)) for axis in ("rows", "columns")
    )
    row_tiles = F.transform(
        index_range("columns"), lambda index: assign_tile(row, index, True)
    )
    column_tiles = F.transform(
        index_range("rows"), lambda index: assign_tile(index, column, False)
    )
    is_outside_largest = F.col("component_id") != F.col("largest")
    assignments = F.when(
        is_outside_largest, F.concat(row_tiles, column_tiles)
    ).otherwise(column_tiles)
    exploded = members.select(
        "bucket",
        F.struct(*SCALAR_FIELDS, *ARRAY_FIELDS).alias("member"),
        F.inline(assignments),
    )
    tiles = exploded.groupBy("bucket", "row", "column").agg(
        F.collect_list(F.when(F.col("outsider"), F.col("member"))).alias("outsiders"),
        F.collect_list(F.when(~F.col("outsider"), F.col("member"))).alias("everyone"),
    )
    return tiles.filter("size(outsiders) > 0 AND size(everyone) > 0")


def _iter_tile_sides(member_lists: pa.ListArray) -> Iterator[TileSide]:
    members = member_lists.flatten()
    fields = {name: members.field(name).to_numpy() for name in SCALAR_FIELDS}
    for name in ARRAY_FIELDS:
        fields[name] = (
            members.field(name).flatten().to_numpy().reshape(len(members), -1)
        )
    fields["signature"] = fields["signature"].view(np.uint64)
    end = 0
    for size in member_lists.value_lengths().to_pylist():
        end += size
        yield {name: values[end - size : end] for name, values in fields.items()}


def _route_pairs_to_slices(
    left: TileSide, right: TileSide, i: np.ndarray, j: np.ndarray
) -> pa.RecordBatch:
    """For each pair, route the document from the smaller component to the other's slice."""
    left_is_probe = np.where(
        left["weight"][i] == right["weight"][j],
        left["component_id"][i] > right["component_id"][j],
        left["weight"][i] < right["weight"][j],
    )
    doc_ids = np.concatenate([left["doc_id"], right["doc_id"]])
    slices, slice_indexes = np.unique(
        np.r_[left["slice"], right["slice"]], return_inverse=True
    )
    j = j + len(left["doc_id"])
    probes = np.where(left_is_probe, i, j)
    targets = np.where(left_is_probe, j, i)
    probes, target_slices = np.divmod(
        distinct(probes * len(slices) + slice_indexes[targets]), len(slices)
    )
    return pa.record_batch({"doc_id": doc_ids[probes], "slice": slices[target_slices]})
