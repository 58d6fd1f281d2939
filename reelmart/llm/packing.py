"""Pack tokenised documents into fixed-length training sequences with minimal splitting.

Only documents longer than a sequence are split. The pieces are hash-partitioned into streams, and
each stream is packed in one pass by bounded-space best fit (Csirik and Johnson, 2001): each piece
goes to the open sequence it fits most tightly, and the fullest is closed when too many are open.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.bpe import (
    ID_BYTES,
    ByteLevelBpe,
    serialize_token_ids,
    count_token_ids,
)
from reelmart.llm.corpus import get_document_texts, join_by_id
from reelmart.llm.storage import stored
from reelmart.llm.tasks import ship_package

# A sequence id holds the stream's partition id, followed by this many bits for the bin index.
SEQUENCE_BITS = 32


class OpenBins:
    """Best-fit bin packer that keeps at most ``max_open_bins`` bins open.

    A bitset tracks free space: bit f is set when some bin has exactly f free units. The best fit
    for an item is the lowest set bit at or above its size; the fullest bin is the lowest overall.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_sizes = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open_count = self._made_count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin index and the item's offset within it."""
        if not 0 < size <= self._capacity:
            raise ValueError(f"a piece of {size} does not go into {self._capacity}")
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_index = self._take(free_space)
        else:
            if size < self._capacity and self._open_count == self._limit:
                self._take(_lowest_set_bit(self._free_sizes))
            free_space = self._capacity
            bin_index = self._made_count
            self._made_count += 1
        if free_space > size:
            self._put(bin_index, free_space - size)
        return bin_index, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_index = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._free_sizes ^= 1 << free_space
        self._open_count -= 1
        return bin_index

    def _put(self, bin_index: int, free_space: int) -> None:
        self._by_free[free_space].append(bin_index)
        self._free_sizes |= 1 << free_space
        self._open_count += 1


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteLevelBpe, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces that fit a sequence.

    Every piece except a document's first has exactly ``capacity`` token ids.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (its index), ``start`` (its token offset in
        the document), ``length`` and ``ids``.

    A null text is treated as empty and yields one piece containing only ``end_id``. Texts are
    never truncated. Rows with a null id are dropped, duplicate ids are deduplicated (see
    ``deduplicate_by_doc_id``), other columns are ignored, and empty input gives empty output.
    """
    ids = F.concat(
        tokenizer.encode(docs.sparkSession, F.col("text")),
        F.lit(serialize_token_ids([end_id])),
    )
    encoded = get_document_texts(docs).select("doc_id", ids.alias("ids"))
    token_count = count_token_ids(F.col("ids"))
    end_offsets = F.sequence(
        (token_count - 1) % capacity + 1, token_count, F.lit(capacity)
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return encoded.select("*", F.posexplode(end_offsets).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 4096,
    stream_pieces: int = 100_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_into_pieces`.

    Each stream of about ``stream_pieces`` pieces is packed in rounds of about ``open_bins``
    pieces, longest first, which approximates the result of a global sort.

    Only ``doc_id``, ``piece`` and ``length`` are read. Ties are broken by the first two, so the
    result does not depend on partitioning or row order. Every row is packed, including duplicates.
    Other columns are passed through, but existing ``sequence_id`` and ``offset`` are overwritten.
    """
    # Longer than every input column name, so it cannot collide with one.
    row_id_col = f"{max(pieces.columns, key=len)}_row"
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces = stored(indexed, "pieces")
    piece_count = max(pieces.count(), 1)
    n_streams = ceil(piece_count / stream_pieces)
    stream_id = F.pmod(F.hash("doc_id", "piece"), F.lit(n_streams))
    round_id = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(ceil(piece_count / n_streams / open_bins))
    )
    sorted_pieces = (
        pieces.select(row_id_col, "doc_id", "piece", "length")
        .repartitionById(n_streams, stream_id)
        .sortWithinPartitions(round_id, F.desc("length"), "doc_id", "piece", row_id_col)
    )

    def pack_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for batch in batches:
            bin_indexes, offsets = np.array(
                [bins.place(n) for n in batch["length"].to_pylist()]
            ).T
            columns = {"sequence_id": base_id + bin_indexes, "offset": offsets}
            yield pa.record_batch({row_id_col: batch[row_id_col], **columns})

    ship_package(pieces.sparkSession)
    assignments = sorted_pieces.mapInArrow(
        pack_stream, f"{row_id_col} long, sequence_id long, offset long"
    )
    return join_by_id(pieces, assignments, "inner", key=row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
