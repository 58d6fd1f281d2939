"""Block storage for a tokenised corpus, with sharded n-gram lookups against tables of any size.

Each block sends one lookup request per distinct n-gram, regardless of its frequency. Requests are
cogrouped with the tables by shard, and the responses are routed back to the block. No table is
broadcast, and frequent unigrams or bigrams do not become hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelmart.llm.arrays import extend_hash, positions_in_runs, factorize_hashes
from reelmart.llm.shards import (
    PACKED_BLOCK_BYTES,
    PACKET_SCHEMA,
    RECORDS_PER_SHARD,
    Shards,
    as_records,
    sort_by_key,
    to_byte_planes,
    from_byte_planes,
    packet_salt,
    unpack_records,
)
from reelmart.llm.storage import append_and_read
from reelmart.llm.tasks import map_blocks
from reelmart.llm.words import Words
from reelmart.operators.joins import union_all

# End-of-text token, also the context of a text's first word. Safe because words are never empty.
BOUNDARY_HASH = np.uint64(xxh3_64_intdigest(b""))
# Process blocks in up to this many sequential waves to reduce peak shuffle storage.
NUM_WAVES = 4
MIN_BLOCKS_PER_WAVE = 16


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one length, as indexes into their block's distinct n-grams.

    Attributes:
        tokens: The token positions at which an n-gram of this length ends.
        grams: The n-gram ending at each position.
        contexts: Each n-gram without its last word, or None for unigrams.
    """

    tokens: np.ndarray | slice
    grams: np.ndarray
    contexts: np.ndarray | None


@dataclass(frozen=True)
class Block:
    """A batch of documents with the sorted ``keys`` and positions of their distinct n-grams."""

    doc_ids: np.ndarray
    token_counts: np.ndarray
    keys: np.ndarray
    levels: list[NgramLevel]

    @classmethod
    def from_row(cls, row: dict, order: int) -> "Block":
        doc_ids, token_counts = _decompress_fields(row["documents"], 2).view(np.int64)
        hashes = _decompress_fields(row["vocabulary"], 1)[0]
        ngram_ids = _decompress_fields(row["tokens"], 1)[0].view(np.int64)
        words = hashes[ngram_ids]
        positions = positions_in_runs(token_counts)
        keys = [_encode_ngram_keys(hashes, 1, order)]
        levels = [NgramLevel(slice(None), ngram_ids, None)]
        for length in range(2, order + 1):
            # Each text follows the previous text's boundary token; the first wraps to the last.
            tokens = (
                slice(None) if length == 2 else np.flatnonzero(positions >= length - 2)
            )
            contexts = np.roll(ngram_ids, 1)[tokens]
            level_hashes, codes = factorize_hashes(
                extend_hash(hashes[contexts], words[tokens])
            )
            ngram_ids = np.zeros_like(ngram_ids)
            ngram_ids[tokens] = codes + len(hashes)
            hashes = np.concatenate([hashes, level_hashes])
            keys.append(_encode_ngram_keys(level_hashes, length, order))
            levels.append(NgramLevel(tokens, ngram_ids[tokens], contexts))
        return cls(doc_ids, token_counts, np.concatenate(keys), levels)


@dataclass(frozen=True)
class NgramBlocks:
    """Texts encoded as hashed, lowercased words plus a boundary token, stored one block per row."""

    rows: DataFrame
    order: int
    block_count: int
    token_count: int

    @classmethod
    def write(cls, texts: DataFrame, order: int, location: str) -> "NgramBlocks":
        schema = "n_tokens long, documents binary, vocabulary binary, tokens binary"
        blocks = map_blocks(texts, _tokenize, schema, PACKED_BLOCK_BYTES)
        # xxhash64 is a bijection on longs, so block keys are both unique and evenly distributed.
        key = F.xxhash64(F.monotonically_increasing_id())
        rows = append_and_read(blocks.withColumn("key", key), location)
        block_count, token_count = rows.agg(F.count("*"), F.sum("n_tokens")).first()
        return cls(rows, order, block_count, token_count or 0)

    def fitting_shards(self) -> Shards:
        """Return shards sized for the worst case, in which every n-gram is distinct."""
        return Shards(Shards.holding(self.token_count).bits + _length_bits(self.order))

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        order = self.order
        return _map_rows(
            self.rows, lambda row: func(Block.from_row(row, order)), schema
        )

    def look_up(
        self,
        tables: Sequence[DataFrame],
        shards: Shards,
        func: Callable[..., pa.RecordBatch],
        schema: str,
        location: str,
    ) -> DataFrame:
        """Write ``func(block, *values)`` for every block to ``location`` and read the result back.

        Each table consists of packets of key-value records. ``values`` has one array per table,
        aligned with the block's keys, with 0 for keys missing from that table.
        """
        n_waves = min(NUM_WAVES, max(self.block_count // MIN_BLOCKS_PER_WAVE, 1))
        # Replicate small tables so that a large corpus does not overload their few shards.
        capacity = RECORDS_PER_SHARD * 2 ** (shards.bits - _length_bits(self.order))
        n_replicas = max(ceil(self.token_count / n_waves / capacity), 1)
        block_shards = Shards(self.block_count.bit_length() + 2, shards.bits_per_hop)
        lookup = _ShardLookup(self.order, len(tables), shards, block_shards, func)

        entries = union_all(
            table.withColumn("table", F.lit(n)) for n, table in enumerate(tables)
        )
        entries = entries.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        for wave in range(n_waves):
            blocks = self.rows.filter(F.pmod("key", F.lit(n_waves)) == wave)
            requests = shards.route(_map_rows(blocks, lookup.ask, PACKET_SCHEMA), 3)
            requests = requests.withColumn("copy", packet_salt(n_replicas).cast("int"))
            responses = _cogroup(
                requests, entries, ["shard", "copy"], lookup.answer, PACKET_SCHEMA
            )
            responses = block_shards.route(responses, 2 + len(tables))
            sharded_blocks = blocks.withColumn("shard", block_shards.of(F.col("key")))
            wave_results = _cogroup(
                sharded_blocks, responses, ["shard"], lookup.finish, schema
            )
            results = append_and_read(wave_results, location)
        return results


def ngram_lengths(keys: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram length, in words, encoded in each key."""
    return (keys >> (64 - _length_bits(order))).view(np.int64) + 1


@dataclass(frozen=True)
class _ShardLookup:
    """Executor-side steps of :meth:`NgramBlocks.look_up`. ``homes`` shards the block keys."""

    order: int
    table_count: int
    shards: Shards
    homes: Shards
    function: Callable[..., pa.RecordBatch]

    def ask(self, row: dict) -> pa.RecordBatch:
        keys = Block.from_row(row, self.order).keys
        block_keys = np.full(len(keys), row["key"], np.int64)
        return self.shards.send(as_records(keys, block_keys, np.arange(len(keys))))

    def answer(self, requests: pa.Table, entries: pa.Table) -> pa.Table:
        keys, block_keys, indexes = unpack_records(requests, 3)
        tables = (
            entries.filter(pc.field("table") == n) for n in range(self.table_count)
        )
        values = [
            _lookup_values(keys, sort_by_key(unpack_records(table, 2)))
            for table in tables
        ]
        return pa.table(
            self.homes.send(sort_by_key(as_records(block_keys, indexes, *values)))
        )

    def finish(self, rows: pa.Table, packets: pa.Table) -> pa.Table:
        responses = unpack_records(packets, 2 + self.table_count)
        results = []
        for row in rows.to_pylist():
            block_mask = responses[0].view(np.int64) == row["key"]
            values = np.empty((self.table_count, block_mask.sum()), np.uint64)
            values[:, responses[1, block_mask]] = responses[2:, block_mask]
            results.append(self.function(Block.from_row(row, self.order), *values))
        return pa.Table.from_batches(results)


def _tokenize(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(texts["text"]))
    vocabulary, vocab_ids = factorize_hashes(
        np.append(words.vocabulary_hashes(), BOUNDARY_HASH)
    )
    tokens = np.insert(vocab_ids[words.codes], np.cumsum(words.counts), vocab_ids[-1])
    return pa.record_batch(
        {
            "n_tokens": [len(tokens)],
            "documents": [
                _compress_fields(texts["doc_id"].to_numpy(), words.counts + 1)
            ],
            "vocabulary": [_compress_fields(vocabulary)],
            "tokens": [_compress_fields(tokens)],
        }
    )


def _map_rows(
    df: DataFrame, func: Callable[[dict], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield func(row.as_py())

    return df.mapInArrow(map_batches, schema)


def _cogroup(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    groups = left.groupBy(*key).cogroup(right.groupBy(*key))
    return groups.applyInArrow(
        lambda _, left_rows, right_rows: func(left_rows, right_rows), schema
    )


def _lookup_values(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not table.size:
        return np.zeros_like(keys)
    indexes = np.searchsorted(table[0, :-1], keys)
    return np.where(table[0][indexes] == keys, table[1][indexes], 0)


def _encode_ngram_keys(hashes: np.ndarray, length: int, order: int) -> np.ndarray:
    """Prefix each hash with the n-gram length, so that each length maps to its own shards."""
    bits = _length_bits(order)
    return np.uint64((length - 1) << (64 - bits)) | hashes >> bits


def _length_bits(order: int) -> int:
    return max((order - 1).bit_length(), 1)


def _compress_fields(*fields: np.ndarray) -> bytes:
    return zstandard.compress(to_byte_planes(as_records(*fields)), level=1)


def _decompress_fields(data: bytes, n_fields: int) -> np.ndarray:
    return from_byte_planes(zstandard.decompress(data), n_fields)
