"""Shard records by a 64-bit hash, for jobs that produce one record per word of a corpus.

Shuffling one row per record would take several times the corpus size. Instead, each Spark row is
a *packet*: all records from one task's block that fall in the same hash range (the *shard*),
compressed in columnar form. Spark shuffles and groups the packets by shard.

Records are stored as a uint64 matrix with one row per field. The first field is the key.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import find_runs

# ``lot`` is the sum of the keys, which unlike the payload is independent of record order.
PACKET_SCHEMA = "shard long, lot long, payload binary"
# A task holds one shard in memory at a time, so the shard count scales with the corpus.
RECORDS_PER_SHARD = 1_200_000
# Bytes of text that a task packs at once. Larger blocks compress better.
PACKED_BLOCK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Shards:
    """Partitions the 64-bit key space into equal ranges.

    Attributes:
        bits: Number of leading key bits that form the shard id.
        bits_per_hop: Limits the fan-out of each shuffle to ``2**bits_per_hop``. Higher shard
            counts use multiple shuffles, so that packets stay large at any corpus size.
    """

    bits: int
    bits_per_hop: int = 12

    @classmethod
    def holding(cls, record_count: float) -> "Shards":
        """Create enough shards for ``record_count`` records, with a minimum of eight."""
        return cls(max(3, (ceil(record_count / RECORDS_PER_SHARD) - 1).bit_length()))

    def of(self, key: Column) -> Column:
        return F.shiftrightunsigned(key, 64 - self.bits)

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack key-sorted records for the first shuffle. Pass the packets to :meth:`route`."""
        return pack_records(records, min(self.bits, self.bits_per_hop))

    def route(self, packets: DataFrame, num_fields: int) -> DataFrame:
        """Repartition packets from :meth:`send` until each belongs to a single shard."""
        for prefix_bits in range(self.bits_per_hop, self.bits, self.bits_per_hop):
            packets = self._relay(packets, num_fields, prefix_bits)
        return packets

    def _relay(
        self, packets: DataFrame, num_fields: int, prefix_bits: int
    ) -> DataFrame:
        bits = min(self.bits, prefix_bits + self.bits_per_hop)

        def split_packets(group: pa.Table) -> pa.Table:
            return pa.table(
                pack_records(sort_by_key(unpack_records(group, num_fields)), bits)
            )

        salted = packets.withColumn("part", packet_salt(2 ** (self.bits - prefix_bits)))
        return salted.groupBy("shard", "part").applyInArrow(
            split_packets, PACKET_SCHEMA
        )


def packet_salt(num_salts: int) -> Column:
    """Return a salt that distributes packets evenly and is deterministic across task retries."""
    return F.pmod(F.xxhash64("lot"), F.lit(num_salts))


def as_records(*fields: np.ndarray) -> np.ndarray:
    """Stack 64-bit arrays of any dtype, reinterpreted as uint64. Use ``view`` to restore a dtype."""
    return np.stack([field.view(np.uint64) for field in fields])


def sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[0], kind="stable"), axis=1)


def pack_records(records: np.ndarray, bits: int) -> pa.RecordBatch:
    """Compress key-sorted records into one packet per distinct key prefix of length ``bits``."""
    shard_ids = records[0] >> (64 - bits)
    starts, sizes = find_runs(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, size in zip(starts.tolist(), sizes.tolist()):
        chunk = records[:, start : start + size].copy()
        chunk[0, 1:] = np.diff(chunk[0])
        payloads.append(compressor.compress(to_byte_planes(chunk)))
    return pa.record_batch(
        {
            "shard": shard_ids[starts].view(np.int64),
            "lot": np.add.reduceat(records[0], starts).view(np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packets: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress all packets and concatenate their records in packet order."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((num_fields, 0), np.uint64)]
    for payload in packets["payload"]:
        chunk = from_byte_planes(decompressor.decompress(payload.as_py()), num_fields)
        np.cumsum(chunk[0], out=chunk[0])
        chunks.append(chunk)
    return np.concatenate(chunks, axis=1)


def to_byte_planes(records: np.ndarray) -> bytes:
    """Group each field's bytes by byte position, so small values yield compressible zero runs."""
    planes = records.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).tobytes()


def from_byte_planes(data: bytes, num_fields: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(num_fields, 8, -1)
    return planes.transpose(0, 2, 1).copy().view(np.uint64).reshape(num_fields, -1)
