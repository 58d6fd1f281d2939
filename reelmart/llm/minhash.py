"""b-bit MinHash (Li and König, 2010): shingle sets, LSH band keys and packed signatures."""

from dataclasses import dataclass
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.llm.arrays import distinct, extend_hash, mix64
from reelmart.llm.words import Words

# Hash shingles in batches small enough for the hash matrix to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 512
# Similarity is underestimated by this many standard deviations for about one pair in a million.
MARGIN_STD_DEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters, with methods to compute and compare document sketches.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        hashes: The number of MinHash values per set. Must be a multiple of 64.
        bits: The number of low bits of each MinHash value retained in the signature.
        bands, band_rows: Two sets are a candidate pair if all ``band_rows`` MinHash values match
            in at least one band. With the defaults, the false negative rate is 2e-6 at
            similarity 0.75 and 5e-9 at similarity 0.8.
    """

    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.hashes % 64 or self.bands * self.band_rows > self.hashes:
            raise ValueError("hashes must be a multiple of 64 that covers all bands")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle. A text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes, counts = words.windows(np.clip(words.counts, 1, self.shingle_words))
        return [
            distinct(shingles) for shingles in np.split(hashes, np.cumsum(counts)[:-1])
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum hash under each permutation, mixed to fill all 64 bits."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full((len(shingle_sets), self.hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), SHINGLE_BATCH_SIZE):
                permuted = multipliers * values[start : start + SHINGLE_BATCH_SIZE]
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(min_hashes + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Keys are distinct across bands."""
        banded = minima[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return reduce(extend_hash, banded.transpose(2, 0, 1))

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, lowest bit plane first."""
        planes = [(minima >> bit & 1).astype(np.uint8) for bit in range(self.bits)]
        return np.packbits(np.concatenate(planes, axis=1), axis=1).view(np.uint64)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""
        n_words = self.hashes // 64
        diffs = [left[i].bitwiseXOR(right[i]) for i in range(n_words * self.bits)]
        masks = [
            reduce(lambda a, b: a.bitwiseOR(b), diffs[i::n_words])
            for i in range(n_words)
        ]
        return self._corrected(sum(map(F.bit_count, masks)))

    def estimate_table(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise :meth:`estimate` matrix for the rows of ``left`` and ``right``."""
        n_words = self.hashes // 64
        mismatches = np.zeros((len(left), len(right)), np.uint16)
        for word in range(n_words):
            planes = range(word, n_words * self.bits, n_words)
            diffs = (left[:, i, None] ^ right[:, i] for i in planes)
            mismatches += np.bitwise_count(reduce(np.bitwise_or, diffs))
        return self._corrected(mismatches)

    def least_estimate(self, similarity: float) -> float:
        """Return the cutoff below which an estimate safely rules out reaching ``similarity``."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        std_dev = sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return similarity - MARGIN_STD_DEVS * std_dev

    def _corrected(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Convert mismatch counts to similarity, correcting for the ``2**-bits`` collision rate."""
        return 1 - mismatches / (self.hashes * (1 - 2.0**-self.bits))
