"""Word tokenization and n-gram hashing for a block of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmart.llm.arrays import (
    HASH_MULTIPLIER,
    HASH_MULTIPLIER_INVERSE,
    mix64,
    positions_in_runs,
    run_starts,
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of several texts, concatenated in order.

    Attributes:
        vocabulary: The distinct words, as UTF-8 bytes.
        codes: Each word's index in the vocabulary.
        counts: The number of words in each text.
    """

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Rabin-Karp hash of each ``width``-word window, and the window count per text.

        A window's hash is a polynomial in the hashes of its words, modulo 2**64. It is computed
        as the difference of two prefix sums, so the cost is independent of the width, which may
        vary per text.
        """
        widths = np.broadcast_to(width, self.counts.shape)
        window_counts = np.maximum(self.counts - widths + 1, 0)
        starts = np.repeat(run_starts(self.counts), window_counts) + positions_in_runs(
            window_counts
        )

        terms = self.vocabulary_hashes()[self.codes] * _powers(
            HASH_MULTIPLIER, len(self.codes)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        window_sums = (
            prefix_sums[starts + np.repeat(widths, window_counts)] - prefix_sums[starts]
        )
        return (
            mix64(
                window_sums * _powers(HASH_MULTIPLIER_INVERSE, len(self.codes))[starts]
            ),
            window_counts,
        )


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
