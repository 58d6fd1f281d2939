"""NumPy helpers for 64-bit hashing and run-length operations."""

import numpy as np

# The multiplier is odd, so multiplication modulo 2**64 is a bijection with a modular inverse.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next item in that sequence."""
    return mix64(sequences * HASH_MULTIPLIER + items)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash in that array.

    ``np.sort`` is several times faster than ``np.argsort``, so the first pass sorts the hashes with
    their index packed into the low bits. The result is nearly sorted, making the exact second
    sort cheap.
    """
    index_bits = len(hashes).bit_length()
    sort_keys = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    approx_order = (np.sort(sort_keys) & (2**index_bits - 1)).view(np.int64)
    nearly_sorted = hashes[approx_order]
    exact_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[exact_order]
    starts, lengths = find_runs(sorted_hashes)
    ranks = np.empty_like(approx_order)
    ranks[approx_order[exact_order]] = np.repeat(np.arange(len(starts)), lengths)
    return sorted_hashes[starts], ranks


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index in its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)
