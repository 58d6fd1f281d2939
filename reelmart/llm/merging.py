"""BPE encoders that convert the bytes of one pre-tokenised piece of text into token ids."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick
import tiktoken

# Maximum number of entries in the LRU cache of token pair compatibility checks.
MAX_PAIR_TABLE_SIZE = 2**18

# Maps each merged token to its (left, right) pair, in merge order.
Merges = Mapping[int, tuple[int, int]]


class BacktrackingEncoder:
    """Computes the BPE encoding in linear time without applying any merges.

    Two tokens are compatible if BPE encodes their concatenated bytes as exactly those two tokens.
    A piece has only one tokenisation in which all adjacent tokens are compatible, and that is its
    BPE encoding. The encoder greedily takes the longest token compatible with the previous one,
    falls back to shorter tokens if needed, and backtracks from dead ends, which it never revisits.
    """

    def __init__(self, tokens: Sequence[bytes], merges: Merges) -> None:
        self._parts = [merges.get(token) for token in range(len(tokens))]
        self._merge_ranks = {pair: rank for rank, pair in enumerate(merges.values())}
        self._ranks = [self._merge_ranks.get(pair, -1) for pair in self._parts]
        self._lengths = [len(token_bytes) for token_bytes in tokens]
        self._compatible = lru_cache(MAX_PAIR_TABLE_SIZE)(self._stay_apart)

        reachable = {
            token_bytes: token
            for token, token_bytes in enumerate(tokens)
            if len(token_bytes) == 1
        }
        for token, (left, right) in merges.items():
            parts_reachable = tokens[left] in reachable and tokens[right] in reachable
            if parts_reachable and self._stay_apart(left, right, self._ranks[token]):
                reachable[tokens[token]] = token

        # Aho-Corasick matches by end position, so reverse the bytes to match by start position.
        self._automaton = ahocorasick.Automaton()
        self._shorter: list[int | None] = [None] * len(tokens)
        for token_bytes, token in reachable.items():
            self._automaton.add_word(token_bytes[::-1].decode("latin-1"), token)
            prefixes = (
                token_bytes[:size] for size in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()

    def __call__(self, piece: bytes) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Positions are counted from the end of the piece, so the last byte is at position 0.
        longest_match: dict[int, int] = {}
        for pos, token in self._automaton.iter(piece[::-1].decode("latin-1")):
            if pos not in longest_match:
                longest_match[pos] = token

        encoding: list[int] = []
        dead_ends = set()
        pos = len(piece) - 1
        token = longest_match.get(pos)
        while pos >= 0:
            if token is None:
                dead_ends.add(pos)
                pos += lengths[encoding[-1]]
                token = longest_prefix[encoding.pop()]
            elif pos - lengths[token] in dead_ends:
                token = longest_prefix[token]
            elif encoding and not is_compatible(encoding[-1], token):
                token = longest_prefix[token]
            else:
                encoding.append(token)
                pos -= lengths[token]
                token = longest_match.get(pos)
        return encoding

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the two tokens' boundary.

        Undoes both tokens' merges, latest first. At each step, the pair at the boundary must not
        merge before either side is consumed by its own merge. Ties go to the leftmost merge.
        """
        ranks = self._ranks
        parts = self._parts
        merge_ranks = self._merge_ranks
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif parts[right]:
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


class CompiledEncoder:
    """Computes the same encoding with tiktoken's native code, for jobs that only need token ids.

    Requires token ids to follow merge order, as they do in trained vocabularies.
    """

    def __init__(self, tokens: Sequence[bytes], merges: Merges) -> None:
        if list(merges) != sorted(merges):
            raise ValueError("the ids do not follow the order of the merges")
        ranks = {
            token_bytes: token
            for token, token_bytes in enumerate(tokens)
            if len(token_bytes) == 1 or token in merges
        }
        self._encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, piece: bytes) -> list[int]:
        return self._encoding.encode_ordinary(piece.decode())
