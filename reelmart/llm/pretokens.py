"""Split a batch of texts into the pre-tokens that byte-level BPE encodes independently.

A pre-token is an English contraction, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. Split points are computed for the whole batch at once.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from reelmart.llm.tasks import from_binary_buffers, to_binary_buffers

LETTER, NUMBER, SIGN, WHITE_SPACE = range(4)
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as bytes, and each text's start index followed by the final end index.

    A special token always becomes a separate pre-token, wherever it occurs.
    """
    data, text_offsets = to_binary_buffers(texts)
    special_spans = _find_special_tokens(data, text_offsets, special_tokens)
    hard_splits = np.zeros(len(data) + 1, bool)
    hard_splits[text_offsets] = hard_splits[special_spans] = True

    char_classes = _classify_bytes(data)
    splits = hard_splits.copy()
    splits[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last character off each whitespace run. If it is a space, it prefixes the next token.
    last_char_pos = np.flatnonzero(
        (char_classes == WHITE_SPACE) & splits[1:] & ~hard_splits[1:]
    )
    splits[last_char_pos + 1] = data[last_char_pos] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_char_pos])).any():
        last_char_pos -= is_continuation
    splits[last_char_pos] = True

    for match in CONTRACTION_PATTERN.finditer(data):
        start, end = match.span()
        if splits[start] and not hard_splits[start + 1 : end].any():
            splits[start + 1], splits[end] = False, True
    for start, end in special_spans:
        splits[start + 1 : end] = False

    token_offsets = np.flatnonzero(splits)
    return from_binary_buffers(data, token_offsets), np.searchsorted(
        token_offsets, text_offsets
    )


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(text_offsets.tolist()):
            spans.extend(match.span() for match in pattern.finditer(data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    ascii_table = bytes(_classify_code_point(code) for code in range(128)).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii_pos = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_pos]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    dict_array = pa.array(code_points).dictionary_encode()
    class_lookup = np.array(
        [_classify_code_point(code) for code in dict_array.dictionary.to_pylist()],
        np.uint8,
    )
    byte_to_char = np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
    char_classes[non_ascii_pos] = class_lookup[dict_array.indices.to_numpy()][
        byte_to_char
    ]
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with the reference pre-tokenizer, as Unicode versions vary by library."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return WHITE_SPACE


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
