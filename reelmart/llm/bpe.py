"""Byte-level BPE encoding and decoding of text columns.

Token ids are stored as binary, four little-endian bytes per id. Training data loaders can
memory-map this format, and Spark can slice, concatenate and hash it without a Python UDF.
"""

import json
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename, dirname

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.merging import BacktrackingEncoder, Merges
from reelmart.llm.pretokens import pretokenize
from reelmart.llm.tasks import from_binary_buffers, to_binary_buffers, make_block_udf
from reelmart.runtime.files import Folder

ID_BYTES = 4
# Approximate memory limit for each worker's cache of encoded pre-tokens.
MAX_CACHE_BYTES = 80 * 2**20
CACHE_ENTRY_BYTES = 120

PieceEncoder = Callable[[bytes], list[int]]


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer: token bytes indexed by id, merge rules and special token ids."""

    tokens: list[bytes]
    merges: Merges
    specials: dict[bytes, int]
    encoder: Callable[[Sequence[bytes], Merges], PieceEncoder] = BacktrackingEncoder

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ByteLevelBpe":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not plain byte-level BPE."""
        config = json.loads(
            Folder(spark, dirname(path) or ".").read_text(basename(path))
        )
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        special_tokens = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        unicode_to_byte = _build_unicode_to_byte_map()
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in special_tokens.items()
        }
        for token_str, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token_str.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = {
            vocab[left + right]: (vocab[left], vocab[right]) for left, right in pairs
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(tokens, merges, special_tokens)

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode text as token ids, without truncation, added tokens or a shuffle.

        Special tokens in the text map to their ids. Null and empty text produce no ids. Every row
        is encoded, including duplicates, regardless of its other columns.
        """
        return make_block_udf(spark, self.encode_block, "binary")(_to_valid_utf8(text))

    def decode(self, spark: SparkSession, ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        return make_block_udf(spark, self.decode_block, "string")(ids)

    def round_trip(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the encoded ``ids`` and the ``text`` decoded from them.

        Unlike :meth:`encode` followed by :meth:`decode`, this uses one Python worker per task.
        """
        result_type = "struct<ids: binary, text: string>"
        return make_block_udf(spark, self._round_trip_block, result_type)(
            _to_valid_utf8(text)
        )

    def encode_block(self, texts: pa.Array) -> pa.Array:
        pieces, text_bounds = pretokenize(texts, self.specials)
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        encodings = pa.array(
            list(map(self._memo.__getitem__, unique_pieces)), pa.binary()
        )
        data, piece_offsets = to_binary_buffers(encodings.take(dict_encoded.indices))
        return from_binary_buffers(data, piece_offsets[text_bounds])

    def decode_block(self, encodings: pa.Array) -> pa.Array:
        data, offsets = to_binary_buffers(encodings)
        ids = np.minimum(data.view("<u4"), len(self.tokens))
        token_bytes, token_offsets = to_binary_buffers(self._offset_table.take(ids))
        texts = from_binary_buffers(
            token_bytes, token_offsets[offsets // ID_BYTES]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _round_trip_block(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_block(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_block(ids)], ["ids", "text"]
        )

    @cached_property
    def _memo(self) -> "_Memo":
        return _Memo(self.encoder(self.tokens, self.merges), self.specials)

    @cached_property
    def _offset_table(self) -> pa.Array:
        """Token bytes in one buffer, indexed by id. Unknown ids map to the final, empty entry."""
        offsets = np.cumsum([0, *map(len, self.tokens), 0])
        return from_binary_buffers(
            np.frombuffer(b"".join(self.tokens), np.uint8), offsets
        )


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_token_ids(ids: Column) -> Column:
    return (F.length(ids) / ID_BYTES).cast("long")


class _Memo(dict):
    """Lazily populated cache of serialised token ids by pre-token, cleared when it is full."""

    def __init__(self, encoder: PieceEncoder, special_tokens: dict[bytes, int]) -> None:
        super().__init__()
        self._encoder = encoder
        self._specials = special_tokens
        self._size = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._size > MAX_CACHE_BYTES:
            self.clear()
            self._size = 0
        ids = (
            [self._specials[piece]] if piece in self._specials else self._encoder(piece)
        )
        self[piece] = packed = serialize_token_ids(ids)
        self._size += CACHE_ENTRY_BYTES + len(piece) + len(packed)
        return packed


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            added[option]
            for added in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the non-printable bytes they represent in vocabulary files."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, start=256))
