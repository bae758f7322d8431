"""Byte-level BPE encoding and decoding, using sentencepiece to apply the merges.

A vocabulary of ranked byte strings is serialised as a sentencepiece BPE model, without training.
Each byte maps to one character, each token maps to a piece scored by its negative rank, and
normalization is disabled. sentencepiece merges the highest-scoring pair first and the leftmost
on ties. This is the byte-level BPE merge rule, so the token ids match tiktoken's.
"""

import base64
import re
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeprep.llm.arrays import lengths_to_offsets, flatten_bytes, to_list_array
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.pieces import POOLED_BYTES, encode_pieces, make_chunked_encoder
from lakeprep.llm.udfs import map_slices

# Pre-tokenization pattern of the 50k byte-level vocabularies; merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The letters and numbers added after Unicode 16. tiktoken splits them as unassigned characters.
AFTER_UNICODE_16 = re.compile(
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_BEYOND_CYRILLIC = re.compile(r"[^\x00-\u052f]")

# Byte b maps to the character U+0100 + b; none of these are special to sentencepiece.
FIRST_BYTE_CHARACTER = 0x100

# Field numbers and enum values from sentencepiece's protobuf model format.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALISER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of byte strings to ranks, which serve as both token ids and merge order.

    ``pattern`` splits text into pre-tokens and must not contain capturing groups.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= 1 << 24:
            raise ValueError(
                "ranks must differ and lie in [0, 2**24), where scores are exact"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def sentencepiece_model(self) -> bytes:
        """Return the serialised model, with tokens in the order of ``ranks`` and ``<unk>`` last."""
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _to_characters(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
            for token, rank in self.ranks.items()
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        normaliser = _encode_protobuf_field(_NORMALISER_NAME, b"identity") + b"".join(
            _encode_protobuf_field(flag, 0)
            for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        return (
            b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
            + _encode_protobuf_field(
                _MODEL_TRAINER,
                _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE),
            )
            + _encode_protobuf_field(_MODEL_NORMALISER, normaliser)
        )


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without special tokens or a shuffle.

    Null or empty text produces no ids. Each row is encoded independently and in full, including
    long and duplicate rows.
    """
    token_ids = map_slices(
        _Codec(vocabulary).encode, "array<int>", to_valid_utf8(), POOLED_BYTES
    )
    return df.withColumn("token_ids", token_ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a truncated sequence may end mid-character. Null sequences, null
    ids and out-of-vocabulary ids decode to empty bytes.
    """
    decoded = map_slices(_Codec(vocabulary).decode, "binary", F.col("token_ids"))
    return df.withColumn("decoded", decoded)


class _Codec:
    """BPE codec that is sent to tasks with its serialised model and loads it lazily."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._model = vocabulary.sentencepiece_model()
        self._rank_of_piece = np.fromiter(vocabulary.ranks.values(), np.int32)
        self._pattern = regex.compile(vocabulary.pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_pieces(texts, self._split, make_chunked_encoder(self._merge))

    def decode(self, sequences: pa.Array) -> pa.Array:
        token_ids = sequences.flatten().fill_null(-1).to_numpy()
        piece_ids = self._piece_of_rank.take(token_ids.view(np.uint32), mode="clip")
        tokens = self._tokens.take(piece_ids)
        data, token_offsets = flatten_bytes(tokens)
        row_offsets = token_offsets[
            lengths_to_offsets(sequences.value_lengths().fill_null(0))
        ]
        return pa.array(
            [data[start:end] for start, end in pairwise(row_offsets)], pa.binary()
        )

    def _split(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._pre_tokens, texts.to_pylist()), pa.list_(pa.string()))

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or not (
            _BEYOND_CYRILLIC.search(text) and AFTER_UNICODE_16.search(text)
        ):
            return self._pattern.findall(text)
        masked_text = AFTER_UNICODE_16.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges; an in-vocabulary pre-token gets its own id even if no merges reach it."""
        data, offsets = flatten_bytes(pre_tokens)
        characters = _to_characters(data)
        mapped_pre_tokens = [
            characters[start:end] for start, end in pairwise(offsets.tolist())
        ]
        piece_ids = self._processor.encode(mapped_pre_tokens, num_threads=1)
        exact_matches = pc.index_in(self._tokens[:-1], pre_tokens.cast(pa.binary()))
        match_indices = exact_matches.fill_null(-1).to_numpy()
        for piece_id in np.flatnonzero(match_indices >= 0):
            piece_ids[match_indices[piece_id]] = [piece_id]
        flat_piece_ids = np.fromiter(chain.from_iterable(piece_ids), np.int32)
        return to_list_array(
            self._rank_of_piece[flat_piece_ids],
            lengths_to_offsets(list(map(len, piece_ids))),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from piece id to original token bytes; ``<unk>`` maps to empty bytes."""
        pieces = self._processor.id_to_piece(list(range(len(self._rank_of_piece))))
        return pa.array([*map(_to_bytes, pieces), b""], pa.binary())

    @cached_property
    def _piece_of_rank(self) -> np.ndarray:
        """Lookup table from rank to piece id; unused ranks and a final sentinel map to ``<unk>``."""
        n_pieces = len(self._rank_of_piece)
        piece_ids = np.full(self._rank_of_piece.max() + 2, n_pieces, np.int32)
        piece_ids[self._rank_of_piece] = np.arange(n_pieces)
        return piece_ids


def _to_characters(data: bytes) -> str:
    code_points = np.frombuffer(data, np.uint8).astype("<u2") + FIRST_BYTE_CHARACTER
    return code_points.tobytes().decode("utf-16-le")


def _to_bytes(piece: str) -> bytes:
    return piece.encode("utf-16-le")[::2]


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
