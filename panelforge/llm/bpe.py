"""Byte-level BPE tokenization using a SentencePiece model built directly from the vocabulary.

SentencePiece merges the highest-scoring adjacent pair, leftmost first. Mapping each byte to a
unique character, scoring each token by its negative rank and disabling normalisation reproduces
the merge order of a rank file. No training or shuffle is required.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from panelforge.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    pack_binary,
    chunk_ranges,
    unpack_binary,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its encoding cache once the cached text exceeds this many bytes.
MAX_CACHE_BYTES = 5_000_000
MAX_BATCH_BYTES = 4 * SLICE_BYTES

# UTF-8 leading bytes of the Unicode whitespace characters.
_WHITE_SPACE_FIRST_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# A code point that no version of Unicode will ever assign.
_NONCHARACTER = 0xFFFF

# Map byte b to U+0100 + b so SentencePiece never sees whitespace or control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}


@dataclass(frozen=True)
class Tokenizer:
    """Column functions for encoding and decoding with a BPE vocabulary, without special tokens.

    Rows are processed independently, so duplicate rows, extra columns and empty DataFrames need no
    special handling. A null text or id list is treated as empty.
    """

    model: bytes
    ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build a tokenizer that uses ``ranks`` as token ids. All 256 single bytes are required."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        if len({rank for rank in ranks.values() if 0 <= rank <= 2**24}) < len(ranks):
            raise ValueError(
                "Ranks must differ and lie from 0 to 2**24, to be exact as scores"
            )
        return cls(
            serialize_model(ranks), np.array(list(ranks.values()), np.int32), pattern
        )

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        Only the driver reads the file. Executors receive the model in the task closure.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls.from_ranks(
            {token: rank for token, rank in ranks.items() if token}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids. Invalid UTF-8 is replaced with U+FFFD."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Codec(self).encode, batches)

        # Prevent the optimizer from re-evaluating the UDF for every reference to the ids.
        return encode.asNondeterministic()(text.cast("binary"))

    def count(self, text: Column) -> Column:
        """Count tokens without transferring the ids back to the JVM."""

        @arrow_udf("long")
        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Codec(self).count, batches)

        return count(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, skipping null and out-of-vocabulary ids."""

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Codec(self).decode, batches)

        return decode(ids)


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece model with the tokens in order, followed by the unknown piece.

    Field numbers and enum values come from the public ``sentencepiece_model.proto``.
    """
    pieces = [
        _encode_field(1, _bytes_to_chars(token)) + _encode_field(2, -float(rank))
        for token, rank in ranks.items()
    ]
    unknown_piece = _encode_field(1, "<unk>") + _encode_field(3, 2)
    bpe_model_type = _encode_field(3, 2)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, "identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    vocabulary = b"".join(_encode_field(1, piece) for piece in [*pieces, unknown_piece])
    return (
        vocabulary
        + _encode_field(2, bpe_model_type)
        + _encode_field(3, normalizer_spec)
    )


class Codec:
    """Per-task encoder and decoder for Arrow arrays, with a cache of encoded text spans."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._processor = SentencePieceProcessor(model_proto=tokenizer.model)
        self._ranks = tokenizer.ranks
        self._pattern = regex.compile(tokenizer.pattern)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._tokens: pa.Array | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            self._encode_slices(texts), pa.list_(pa.int32())
        ).combine_chunks()

    def count(self, texts: pa.Array) -> pa.Array:
        counts = map(pc.list_value_length, self._encode_slices(texts))
        return pa.chunked_array(counts, pa.int32()).combine_chunks().cast(pa.int64())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        if self._tokens is None:
            self._tokens = self._tokens_by_id()
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [
            _concat_tokens(
                self._tokens, id_lists[start:stop].flatten(), counts[start:stop]
            )
            for start, stop in chunk_ranges(counts, SLICE_BYTES // 4)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _tokens_by_id(self) -> pa.Array:
        """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
        tokens = [b""] * (self._ranks.max() + 2)
        pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
        for rank, piece in zip(self._ranks.tolist(), pieces):
            tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        return pa.array(tokens, pa.binary())

    def _encode_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, MAX_BATCH_BYTES):
            yield self._encode_slice(texts[start:stop])

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack_binary(texts)
        span_offsets = self._cuts(data, text_offsets)
        spans = pack_binary(data, span_offsets).dictionary_encode()
        distinct_spans = _as_list(spans.dictionary)
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        if cache_misses := [span for span in distinct_spans if span not in self._known]:
            self._learn(cache_misses)
        packed_ids = pa.array(
            [self._known[span] for span in distinct_spans], pa.binary()
        )
        ids, id_offsets = unpack_binary(packed_ids.take(spans.indices), np.int32)
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(span_offsets, text_offsets)], ids
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of spans that can be pre-tokenized and encoded independently.

        The default pattern always starts a match at a space followed by non-whitespace, so each
        distinct word is matched only once. With any other pattern, each text is a single span.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = ~np.isin(data[spaces + 1], _WHITE_SPACE_FIRST_BYTES)
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, spans: list[bytes]) -> None:
        texts = [span.decode(errors="replace") for span in spans]
        replacements = dict.fromkeys(
            _find_unassigned_code_points("".join(texts)), _NONCHARACTER
        )
        split_texts = [self._split(text, replacements) for text in texts]
        pre_tokens = pa.array(
            chain.from_iterable(split_texts), pa.binary()
        ).dictionary_encode()
        packed_ids = self._merge(_as_list(pre_tokens.dictionary))
        ids, id_offsets = unpack_binary(packed_ids.take(pre_tokens.indices), np.int32)
        ids_by_span = pack_binary(
            ids, id_offsets[counts_to_offsets(list(map(len, split_texts)))]
        )
        self._known.update(zip(spans, _as_list(ids_by_span)))
        self._known_bytes += sum(map(len, spans))

    def _split(self, text: str, replacements: Mapping[int, int]) -> list[str]:
        if replacements or self._pattern.groups:
            matches = self._pattern.finditer(text.translate(replacements))
            return [text[match.start() : match.end()] for match in matches]
        return self._pattern.findall(text)

    def _merge(self, pre_tokens: list[bytes]) -> pa.Array:
        """Apply BPE merges and return each pre-token's ids packed as 32-bit integers."""
        mapped_texts = list(map(_bytes_to_chars, pre_tokens))
        merged_ids = self._processor.encode(mapped_texts, num_threads=1)
        # An exact vocabulary match takes precedence, even if no sequence of merges produces it.
        exact_ids = self._processor.piece_to_id(mapped_texts)
        unk_id = self._processor.unk_id()
        piece_ids = [
            merged if exact_id == unk_id else [exact_id]
            for exact_id, merged in zip(exact_ids, merged_ids)
        ]
        ids = self._ranks[np.fromiter(chain.from_iterable(piece_ids), np.int64)]
        return pack_binary(ids, counts_to_offsets(list(map(len, piece_ids))))


def _find_unassigned_code_points(text: str) -> list[int]:
    """Return the code points that are unassigned in the tokenizer libraries' Unicode tables.

    ``regex`` may use a newer Unicode version and classify some of them as letters or numbers.
    """
    unassigned_filter = Split(Regex(r"\p{Cn}"), "removed", invert=True)
    return [
        ord(char) for char, _ in unassigned_filter.pre_tokenize_str("".join(set(text)))
    ]


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _concat_tokens(tokens: pa.Array, ids: pa.Array, counts: np.ndarray) -> pa.Array:
    indices = ids.fill_null(-1).to_numpy()
    empty_index = len(tokens) - 1
    pieces = tokens.take(
        np.where((indices >= 0) & (indices < empty_index), indices, empty_index)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(counts), pieces), b""
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
