"""Vectorized tokenization, word hashing and shingling on the raw bytes of text batches."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelforge.llm.arrays import (
    counts_to_offsets,
    enumerate_lists,
    mix64,
    run_start_mask,
    unpack_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Odd multiplier for combining a sequence of hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, read in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

        lengths = self.ends - self.starts
        hashes = (
            hash_blocks(self.starts, lengths)
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        parent_idx, block_idx = enumerate_lists(n_tail_blocks)
        word_idx = long_words[parent_idx]
        offsets = 8 * (block_idx + 1)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        tail_hashes = mix64(tail_hashes + offsets.view(np.uint64) * HASH_MULTIPLIER)
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on ``separators``. ``lower`` lowercases ASCII only; null text has no words."""
    values, text_offsets = unpack_binary(texts)
    data = values.tobytes().lower() if lower else values.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle hashes, with per-text offsets.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """
    padding = (size - 1) * np.arange(len(counts))
    padded = np.zeros(len(hashes) + (size - 1) * (len(counts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + np.repeat(padding, counts)] = hashes
    window_hashes = padded[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]

    n_shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    shingle_offsets = counts_to_offsets(n_shingles)
    shift = counts_to_offsets(counts)[:-1] + padding - shingle_offsets[:-1]
    shingles = window_hashes[
        np.arange(shingle_offsets[-1]) + np.repeat(shift, n_shingles)
    ]
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[shingle_offsets[:-1][n_shingles > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)
