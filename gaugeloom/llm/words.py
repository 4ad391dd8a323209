"""Vectorized word splitting and n-gram hashing for batches of texts.

Downstream code identifies words and n-grams by their 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugeloom.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    sliding_uint64,
    flatten_to_bytes,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)

# Sets of ASCII characters that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Flattened word hashes for a batch of texts, with each text's offset into the hash array."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words per text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word n-grams that lie within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def grams(self, length: int) -> np.ndarray:
        """Hash the ``length``-word n-gram at each position. Only those at :meth:`starts` lie within a single text."""
        ngram_hashes = self.hashes
        for offset in range(1, length):
            ngram_hashes = combine_hashes(ngram_hashes[:-1], self.hashes[offset:])
        return ngram_hashes

    def grams_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute the :meth:`grams` hashes for the given start positions only."""
        ngram_hashes = self.hashes[starts]
        for offset in range(1, length):
            ngram_hashes = combine_hashes(ngram_hashes, self.hashes[offset:][starts])
        return ngram_hashes


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> WordHashes:
    """Lowercase ASCII letters, split each text on ``separators``, and hash the non-empty words."""
    data, offsets = flatten_to_bytes(texts)
    lowercased = data.tobytes().lower()
    data = np.frombuffer(lowercased, np.uint8)
    in_word = np.frombuffer(
        lowercased.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordHashes(
        _hash_byte_ranges(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty ranges of ``data`` by summing their 8-byte chunks, each mixed with its distance to the end."""
    uint64_view = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ (remaining.view(np.uint64) * GOLDEN_RATIO_64)
        )

    hashes = hash_chunks(starts, lengths)
    multi_chunk_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[multi_chunk_indices] - 1) // 8
    range_indices = np.repeat(multi_chunk_indices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        range_indices,
        hash_chunks(
            starts[range_indices] + chunk_offsets,
            lengths[range_indices] - chunk_offsets,
        ),
    )
    return hashes
