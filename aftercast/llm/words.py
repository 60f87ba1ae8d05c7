"""Vectorised tokenisation of texts into 64-bit word hashes.

A word is a maximal run of letters, digits and combining marks, converted to lowercase.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercast.llm.arrays import (
    counts_to_offsets,
    flatten_to_bytes,
    splitmix64,
    counts_to_group_ids,
    concat_ranges,
)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords:
    """Word hashes for a batch of texts. The hashes for text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ).cast(pa.string())
        data, self._text_bounds = flatten_to_bytes(
            pc.binary_join_element_wise(normalised, "", " ")
        )
        is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self._eight_bytes = np.ndarray(
            len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash(self._starts, self._ends - self._starts)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        def read_uint64(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return (
                self._eight_bytes[offsets]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = splitmix64(read_uint64(starts, lengths))
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = splitmix64(
            read_uint64(
                starts[span_indices] + tail_offsets,
                lengths[span_indices] - tail_offsets,
            )
            + splitmix64(tail_offsets)
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stems(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first ``prefix_bytes`` bytes of each word, as an approximate stem shared by its inflected forms."""
        return self._hash(
            self._starts, np.minimum(self._ends - self._starts, prefix_bytes)
        )

    def separators(self) -> np.ndarray:
        """Hash the whitespace and punctuation that follow each word within its text."""
        next_starts = np.append(self._starts[1:], self._text_bounds[-1])[
            : len(self._starts)
        ]
        ends = np.minimum(next_starts, np.repeat(self._text_bounds[1:], self.counts))
        return self._hash(self._ends, ends - self._ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and their count per text. A text with 1 to ``n - 1`` words yields one n-gram."""
        padding = n - 1
        padded_hashes = np.zeros(
            len(self.hashes) + padding * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[
            np.arange(len(self.hashes)) + padding * counts_to_group_ids(self.counts)
        ] = self.hashes
        ngram_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(n):
            ngram_hashes = splitmix64(
                ngram_hashes + padded_hashes[shift : shift + len(ngram_hashes)]
            )
        counts = np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        return (
            ngram_hashes[
                concat_ranges(
                    self.bounds[:-1] + padding * np.arange(len(counts)), counts
                )
            ],
            counts,
        )
