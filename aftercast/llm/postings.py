"""An inverted index for finding every passage whose weighted term overlap with a text region meets a threshold.

Each passage's most common terms are left out of the index and assumed to match. The computed overlap is therefore an
upper bound on the true overlap, so there are no false negatives and long posting lists are never scanned.
"""

from collections.abc import Iterator

import numpy as np

from aftercast.llm.arrays import counts_to_offsets, concat_ranges
from aftercast.llm.texts import chunks_by_size

_POSTINGS_BATCH_SIZE = 2**18
_ROUNDING_TOLERANCE = 1e-6


class InvertedIndex:
    """Index of passages, given as rows of ``terms`` and ``weights``, for finding overlaps of ``min_overlap`` or more."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        vocab_size: int,
        min_overlap: float,
    ):
        weight_order = np.argsort(weights, axis=1)
        terms, weights = (
            np.take_along_axis(values, weight_order, axis=1)
            for values in (terms, weights)
        )
        is_indexed = weights.cumsum(axis=1) > min_overlap / 2
        term_order = np.argsort(terms[is_indexed], kind="stable")
        self._needed = (
            min_overlap - _ROUNDING_TOLERANCE - (weights * ~is_indexed).sum(axis=1)
        )
        self._passages = np.nonzero(is_indexed)[0][term_order].astype(np.int32)
        self._shares = weights[is_indexed][term_order]
        self._counts = np.bincount(terms[is_indexed], minlength=vocab_size).astype(
            np.int32
        )
        self._starts = counts_to_offsets(self._counts)

    def candidates(
        self, regions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield region and passage indices of all pairs that may meet the threshold. Each region is a row of terms."""
        regions = np.sort(regions, axis=1)
        counts = self._counts.take(regions)
        counts[:, 1:] *= regions[:, 1:] != regions[:, :-1]
        for chunk in chunks_by_size(counts.sum(axis=1), _POSTINGS_BATCH_SIZE):
            hits = np.flatnonzero(counts[chunk] > 0)
            lengths = counts[chunk].take(hits)
            postings = concat_ranges(self._starts[regions[chunk].take(hits)], lengths)
            pair_keys = (
                np.repeat(hits // regions.shape[1], lengths) * len(self._needed)
                + self._passages[postings]
            )
            unique_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
            region_idx, passage_idx = np.divmod(unique_keys, len(self._needed))
            is_candidate = (
                np.bincount(pair_idx, self._shares[postings])
                >= self._needed[passage_idx]
            )
            yield chunk.start + region_idx[is_candidate], passage_idx[is_candidate]
