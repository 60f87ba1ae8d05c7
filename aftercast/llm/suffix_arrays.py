"""Build a shard's suffix array and longest common prefix (LCP) array, and merge sorted suffixes across shards."""

from collections import deque
from collections.abc import Iterable

import numpy as np

from aftercast.llm.arrays import is_run_start

_COMPARISON_BATCH_WORDS = 2**19


def _eight_bytes(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes starting at each position as a 64-bit integer, zero-padding past the end."""
    return np.ndarray(len(data), dtype, np.pad(data, (0, 8)), strides=(1,)).astype(
        np.uint64
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in byte order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that match up to the current depth form a group, ranked by its first slot. Each pass sorts the groups by
    the rank of the suffix ``depth`` bytes ahead, which doubles the depth. Later passes skip singleton groups.
    """
    size = len(data)
    rank = np.concatenate([np.empty(size, np.int64), -1 - np.arange(8)])
    slots = suffixes = np.arange(size)
    keys, depth = _eight_bytes(data, ">u8"), 8
    while len(slots):
        # After the first pass the keys are nearly sorted, which the stable merge sort exploits.
        key_order = np.argsort(keys, stable=depth > 8)
        suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = group_rank = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (group_rank[tied] << 32) + rank[suffixes + depth]
        depth = 2 * depth
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size]] = np.arange(size)
    return suffix_array


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing growing blocks of the pairs that still match."""
    words = _eight_bytes(data, "<u8")
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        left_bytes, right_bytes = (
            words.take(side[active, None] + offsets, mode="clip").view(np.uint8)
            for side in (left, right)
        )
        is_mismatch = left_bytes != right_bytes
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | is_mismatch[:, 0]
        lengths[active] += np.where(has_mismatch, first_mismatch, 8 * width)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        width = min(2 * width, 1 + _COMPARISON_BATCH_WORDS // (1 + len(active)))
    return np.minimum(lengths, max_lengths)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor, after Kasai et al. (2001).

    In text order, a match carries over to the next position, one byte shorter. Bytes are compared only at irreducible
    positions, where the predecessor does not advance in step, and those comparisons are vectorised.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _match_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return (np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size))[
        suffix_array
    ]


def merge_runs(
    data: np.ndarray, runs: Iterable[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged, deduplicated run and the offsets whose ``length``-byte string occurs in more than one run.

    A run lists the start offsets of distinct strings in byte order. Runs are merged pairwise, by binary searching
    the longer run for each string of the shorter one.
    """
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    queue = deque(runs)
    duplicates = [np.empty(0, np.int64)]
    while len(queue) > 1:
        shorter, longer = sorted((queue.popleft(), queue.popleft()), key=len)
        shorter_keys = strings[shorter]
        longer_keys = strings[longer]
        positions = longer_keys.searchsorted(shorter_keys)
        is_duplicate = longer_keys.take(positions, mode="clip") == shorter_keys
        duplicates += [shorter[is_duplicate], longer[positions[is_duplicate]]]
        queue.append(
            np.insert(longer, positions[~is_duplicate], shorter[~is_duplicate])
        )
    return queue[0], np.concatenate(duplicates)
