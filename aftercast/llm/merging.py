"""Byte-pair encoding (BPE) merges for a single word, using a heap and a linked list in O(n log n) for n symbols."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from typing import AnyStr

_MERGED_MARKER = -1


def merge_pairs(word: AnyStr, ranks: Mapping[AnyStr, float]) -> tuple[int, list[int]]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair is in ``ranks``.

    Returns the number of merges and the linked list's next pointers: the symbol starting at ``i`` ends at ``ends[i]``.
    """
    size, get_rank = len(word), ranks.get
    ends = [*range(1, size + 1), _MERGED_MARKER]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle == _MERGED_MARKER or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, _MERGED_MARKER, start
        num_merges += 1
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return num_merges, ends
