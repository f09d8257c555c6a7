"""Word-level suffix arrays and maximal repetition detection using union-find."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, pairwise
from math import inf

import numpy as np

from tollbook.llm.arrays import find_run_starts

_BLOCK_POSITIONS = 512


def find_maximal_repetitions(
    symbols: np.ndarray, text_ids: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, smallest period) for each maximal repetition of two or more periods.

    Runs Kruskal's algorithm on adjacent suffix array entries, in descending order of longest common
    prefix (LCP). When an edge makes two positions adjacent in their component, their LCP equals the
    edge's. If their distance is at most that LCP, it is the smallest period of the span they cover.

    Args:
        symbols: Concatenated texts, each terminated by a unique sentinel symbol.
        text_ids: Id of the text that each symbol belongs to.
        min_lcp: Minimum amount by which a repetition's length must exceed its period.
    """
    parents: dict[int, int] = {}
    components: dict[int, _Positions] = {}
    symbol_view = memoryview(symbols)

    def pop_component(position: int) -> tuple[int, _Positions]:
        while position in parents:
            position = parents[position]
        return position, components.pop(position, None) or _Positions(position)

    for lcp, *endpoints in sorted(_lcp_edges(symbols, text_ids, min_lcp), reverse=True):
        (child, smaller), (root, larger) = sorted(
            map(pop_component, endpoints), key=lambda c: c[1].size
        )
        parents[child], components[root] = root, larger
        for left, right in larger.absorb(smaller):
            if right - left <= lcp and symbol_view[left - 1] != symbol_view[right - 1]:
                yield left, right - left + lcp, right - left


def build_suffix_array(
    symbols: np.ndarray, text_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes of each text and their equivalence classes, in the same order.

    Suffixes with the same first `depth` symbols share a class. Uses prefix doubling, where each
    pass only re-sorts the suffixes that are still tied.
    """
    count = len(symbols)
    suffix_array = np.arange(count)
    tied = np.arange(count)
    ranks = np.empty(count, np.int64)
    keys = text_ids * count + symbols
    prefix_length = 1
    classes = np.empty(count, np.int64)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[sort_order]]
        starts = find_run_starts(keys[sort_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[suffixes] = group_ranks = np.repeat(tied[starts], sizes)
        if prefix_length <= depth:
            classes[tied] = group_ranks
        is_tied = np.repeat(sizes > 1, sizes)
        tied = tied[is_tied]
        keys = group_ranks[is_tied] * count + ranks[suffixes[is_tied] + prefix_length]
        prefix_length *= 2
    return suffix_array, classes


def _lcp_edges(
    symbols: np.ndarray, text_ids: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP and both positions for adjacent suffixes with an LCP of at least `min_lcp`.

    Classes whose suffixes are all preceded by the same symbol are skipped, since no maximal
    repetition can start there. The end of the common prefix never moves backwards in the text
    (Kasai et al., 2001), so the number of comparisons is linear.
    """
    suffix_array, classes = build_suffix_array(symbols, text_ids, min_lcp)
    same_class = classes[1:] == classes[:-1]
    preceding = symbols[suffix_array - 1]
    is_left_diverse = np.zeros(len(suffix_array), bool)
    is_left_diverse[classes[1:][same_class & (preceding[1:] != preceding[:-1])]] = True
    indices = np.flatnonzero(same_class & is_left_diverse[classes[1:]]) + 1
    indices = indices[np.argsort(suffix_array[indices])]
    symbol_view, end = memoryview(symbols), 0
    for suffix, neighbour in zip(
        suffix_array[indices].tolist(), suffix_array[indices - 1].tolist()
    ):
        end, shift = max(end, suffix), neighbour - suffix
        while symbol_view[end] == symbol_view[end + shift]:
            end += 1
        if end - suffix >= min_lcp:
            yield end - suffix, suffix, neighbour


class _Positions:
    """A sorted set of positions, stored in small blocks to keep insertions cheap."""

    def __init__(self, position: int) -> None:
        self.size = 1
        self._blocks = [[position]]
        # Maximum value of each block except the last.
        self._bounds: list[int] = []

    def absorb(self, other: "_Positions") -> Iterator[tuple[int, int]]:
        """Merge `other` into this set, yielding adjacent pairs with one position from each set."""
        prev_position = -inf
        for position, next_position in pairwise(chain(*other._blocks, [inf])):
            predecessor, successor = self._insert(position)
            if predecessor > prev_position:
                yield predecessor, position
            if successor < next_position:
                yield position, successor
            prev_position = position

    def _insert(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor (-inf and inf if missing)."""
        block_idx = bisect_left(self._bounds, position)
        block = self._blocks[block_idx]
        offset = bisect_left(block, position)
        predecessor = (
            block[offset - 1]
            if offset
            else self._bounds[block_idx - 1] if block_idx else -inf
        )
        successor = block[offset] if offset < len(block) else inf
        block.insert(offset, position)
        self.size += 1
        if len(block) > 2 * _BLOCK_POSITIONS:
            self._blocks[block_idx : block_idx + 1] = (
                block[:_BLOCK_POSITIONS],
                block[_BLOCK_POSITIONS:],
            )
            self._bounds.insert(block_idx, block[_BLOCK_POSITIONS - 1])
        return predecessor, successor
