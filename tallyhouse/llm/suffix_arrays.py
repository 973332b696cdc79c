"""Suffix array construction and binary search for one shard of training text."""

import numpy as np

from tallyhouse.llm.arrays import run_starts


class SuffixArray:
    """The suffixes of a sequence of non-negative integers in lexicographic ``order``.

    The last symbol must be a unique sentinel, so that no suffix is a prefix of another.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def narrow(
        self,
        low: np.ndarray,
        high: np.ndarray,
        depth: np.ndarray,
        next_symbol: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range of suffixes sharing a prefix of length ``depth`` to those continuing with ``next_symbol``."""
        low = self._first_from(low, high, depth, next_symbol)
        return low, self._first_from(low, high, depth, next_symbol + 1)

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, least: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth[active]] < least[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    count = len(symbols)
    order = np.arange(count)
    tied = np.arange(count)
    rank = symbols.astype(np.int64)
    radix = max(count, rank.max(initial=0) + 1)
    depth = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank[np.minimum(suffixes + depth, count - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        depth = depth * 2
    return order
