"""Repeated strings of one fixed length within a few megabytes, from a suffix array.

The common prefixes of neighbouring suffixes are found on the Burrows-Wheeler transform:
the interval of suffixes that begin with a string is extended by every character before it,
breadth first, so that intervals of length 1, 2, 3 ... end where neighbours share 0, 1, 2 ...
characters. At the wanted length the search stops; neighbours still undecided share more.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``length`` symbols (0 to 256), by doubling."""
    n = len(symbols)
    ranks, known = np.zeros(n, dtype=np.int64), 6
    for k in range(known):
        ranks *= 257
        ranks[: max(n - k, 0)] += symbols[k:]
    while True:
        order = np.argsort(ranks, kind="stable")
        fresh = np.zeros(n, dtype=np.int64)
        fresh[1:] = ranks[order[1:]] != ranks[order[:-1]]
        places = np.cumsum(fresh)
        if known >= length or places[-1] == n - 1:
            return order
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = places + 1
        ranks *= n + 1
        ranks[: max(n - known, 0)] += ranks[known:] // (n + 1)
        known *= 2


def shared_prefixes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order``: whether the suffix shares ``length`` symbols with the one before."""
    n = len(symbols)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, dtype=np.int64)
    step[by_symbol] = np.arange(n)
    # The nearest places with the same preceding symbol, above and below.
    above, below = np.full(n, -1), np.full(n, n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    above[by_symbol[1:][same]] = by_symbol[:-1][same]
    below[by_symbol[:-1][same]] = by_symbol[1:][same]
    undecided = np.ones(n + 1, dtype=bool)
    undecided[[0, n]] = False
    starts, ends = np.array([0]), np.array([n])
    for _ in range(length):
        widths = ends - starts
        offsets = np.cumsum(widths) - widths
        rows = np.arange(widths.sum()) + np.repeat(starts - offsets, widths)
        first = above[rows] < np.repeat(starts, widths)
        last = below[rows] >= np.repeat(ends, widths)
        # Extended intervals don't overlap, so sorting pairs their starts and ends.
        starts, ends = np.sort(step[rows[first]]), np.sort(step[rows[last]]) + 1
        new = undecided[ends]
        undecided[ends] = False
        starts, ends = starts[new], ends[new]
        if not len(starts):
            break
    return undecided[:n]


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Per string, where substrings of ``length`` bytes start that start anywhere else too."""
    sizes = np.array([len(s) + 1 for s in strings])
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes) - 1
    symbols[ends] = 0
    order = suffix_order(symbols, length)
    shared = shared_prefixes(symbols, order, length)
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[order[shared]] = True
    repeated[order[np.flatnonzero(shared) - 1]] = True
    # A window that runs over the end of its string isn't one.
    return [
        np.flatnonzero(repeated[end + 1 - size : max(end + 1 - length, end + 1 - size)])
        for end, size in zip(ends, sizes)
    ]
