"""Suffix arrays and longest-previous-factor arrays over byte arrays, in numpy."""

from __future__ import annotations

import numpy as np


def prefix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the ``depth``-byte string at each position; equal strings share a rank.

    Prefix doubling: ranks of strings of length 2h come from pairs of ranks of
    length h, and the last step overlaps two strings to reach ``depth``.
    Positions with fewer bytes left count as padded with a smaller symbol.
    """
    n = len(data)
    symbols = np.cumsum(np.bincount(data, minlength=256) > 0)
    rank, length = symbols[data].astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        later = np.zeros(n, np.int64)
        later[:max(0, n - step)] = rank[step:]
        pair = rank * (int(rank.max(initial=0)) + 1) + later
        length += step
        # While values are small, the pair itself serves as the next rank and saves a sort.
        rank = pair if int(pair.max(initial=0)) < 1 << 31 else np.unique(pair, return_inverse=True)[1] + 1
    return rank


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each entry, or -1, by pointer jumping."""
    before = np.arange(-1, len(values) - 1)
    while True:
        open_ = np.flatnonzero((before >= 0) & (values[before] > values))
        if not len(open_):
            return before
        before[open_] = before[before[open_]]


def repeats(data: np.ndarray, starts: np.ndarray, length: int, later: bool = False) -> np.ndarray:
    """Whether the ``length``-byte string at each of ``starts`` also begins at an earlier start.

    The longest previous factor at a position is its longest match with an
    earlier position. In suffix order that match stands at the nearest smaller
    position on either side, so two neighbour searches give it. Factors are
    only needed up to ``length`` bytes, hence suffixes are ordered by that
    prefix, ties by position. With ``later``, matches that begin later count
    as well.
    """
    rank = prefix_ranks(data, length)[starts]
    order = np.lexsort((starts, rank))
    rank, place = rank[order], starts[order].astype(np.int64)
    found = np.zeros(len(starts), dtype=bool)
    for position in (place, -place) if later else (place,):
        for values, ranks, to in ((position, rank, order), (position[::-1], rank[::-1], order[::-1])):
            near = nearest_smaller(values)
            found[to] |= (near >= 0) & (ranks[near] == ranks)
    return found
