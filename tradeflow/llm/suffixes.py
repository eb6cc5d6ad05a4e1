"""Enhanced suffix arrays of many short texts at once, by prefix doubling in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(keys: np.ndarray, width: int, ends: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Sort all suffixes of texts that lie one after the other.

    `keys[p]` orders the first `width` symbols at p, and `ends[p]` is where p's text ends.
    Returns the positions in suffix order, and for each doubled width the ranks that
    tell which positions agree on that many symbols. Only suffixes that still tie are sorted again.
    """
    size = len(keys)
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(size, bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    starts = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    ranks = np.empty(size, np.int64)
    ranks[order] = starts
    levels = [(width, ranks)]
    longest = int((ends - np.arange(size)).max(initial=0))
    places = np.arange(size)
    while width < longest:
        tied = np.zeros(len(places), bool)
        same = starts[1:] == starts[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places, starts = places[tied], starts[tied]
        if not len(places):
            break
        active = order[places]
        beyond = active + width
        inside = beyond < ends[active]
        follow = np.where(inside, ranks[np.where(inside, beyond, 0)] + 1, 0)
        pairs = starts * (size + 1) + follow
        sort = np.argsort(pairs, kind="stable")
        active, pairs = active[sort], pairs[sort]
        order[places] = active
        fresh = np.ones(len(places), bool)
        fresh[1:] = pairs[1:] != pairs[:-1]
        starts = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
        ranks = ranks.copy()
        ranks[active] = starts
        width *= 2
        levels.append((width, ranks))
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[tuple[int, np.ndarray]], ends: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order, in steps of the first width."""
    a, b = order[:-1], order[1:]
    length = np.zeros(len(order), np.int64)
    room = np.minimum(ends[a] - a, ends[b] - b)
    for width, ranks in reversed(levels):
        fits = np.flatnonzero(length[1:] + width <= room)
        at = length[1:][fits]
        equal = fits[ranks[a[fits] + at] == ranks[b[fits] + at]]
        length[equal + 1] += width
    return length


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
