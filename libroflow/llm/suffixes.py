"""Suffix arrays in numpy: order, common prefixes, and the repeats they show."""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray, depth: int, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order of their first ``depth`` items at least, and the place of each
    suffix in that order. ``codes`` are integers that order the suffixes by their first ``width`` items.

    Larsson-Sadakane refinement: suffixes sorted by their first h items form groups; within a
    group, the groups of the suffixes h items on sort them by 2h. Groups of one are finished
    and leave the work, which soon is only the text that repeats."""
    n = len(codes)
    order = np.argsort(codes)
    sorted_codes = codes[order]
    first = np.append(True, sorted_codes[1:] != sorted_codes[:-1]) if n else np.zeros(0, bool)
    group = np.empty(n, np.int64)  # of each suffix: the place of its group's first
    places = np.arange(n)
    group[order] = np.maximum.accumulate(np.where(first, places, 0)) if n else places
    h, active = width, places
    while h < depth:
        # Places in groups of two or more; a first place after a first place ended a group of one.
        open_ = active[~(first[active] & np.append(first, True)[active + 1])]
        if not len(open_):
            break
        suffix = order[open_]
        ahead = np.where(suffix + h < n, group[np.minimum(suffix + h, n - 1)] + 1, 0)
        own = group[suffix]
        by = np.argsort(own * (n + 1) + ahead)
        order[open_] = suffix[by]
        own, ahead = own[by], ahead[by]
        starts = np.append(True, (own[1:] != own[:-1]) | (ahead[1:] != ahead[:-1]))
        first[open_] = starts
        group[order[open_]] = np.maximum.accumulate(np.where(starts, open_, 0))
        active, h = open_, 2 * h
    rank = np.empty(n, np.int64)
    rank[order] = places
    return order, rank


def common_prefixes(codes: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int, width: int = 1) -> np.ndarray:
    """For each place in ``order``, how many items its suffix shares with the one before, up to ``most``. ``codes``
    hold ``width`` items each, as for :func:`suffix_array`.

    Kasai's rule, that a suffix shares at most one item less than the suffix one item earlier did, lets
    each comparison go on where the last one ended. Stretches of the text take their steps side by side."""
    n = len(codes)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    steps = min(n, 4 * most)
    lanes = np.arange(0, n, steps)
    h, before = np.zeros(len(lanes), np.int64), np.full(len(lanes), n - 1)
    one = np.uint64(8 * (width - 1))  # leaves the first item of a code
    for step in range(steps):
        at = lanes + step
        if at[-1] >= n:
            at = at[:-1]
            lanes, h, before = lanes[:len(at)], h[:len(at)], before[:len(at)]
            if not len(at):
                break
        place = rank[at]
        other = order[place - 1]
        limit = np.where(place > 0, np.minimum(n - np.maximum(at, other), most), 0)
        # Suffixes equal in all that was sorted may stand in any order; then the rule says nothing.
        holds = rank[np.minimum(before + 1, n - 1)] < place
        h = np.where(holds, np.minimum(np.maximum(h - 1, 0), limit), 0)
        for jump in (width, 1) if width > 1 else (1,):
            going = np.flatnonzero(h + jump <= limit)
            while len(going):
                differ = codes[at[going] + h[going]] ^ codes[other[going] + h[going]]
                going = going[(differ >> one if jump < width else differ) == 0]
                h[going] += jump
                going = going[h[going] + jump <= limit[going]]
        shared[place], before = h, other
    return shared


def repeat_groups(shared: np.ndarray, length: int) -> np.ndarray:
    """A number for each place in the order; suffixes with the same number share ``length`` items."""
    return np.cumsum(shared < length)
