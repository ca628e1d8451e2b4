"""Long windows of many texts, grouped by anchors that equal windows share.

Each window of ``length`` items has an anchor: the smallest of the keys of its runs of ``seed`` items.
Equal windows have equal anchors, wherever they lie, and neighbouring windows mostly have the same one
(winnowing: Schleimer et al., SIGMOD 2003). So a corpus has far fewer anchors than windows, and
windows whose anchor occurs once in the corpus repeat nowhere.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from libroflow.llm.words import mix, window_keys

_BASE = np.uint64(0xA0761D6478BD642F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Runs(NamedTuple):
    """Consecutive windows anchored at one place: the ``count`` windows from item ``first`` on. Two windows of
    a run are never equal."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def leftmost_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``width`` (at most 128) consecutive values, without their low eight bits, and the first
    place where it stands. Each window is the end of one block and the start of the next, which
    running minima answer; the low bits hold the place, counted from the first of the two."""
    n = len(values) - width + 1
    blocks = np.append(values, np.zeros(-len(values) % width, np.uint64)).reshape(-1, width) & np.uint64(0xFFFFFFFFFFFFFF00)
    place = np.arange(width, dtype=np.uint64)
    ends = np.minimum.accumulate((blocks | place)[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    starts = np.minimum.accumulate(blocks | (place + np.uint64(width)), axis=1).ravel()[width - 1:width - 1 + n]
    least = np.minimum(ends, starts)
    first = np.arange(n) // width * width + (least & np.uint64(0xFF)).astype(np.int64)
    return least >> np.uint64(8), first


def anchor_runs(keys: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> Runs:
    """The windows of each text ``bounds[i]:bounds[i + 1]`` of the items with ``keys``."""
    if len(keys) < length:
        empty = np.zeros(0, np.int64)
        return Runs(empty, empty, empty)
    least, owner = leftmost_minima(window_keys(keys, seed), length - seed + 1)
    stops = np.zeros(len(keys) + 1, bool)
    stops[bounds] = True
    text = np.cumsum(stops[:-1])
    inside = text[:len(least)] == text[length - 1:]
    new = inside & np.append(True, (owner[1:] != owner[:-1]) | ~inside[:-1])
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(~inside[1:] | new[1:], True))
    return Runs(first, ends - first + 1, least[first].astype(np.int64))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, ``2**bits`` of each."""
    return np.cumprod(np.full(1 << bits, _BASE)), np.cumprod(np.full(1 << bits, _INVERSE))


def span_keys(keys: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A signed key for the items ``first`` to ``stop`` (exclusive) of each span."""
    powers, inverse = _powers((len(keys) + 1).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(keys * powers[:len(keys)]))
    return mix((sums[stop] - sums[first]) * inverse[first] + (stop - first).astype(np.uint64)).view(np.int64)


def lists(values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """``values``, one list for each text; ``places`` are their items, ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds).astype(np.int32)), pa.array(values))
