"""Words of many texts at once: where they lie, and a 64-bit key for each.

A word is a run of bytes other than U+0020 and U+0009 to U+000D. Keys are sums of random
64-bit products over a word's bytes, then mixed; two different words share a key with a
probability of about 2^-63.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20  # small enough for the processor's cache
SPACES = b" \t\n\r\x0b\x0c"

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(1, 1 << 64, 256, np.uint64) | np.uint64(1)
_PLACE = _random.integers(1, 1 << 64, 1 << 16, np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit keys over all bits (the finaliser of MurmurHash3)."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


class Words(NamedTuple):
    """Words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are those of the i-th text."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about ``most`` bytes; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def find_words(texts: list[bytes]) -> Words:
    """The words of all ``texts``."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    starts, stops = edges[::2], edges[1::2]
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    keys = np.zeros(0, np.uint64)
    if len(starts):
        place = np.arange(lengths.sum(), dtype=np.int64) - np.repeat(first, lengths)
        keys = mix(np.add.reduceat(_BYTE[data[inside]] * _PLACE[place & 0xFFFF], first))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return Words(joined, starts, stops, keys, np.append(0, np.searchsorted(starts, ends)))


def byte_keys(data: bytes) -> np.ndarray:
    """A random 64-bit key for each byte."""
    return _BYTE[np.frombuffer(data, np.uint8)]


def window_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` consecutive items, from the items' random 64-bit keys:
    a polynomial in an odd base, built by doubling and adding one."""
    if len(keys) < length:
        return np.zeros(0, np.uint64)
    base, made, factor = np.uint64(0x9E3779B97F4A7C15), 1, np.uint64(0x9E3779B97F4A7C15)
    out = keys
    with np.errstate(over="ignore"):
        for bit in bin(length)[3:]:
            out = out[:len(out) - made] * factor + out[made:]
            made, factor = 2 * made, factor * factor
            if bit == "1":
                out = out[:len(out) - 1] * base + keys[made:made + len(out) - 1]
                made, factor = made + 1, factor * base
    return mix(out)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``length`` items from one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:n]) > 0
