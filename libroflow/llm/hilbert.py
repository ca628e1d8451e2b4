"""Places of vectors on a Hilbert curve: near on the curve means near in space.

The curve passes through every cell of a grid of ``2**bits`` cells in each dimension, from cell to
neighbouring cell. (J. Skilling, "Programming the Hilbert curve", 2004.)
"""

from __future__ import annotations

import numpy as np


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """For each row of grid coordinates from 0 to ``2**bits - 1``, its place on the curve as bytes that sort in
    the curve's order."""
    x = cells.T.astype(np.uint32)
    bit = np.uint32(1 << (bits - 1))
    while bit > 1:
        below = bit - np.uint32(1)
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, np.uint32(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
        bit >>= np.uint32(1)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros(len(cells), np.uint32), np.uint32(1 << (bits - 1))
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - np.uint32(1), np.uint32(0))
        bit >>= np.uint32(1)
    x ^= turn
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None, None]
    digits = (x[None] >> levels & np.uint32(1)).astype(np.uint8)  # level, dimension, row
    return [row.tobytes() for row in np.packbits(digits.reshape(-1, len(cells)).T, axis=1)]
