"""Hilbert curve sort keys in any number of dimensions (Skilling, 2004)."""

import numpy as np


def curve_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of grid coordinates below ``2**bits`` as bytes that sort in Hilbert order.

    Consecutive curve positions are adjacent cells, so any contiguous key range is a compact region.
    """
    axes = coords.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8(2**level - 1)
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray_bits = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    # The interleaved bits are the Gray code of the Hilbert index; a prefix XOR decodes it.
    return np.packbits(np.bitwise_xor.accumulate(gray_bits), axis=0).T
