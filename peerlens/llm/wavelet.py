"""A wavelet matrix (Claude and Navarro, 2012): token ids as bit planes with rank and select.

Token ids are first mapped to codes in descending frequency order. This uses only as many planes as
the shard's own vocabulary requires, and keeps the high-order planes sparse so they compress well.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


class BitPlane:
    """A packed bit vector with a precomputed rank at the start of each 512-bit block."""

    def __init__(self, words: np.ndarray, size: int):
        self.blocks = words.reshape(-1, BLOCK_WORDS)
        self.size = size
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = size - int(popcounts.sum())

    @staticmethod
    def n_words(size: int) -> int:
        return (size // BLOCK_BITS + 1) * BLOCK_WORDS

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        words = np.zeros(cls.n_words(len(bits)), "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, len(bits))

    def bits(self) -> np.ndarray:
        packed = self.blocks.ravel().view(np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.ravel().view(np.uint8)[positions // 8] >> positions % 8 & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        widths = (
            (bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        popcounts = np.bitwise_count(self.blocks[block_indices] << (64 - widths))
        return self._ones_before[block_indices] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block_indices] if bit else ~self.blocks[block_indices]
        ranks = ranks - block_ranks[block_indices]
        popcounts = np.bitwise_count(words).astype(np.int64)
        precedes_target = np.cumsum(popcounts, axis=1) <= ranks[:, None]
        ranks = ranks - (popcounts * precedes_target).sum(axis=1)
        word_indices = precedes_target.sum(axis=1)
        word = words[np.arange(len(words)), word_indices]
        positions = BLOCK_BITS * block_indices + 64 * word_indices
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcounts = np.bitwise_count(word & np.uint64(2**half_width - 1))
            in_upper_half = ranks >= lower_popcounts
            word = np.where(in_upper_half, word >> np.uint64(half_width), word)
            ranks = ranks - lower_popcounts * in_upper_half
            positions = positions + half_width * in_upper_half
        return positions

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned into zeros, then ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty id sequence. Plane ``i`` holds the ``i``-th most significant bit of each code."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def decode(self) -> np.ndarray:
        """Return all ids in order. Inverting each plane's partition is far cheaper than ``access``."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned_codes = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned_codes[: plane.n_zeros]
            codes[np.flatnonzero(bits)] = partitioned_codes[plane.n_zeros :] | (
                1 << level
            )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, end)``."""
        return len(self._leaf_range(self._bits_of(token_id), start, end))

    def find(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        bits = self._bits_of(token_id)
        leaf_range = self._leaf_range(bits)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in zip(reversed(self.planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _bits_of(self, token_id: int) -> list[int]:
        """Return a token id's code as one bit per plane, or an empty list if the id is absent."""
        levels = range(len(self.planes) - 1, -1, -1)
        codes = np.flatnonzero(self.alphabet == token_id).tolist()
        return [code >> level & 1 for code in codes for level in levels]

    def _leaf_range(
        self, bits: list[int], start: int = 0, end: int | None = None
    ) -> range:
        bounds = np.array([start, len(self) if end is None else end]).clip(0, len(self))
        for plane, bit in zip(self.planes, bits):
            bounds = plane.descend(bit, bounds)
        return range(*bounds) if bits else range(0)
