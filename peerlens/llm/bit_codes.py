"""One-bit vector quantisation with a random rotation (RaBitQ; Gao and Long, 2024).

Each vector is centred, rotated and reduced to its sign bits. With two correction scalars, those
bits give an unbiased estimate of any inner product and a bound on its error.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_WORD_BITS = 64


@dataclass(frozen=True)
class CodedBlock:
    """Bit-packed codes for a block of vectors, one row per vector, relative to their centroid."""

    seed: int
    centre: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, seed: int, min_bits: int = _WORD_BITS
    ) -> "CodedBlock":
        """Encode a block of vectors as one-bit codes.

        An alignment is the inner product of a rotated unit vector with its normalised code.
        Vectors with fewer than ``min_bits`` dimensions are rotated into a space of that size.
        """
        centre = vectors.mean(axis=0)
        n_bits = -(-max(len(centre), min_bits) // _WORD_BITS) * _WORD_BITS
        norms, rotated = _normalise_and_rotate(vectors - centre, n_bits, seed)
        alignments = np.where(norms > 0, np.abs(rotated).sum(axis=1) / n_bits**0.5, 1)
        return cls(seed, centre, np.packbits(rotated > 0, axis=1), norms, alignments)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated squared distance and its standard error per query-vector pair."""
        signs = np.unpackbits(self.codes, axis=1).astype(np.float32) * 2 - 1
        n_bits = signs.shape[1]
        scales = 2 * self.norms / self.alignments
        norms, rotated = _normalise_and_rotate(queries - self.centre, n_bits, self.seed)
        estimates = np.outer(-norms, scales)
        estimates *= (rotated / n_bits**0.5).astype(np.float32) @ signs.T
        estimates += norms[:, None] ** 2
        estimates += self.norms**2
        errors = scales * np.sqrt((1 - self.alignments**2).clip(1e-9) / (n_bits - 1))
        return estimates, np.outer(norms, errors)


def _normalise_and_rotate(
    residuals: np.ndarray, n_bits: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(residuals, axis=1)
    unit_vectors = residuals / np.where(norms > 0, norms, 1)[:, None]
    return norms, unit_vectors @ _random_rotation(residuals.shape[1], n_bits, seed)


@lru_cache(maxsize=2)
def _random_rotation(dimension: int, n_bits: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation into an ``n_bits``-dimensional space."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimension))
    )
    return (q * np.sign(r.diagonal())).T
