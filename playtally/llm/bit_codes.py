"""Binary quantization of randomly rotated vectors, with unbiased inner product estimates.

Each vector is stored as the sign bits of its rotated residual from the centroid, plus two scalars.
The random rotation gives a known estimation error regardless of the data distribution (Gao and
Long, "RaBitQ", 2024).
"""

from typing import NamedTuple

import numpy as np

QUERY_BITS = 4


class QuantizedVectors(NamedTuple):
    """Binary codes for a batch of vectors, with two correction factors per vector."""

    words: np.ndarray  # shape: (64-bit words, vectors)
    scale: np.ndarray  # rescales an inner product with the signs to one with the vector
    spread: np.ndarray  # standard error of the estimate for a unit-norm query


class Quantizer(NamedTuple):
    """The data centroid and a random isometry into a space with one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Create a quantizer for the given centroid.

        Codes use one bit per dimension, at least `min_bits`, rounded up to a multiple of 64.
        """
        n_bits = -(-max(len(centroid), min_bits) // 64) * 64
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of a matrix."""
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros_like(l1_norms), where=l1_norms > 0
        )
        std_errors = np.sqrt(
            np.maximum(scale**2 * n_bits - squared_norms, 0) / (n_bits - 1)
        )
        return QuantizedVectors(_pack_bits(rotated > 0).T, scale, std_errors)

    def estimate(
        self, query: np.ndarray, codes: QuantizedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the query's inner product with each quantized vector, and its standard error.

        The query is quantized to `QUERY_BITS` bit planes, so products reduce to AND and popcount.
        """
        rotated = query @ self.rotation
        min_value = rotated.min()
        step = (rotated.max() - min_value) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        set_bit_sums = min_value * _popcount(codes.words)
        for plane in range(QUERY_BITS):
            set_bit_sums += (
                step
                * 2**plane
                * _popcount(codes.words & _pack_bits(levels >> plane & 1)[:, None])
            )
        dequantized = min_value + step * levels
        estimates = query @ self.centre + codes.scale * (
            2 * set_bit_sums - dequantized.sum()
        )
        std_errors = np.linalg.norm(query) * codes.spread
        return (
            estimates,
            std_errors + np.linalg.norm(dequantized - rotated) * codes.scale,
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.uint32)
