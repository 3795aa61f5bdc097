"""Binary quantization of unit vectors with unbiased inner-product estimates (Gao and Long, 2024)."""

import math

import numpy as np

# A pair's estimation error exceeds its bound with probability less than exp(-6 ** 2 / 2).
CONFIDENCE = 6.0


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class BinaryQuantizer:
    """Encodes a vector as the signs of its coordinates after a random rotation.

    The rotation is determined by the seed, so it is identical across tasks.
    """

    def __init__(self, seed: int = 0, confidence: float = CONFIDENCE) -> None:
        self._seed = seed
        self._confidence = confidence
        self._rotations: dict[int, np.ndarray] = {}

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate the vectors into a space whose dimension is rounded up to a multiple of 64."""
        dimension = unit_vectors.shape[1]
        if dimension not in self._rotations:
            shape = (64 * math.ceil(dimension / 64), dimension)
            q, r = np.linalg.qr(
                np.random.default_rng(self._seed).standard_normal(shape)
            )
            self._rotations[dimension] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dimension]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's packed bits and correction factor (its inner product with its code)."""
        rotated = self._rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return an unbiased inner-product estimate for each encoded vector and unit query."""
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        signs /= (factors * math.sqrt(signs.shape[1]))[:, None]
        return signs @ self._rotate(queries).astype(np.float32).T

    def may_reach(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        queries: np.ndarray,
        min_cosine: float,
    ) -> np.ndarray:
        """Return a mask of pairs whose estimate is at least `min_cosine` minus the error bound.

        Only the query component orthogonal to the vector contributes error, so the bound is
        proportional to the sine of the angle between them.
        """
        error_scale = np.sqrt(np.maximum(factors**-2 - 1, 0) / (8 * codes.shape[1] - 1))
        bound = self._confidence * math.sqrt(1 - min_cosine**2) * error_scale
        rounding_tolerance = 1e-4
        return (
            self.estimate(codes, factors, queries)
            >= (min_cosine - bound - rounding_tolerance)[:, None]
        )

    def cells(self, unit_vectors: np.ndarray, band: int, n_bits: int) -> np.ndarray:
        """Return each row's LSH bucket ID for `band`, with one bit per random hyperplane."""
        rng = np.random.default_rng([self._seed, 1, band])
        hyperplanes = rng.standard_normal((n_bits, unit_vectors.shape[1]))
        return (unit_vectors @ hyperplanes.T > 0) @ (1 << np.arange(n_bits))
