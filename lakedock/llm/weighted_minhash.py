"""Improved consistent weighted sampling (Ioffe, ICDM 2010), and the weighted Jaccard similarity it estimates."""

from __future__ import annotations

import numpy as np

from lakedock.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

_TILE_FEATURES = 1 << 14


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` samples per set. Two sets' collision probability is their weighted Jaccard similarity.

    Each sample is a 32-bit hash of the lowest-scoring feature and its quantized weight. Random draws are seeded
    by the feature hash, so no vocabulary-sized lookup table is needed.
    """
    minima = np.full((num_samples, len(offsets) - 1), np.iinfo(np.uint64).max)
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    for start in range(0, len(features), _TILE_FEATURES):
        tile = slice(start, start + _TILE_FEATURES)
        hashes = features[tile]
        log_weights = np.log(weights[tile], dtype=np.float32)
        feature_ids = mix64(hashes).astype(np.uint32)
        tile_offsets = np.clip(offsets - start, 0, len(hashes))
        set_idx = np.flatnonzero(np.diff(tile_offsets))
        # Positive floats sort like their bit patterns, so one uint64 minimum yields the lowest score and its sample.
        packed = np.empty(len(hashes), [("sample", "<u4"), ("score", "<f4")])
        for i, seed in enumerate(seeds):
            r, c, beta = _draws(hashes ^ seed)
            t = np.floor(log_weights / r + beta)
            packed["score"] = c * np.exp(r * (beta - t - 1))
            packed["sample"] = feature_ids + t.astype(np.int32).view(np.uint32)
            minima[i, set_idx] = np.minimum(
                minima[i, set_idx],
                np.minimum.reduceat(packed.view("<u8"), tile_offsets[set_idx]),
            )
    return minima.T.astype(np.uint32)


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each set's samples into ``num_bands`` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in np.split(samples, samples.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + row)
    return keys.view(np.int64)


class WeightedSets:
    """Sparse weighted sets. Features unique to one set may be omitted if their weight is included in ``totals``."""

    def __init__(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        totals: np.ndarray,
    ):
        vocabulary, self._codes = np.unique(features, return_inverse=True)
        self._weights = weights
        self._offsets = offsets
        self._totals = totals
        self._spread = np.zeros(len(vocabulary), weights.dtype)

    def similarities(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between the set at ``index`` and each set in ``others``."""
        span = slice(*self._offsets[index : index + 2])
        sizes = self._offsets[others + 1] - self._offsets[others]
        positions = concat_ranges(self._offsets[others], sizes)
        self._spread[self._codes[span]] = self._weights[span]
        min_weights = np.minimum(
            self._spread[self._codes[positions]], self._weights[positions]
        )
        self._spread[self._codes[span]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes)[:-1], dtype=np.float64
        )
        return intersection / (
            self._totals[index] + self._totals[others] - intersection
        )


def _draws(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw r, c ~ Gamma(2, 1) and beta ~ U(0, 1). c gets more precision, as its small values determine the minimum."""
    bits = mix64(seeds)
    coarse = (bits.view(np.uint16).astype(np.float32) + 0.5) * 2.0**-16
    fine = (
        (mix64(bits).view(np.uint32) >> 9).view(np.int32).astype(np.float32) + 0.5
    ) * 2.0**-23
    return (
        -np.log(coarse[::4] * coarse[1::4]),
        -np.log(fine[::2] * fine[1::2]),
        coarse[2::4].copy(),
    )
