"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity: the sum
of the per-feature minimum weights divided by the sum of the per-feature maximum weights.
"""

import numpy as np

from lookalike.llm.arrays import GOLDEN_GAMMA, mix64

_TABLE_BITS = 13
_FEATURE_BATCH_SIZE = 512


class WeightedSampler:
    """Computes a weighted MinHash signature of ``bands * rows`` samples.

    Each feature needs three random numbers per sample, consistent across all sets. Generating them on demand would
    dominate the runtime, so three bit ranges of the feature's hash each index a row of a precomputed table.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, bands * rows)
        self.bands = bands
        self.steps = rng.gamma(2, size=shape).astype(np.float32)
        self.log_scales = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self.phases = rng.random(shape, np.float32)

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's feature and weight level. Requires at least one feature and no zero weights."""
        features, log_weights = (
            features.view(np.uint64),
            np.log(weights).astype(np.float32)[:, None],
        )
        columns = np.arange(self.steps.shape[1])
        min_cost = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            step, log_scale, phase = (
                table.take(
                    (features[batch] >> i * _TABLE_BITS).view(np.int64) % len(table),
                    axis=0,
                )
                for i, table in enumerate((self.steps, self.log_scales, self.phases))
            )
            level = np.floor(log_weights[batch] / step + phase)
            cost = log_scale - step * (level - phase + 1)
            best = cost.argmin(axis=0)
            sample = mix64(
                features[batch][best]
                + level[best, columns].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
            )
            signature = np.where(cost[best, columns] < min_cost, sample, signature)
            min_cost = np.minimum(cost[best, columns], min_cost)
        return signature

    def band_keys(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        signature = self.samples(features, weights)
        positional_hashes = mix64(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        return positional_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)
