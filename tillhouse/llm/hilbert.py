"""Shifted Hilbert curves over random projections of vectors (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_AXES = 12
AXIS_BITS = 5
# Each curve's grid is shifted by up to this fraction of an axis, so that no cell boundary is shared by all curves.
MAX_SHIFT = 0.125


@dataclass(frozen=True, eq=False)
class HilbertCurves:
    """`NUM_AXES` projections and shifts per curve. Projections have zero mean and unit variance on the fit sample."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Fit `num_curves` curves to the distribution of the sample."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        rotations = [
            np.linalg.qr(rng.normal(size=(max(dim, NUM_AXES), NUM_AXES)))[0][:dim]
            for _ in range(num_curves)
        ]
        projections = np.hstack(rotations)
        mean = sample.mean(axis=0)
        std = np.maximum(((sample - mean) @ projections).std(axis=0), 1e-9)
        return cls(
            mean, projections / std, rng.uniform(0, MAX_SHIFT, num_curves * NUM_AXES)
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert key on each curve. An approximate normal CDF spreads points evenly over cells."""
        quantiles = (1 + np.tanh(0.85 * (points - self.centre) @ self.projections)) / 2
        cells = ((quantiles + self.shifts) / (1 + MAX_SHIFT) * 2**AXIS_BITS).astype(
            np.uint8
        )
        return hilbert_keys(cells.reshape(-1, NUM_AXES), AXIS_BITS).reshape(
            len(points), -1
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = np.array(cells.T, np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8(2**bit - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
