"""Bit-band permutations that give near-duplicate fingerprints a common prefix (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Cost model: searching this many fingerprints with the same prefix costs as much as sorting one more permuted copy.
FALSE_CANDIDATES_PER_COPY = 64


@dataclass(frozen=True)
class Bands:
    """A split of a fingerprint into `distance + leading` equal bands, starting at the most significant bit.

    Remainder bits are not permuted. Two fingerprints within Hamming distance `distance` share at least `leading`
    bands, and one of the permutations in `orders` starts with those bands.
    """

    distance: int
    leading: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < self.distance + self.leading <= FINGERPRINT_BITS:
            raise ValueError(
                f"the distance must be between 0 and {FINGERPRINT_BITS - 1}, and leave a bit for each leading band"
            )

    @classmethod
    def cheapest(cls, distance: int, num_fingerprints: int) -> Bands:
        """Return the band layout with the lowest estimated cost.

        Longer prefixes need more permutations, but limit false candidates as the corpus grows.
        """

        def estimate_cost(bands: Bands) -> float:
            num_permutations = math.comb(distance + bands.leading, distance)
            return num_permutations * (
                FALSE_CANDIDATES_PER_COPY + num_fingerprints / 2**bands.lead_bits
            )

        multi_band_layouts = (
            cls(distance, leading)
            for leading in range(2, FINGERPRINT_BITS - distance + 1)
        )
        return min([cls(distance, 1), *multi_band_layouts], key=estimate_cost)

    @property
    def width(self) -> int:
        """The number of bits per band."""
        return FINGERPRINT_BITS // (self.distance + self.leading)

    @property
    def lead_bits(self) -> int:
        """The number of bits in the prefix formed by the leading bands."""
        return self.leading * self.width

    @property
    def orders(self) -> list[list[int]]:
        """The band permutations: each combination of leading bands, followed by the remaining bands."""
        bands = range(self.distance + self.leading)
        return [
            [*prefix, *(band for band in bands if band not in prefix)]
            for prefix in combinations(bands, self.leading)
        ]

    def permuted(self, fingerprint: Column, order: Column) -> Column:
        """Permute the bands of a bigint fingerprint by one of the `orders`."""
        bits = fingerprint.bitwiseAND(self._left_over)
        for position in range(self.distance + self.leading):
            shifted = F.call_function(
                "shiftleft", fingerprint, order[position] * self.width
            )
            bits = bits.bitwiseOR(
                F.shiftrightunsigned(
                    shifted.bitwiseAND(-1 << FINGERPRINT_BITS - self.width),
                    position * self.width,
                )
            )
        return bits

    def restored(self, bits: np.ndarray, order: list[int]) -> np.ndarray:
        """Invert `permuted` for an array of unsigned integers."""
        fingerprints = bits & self._left_over
        top_band_mask = 2**FINGERPRINT_BITS - 2 ** (FINGERPRINT_BITS - self.width)
        for position, band in enumerate(order):
            fingerprints |= (
                bits << position * self.width & top_band_mask
            ) >> band * self.width
        return fingerprints

    @property
    def _left_over(self) -> int:
        return 2 ** (FINGERPRINT_BITS % (self.distance + self.leading)) - 1
