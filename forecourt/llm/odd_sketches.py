"""MinHash signatures, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of their
sketches, so its popcount estimates the symmetric difference and is most accurate for highly similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import mix64, slice_by_size

_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class Sketcher:
    """Computes MinHash signatures, LSH band keys and odd sketches.

    With the defaults, a pair with similarity 0.75 has a 1 in 50,000 chance of sharing no band.
    """

    bands: int = 40
    rows: int = 5
    bits: int = 1024
    tolerated_deviations: float = 4.5

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, with each sample salted by its position. Sets must be non-empty."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        min_hashes = np.empty((self.samples, len(offsets) - 1), np.uint32)
        for chunk in slice_by_size(np.diff(offsets), _CACHED_SHINGLES):
            values = (
                shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
                | 1
            )
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            # The values are already hashed, so an odd multiplier is a good enough permutation.
            for row, multiplier in zip(
                min_hashes, seeds.astype(np.uint32) | 1, strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, permuted), starts, out=row[chunk]
                )
        return mix64(min_hashes.T + seeds)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        return samples.reshape(-1, self.bands, self.rows).sum(axis=2).astype(np.int64)

    def fold(self, samples: np.ndarray) -> np.ndarray:
        """Return the odd sketch of each signature, packed into bytes."""
        bit_indices = (samples % self.bits).astype(np.int64) + self.bits * np.arange(
            len(samples)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(samples) * self.bits) & 1
        )
        return np.packbits(parity).reshape(len(samples), self.bits // 8)

    def similarity(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``sketch`` and each sketch in ``others``."""
        odd_fraction = np.bitwise_count(others ^ sketch).sum(axis=1) / self.bits
        return 1 + self.bits / (4 * self.samples) * np.log(
            np.maximum(1 - 2 * odd_fraction, 1e-9)
        )

    def least_estimate(self, similarity: float) -> float:
        """Return the lowest estimate consistent with a true ``similarity``, allowing for estimation error."""
        load_factor = 2 * self.samples * (1 - similarity) / self.bits
        sampling_variance = similarity * (1 - similarity) / self.samples
        sketch_variance = (
            self.bits
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        return similarity - self.tolerated_deviations * math.sqrt(
            sampling_variance + sketch_variance
        )
