"""Similarity sketches over word shingles: MinHash signatures, LSH band keys and odd sketches."""

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` element-wise into the 64-bit hash state."""
    state = (state ^ values) * _ODD_MULTIPLIER
    return state ^ (state >> np.uint64(29))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingle sets (n-grams of `words` words) have a Jaccard
    similarity of at least `percent`. With the defaults, the LSH false negative rate is 1 in 400,000
    for a pair exactly at the threshold, and 1 in 200 million at 80% similarity. The sketch filter
    adds at most `sketch_miss_rate` to that rate.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 5
    sketch_bits: int = 512
    sketch_miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_samples) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("counts must be positive, and percent between 1 and 100")
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")

    @property
    def sample_count(self) -> int:
        return self.bands * self.band_samples

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of `text`.

        A text shorter than the shingle size yields a single shingle. Words are split on ASCII
        whitespace, and only ASCII letters are lowercased.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_size = max(1, min(self.words, len(words)))
        shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingles = _mix_hash(shingles, word_hashes[offset : offset + len(shingles)])
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using `sample_count` permutations of the 32-bit integers."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full(self.sample_count, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per LSH band for each row of `signatures`."""
        by_band = signatures.reshape(len(signatures), self.bands, self.band_samples)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for offset in range(self.band_samples):
            keys = _mix_hash(keys, by_band[:, :, offset])
        return keys.view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's odd sketch, a bitmap in which every MinHash value flips one bit.

        Values that two texts share cancel in the XOR of their sketches, so its population count
        estimates how many differ (Mitzenmacher, Pagh and Pham 2014).
        """
        position_salts = np.arange(self.sample_count, dtype=np.uint64) << np.uint64(32)
        bit_indices = (_mix_hash(position_salts, signatures) >> np.uint64(40)).astype(
            np.int32
        ) % self.sketch_bits
        parity = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        np.bitwise_xor.at(parity, (np.arange(len(signatures))[:, None], bit_indices), 1)
        return np.packbits(parity, axis=1).view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity from two arrays of odd sketches."""
        return self._estimates[
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
        ]

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity that passes the sketch filter.

        A pair at the threshold falls below it with probability at most `sketch_miss_rate`. The
        number of differing MinHash values is binomial, and each of them flips two random bits.
        """
        num_samples = self.sample_count
        num_bits = self.sketch_bits
        fill_ratio = np.arange(num_bits + 1) / num_bits
        conditional_pmf = np.eye(1, num_bits + 1)[0]
        popcount_pmf = np.zeros(num_bits + 1)
        for mismatches in range(num_samples + 1):
            weight = (100 - self.percent) ** mismatches * self.percent ** (
                num_samples - mismatches
            )
            popcount_pmf += (
                comb(num_samples, mismatches)
                * weight
                / 100**num_samples
                * conditional_pmf
            )
            for _ in range(2):
                conditional_pmf = np.roll(conditional_pmf * fill_ratio, -1) + np.roll(
                    conditional_pmf * (1 - fill_ratio), 1
                )
        tail_probs = np.cumsum(popcount_pmf[::-1])[::-1]
        return self._estimates[np.flatnonzero(tail_probs > self.sketch_miss_rate)[-1]]

    @cached_property
    def _estimates(self) -> np.ndarray:
        """Lookup table from population count to estimated Jaccard similarity."""
        parity_bias = np.maximum(
            1 - 2 * np.arange(self.sketch_bits + 1) / self.sketch_bits, 1e-300
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.sample_count) * np.log(parity_bias), 0
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.sample_count)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )
