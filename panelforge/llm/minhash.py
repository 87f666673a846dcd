"""MinHash signatures, compared batch by batch as in BayesLSH (Satuluri, Parthasarathy, 2012)."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np

from panelforge.llm.arrays import mix64

SIGNATURE_TYPE = np.uint16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme defining the near-duplicate threshold and accepted false negative rate.

    A pair with Jaccard similarity exactly at ``threshold`` shares no band with probability at most
    ``miss_probability``. After every ``batch_size`` hashes, a pair is pruned if its posterior
    probability of reaching the threshold is below that value. More similar pairs are much less
    likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch_size: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or self.n_hashes % self.batch_size
        ):
            raise ValueError(
                "Needed: a word or more, 0 < threshold < 1, and whole batches"
            )
        if self.band_miss_probability(1) > self.miss_probability:
            raise ValueError("Too few hashes for this threshold and miss probability")

    def band_miss_probability(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (self.n_hashes // band_size)

    @property
    def band_size(self) -> int:
        """The largest (most selective) number of hashes per band within ``miss_probability``."""
        sizes = range(1, self.n_hashes + 1)
        return max(
            n for n in sizes if self.band_miss_probability(n) <= self.miss_probability
        )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_size

    def chance_of_link(self, n_compared: int, n_matches: int) -> float:
        """Return the posterior probability that the similarity reaches the threshold.

        With a uniform prior, this is the upper tail of a beta distribution, computed as the
        equivalent binomial lower tail.
        """
        trials = n_compared + 1
        successes = np.arange(n_matches + 1)
        log_binom = np.cumsum(
            np.log(np.append(1, (trials - successes[:-1]) / successes[1:]))
        )
        failures = trials - successes
        log_probs = successes * np.log(self.threshold) + failures * np.log1p(
            -self.threshold
        )
        return float(np.exp(log_binom + log_probs).sum())

    def pruning_bounds(self) -> list[int]:
        """Return the minimum number of matching hashes a candidate pair needs after each batch."""
        return [
            bisect_left(
                range(n), self.miss_probability, key=partial(self.chance_of_link, n)
            )
            for n in range(self.batch_size, self.n_hashes + 1, self.batch_size)
        ]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature per set: the low bits of its minimum under each permutation."""
        seeds = np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(is_nonempty), self.n_hashes), SIGNATURE_TYPE)
        signatures[is_nonempty] = np.transpose(minima)
        return signatures

    def survivors(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        bounds: list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass pruning, skipping later hashes of pruned pairs."""
        n_matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(np.hsplit(signatures, len(bounds)), bounds):
            n_matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            keep = n_matches >= min_matches
            left = left[keep]
            right = right[keep]
            n_matches = n_matches[keep]
        return left, right

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = (left == right)[:, : self.n_bands * self.band_size]
        return (
            matches.reshape(-1, self.n_bands, self.band_size).all(axis=2).argmax(axis=1)
        )

    def are_linked(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Test each pair for Jaccard similarity >= threshold, using integers so ties are exact."""
        sizes = np.array(
            list(map(_intersection_union_sizes, left, right)), np.int64
        ).reshape(-1, 2)
        n_shared, n_union = sizes.T
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (n_shared > 0) & (
            n_shared * ratio.denominator >= n_union * ratio.numerator
        )


def _intersection_union_sizes(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    combined = np.concatenate((left, right))
    combined.sort()
    n_shared = np.count_nonzero(combined[1:] == combined[:-1])
    return n_shared, len(combined) - n_shared
