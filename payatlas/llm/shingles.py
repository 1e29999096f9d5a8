"""Word shingles, MinHash signatures, LSH banding and near-duplicate verification."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose `words`-word shingle sets have a Jaccard similarity of at least `percent`%.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `words` words
    forms one shingle. Shingles are stored as 64-bit hashes. The LSH bands and signature filter are
    derived from `hashes` so that each has a false negative rate of at most `miss` at the threshold.
    """

    words: int = 5
    percent: int = 80
    hashes: int = 128
    miss: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or self.hashes < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Words and hashes must be positive, and percent from 1 to 100."
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per band that keep the false negative rate within `miss`."""
        widths = range(1, self.hashes + 1)
        p = self.percent / 100
        false_negative_rates = {
            rows: (1 - p**rows) ** (self.hashes // rows) for rows in widths
        }
        return max(
            (rows for rows in widths if false_negative_rates[rows] <= self.miss),
            default=1,
        )

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands. Each text hashes to one bucket per band."""
        return self.hashes // self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """The number of matching MinHash values a pair needs to qualify for exact comparison."""
        p, n = self.percent / 100, self.hashes
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss for probability in binomial_cdf)

    @cached_property
    def _family(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The odd multipliers and offsets of the multiply-add hashes, plus band hash coefficients."""
        rng = np.random.default_rng(0)
        multipliers, offsets = rng.integers(
            2**32, size=(2, self.hashes, 1), dtype=np.uint32
        )
        return (
            multipliers | 1,
            offsets,
            rng.integers(2**64, size=self.band_rows, dtype=np.uint64),
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = word_hashes
        for shift in range(1, min(self.words, len(words))):
            prefix_hashes = shingles[:-1] * _HASH_MULTIPLIER
            shingles = (prefix_hashes ^ (prefix_hashes >> 32)) + word_hashes[shift:]
        shingles = np.sort(shingles.view(np.int64))
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        return shingles[is_first]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        multipliers, offsets, _ = self._family
        keys = shingles.astype(np.uint32)
        batch_minima = []
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashed = multipliers * keys[start : start + _SHINGLES_PER_BATCH]
            hashed += offsets
            batch_minima.append(hashed.min(axis=1))
        return np.min(batch_minima, axis=0)

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, digest and LSH buckets. `bucket % bands` is the band index."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        band_hashes = (
            self._banded(self.signature(shingles)).astype(np.uint64) @ self._family[2]
        )
        buckets = (band_hashes >> 2).view(
            np.int64
        ) // self.bands * self.bands + np.arange(self.bands)
        return len(shingles), xxh3_128_digest(shingles), buckets

    def evidence(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the signature and full shingle set needed to verify a text's candidate pairs."""
        shingles = self.shingles(text)
        return self.signature(shingles).tobytes(), shingles

    def first_shared_band(self, match_mask: np.ndarray) -> np.ndarray:
        """Return the first fully matching band per row of a signature equality mask, or -1 if none."""
        band_matches = self._banded(match_mask).all(axis=-1)
        return np.where(band_matches.any(axis=-1), band_matches.argmax(axis=-1), -1)

    def confirm(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Flag the `candidates` whose exact Jaccard similarity to `shingles` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )

    def _banded(self, values: np.ndarray) -> np.ndarray:
        truncated = values[..., : self.bands * self.band_rows]
        return truncated.reshape(*values.shape[:-1], self.bands, self.band_rows)
