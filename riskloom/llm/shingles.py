"""Word shingling for batches of texts: MinHash signatures, Bayesian pair pruning and exact Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import (
    MIX_MULTIPLIERS,
    Words,
    distinct,
    group_start_mask,
    mix,
    sizes_to_offsets,
    ranges,
    text_slices,
)

HASHES_PER_STEP = 32
BATCH_BYTES = 1 << 18
PAIRS_PER_BATCH = 1 << 16
SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, including duplicates. Hashes for text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Hash every run of ``size`` consecutive lowercased words. A shorter, non-empty text yields one shingle."""
        hashes = [np.empty(0, np.uint64)]
        counts = [np.empty(0, np.int64)]
        for rows in text_slices(texts, BATCH_BYTES):
            words = Words.of(pc.utf8_lower(texts[rows]))
            shingles_per_text = np.maximum(
                words.counts() - size + 1, np.minimum(words.counts(), 1)
            )
            starts = ranges(words.offsets[:-1], shingles_per_text)
            padded = np.append(words.hashes(), np.zeros(size, np.uint64))
            remaining_words = words.remaining()[starts]
            shingle_hashes = np.zeros(len(starts), np.uint64)
            for i in range(size):
                shingle_hashes = shingle_hashes * MIX_MULTIPLIERS[0] + padded[i:][
                    starts
                ] * (i < remaining_words)
            hashes.append(mix(shingle_hashes))
            counts.append(shingles_per_text)
        return cls(np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts)))

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit checksums per text, equal for identical shingles. Every text must have a shingle."""
        return [
            np.add.reduceat(hashes, self.offsets[:-1]).view(np.int64)
            for hashes in (self.hashes, mix(self.hashes))
        ]

    def minhashes(self, num_hashes: int) -> np.ndarray:
        """Return a MinHash signature of ``num_hashes`` values per text. Every text must have a shingle."""
        values = self.hashes.astype(np.uint32) | np.uint32(1)
        multipliers = mix(np.arange(num_hashes, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        minima = np.empty((num_hashes, len(self.offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted),
                self.offsets[:-1],
                out=row,
            )
        return np.ascontiguousarray(minima.T)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of texts. Pairs must be sorted by ``left``."""
        num_shingles = len(self.hashes)
        ids = distinct(self.hashes)[1]
        id_boundaries = np.arange(len(self.offsets)) * num_shingles
        ids += np.repeat(id_boundaries[:-1], np.diff(self.offsets))
        ids.sort()
        ids = ids.compress(group_start_mask(ids))
        offsets = ids.searchsorted(id_boundaries)
        ids %= num_shingles
        sizes = np.diff(offsets)
        in_left = np.zeros(num_shingles, bool)
        intersections = np.empty(len(left), np.int64)

        batch_starts = np.flatnonzero(
            group_start_mask(left, np.cumsum(sizes[right]) // SHINGLES_PER_BATCH)
        )
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(left)]):
            left_shingles = ids[offsets[left[start]] : offsets[left[start] + 1]]
            right_rows = right[start:stop]
            in_left[left_shingles] = True
            matches = in_left[ids[ranges(offsets[right_rows], sizes[right_rows])]]
            intersections[start:stop] = np.add.reduceat(
                matches, sizes_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
            )
            in_left[left_shingles] = False
        return intersections / (sizes[left] + sizes[right] - intersections)


def band_keys(minhashes: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Different bands get different keys."""
    bands = minhashes.reshape(len(minhashes), -1, rows_per_band)
    keys = mix(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix(keys + bands[:, :, row])
    return keys.view(np.int64)


def posterior_tail_probability(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability, under a uniform prior, that the similarity is at least ``threshold``.

    The posterior is Beta(matches + 1, compared - matches + 1), whose upper tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(threshold)
            + (trials - k) * math.log1p(-threshold)
        )
        for k in range(matches + 1)
    )


def matches_needed(threshold: float, num_hashes: int, tolerance: float) -> list[int]:
    """Return, for each comparison step, the minimum match count that keeps the posterior at or above ``tolerance``."""
    min_matches, matches = [], 0
    for compared in range(HASHES_PER_STEP, num_hashes + 1, HASHES_PER_STEP):
        while matches < compared and (
            threshold == 1
            or posterior_tail_probability(threshold, matches, compared) < tolerance
        ):
            matches += 1
        min_matches.append(matches)
    return min_matches


def prune_candidate_pairs(
    minhashes: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Compare signatures incrementally and return the indices of pairs that reach ``min_matches`` at every step."""
    retained = [np.empty(0, np.int64)]
    for batch_start in range(0, len(left), PAIRS_PER_BATCH):
        active = np.arange(batch_start, min(batch_start + PAIRS_PER_BATCH, len(left)))
        matches = np.zeros(len(active), np.int64)
        for step, required in enumerate(min_matches):
            values = minhashes[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
            matches += np.count_nonzero(
                values[left[active]] == values[right[active]], axis=1
            )
            active = active[matches >= required]
            matches = matches[matches >= required]
        retained.append(active)
    return np.concatenate(retained)
