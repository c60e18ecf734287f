"""Build shingle sets and compute their MinHash signatures using one-permutation hashing.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum value.
An empty bin copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017), so the probability that two signatures
collide in a bin equals the Jaccard similarity, even for very short texts.
"""

from collections.abc import Sequence

import numpy as np

from firmatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    mix64,
)
from firmatlas.llm.words import NON_SPACE_TABLE, WordBatch, shingle_hashes


class ShingleSets:
    """The distinct shingles of each text in a batch, as sorted 64-bit hashes. Words are split on whitespace."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int):
        hashes, counts = shingle_hashes(
            WordBatch(texts, NON_SPACE_TABLE), shingle_words
        )
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_indices = sizes_to_segment_ids(counts)
        is_distinct = _differs_from_previous(hashes) | _differs_from_previous(
            text_indices
        )
        self.hashes = hashes[is_distinct]
        self.owners = text_indices[is_distinct]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return np.split(self.hashes, self.bounds[1:-1])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sets."""
    return len(np.intersect1d(left, right, assume_unique=True))


class OnePermutationHasher:
    """Computes MinHash signatures of ``bands * rows_per_band`` bins and one LSH bucket per band."""

    def __init__(self, bands: int, rows_per_band: int):
        self._bands = bands
        self._bins = bands * rows_per_band
        random_keys = mix64(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        # Column ``i`` is the probe sequence for bin ``i``.
        self._probes = np.argsort(
            random_keys.reshape(self._bins, self._bins), axis=0
        ).astype(np.int16)

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set. An empty set has an all-zero signature."""
        bins = ((shingle_sets.hashes >> 32) * np.uint64(self._bins) >> 32).astype(
            np.int64
        )
        flat_indices = shingle_sets.owners * self._bins + bins
        is_bin_min = _differs_from_previous(flat_indices)
        values = np.zeros((len(shingle_sets.sizes), self._bins), np.uint64)
        is_filled = np.zeros(values.shape, bool)
        values.ravel()[flat_indices[is_bin_min]] = shingle_sets.hashes[is_bin_min]
        is_filled.ravel()[flat_indices[is_bin_min]] = True

        rows, empty_bins = np.nonzero(~is_filled & (shingle_sets.sizes > 0)[:, None])
        for probes in self._probes:
            if not len(rows):
                break
            probed_bins = probes[empty_bins]
            is_hit = is_filled[rows, probed_bins]
            values[rows[is_hit], empty_bins[is_hit]] = values[
                rows[is_hit], probed_bins[is_hit]
            ]
            rows = rows[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return values

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one signed bucket hash per band for each set. Different bands never share a bucket."""
        bin_hashes = mix64(
            self.signatures(shingle_sets)
            + np.arange(self._bins, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return (
            bin_hashes.reshape(len(bin_hashes), self._bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
