"""Per-batch kernels for the Jaccard similarity join: shingle sets, signatures and exact similarities."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from smearlab.llm.tokens import (
    NON_WHITESPACE_BYTE_CLASSES,
    hash_tokens,
    splitmix64,
    segment_positions,
    run_starts,
)

# Maximum set size in each size band.
BAND_UPPER_BOUNDS = np.unique(np.ceil(1.6 ** np.arange(48))).astype(np.int64)
CELLS_PER_PARTITION = 3
# Use more partitions than the recall guarantee requires, so that a set can skip its sparsest signatures.
PARTITION_HEADROOM_FACTOR = 1.15
COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text, stored as one flat array plus the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles. A shorter text with at least one word yields a single shingle."""
        token_hashes, token_counts = hash_tokens(texts, NON_WHITESPACE_BYTE_CLASSES)
        # Zero padding after each text keeps shingles from spanning texts and fills out short texts.
        padded = np.zeros(len(token_hashes) + width * (len(texts) + 1), np.uint64)
        pad_offsets = width * np.arange(len(texts))
        padded[np.arange(len(token_hashes)) + np.repeat(pad_offsets, token_counts)] = (
            token_hashes
        )
        rolling_hashes = padded[:-width]
        for step in range(1, width):
            rolling_hashes = (
                rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[step : step - width]
            )
        counts = np.maximum(token_counts - width + 1, token_counts > 0)
        hashes = splitmix64(
            rolling_hashes[
                np.repeat(np.cumsum(token_counts) - token_counts + pad_offsets, counts)
                + segment_positions(counts)
            ]
        )
        for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
            hashes[start:end].sort()
        set_ids = np.repeat(np.arange(len(texts)), counts)
        is_distinct = run_starts(hashes, set_ids)
        return cls(
            hashes[is_distinct], np.bincount(set_ids[is_distinct], minlength=len(texts))
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Identical sets have identical checksums."""
        checksums = np.zeros((2, len(self.sizes)), np.uint64)
        set_ids = self.owners()
        np.add.at(checksums[0], set_ids, self.hashes)
        np.add.at(checksums[1], set_ids, splitmix64(self.hashes))
        return checksums.view(np.int64)

    def signatures(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened PartEnum signatures and the count per set. Pairs that meet the threshold share a signature.

        Two sets are compared in the size band of the smaller one, where they differ in at most k shingles. Each band
        splits the shingle domain into more than k/2 partitions, and each partition into cells. A signature hashes a
        set's shingles in a subset of a partition's cells, and all leave-one-out subsets are enumerated. Changing every
        signature of a partition takes two differences, so at least one signature still matches.

        Nearly empty signatures would collide for unrelated sets, so a prefix filter is applied: signatures are ranked
        by descending shingle count, and a set emits the shortest prefix that k differences cannot change entirely.
        For two similar sets, the prefix that ends first contains an unchanged signature, and the other set emits it
        too because it gives it the same rank.
        """
        numerator, denominator = threshold.as_integer_ratio()
        own_band = np.searchsorted(BAND_UPPER_BOUNDS, self.sizes)
        min_band = np.searchsorted(
            BAND_UPPER_BOUNDS, -(-self.sizes * numerator // denominator)
        )
        band_counts = (own_band - min_band + 1) * (self.sizes > 0)

        # From here on, arrays have one element per (set, band) pair.
        set_ids = np.repeat(np.arange(len(self.sizes)), band_counts)
        band = min_band[set_ids] + segment_positions(band_counts)
        size = self.sizes[set_ids]
        max_candidate_size = np.where(
            band == own_band[set_ids],
            size * denominator // numerator,
            BAND_UPPER_BOUNDS[band],
        )
        max_differences = (
            (size + max_candidate_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        num_partitions = (
            BAND_UPPER_BOUNDS[band]
            * (denominator - numerator)
            // numerator
            * PARTITION_HEADROOM_FACTOR
            / 2
        ).astype(np.int64) + 1
        num_cells = num_partitions * CELLS_PER_PARTITION

        hashes = self.hashes[
            np.repeat((np.cumsum(self.sizes) - self.sizes)[set_ids], size)
            + segment_positions(size)
        ]
        cell_ids = (hashes >> 33).view(np.int64) * np.repeat(num_cells, size) >> 31
        cell_ids += np.repeat(np.cumsum(num_cells) - num_cells, size)
        cell_sums = np.zeros(num_cells.sum(), np.uint64)
        np.add.at(cell_sums, cell_ids, hashes)
        cell_positions = segment_positions(num_cells)
        signatures = splitmix64(
            _leave_one_out_sums(cell_sums)
            + splitmix64(
                (np.repeat(band + 1, num_cells) << 32 | cell_positions).view(np.uint64)
            )
        )

        # Changing some signatures of a partition takes one difference and changing all takes two, so the number of
        # differences required increases by one at the partition's first rank and again at its last.
        set_band_ids = np.repeat(np.arange(len(set_ids)), num_cells)
        shingle_counts = np.minimum(
            _leave_one_out_sums(np.bincount(cell_ids, minlength=len(cell_sums))), 255
        )
        rank = set_band_ids << 40 | shingle_counts << 32 | cell_positions
        ranks_by_cell = [
            rank[offset::CELLS_PER_PARTITION] for offset in range(CELLS_PER_PARTITION)
        ]
        cutoff_ranks = np.sort(
            np.concatenate(
                [np.maximum.reduce(ranks_by_cell), np.minimum.reduce(ranks_by_cell)]
            )
        )
        in_prefix = (
            rank
            >= cutoff_ranks[2 * np.cumsum(num_partitions) - max_differences - 1][
                set_band_ids
            ]
        )
        return signatures[in_prefix].view(np.int64), np.bincount(
            set_ids[set_band_ids[in_prefix]], minlength=len(self.sizes)
        )

    def similarities(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate set indices and their Jaccard similarity matrix, with 0 below the threshold."""
        numerator, denominator = threshold.as_integer_ratio()
        set_ids = self.owners()
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        is_candidate = (
            denominator * np.bincount(set_ids[is_shared], minlength=len(self.sizes))
            >= numerator * self.sizes
        )
        is_shared &= is_candidate[set_ids]
        candidates, rows = np.unique(set_ids[is_shared], return_inverse=True)
        shared_shingles, columns = np.unique(
            shingle_ids[is_shared], return_inverse=True
        )

        overlaps = np.zeros((len(candidates), len(candidates)), np.int64)
        for start in range(0, len(shared_shingles), COLUMNS_PER_PRODUCT):
            in_block = (start <= columns) & (columns < start + COLUMNS_PER_PRODUCT)
            incidence = np.zeros(
                (
                    len(candidates),
                    min(COLUMNS_PER_PRODUCT, len(shared_shingles) - start),
                ),
                np.float32,
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        unions = np.add.outer(self.sizes[candidates], self.sizes[candidates]) - overlaps
        return candidates, np.where(
            denominator * overlaps >= numerator * unions, overlaps / unions, 0.0
        )


def _leave_one_out_sums(cell_values: np.ndarray) -> np.ndarray:
    """Return, for each cell, the sum of the other cells in its partition."""
    totals = sum(
        cell_values[offset::CELLS_PER_PARTITION]
        for offset in range(CELLS_PER_PARTITION)
    )
    return np.repeat(totals, CELLS_PER_PARTITION) - cell_values
