"""Word shingle sets, prefix filtering under several global orders, and set overlap computation."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import (
    Words,
    run_start_mask,
    combine_hashes,
    argsort_groups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

FREQUENCY_CELLS = 1 << 20
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, as flat arrays of 64-bit hashes (``names``) and byte lengths (``widths``)."""

    names: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build a shingle set for each text after lower-casing ASCII letters.

        A text with fewer than ``n_words`` words yields one shingle, and a text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        shingle_counts = np.where(
            words.counts > 0, np.maximum(words.counts - n_words + 1, 1), 0
        )
        # Pad each text with empty words so that a short text still forms one complete shingle.
        text_starts = words.offsets[:-1] + np.arange(len(texts)) * n_words
        padded_hashes = np.zeros(len(words.codes) + len(texts) * n_words, np.uint64)
        padded_lengths = np.zeros(len(padded_hashes), np.int32)
        word_positions = concat_ranges(text_starts, words.counts)
        padded_hashes[word_positions] = words.names()
        padded_lengths[word_positions] = pc.binary_length(words.vocabulary).to_numpy()[
            words.codes
        ]

        starts = concat_ranges(text_starts, shingle_counts)
        hashes = padded_hashes[starts]
        lengths = padded_lengths[starts]
        for step in range(1, n_words):
            hashes = combine_hashes(hashes, padded_hashes[starts + step])
            lengths = lengths + padded_lengths[starts + step]
        sorted_sets = cls(
            hashes, lengths, lengths_to_offsets(shingle_counts)
        ).sorted_by(hashes)
        return sorted_sets.where(run_start_mask(sorted_sets.owners, sorted_sets.names))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    @property
    def positions(self) -> np.ndarray:
        return concat_ranges(np.zeros_like(self.sizes), self.sizes)

    def sorted_by(self, keys: np.ndarray) -> "ShingleSets":
        order = np.argsort(keys)
        order = order[argsort_groups(self.owners[order])]
        return ShingleSets(self.names[order], self.widths[order], self.offsets)

    def where(self, mask: np.ndarray) -> "ShingleSets":
        return ShingleSets(
            self.names[mask], self.widths[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def take(self, set_indices: np.ndarray) -> "ShingleSets":
        sizes = self.offsets[set_indices + 1] - self.offsets[set_indices]
        shingle_indices = concat_ranges(self.offsets[set_indices], sizes)
        return ShingleSets(
            self.names[shingle_indices],
            self.widths[shingle_indices],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit fingerprint of each set for the given seed."""
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(combine_hashes(self.names, seed))
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Counts for self-pairs are not valid."""
        set_indices = np.union1d(left, right)
        sets = self.take(set_indices)
        order = np.argsort(sets.names)
        matches_previous = ~run_start_mask(sets.names[order])
        is_shared = matches_previous | np.roll(matches_previous, -1)
        rows = sets.owners[order[is_shared]]
        columns = np.cumsum(~matches_previous[is_shared]) - 1
        n_columns = columns.max(initial=-1) + 1
        left = np.searchsorted(set_indices, left)
        right = np.searchsorted(set_indices, right)
        counts = np.zeros((len(left), len(right)), np.int64)
        for chunk_start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(
                    columns, [chunk_start, chunk_start + _COLUMNS_PER_PRODUCT]
                )
            )
            incidence = np.zeros(
                (len(set_indices), min(_COLUMNS_PER_PRODUCT, n_columns - chunk_start)),
                np.float32,
            )
            incidence[rows[chunk], columns[chunk] - chunk_start] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair of different sets meets the Jaccard threshold, using integer arithmetic."""
        overlap = self.overlaps(left, right)
        sizes = self.sizes
        return threshold.denominator * overlap >= threshold.numerator * (
            sizes[left, None] + sizes[right] - overlap
        )


@dataclass(frozen=True)
class GlobalOrders:
    """Total orders over all shingles for prefix filtering. Similar sets share a prefix shingle under every order.

    All orders put frequent shingles last, using the frequency ``tiers`` of a fixed number of hash buckets. Within a
    tier, order 0 puts long shingles first, since they rarely match by chance, and the other orders are independent
    random permutations. The choice of orders affects the cost of the join, but never its result.
    """

    tiers: np.ndarray
    threshold: Fraction
    count: int

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, threshold: Fraction, n_orders: int
    ) -> "GlobalOrders":
        """Assign log2 frequency tiers relative to the median bucket count, which is only noise in a large corpus."""
        noise_floor = 4 * (np.median(frequencies) + 1)
        return cls(
            np.minimum(np.log2(1 + frequencies / noise_floor), 15).astype(np.uint8),
            threshold,
            n_orders,
        )

    def prefixes(self, sets: ShingleSets, order_index: int) -> ShingleSets:
        tier = self.tiers[sets.names % FREQUENCY_CELLS].astype(np.uint64)
        length_key = (
            (127 - np.minimum(sets.widths, 127)).astype(np.uint64)
            if order_index == 0
            else 0
        )
        sorted_sets = sets.sorted_by(
            tier << 60
            | length_key << 53
            | combine_hashes(sets.names, order_index) >> 11
        )
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        return sorted_sets.where(
            sorted_sets.positions <= np.repeat(sets.sizes - min_overlap, sets.sizes)
        )
