"""Set similarity join within a single tile, using set-relation skipping (Wang et al., 2017).

Each set is represented by its size and the tokens it may share with other sets, in global token
order. Tokens unique to a set sort first in that order and only offset the positions.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import concat_ranges, run_bounds


def similar_sets(
    sizes: np.ndarray,
    tokens: np.ndarray,
    bounds: np.ndarray,
    owned_positions: Sequence[np.ndarray],
    sides: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set indices with their earlier similar sets. ``sizes`` must be sorted ascending.

    A pair is emitted only if its sets differ in every column of ``sides`` and its first common
    token is at one of the later set's ``owned_positions``, so exactly one tile handles each pair.
    """
    _, codes = np.unique(tokens, return_inverse=True)
    set_ids = np.repeat(np.arange(len(sizes)), np.diff(bounds))
    index = _PrefixIndex(sizes, codes, set_ids, bounds, threshold)
    overlap_cache = _OverlapCache(codes, set_ids, len(sizes))
    for probe in range(1, len(sizes)):
        probe_codes = codes[bounds[probe] : bounds[probe + 1]]
        is_owned = np.zeros(len(probe_codes) + 1, bool)
        is_owned[owned_positions[probe]] = True
        first_common = index.first_common(
            probe_codes, sizes[probe], owned_positions[probe].max() + 1
        )[:probe]
        is_opposite_side = (sides[:probe] != sides[probe]).all(axis=1)
        candidates = np.flatnonzero(is_owned[first_common] & is_opposite_side)
        if len(candidates):
            required_overlap = _min_overlap(sizes[probe] + sizes[candidates], threshold)
            yield probe, candidates[
                overlap_cache.overlaps_with(probe_codes)[candidates] >= required_overlap
            ]


class _PrefixIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(
        self,
        sizes: np.ndarray,
        codes: np.ndarray,
        set_ids: np.ndarray,
        bounds: np.ndarray,
        threshold: Fraction,
    ):
        entry_sizes = sizes[set_ids]
        suffix_lengths = bounds[set_ids + 1] - np.arange(len(codes))
        prefix_entries = np.flatnonzero(
            suffix_lengths >= _min_overlap(2 * entry_sizes, threshold)
        )
        block_keys = codes[prefix_entries] << 32 | entry_sizes[prefix_entries]
        positions = (entry_sizes - suffix_lengths)[prefix_entries]
        order = np.lexsort((positions, block_keys))

        self._starts = run_bounds(block_keys[order])
        unique_keys = block_keys[order[self._starts[:-1]]]
        block_ids = np.repeat(np.arange(len(unique_keys)), np.diff(self._starts))
        self._block_sizes = unique_keys & 0xFFFFFFFF
        self._first_block = np.searchsorted(
            unique_keys >> 32, np.arange(codes.max() + 2)
        )
        self._places = (block_ids << 32) + positions[order]
        self._holders = set_ids[prefix_entries[order]]
        self._set_count = len(sizes)
        self._threshold = threshold

    def first_common(
        self, probe_codes: np.ndarray, probe_size: int, prefix_len: int
    ) -> np.ndarray:
        """Return each set's first match index in the prefix, or ``len(probe_codes)`` if pruned."""
        first_blocks = self._first_block[probe_codes[:prefix_len]]
        block_counts = self._first_block[probe_codes[:prefix_len] + 1] - first_blocks
        blocks = concat_ranges(first_blocks, block_counts)
        positions = np.repeat(np.arange(prefix_len), block_counts)
        sizes = self._block_sizes[blocks]
        required_overlap = _min_overlap(probe_size + sizes, self._threshold)
        # Positional filter: stop scanning a block once too few tokens remain to reach the overlap.
        ends = np.searchsorted(
            self._places, (blocks << 32) + sizes - required_overlap, side="right"
        )
        should_scan = (sizes <= probe_size) & (
            len(probe_codes) - positions >= required_overlap
        )
        scan_counts = np.where(should_scan, ends - self._starts[blocks], 0)

        first_match = np.full(self._set_count, len(probe_codes))
        np.minimum.at(
            first_match,
            self._holders[concat_ranges(self._starts[blocks], scan_counts)],
            np.repeat(positions, scan_counts),
        )
        return first_match


class _OverlapCache:
    """Compute a set's overlap with all sets, incrementally from the previous set when cheaper."""

    def __init__(self, codes: np.ndarray, set_ids: np.ndarray, set_count: int):
        order = np.argsort(codes)
        self._holders = set_ids[order]
        self._bounds = run_bounds(codes[order])
        self._previous = codes[:0]
        self._overlaps = np.zeros(set_count, np.int64)

    def overlaps_with(self, probe_codes: np.ndarray) -> np.ndarray:
        added = np.setdiff1d(probe_codes, self._previous, assume_unique=True)
        removed = np.setdiff1d(self._previous, probe_codes, assume_unique=True)
        if len(added) + len(removed) < len(probe_codes):
            self._overlaps += self._count_holders(added) - self._count_holders(removed)
        else:
            self._overlaps = self._count_holders(probe_codes)
        self._previous = probe_codes
        return self._overlaps

    def _count_holders(self, codes: np.ndarray) -> np.ndarray:
        entries = concat_ranges(
            self._bounds[codes], self._bounds[codes + 1] - self._bounds[codes]
        )
        return np.bincount(self._holders[entries], minlength=len(self._overlaps))


def _min_overlap(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of this total size to meet the Jaccard threshold."""
    return -(
        -size_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )
