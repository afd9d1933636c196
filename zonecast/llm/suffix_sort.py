"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007), for use inside a task.

For any two positions, some shift smaller than ``PERIOD`` maps both to sampled positions. Once the
sampled suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered by
a single rank comparison, regardless of their common prefix length. Each bucket can therefore be
sorted independently, with only the text, the sample ranks and one bucket in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np

from zonecast.llm.arrays import sliding_uint64_view

PERIOD = 16
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 8)
BUCKET_SUFFIXES = 100_000

_SHIFT = np.array(
    [
        min(
            s
            for s in range(PERIOD)
            if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(DIFFERENCE_COVER)
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
).reshape(PERIOD, PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts arbitrary subsets of a text's suffixes."""

    def __init__(self, text: np.ndarray):
        self._words = sliding_uint64_view(text, padding=2 * PERIOD)
        period_starts = np.arange(0, len(text), PERIOD)
        sample = (period_starts[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(text)]
        self._size = len(text)
        self._ranks = np.zeros(len(sample), np.int32)
        order = self._by_first_period(sample)
        self._record_ranks(order, np.arange(len(sample)))
        # Prefix doubling only needs sample ranks: shifting by whole periods stays in the sample.
        depth = PERIOD
        while len(tied := order.tied):
            order.refine(lambda positions, _: self._rank(positions + depth))
            self._record_ranks(order, tied)
            depth *= 2

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` one bucket at a time.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefixes = self._words[positions].byteswap()
        splitters = np.unique(np.sort(prefixes)[bucket_size::bucket_size])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(np.int32)
        for bucket in range(len(splitters) + 1):
            order = self._by_first_period(positions[bucket_ids == bucket])
            while len(order.tied):
                order.refine(self._side_of_pivot)
            yield order.positions

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffix pairs that share their first ``length`` (at least 8) bytes."""
        matches = np.arange(len(left))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            matches = matches[
                self._words[left[matches] + offset]
                == self._words[right[matches] + offset]
            ]
        return np.bincount(matches, minlength=len(left)) > 0

    def _by_first_period(self, positions: np.ndarray) -> "_Order":
        order = _Order(positions, self._words[positions].byteswap())
        for offset in range(8, PERIOD, 4):
            order.refine(lambda tied, _: self._words[tied + offset].byteswap() >> 32)
        return order

    def _side_of_pivot(
        self, positions: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Return quicksort partition keys, using each tied group's middle suffix as its pivot.

        The key is 0 before the pivot, 1 for the pivot itself and 2 after it.
        """
        sizes = np.bincount(group_ids)
        pivots = positions[np.cumsum(sizes) - (sizes + 1) // 2][group_ids]
        shift = _SHIFT[positions % PERIOD, pivots % PERIOD]
        return np.sign(self._rank(positions + shift) - self._rank(pivots + shift)) + 1

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of sampled positions.

        Ranks decrease past the end of the text so that shorter suffixes sort first.
        """
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return (
            np.where(positions < self._size, ranks, self._size - 1 - positions) + 2**31
        )

    def _record_ranks(self, order: "_Order", indices: np.ndarray) -> None:
        group_starts = np.maximum.accumulate(indices * order.starts_group[indices])
        self._ranks[_sample_index(order.positions[indices])] = group_starts


class _Order:
    """Partially sorted suffix positions and the indices of those that are still tied."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray):
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self.starts_group = np.ones(len(positions) + 1, bool)
        self._sort_tied(keys, "quicksort")

    def refine(self, key_func: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Sort each tied group by the 32-bit keys from ``key_func(positions, group_ids)``."""
        group_ids = np.cumsum(self.starts_group[self.tied]) - 1
        keys = key_func(self.positions[self.tied], group_ids).astype(
            np.int64, copy=False
        )
        self._sort_tied(group_ids << 32 | keys, "stable")

    def _sort_tied(self, keys: np.ndarray, kind: str) -> None:
        tied = self.tied
        order = np.argsort(keys, kind=kind)
        self.positions[tied], keys = self.positions[tied[order]], keys[order]
        self.starts_group[tied[1:]] = keys[1:] != keys[:-1]
        self.tied = tied[~(self.starts_group[tied] & self.starts_group[tied + 1])]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & PERIOD - 1]
    )
