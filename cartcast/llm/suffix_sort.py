"""Blockwise suffix sorting using a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that, for any two positions, some small common shift
maps both into the set. Once the covered positions are ranked, two suffixes that match for one
period can be compared with a single lookup, regardless of the length of their common prefix.
"""

import math
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartcast.llm.batches import changes, sliding_uint64

_PERIOD = 64


def difference_cover(period: int) -> np.ndarray:
    """Build a difference cover of about sqrt(1.5 * period) residues from a Wichmann ruler."""
    r = next(r for r in count() if 24 * r * r + 36 * r + 13 >= period)
    gaps = np.repeat(
        [1, r + 1, 2 * r + 1, 4 * r + 3, 2 * r + 2, 1], [r, 1, r, 2 * r + 1, r + 1, r]
    )
    return np.unique(np.append(0, np.cumsum(gaps)) % period)


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._period = period = min(_PERIOD, (depth + 1) // 2)
        self._data = np.concatenate((data, np.zeros(2 * period, np.uint8)))
        self._leading = sliding_uint64(self._data, ">")

        cover = difference_cover(period)
        is_covered = np.isin(
            np.add.outer(np.arange(period), np.arange(period)) % period, cover
        )
        self._step = (is_covered[:, None, :] & is_covered[None, :, :]).argmax(axis=2)
        self._column = np.searchsorted(cover, np.arange(period))
        # Number of full periods that fit after the largest shift without exceeding `depth`.
        self._periods_ranked = (depth - period + 1) // period
        self._sample_ranks = self._rank_sample(cover, math.ceil(len(data) / period))

    def ranks(self, starts: np.ndarray) -> np.ndarray:
        """Rank each suffix by how many of the given suffixes sort before it. Ties share a rank."""
        pending, is_first = self._sort_strings(starts, self._period)
        ranks = np.empty(len(starts), np.int64)
        ranks[pending] = np.maximum.accumulate(is_first * np.arange(len(starts)))
        pending = pending[~(is_first & np.append(is_first[1:], True))]

        # Three-way quicksort, vectorized across all groups of tied suffixes.
        rng = np.random.default_rng(0)
        while len(pending):
            group_starts = np.flatnonzero(changes(ranks[pending]))
            group_sizes = np.diff(group_starts, append=len(pending))
            pivots = np.repeat(
                pending[group_starts + rng.integers(group_sizes)], group_sizes
            )
            comparison = self._compare(starts[pending], starts[pivots])
            for sign in (-1, 0):
                n_preceding = np.add.reduceat(
                    comparison == sign, group_starts, dtype=np.int64
                )
                ranks[pending] += np.repeat(n_preceding, group_sizes) * (
                    comparison > sign
                )
            pending = pending[comparison != 0]
            pending = pending[np.argsort(ranks[pending])]
        return ranks

    def _strings(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            sliding_window_view(self._data, length)[starts].view(f"S{length}").ravel()
        )

    def _sort_strings(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of strings at `starts` and a first-occurrence mask in that order."""
        prefix_order = np.argsort(self._leading[starts].astype(np.uint64))
        strings = self._strings(starts[prefix_order], length)
        full_order = np.argsort(strings, kind="stable")
        return prefix_order[full_order], changes(strings[full_order])

    def _rank_sample(self, cover: np.ndarray, n_periods: int) -> np.ndarray:
        """Rank the covered positions by prefix doubling, returning one row per period."""
        positions = np.add.outer(np.arange(n_periods) * self._period, cover)
        order, is_first = self._sort_strings(positions.ravel(), self._period)
        ranks = np.empty_like(positions)
        prefix_periods = 1
        ranks.flat[order] = np.cumsum(is_first)
        while prefix_periods < self._periods_ranked:
            step = min(prefix_periods, self._periods_ranked - prefix_periods)
            pairs = ranks << 32
            pairs[:-step] |= ranks[step:]
            order = np.argsort(pairs, axis=None)
            ranks.ravel()[order] = np.cumsum(changes(pairs.ravel()[order]))
            prefix_periods += step
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that match in their first period, returning -1, 0 or 1."""
        shift = self._step[left % self._period, right % self._period]

        def get_sample_ranks(starts: np.ndarray) -> np.ndarray:
            row, residue = np.divmod(starts + shift, self._period)
            return self._sample_ranks[row, self._column[residue]]

        comparison = np.sign(get_sample_ranks(left) - get_sample_ranks(right))
        ranked_bytes = self._periods_ranked * self._period
        if ranked_bytes < self._depth:
            tied = np.flatnonzero((comparison == 0) & (left != right))
            a, b = (
                self._strings(s[tied] + ranked_bytes, self._depth - ranked_bytes)
                for s in (left, right)
            )
            comparison[tied] = (a > b).astype(np.int64) - (a < b)
        return comparison
