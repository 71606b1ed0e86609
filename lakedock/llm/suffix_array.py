"""Blockwise suffix sorting with a difference cover (Kärkkäinen, Theoretical Computer Science 387, 2007).

Sample suffixes, whose positions modulo the period are in the cover, are ranked first. Any two suffixes reach
sampled positions at a common offset within one period. If their first PERIOD bytes match, one rank comparison
therefore orders them, however long their common prefix is. Apart from the text and the sample ranks, sorting
needs working memory for only one bucket of suffixes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lakedock.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
)

# A perfect difference set: every residue modulo PERIOD is the difference of two of its elements.
PERIOD = 57
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)

BUCKET_SUFFIXES = 1 << 16
_SPLITTER_SAMPLE_SIZE = 63

# Maps each difference d to a cover element x such that (x + d) % PERIOD is also in the cover.
_COVER_BY_DIFFERENCE = np.array(
    [
        next(x for x in DIFFERENCE_COVER if (x + d) % PERIOD in DIFFERENCE_COVER)
        for d in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts any subset of the suffixes of a text, given as a byte array."""

    def __init__(self, text: np.ndarray, bucket_size: int = BUCKET_SUFFIXES):
        num_periods = len(text) // PERIOD + 2
        self._text = np.pad(text, (0, (num_periods + 1) * PERIOD - len(text)))
        self._heads = self._prefixes(PERIOD)
        self._bucket_suffixes = bucket_size
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for ``positions`` in order, one bucket at a time. Positions must be distinct."""
        if len(positions) <= self._bucket_suffixes:
            yield self._sorted(positions)
            return
        sample = self._sorted(
            positions[:: max(1, len(positions) // _SPLITTER_SAMPLE_SIZE)]
        )
        chunks = np.array_split(positions, len(positions) // self._bucket_suffixes)
        is_less = np.concatenate(
            [self._precede(chunk, sample[len(sample) // 2]) for chunk in chunks]
        )
        yield from self.buckets(positions[is_less])
        yield from self.buckets(positions[~is_less])

    def repeated(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return, in ascending order, the positions whose next ``length`` bytes also occur at another given position.

        Suffixes with equal prefixes are adjacent in the suffix array, so only neighbours are compared.
        """
        prefixes = self._prefixes(length)
        is_repeated = np.zeros(len(self._text), bool)
        suffixes = positions[:0]
        for bucket in self.buckets(positions):
            suffixes = np.concatenate([suffixes[-1:], bucket])
            sorted_prefixes = prefixes[suffixes]
            matches_next = sorted_prefixes[1:] == sorted_prefixes[:-1]
            is_repeated[suffixes[1:][matches_next]] = is_repeated[
                suffixes[:-1][matches_next]
            ] = True
        return np.flatnonzero(is_repeated)

    def _prefixes(self, length: int) -> np.ndarray:
        return np.ndarray(
            max(len(self._text) - length + 1, 0), f"S{length}", self._text, strides=(1,)
        )

    def _by_head(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sort order of the suffixes by PERIOD-byte prefix, and the start and size of each prefix group."""
        prefixes = self._heads[positions]
        order = np.argsort(prefixes)
        starts = find_run_starts(prefixes[order])
        return order, starts, np.diff(starts, append=len(order))

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. This relies on sampled positions repeating every period."""
        sample_size = len(sample)
        step = len(DIFFERENCE_COVER)
        tied, starts, sizes = self._by_head(sample)
        ranks = np.empty(sample_size, np.int64)
        ranks[tied] = np.repeat(starts, sizes)
        while len(tied := tied[np.repeat(sizes > 1, sizes)]):
            # If two suffixes match up to the end of the text, the shorter one sorts first.
            next_ranks = np.where(
                tied + step < sample_size,
                ranks.take(tied + step, mode="clip"),
                -1 - tied,
            )
            sort_keys = ranks[tied] * (2 * sample_size) + next_ranks
            order = np.argsort(sort_keys)
            tied = tied[order]
            starts = find_run_starts(sort_keys[order])
            sizes = np.diff(starts, append=len(tied))
            old_starts = find_run_starts(ranks[tied])
            ranks[tied] += np.repeat(starts, sizes) - np.repeat(
                old_starts, np.diff(old_starts, append=len(tied))
            )
            step *= 2
        return ranks

    def _tie_break(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal PERIOD-byte prefixes, returning -1, 0 or 1 for each pair."""
        shift = (_COVER_BY_DIFFERENCE[(right - left) % PERIOD] - left) % PERIOD

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            period_idx = positions // PERIOD
            return self._ranks[
                period_idx * len(DIFFERENCE_COVER)
                + _COVER_INDEX[positions - period_idx * PERIOD]
            ]

        return np.sign(get_ranks(left + shift) - get_ranks(right + shift))

    def _precede(self, positions: np.ndarray, splitter: int) -> np.ndarray:
        prefixes = self._heads[positions]
        splitter_prefix = self._heads[splitter : splitter + 1]
        is_less = prefixes < splitter_prefix
        is_tied = prefixes == splitter_prefix
        is_less[is_tied] = self._tie_break(positions[is_tied], splitter) < 0
        return is_less

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by PERIOD-byte prefix, then quicksort all tied groups at once by their sample ranks."""
        order, starts, sizes = self._by_head(positions)
        suffixes = positions[order]
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        while len(starts):
            indices = concat_ranges(starts, sizes)
            group_ids = list_parent_indices(sizes)
            tied = suffixes[indices]
            pivots = suffixes[starts + self._random.integers(sizes)]
            partition_ids = 3 * group_ids + 1 + self._tie_break(tied, pivots[group_ids])
            suffixes[indices] = tied[np.argsort(partition_ids)]
            sizes = np.bincount(partition_ids)
            starts = indices[lengths_to_offsets(sizes)[:-1][sizes > 1]]
            sizes = sizes[sizes > 1]
        return suffixes
