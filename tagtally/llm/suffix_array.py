"""A suffix array over word ids with vectorized search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tagtally.llm.batches import concat_ranges, slice_by_size

# Separator in the indexed text that no match can span. All word ids are greater.
BREAK = 0
# Sentinel that terminates each item in the query.
END = -1

_MATCHES_AT_ONCE = 1 << 19


class Matches(NamedTuple):
    """Matching spans: start offsets in the query and the indexed text, and lengths in words."""

    suffixes: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray


class SuffixArray:
    """The word positions of a text, sorted by their suffixes up to the next ``BREAK``.

    The text must end in a ``BREAK``. It is sorted by prefix doubling, in which each round handles
    only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        order = np.arange(size)
        rank = np.empty(size, np.int64)
        tied, step = np.arange(size), 1
        # Give each separator a unique key so that ties never extend past one.
        keys = np.where(text == BREAK, order - size, text)
        while len(tied):
            key_order = np.argsort(keys)
            order[tied], keys = order[tied][key_order], keys[key_order]
            is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[order[tied]] = np.maximum.accumulate(
                np.where(is_group_start[:-1], tied, 0)
            )
            tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
            keys = rank[order[tied]] * size + rank[order[tied] + step]
            step *= 2
        self.text = text
        self.order = order[np.count_nonzero(text == BREAK) :]
        # Boundaries of the runs of suffixes that have the same preceding word.
        self._run_bounds = np.flatnonzero(
            np.diff(text[self.order - 1], prepend=END, append=END)
        )

    def matches(self, query: np.ndarray, least: np.ndarray) -> Iterator[Matches]:
        """Yield all maximal exact matches between ``query`` and the indexed text, in batches.

        ``query`` must end in ``END``. For each query word, ``least`` gives the minimum match length
        (the window size) of the item containing that word.

        Each suffix is searched to a depth of only one window plus one word. A match starts at a
        window occurrence whose preceding word differs from the query's, and ends at one whose next
        word differs. Pairing the two gives its length, however long or repetitive it is.
        """
        suffixes, low, high = self._windows(query, least)
        depths = least[suffixes]
        extended_low, extended_high = self._narrow(
            low, high, query[suffixes + depths], depths
        )
        n_extended = np.zeros(len(query), np.int64)
        n_extended[suffixes] = extended_high - extended_low
        costs = 2 * (high - low) - n_extended[suffixes] - n_extended[suffixes - 1] + 1

        # The diagonal (text position minus query position) is constant along a match.
        size = len(query)
        latest_starts = np.zeros(len(self.text) + size, np.int64)
        for batch in slice_by_size(costs, _MATCHES_AT_ONCE):
            first_windows, positions = self._beginnings(
                suffixes[batch], low[batch], high[batch], query
            )
            start_diags = positions - first_windows + size
            start_keys = np.sort(np.append(start_diags * size + first_windows, -1))
            last_windows, positions = self._occurrences(
                np.tile(suffixes[batch], 2),
                np.append(low[batch], extended_high[batch]),
                np.append(extended_low[batch], high[batch]),
            )
            end_diags = positions - last_windows + size
            prev_keys = start_keys[
                np.searchsorted(start_keys, end_diags * size + last_windows, "right")
                - 1
            ]
            starts = np.where(
                prev_keys // size == end_diags,
                prev_keys % size,
                latest_starts[end_diags],
            )
            np.maximum.at(latest_starts, start_diags, first_windows)
            yield Matches(
                starts,
                positions - (last_windows - starts),
                last_windows - starts + least[last_windows],
            )

    def _windows(self, query: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query suffixes whose first window is in the text, with their suffix array ranges."""
        first_words = self.text[self.order]
        low = np.searchsorted(first_words, query, "left")
        high = np.searchsorted(first_words, query, "right")
        for depth in range(1, least.max(initial=0)):
            active = np.flatnonzero((low < high) & (least > depth))
            low[active], high[active] = self._narrow(
                low[active],
                high[active],
                query[active + depth],
                np.full(len(active), depth),
            )
        matched = np.flatnonzero(low < high)
        return matched, low[matched], high[matched]

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, words: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each range for the suffixes that have the given word at the given depth."""

        def lower_bound(
            left: np.ndarray, right: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            while len(active := np.flatnonzero(left < right)):
                middle = (left[active] + right[active]) // 2
                is_less = (
                    self.text[self.order[middle] + depths[active]] < targets[active]
                )
                left[active[is_less]] = middle[is_less] + 1
                right[active[~is_less]] = middle[~is_less]
            return left

        new_low = lower_bound(low.copy(), high.copy(), words)
        return new_low, lower_bound(new_low.copy(), high.copy(), words + 1)

    def _beginnings(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find occurrences whose preceding word differs from the query's, checking once per run."""
        first_runs = np.searchsorted(self._run_bounds, low, "right") - 1
        counts = np.searchsorted(self._run_bounds, high) - first_runs
        runs = concat_ranges(first_runs, counts)
        range_ids = np.repeat(np.arange(len(low)), counts)
        starts = np.maximum(self._run_bounds[runs], low[range_ids])
        stops = np.minimum(self._run_bounds[runs + 1], high[range_ids])
        differs = self.text[self.order[starts] - 1] != query[suffixes[range_ids] - 1]
        return self._occurrences(
            suffixes[range_ids[differs]], starts[differs], stops[differs]
        )

    def _occurrences(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(suffixes, high - low),
            self.order[concat_ranges(low, high - low)],
        )
