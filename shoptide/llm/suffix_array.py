"""Build a suffix array over one shard of word ids and search it for matches with query texts."""

import numpy as np

from shoptide.llm.texts import expand_counts

SEPARATOR = -1
_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """The sorted suffixes of ``words``, which must end with a ``SEPARATOR``. Matches never cross a separator."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.suffixes = _sort_suffixes(words)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        """Find the maximal exact matches that contain ``query[start : start + width]`` for some start.

        ``query`` consists of texts that each end with a ``SEPARATOR``. ``starts`` must include every suffix that is
        at least as long as its text's width. Returns three rows: shard offset, query offset and match length.
        """
        lows, highs = self._ranges(query, starts, widths)
        matched = np.flatnonzero(highs > lows)
        batch_ids = np.cumsum((highs - lows)[matched]) // _OCCURRENCE_BATCH_SIZE
        start_batches, end_batches = [], []
        for batch in np.split(matched, np.flatnonzero(np.diff(batch_ids)) + 1):
            range_idx, offsets = expand_counts(highs[batch] - lows[batch])
            suffix = batch[range_idx]
            shard_pos = self.suffixes[lows[suffix] + offsets]
            query_pos = starts[suffix]
            width = widths[suffix]
            start_batches.append(
                np.stack([shard_pos, query_pos])[
                    :, self._differs(shard_pos - 1, query[query_pos - 1])
                ]
            )
            end_batches.append(
                np.stack([shard_pos + width, query_pos + width])[
                    :, self._differs(shard_pos + width, query[query_pos + width])
                ]
            )
        match_starts = _sort_by_diagonal(np.hstack(start_batches))
        match_ends = _sort_by_diagonal(np.hstack(end_batches))
        return np.vstack([match_starts, match_ends[0] - match_starts[0]])

    def _differs(self, positions: np.ndarray, query_words: np.ndarray) -> np.ndarray:
        return (self.words[positions] != query_words) | (query_words == SEPARATOR)

    def _ranges(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range that matches each query suffix's prefix, narrowing one word at a time."""
        lows = np.zeros(len(starts), np.int64)
        highs = np.full(len(starts), len(self.suffixes))
        for depth in range(widths.max(initial=0)):
            active = np.flatnonzero((highs > lows) & (widths > depth))
            targets = query[starts[active] + depth]
            lows[active] = self._bisect(lows[active], highs[active], depth, targets)
            highs[active] = self._bisect(
                lows[active], highs[active], depth, targets + 1
            )
        return lows, highs

    def _bisect(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is at least the target."""
        while len(active := np.flatnonzero(lows < highs)):
            mids = (lows[active] + highs[active]) // 2
            below_target = self.words[self.suffixes[mids] + depth] < targets[active]
            lows[active[below_target]] = mids[below_target] + 1
            highs[active[~below_target]] = mids[~below_target]
        return lows


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling, re-sorting only tied suffixes in each pass. Separators rank lowest and never tie."""
    separators = np.flatnonzero(words == SEPARATOR)
    suffixes = np.flatnonzero(words != SEPARATOR)
    ranks = words.astype(np.int64) + len(separators)
    ranks[separators] = np.arange(len(separators))
    radix = max(len(words), ranks.max() + 1)
    tied_idx, depth = np.arange(len(suffixes)), 1
    while len(tied_idx):
        tied_suffixes = suffixes[tied_idx]
        keys = ranks[tied_suffixes] * radix + ranks[tied_suffixes + depth]
        order = np.argsort(keys)
        suffixes[tied_idx] = tied_suffixes = tied_suffixes[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[tied_suffixes] = len(separators) + np.maximum.accumulate(
            np.where(is_group_start, tied_idx, 0)
        )
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        depth = 2 * depth
    return suffixes


def _sort_by_diagonal(endpoints: np.ndarray) -> np.ndarray:
    """Sort match endpoints by diagonal, then shard offset, so that the n-th start pairs with the n-th end."""
    return endpoints[:, np.lexsort((endpoints[0], endpoints[0] - endpoints[1]))]
