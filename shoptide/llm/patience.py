"""Patience diff: align two sequences on the items that occur exactly once in each."""

import bisect
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching items, in increasing order on both sides.

    The common prefix and suffix are matched first. Among the remaining items that are unique on both sides, the
    longest common subsequence provides the anchors, and the ranges between anchors are aligned the same way.
    """
    pairs = []
    ranges = [(0, len(left), 0, len(right))]
    while ranges:
        left_lo, left_hi, right_lo, right_hi = ranges.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            pairs.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            pairs.append((left_hi, right_hi))
        relative_anchors = _longest_increasing_subsequence(
            _find_anchors(left[left_lo:left_hi], right[right_lo:right_hi])
        )
        if anchors := [
            (left_lo + left_pos, right_lo + right_pos)
            for left_pos, right_pos in relative_anchors
        ]:
            pairs += anchors
            bounds = [(left_lo - 1, right_lo - 1), *anchors, (left_hi, right_hi)]
            ranges += [
                (a + 1, next_a, b + 1, next_b)
                for (a, b), (next_a, next_b) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Match items that occur once on each side, falling back to the first occurrences of all common items."""
    left_index, right_index = (
        {item: pos for pos, item in reversed(list(enumerate(side)))}
        for side in (left, right)
    )
    counts = Counter([*left, *right])
    common = left_index.keys() & right_index.keys()
    return sorted(
        (left_index[item], right_index[item])
        for item in [item for item in common if counts[item] == 2] or common
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence whose right indices also increase, using patience sorting."""
    pile_tops: list[int] = []
    predecessors = []
    for index, (_, right_pos) in enumerate(pairs):
        pile = bisect.bisect_left(pile_tops, right_pos, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
