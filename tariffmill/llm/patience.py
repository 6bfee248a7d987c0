"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import groupby, product

Match = tuple[int, int]
Positions = dict[Hashable, list[int]]


def find_copied_positions(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    sizes: Sequence[int],
    min_block: int,
) -> list[int]:
    """Return the positions in ``left`` of blocks shared with ``right`` whose ``sizes`` total at least ``min_block``.

    Aligned blocks are collected first. Alignment preserves order and matches each item at most once, so it misses
    moved or repeated blocks. If any common item is left uncovered, the remaining blocks are found by comparing the
    results of :func:`find_shortest_blocks` for both sides. Equal items must have equal sizes.
    """
    copied: set[int] = set()
    for block in _aligned_blocks(left, right):
        if sum(sizes[pos] for pos in block) >= min_block:
            copied.update(block)

    common = set(left).intersection(right)
    left_sizes = {pos: sizes[pos] for pos, item in enumerate(left) if item in common}
    if len(copied) < len(left_sizes):
        size_by_item = dict(zip(left, sizes))
        right_sizes = {
            pos: size_by_item[item] for pos, item in enumerate(right) if item in common
        }
        right_blocks = {
            tuple(right[start:stop])
            for start, stop in find_shortest_blocks(right_sizes, min_block)
        }
        for start, stop in find_shortest_blocks(left_sizes, min_block):
            if tuple(left[start:stop]) in right_blocks:
                copied.update(range(start, stop))
    return sorted(copied)


def find_shortest_blocks(
    sizes: Mapping[int, int], min_block: int
) -> set[tuple[int, int]]:
    """Return (start, stop) of the shortest run totalling at least ``min_block`` from each position, in each direction.

    A run consists of consecutive positions in ``sizes``. Any block of at least that size is covered by the runs inside
    it: the forward runs leave only an undersized suffix, which the backward run from the block's end covers.
    """
    blocks = set()
    for origin, step in product(sizes, (1, -1)):
        end, total = origin, sizes[origin]
        while total < min_block and end + step in sizes:
            end += step
            total += sizes[end]
        if total >= min_block:
            blocks.add((min(origin, end), max(origin, end) + 1))
    return blocks


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return pairs of matching positions in ``left`` and ``right``, increasing on both sides.

    The common prefix and suffix of a range are matched first. Between them, the longest common subsequence of items
    unique on both sides provides anchors that split the range into subranges, each aligned the same way. If no common
    item is unique, the rarest ones are used instead, so a block that occurs twice on one side is still found.
    """
    matches: list[Match] = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_start, left_stop, right_start, right_stop = pending_ranges.pop()
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))

        left_positions = _index_positions(left, left_start, left_stop)
        right_positions = _index_positions(right, right_start, right_stop)
        anchors = _longest_increasing_subsequence(
            _rarest_matches(left_positions, right_positions)
        )
        for left_pos, right_pos in anchors:
            pending_ranges.append((left_start, left_pos, right_start, right_pos))
            left_start = left_pos + 1
            right_start = right_pos + 1
        if anchors:
            pending_ranges.append((left_start, left_stop, right_start, right_stop))
            matches += anchors
    return sorted(matches)


def _aligned_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[list[int]]:
    """Yield the positions in ``left`` of each run of matches that is consecutive on both sides."""
    matches = align(left, right)
    for _, run in groupby(
        range(len(matches)), lambda i: (matches[i][0] - i, matches[i][1] - i)
    ):
        yield [matches[i][0] for i in run]


def _index_positions(items: Sequence[Hashable], start: int, stop: int) -> Positions:
    positions: Positions = {}
    for pos in range(start, stop):
        positions.setdefault(items[pos], []).append(pos)
    return positions


def _rarest_matches(
    left_positions: Positions, right_positions: Positions
) -> list[Match]:
    """Pair the occurrences of the least frequent common items, in order of occurrence."""
    counts = {
        item: max(len(positions), len(right_positions[item]))
        for item, positions in left_positions.items()
        if item in right_positions
    }
    min_count = min(counts.values(), default=0)
    return sorted(
        match
        for item, count in counts.items()
        if count == min_count
        for match in zip(left_positions[item], right_positions[item])
    )


def _longest_increasing_subsequence(candidates: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``candidates`` with increasing right positions, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: dict[int, int | None] = {}
    for _, right_pos in candidates:
        pile = bisect_left(pile_tops, right_pos)
        predecessors[right_pos] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [right_pos]

    subsequence = set()
    right_pos = pile_tops[-1] if pile_tops else None
    while right_pos is not None:
        subsequence.add(right_pos)
        right_pos = predecessors[right_pos]
    return [candidate for candidate in candidates if candidate[1] in subsequence]
