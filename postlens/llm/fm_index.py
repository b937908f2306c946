"""A bidirectional FM-index over one vocabulary shard, with vectorised search for many patterns at once.

The index follows T. W. Lam et al., "High throughput short read alignment via bi-directional BWT" (2009).
Rank queries use the wavelet matrix of F. Claude and G. Navarro (2012), so the alphabet may be of any size.
"""

from dataclasses import dataclass

import numpy as np

from postlens.llm.buffers import sizes_to_offsets

DELIMITER = 0
LEFTWARDS, RIGHTWARDS = -1, 1


@dataclass(frozen=True)
class Intervals:
    """Suffix array intervals, one per pattern, each covering ``size`` occurrences.

    An interval begins at ``start`` in the suffix array for the current extension direction, and
    at ``mirror`` in the suffix array for the opposite direction.
    """

    start: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Intervals":
        return Intervals(self.start[index], self.mirror[index], self.size[index])

    def turned(self) -> "Intervals":
        """Swap ``start`` and ``mirror`` so that the patterns can be extended in the opposite direction."""
        return Intervals(self.mirror, self.start, self.size)

    def followed_by(self, *others: "Intervals") -> "Intervals":
        """Concatenate these intervals with ``others``."""
        return Intervals(
            *map(
                np.concatenate,
                zip(
                    *((part.start, part.mirror, part.size) for part in (self, *others))
                ),
            )
        )


class BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a circular text, for patterns of at most ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = sort_rotations(text, depth)
        column, self._levels = text[self.suffixes - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = column >> bit & 1 == 1
            self._levels.append((bit, sizes_to_offsets(~is_set).astype(np.int32)))
            column = np.concatenate([column[~is_set], column[is_set]])
        # Equal symbols are contiguous after the last level; these offsets map each run to its suffix ranks.
        run_starts = np.flatnonzero(np.diff(column, prepend=-1))
        self._to_ranks = sizes_to_offsets(np.bincount(text))
        self._to_ranks[column[run_starts]] -= run_starts

    def extend(self, intervals: Intervals, symbols: np.ndarray) -> Intervals:
        """Extend each pattern by its symbol. The interval size is 0 if the extended pattern does not occur."""
        for bit, zeros_before in self._levels:
            intervals = _descend(intervals, symbols >> bit & 1 == 1, zeros_before)
        return Intervals(
            intervals.start + self._to_ranks[symbols], intervals.mirror, intervals.size
        )

    def branch(self, intervals: Intervals) -> tuple[np.ndarray, np.ndarray, Intervals]:
        """Return (parent pattern indices, symbols, intervals) for all one-symbol extensions that occur."""
        parents = np.arange(len(intervals.size))
        symbols = np.zeros(len(intervals.size), np.int64)
        for bit, zeros_before in self._levels:
            child_ids = np.arange(2 * len(parents))
            children = _descend(
                intervals[child_ids >> 1], child_ids & 1 == 1, zeros_before
            )
            nonempty = np.flatnonzero(children.size)
            parents = parents[nonempty >> 1]
            symbols = symbols[nonempty >> 1] | (nonempty & 1) << bit
            intervals = children[nonempty]
        return (
            parents,
            symbols,
            Intervals(
                intervals.start + self._to_ranks[symbols],
                intervals.mirror,
                intervals.size,
            ),
        )


class WordIndex:
    """An index of distinct words, built from one ``text`` of symbols in which each word follows a ``DELIMITER``."""

    def __init__(self, text: np.ndarray):
        self._starts = np.flatnonzero(text == DELIMITER)
        self._size = len(text)
        self._symbols = text.max() + 1
        depth = np.diff(self._starts, append=len(text)).max() + 1
        self._transforms = {
            LEFTWARDS: BurrowsWheelerTransform(text, depth),
            RIGHTWARDS: BurrowsWheelerTransform(text[::-1], depth),
        }

    def search(
        self,
        queries: np.ndarray,
        splits: np.ndarray,
        edit_ranges: np.ndarray,
        is_deletion: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the words at edit distance 1 from each query and return (search indices, word indices).

        Each query in ``queries`` is enclosed by delimiters. Search i splits its query before ``splits[i]``. It
        matches one half (the seed) exactly, from the split outwards, then scans the other half in
        ``direction``. There it makes one edit, at a position in ``[edit_ranges[0, i], edit_ranges[1, i])``:
        a deletion if ``is_deletion[i]``, and otherwise a substitution with a greater symbol. This ensures that
        only one word of a pair can find the other, and that no search finds a word twice.
        """
        seed_starts, scan_starts = (
            (splits - 1, splits) if direction == RIGHTWARDS else (splits, splits - 1)
        )
        zeros = np.zeros(len(splits), np.int64)
        search_ids, intervals = self._match(
            queries,
            seed_starts,
            Intervals(zeros, zeros, zeros + self._size),
            -direction,
        )
        positions = scan_starts[search_ids]
        intervals = intervals.turned()
        transform = self._transforms[direction]
        candidates = [(search_ids[:0], positions[:0], intervals[:0])]
        while len(search_ids):
            symbols, (start, stop) = queries[positions], edit_ranges[:, search_ids]
            can_edit = (start <= positions) & (positions < stop)
            # Deleting any symbol in a run of equal symbols gives the same word, so only try the last.
            can_delete = (
                can_edit & is_deletion[search_ids] & (symbols != queries[positions + 1])
            )
            candidates.append(
                (
                    search_ids[can_delete],
                    positions[can_delete] + direction,
                    intervals[can_delete],
                )
            )

            substitutions = np.flatnonzero(can_edit & ~is_deletion[search_ids])
            parents, replacements, extensions = transform.branch(
                intervals[substitutions]
            )
            is_greater = replacements > symbols[substitutions[parents]]
            substitutions = substitutions[parents[is_greater]]
            candidates.append(
                (
                    search_ids[substitutions],
                    positions[substitutions] + direction,
                    extensions[is_greater],
                )
            )

            intervals = self._extend(intervals, symbols, direction)
            positions = positions + direction
            is_active = (intervals.size > 0) & (
                positions < stop if direction == RIGHTWARDS else positions >= start
            )
            search_ids = search_ids[is_active]
            positions = positions[is_active]
            intervals = intervals[is_active]

        search_ids, positions, intervals = zip(*candidates)
        matched, word_intervals = self._match(
            queries,
            np.concatenate(positions),
            Intervals.followed_by(*intervals),
            direction,
        )
        ranks = (
            word_intervals.start if direction == LEFTWARDS else word_intervals.mirror
        )
        word_ids = np.searchsorted(
            self._starts, self._transforms[LEFTWARDS].suffixes[ranks]
        )
        return np.concatenate(search_ids)[matched], word_ids

    def _match(
        self,
        queries: np.ndarray,
        positions: np.ndarray,
        intervals: Intervals,
        direction: int,
    ) -> tuple[np.ndarray, Intervals]:
        """Extend each pattern exactly from its position through the next delimiter, and return those that match."""
        pattern_ids = np.arange(len(positions))
        matches = [(pattern_ids[:0], intervals[:0])]
        while len(pattern_ids):
            symbols = queries[positions]
            intervals = self._extend(intervals, symbols, direction)
            has_match = intervals.size > 0
            is_end = symbols == DELIMITER
            completed = np.flatnonzero(has_match & is_end)
            active = np.flatnonzero(has_match & ~is_end)
            if len(completed):
                matches.append((pattern_ids[completed], intervals[completed]))
            pattern_ids = pattern_ids[active]
            positions = positions[active] + direction
            intervals = intervals[active]
        pattern_ids, intervals = zip(*matches)
        return np.concatenate(pattern_ids), Intervals.followed_by(*intervals)

    def _extend(
        self, intervals: Intervals, symbols: np.ndarray, direction: int
    ) -> Intervals:
        in_alphabet = symbols < self._symbols
        masked = Intervals(
            intervals.start, intervals.mirror, intervals.size * in_alphabet
        )
        return self._transforms[direction].extend(masked, symbols * in_alphabet)


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all rotations, sorted on at least their first ``depth`` symbols by prefix doubling."""
    keys, width = text.astype(np.int64), 1
    while width < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -width)
        width = 2 * width
    return keys.argsort()


def _descend(
    intervals: Intervals, is_set: np.ndarray, zeros_before: np.ndarray
) -> Intervals:
    """Descend one level of the wavelet matrix. In the mirror order, symbols with the bit unset come first."""
    zeros_before_start = zeros_before[intervals.start]
    zeros_within = zeros_before[intervals.start + intervals.size] - zeros_before_start
    return Intervals(
        np.where(
            is_set,
            zeros_before[-1] + intervals.start - zeros_before_start,
            zeros_before_start,
        ),
        intervals.mirror + zeros_within * is_set,
        np.where(is_set, intervals.size - zeros_within, zeros_within),
    )
