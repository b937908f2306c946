"""Sort the suffixes of one shard of repetitive text using prefix-free parsing.

The method follows C. Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Text is split
at triggers, short byte windows selected by their rolling hash. Each phrase extends to the end of the next
trigger, so no phrase suffix (tail) is a proper prefix of another. Two suffixes are therefore ordered by
the tails of the phrases they start in, with ties broken by the rest of their parses. Bytes are compared
only within the dictionary of distinct phrases, which is small for repetitive text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from postlens.llm.buffers import (
    sizes_to_offsets,
    pack_binary_array,
    concat_ranges,
    unpack_strings,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_KEY_BYTES = 7
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(_KEY_BYTES + 1)], np.uint64
)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2 ** 64, of every ``width``-byte window. The high bits are best mixed."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.full(len(data), _HASH_BASE, np.uint64).cumprod() * data, out=sums[1:])
    hashes = sums[width:] - sums[:-width]
    return (
        hashes
        * np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
        * np.uint64(_HASH_BASE)
    )


@dataclass(frozen=True)
class Parse:
    """A prefix-free parse that encodes texts as ``phrases``, a sequence of ranks in a sorted dictionary.

    Phrase i starts at offset ``starts[i]`` in the data, within a text that ends at ``text_ends[i]``. It
    shares its last ``overlap`` bytes with the next phrase, unless it is the last phrase of its text.
    """

    starts: np.ndarray
    text_ends: np.ndarray
    phrases: np.ndarray
    dictionary: np.ndarray
    dictionary_bounds: np.ndarray
    overlap: int

    @classmethod
    def of(
        cls, data: np.ndarray, bounds: np.ndarray, overlap: int = 8, spacing: int = 24
    ) -> "Parse":
        """Parse non-empty texts, with a trigger of ``overlap`` bytes about every ``spacing`` bytes."""
        triggers = np.flatnonzero(
            rolling_hashes(data, overlap) <= (2**64 - 1) // spacing
        )
        triggers = triggers[
            triggers + overlap <= bounds[np.searchsorted(bounds, triggers, "right")]
        ]
        starts = np.union1d(bounds[:-1], triggers)
        text_ends = bounds[np.searchsorted(bounds, starts, "right")]
        sizes = (
            np.minimum(np.append(starts[1:], len(data)) + overlap, text_ends) - starts
        )
        encoded = pack_binary_array(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        phrases = order.to_numpy().argsort()[encoded.indices.to_numpy()]
        return cls(
            starts,
            text_ends,
            phrases,
            *unpack_strings(encoded.dictionary.take(order)),
            overlap
        )

    def suffix_array(self) -> np.ndarray:
        """Build the suffix array of the parse by prefix doubling. Each suffix stops at the end of its text."""
        sentinel = len(self.phrases)
        has_next = np.append(self.text_ends[1:] == self.text_ends[:-1], [False, False])
        successors = np.where(has_next, np.arange(1, sentinel + 2), sentinel)
        ranks = np.append(self.phrases + 1, 0)
        while (successors < sentinel).any():
            ranks = np.unique(
                ranks * (sentinel + 1) + ranks[successors], return_inverse=True
            )[1]
            successors = successors[successors]
        return ranks[:-1].argsort()

    def tail_ranks(self, positions: np.ndarray, max_length: int) -> np.ndarray:
        """Rank the phrase suffixes at the given dictionary ``positions``, truncated to ``max_length`` bytes."""
        is_requested = np.zeros(len(self.dictionary), bool)
        is_requested[positions] = True
        tail_starts = np.flatnonzero(is_requested)
        sizes = (
            self.dictionary_bounds[
                np.searchsorted(self.dictionary_bounds, tail_starts, "right")
            ]
            - tail_starts
        )
        ranks = np.zeros(len(self.dictionary), np.int32)
        ranks[tail_starts] = _rank_strings(
            self.dictionary, tail_starts, np.minimum(sizes, max_length)
        )
        return ranks[positions]


def sort_windows(
    data: np.ndarray, parse: Parse, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all ``width``-byte windows that fit within a text. Return their offsets and whether each equals the next."""
    window_counts = (
        np.minimum(np.append(parse.starts[1:], len(data)), parse.text_ends - width + 1)
        - parse.starts
    )
    window_counts = np.maximum(window_counts, 0)
    offsets = concat_ranges(0, window_counts)
    phrase_idx = np.repeat(np.arange(len(window_counts), dtype=np.int32), window_counts)
    tail_ranks = parse.tail_ranks(
        parse.dictionary_bounds[parse.phrases][phrase_idx] + offsets, width
    )

    suffixes = parse.suffix_array()
    next_ranks = np.append(suffixes.argsort()[1:], 0)
    order = (
        tail_ranks.astype(np.int64) * len(suffixes) + next_ranks[phrase_idx]
    ).argsort()
    offsets = offsets[order]
    phrase_idx = phrase_idx[order]
    tail_ranks = tail_ranks[order]

    # When equal tails are shorter than the window, equality depends on the text that follows them.
    equals_next = tail_ranks[:-1] == tail_ranks[1:]
    remaining_bytes = width - (
        np.diff(parse.dictionary_bounds)[parse.phrases][phrase_idx] - offsets
    )
    unresolved = np.flatnonzero(equals_next & (remaining_bytes[:-1] > 0))
    starts = parse.starts[suffixes]
    ends = parse.text_ends[suffixes]
    lcp = _common_prefix_lengths(
        data, starts, np.minimum(ends - starts, width + parse.overlap)
    )
    match_lengths = _range_minima(
        lcp, next_ranks[phrase_idx[unresolved]], next_ranks[phrase_idx[unresolved + 1]]
    )
    equals_next[unresolved] = (
        match_lengths - parse.overlap >= remaining_bytes[unresolved]
    )
    return parse.starts[phrase_idx] + offsets, equals_next


def _uint64_sort_keys(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset, up to one past the end, as a big-endian uint64 that preserves sort order."""
    return np.ndarray(
        len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank each string by the number of smaller strings. Each pass reads only the strings that are still tied."""
    words = _uint64_sort_keys(data)
    ranks = np.zeros(len(starts), np.int32)
    tied = np.arange(len(starts))
    offset = 0
    while len(tied):
        counts = np.minimum(sizes[tied] - offset, _KEY_BYTES)
        keys = words[starts[tied] + offset] & _PREFIX_MASKS[counts] | counts.astype(
            np.uint64
        )
        order = np.lexsort((keys, ranks[tied])) if offset else keys.argsort()
        tied, keys, positions = (
            tied[order],
            keys[order],
            np.arange(len(tied), dtype=np.int32),
        )
        is_group_start = np.diff(ranks[tied], prepend=-1) != 0
        is_subgroup_start = is_group_start | np.append(True, keys[1:] != keys[:-1])
        ranks[tied] += np.maximum.accumulate(
            positions * is_subgroup_start
        ) - np.maximum.accumulate(positions * is_group_start)
        is_unique = is_subgroup_start & np.append(is_subgroup_start[1:], True)
        tied = tied[~is_unique & (counts[order] == _KEY_BYTES)]
        offset = offset + _KEY_BYTES
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent strings."""
    words = _uint64_sort_keys(data)
    max_lcp = np.minimum(sizes[:-1], sizes[1:])
    lcp = np.zeros(len(max_lcp), np.int64)
    active = np.arange(len(max_lcp))
    while len(active):
        diff_bits = (
            words[starts[active] + lcp[active]]
            ^ words[starts[active + 1] + lcp[active]]
        )
        lcp[active] += 8 - np.searchsorted(
            256 ** np.arange(8, dtype=np.uint64), diff_bits, "right"
        )
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each non-empty range."""
    minima = np.zeros(len(starts), np.int64)
    sizes = stops - starts
    width = 1
    while width <= sizes.max(initial=0):
        range_idx = np.flatnonzero((width <= sizes) & (sizes < 2 * width))
        minima[range_idx] = np.minimum(
            values[starts[range_idx]], values[stops[range_idx] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
