"""A bidirectional FM-index over delimited words, for batched search at edit distance 1.

A pattern is represented by its suffix array interval in the text and by that of its reverse in the reversed text.
Keeping the two synchronized allows a match to be extended at either end (Lam et al., "High Throughput Short Read
Alignment via Bi-directional BWT", 2009). Rank queries use a wavelet matrix, so their cost is logarithmic in the
alphabet size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import sizes_to_offsets, parent_indices

_END, _DELIMITER, _FIRST_LETTER = 0, 1, 2
# Maximum number of search branches explored at once.
_MAX_BRANCHES = 1 << 20


class _PartialMatches(NamedTuple):
    """Partial matches, each with its `query` index, the text `position` of its next letter, and two intervals.

    `low` is the start of the suffix array interval in the direction being extended, and `mirror` is the start of
    the interval in the opposite direction. Both intervals have length `size`.
    """

    query: np.ndarray
    position: np.ndarray
    low: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> _PartialMatches:
        return self._make(values[rows] for values in self)


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` symbols of each suffix."""
    rank, prefix_length = text.astype(np.int64), 1
    while True:
        sort_keys = rank * (rank.max() + 1)
        sort_keys[:-prefix_length] += rank[prefix_length:]
        order = np.argsort(sort_keys)
        prefix_length = 2 * prefix_length
        rank[order] = sizes_to_offsets(np.diff(sort_keys[order]) > 0)
        if prefix_length >= depth or rank[order[-1]] == len(text) - 1:
            return order


class _BwtIndex:
    """The Burrows-Wheeler transform of a text, stored as a wavelet matrix for backward search."""

    def __init__(self, text: np.ndarray, order: np.ndarray) -> None:
        symbols, self.levels = text[order - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = (symbols >> bit) & 1 == 0
            self.levels.append((bit, sizes_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # After the last level, equal symbols are contiguous. `shift` maps each run to its suffix array interval.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.shift = sizes_to_offsets(np.bincount(symbols))[:-1].astype(np.int32)
        self.shift[symbols[run_starts]] -= run_starts

    def extend(self, matches: _PartialMatches, symbols: np.ndarray) -> _PartialMatches:
        """Extend each match by its corresponding symbol. Extensions that don't occur in the text have size 0."""
        low = matches.low
        high = matches.low + matches.size
        mirror = matches.mirror
        for bit, zeros in self.levels:
            is_one = (symbols >> bit) & 1 == 1
            zeros_low = zeros[low]
            zeros_high = zeros[high]
            mirror = mirror + is_one * (zeros_high - zeros_low)
            low = np.where(is_one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(is_one, zeros[-1] + high - zeros_high, zeros_high)
        return matches._replace(
            low=low + self.shift[symbols], mirror=mirror, size=high - low
        )

    def branch(self, matches: _PartialMatches) -> tuple[_PartialMatches, np.ndarray]:
        """Return all one-symbol extensions of the matches that occur in the text, and the symbol added to each."""
        low, mirror, size = matches[2:]
        rows = np.arange(len(low))
        symbols = np.zeros(len(low), np.int32)
        for _, zeros in self.levels:
            zeros_before = zeros[low]
            zeros_within = zeros[low + size] - zeros_before
            zero_child = rows, 2 * symbols, zeros_before, mirror, zeros_within
            one_child = (
                rows,
                2 * symbols + 1,
                zeros[-1] + low - zeros_before,
                mirror + zeros_within,
                size - zeros_within,
            )
            non_empty = np.concatenate([zeros_within, size - zeros_within]) > 0
            rows, symbols, low, mirror, size = (
                np.concatenate(pair)[non_empty] for pair in zip(zero_child, one_child)
            )
        return (
            _PartialMatches(
                matches.query[rows],
                matches.position[rows],
                low + self.shift[symbols],
                mirror,
                size,
            ),
            symbols,
        )


class WordIndex:
    """An FM-index of distinct, non-empty words, each identified by its position in the input list."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = sizes_to_offsets(self.lengths + 1)[:-1] + 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol_codes = np.cumsum(np.bincount(code_points) > 0) + (_FIRST_LETTER - 1)
        self.text = np.full(len(code_points) + len(words) + 1, _DELIMITER, np.int32)
        self.text[np.arange(len(code_points)) + parent_indices(self.lengths) + 1] = (
            symbol_codes[code_points]
        )

        forward, backward = (
            np.append(text, np.int32(_END)) for text in (self.text, self.text[::-1])
        )
        # Limit the sort depth, since no search pattern is longer than a word plus its two delimiters.
        forward_order, backward_order = (
            _build_suffix_array(text, self.lengths.max() + 2)
            for text in (forward, backward)
        )
        self.sides = {
            -1: _BwtIndex(forward, forward_order),
            1: _BwtIndex(backward, backward_order),
        }
        # A whole-word match starts with a delimiter, and those suffixes sort first.
        self.word_at = np.searchsorted(self.starts, forward_order[: len(words) + 2])

    def search(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (word, neighbor) pairs that differ by one substitution or deletion in [start, stop).

        An insertion is found as a deletion when searching from the longer word. Only the first letter in a run of
        equal letters is deleted, so disjoint ranges never produce duplicate pairs.
        """
        word_starts = self.starts[words]
        is_rightward = starts >= self.lengths[words] - stops
        batch_size = max(1, _MAX_BRANCHES // int(self.text.max()))
        for step, selected, anchors in (
            (1, is_rightward, word_starts + starts),
            (-1, ~is_rightward, word_starts + stops - 1),
        ):
            selected = np.flatnonzero(selected)
            for batch in np.split(
                selected, range(batch_size, len(selected), batch_size)
            ):
                for matches in self._with_one_error(
                    self._exact_part(batch, anchors[batch], step), stops - starts, step
                ):
                    yield words[matches.query], self.word_at[
                        matches.low if step < 0 else matches.mirror
                    ]

    def _to_delimiter(
        self, matches: _PartialMatches, step: int, least_size: int
    ) -> _PartialMatches:
        """Extend matches exactly to the word boundary, keeping those with at least `least_size` occurrences."""
        completed = [matches.take(slice(0))]
        while len(matches.query):
            symbols = self.text[matches.position]
            matches = (
                self.sides[step]
                .extend(matches, symbols)
                ._replace(position=matches.position + step)
            )
            is_viable = matches.size >= least_size
            if (at_end := is_viable & (symbols == _DELIMITER)).any():
                completed.append(matches.take(at_end))
            matches = matches.take(is_viable & ~at_end)
        return _PartialMatches(*map(np.concatenate, zip(*completed)))

    def _exact_part(
        self, queries: np.ndarray, anchors: np.ndarray, step: int
    ) -> _PartialMatches:
        """Match exactly from next to the text positions `anchors` to the word boundary in direction `-step`.

        The results are flipped so that the search resumes at `anchors` in direction `step`. Queries whose matched
        prefix or suffix occurs in no other word are pruned.
        """
        zeros = np.zeros(len(queries), np.int32)
        initial = _PartialMatches(
            np.arange(len(queries)),
            anchors - step,
            zeros,
            zeros,
            zeros + len(self.text) + 1,
        )
        shared = self._to_delimiter(initial, -step, least_size=2)
        return _PartialMatches(
            queries[shared.query],
            anchors[shared.query],
            shared.mirror,
            shared.low,
            shared.size,
        )

    def _with_one_error(
        self, exact: _PartialMatches, widths: np.ndarray, step: int
    ) -> Iterator[_PartialMatches]:
        """Try one deletion or substitution at each position in a query's range, matching the rest exactly."""
        num_scanned = 0
        while len(exact.query):
            can_delete = self.text[exact.position] != self.text[exact.position - 1]
            branches, symbols = self.sides[step].branch(exact)
            is_exact = symbols == self.text[branches.position]
            edited = zip(
                exact.take(can_delete),
                branches.take(~is_exact & (symbols >= _FIRST_LETTER)),
            )
            edited = _PartialMatches(*map(np.concatenate, edited))
            yield self._to_delimiter(
                edited._replace(position=edited.position + step), step, least_size=1
            )
            num_scanned += 1
            exact = branches.take(
                is_exact & (branches.size > 1) & (widths[branches.query] > num_scanned)
            )
            exact = exact._replace(position=exact.position + step)
