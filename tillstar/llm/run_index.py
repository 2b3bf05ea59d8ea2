"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over one task's passages.

The suffix array is sampled only at run boundaries (Gagie, Navarro and Prezza, 2018). Patterns are
streamed through the index from right to left, in lockstep (Boucher et al., 2021). Passages are grouped
into numbered blocks, each an independent index within shared arrays, so that thousands of small
comparisons are vectorized into one set of numpy calls.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from tillstar.llm.batches import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

_BLOCK_END, _PASSAGE_END, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
# Number of symbols covered by one 64-bit comparison.
_SYMBOLS_PER_WORD = 4
# After this many bytes, a duplicate pattern is almost always aligned with its source passage.
_STEPS_TO_SETTLE = 8


class _Cursors(NamedTuple):
    """Per-pattern search state: BWT row, predicted run, text position and match length."""

    rows: np.ndarray
    runs: np.ndarray
    places: np.ndarray
    matched: np.ndarray


class RunLengthIndex:
    """Index of the passages ``data[offsets[i]:offsets[i + 1]]``, with ``block_ids`` ascending from 0."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, block_ids: np.ndarray):
        lengths = np.diff(offsets)
        starts = lengths_to_offsets(lengths + 1)
        block_starts = starts[find_run_offsets(block_ids)]
        text = np.full(starts[-1], _PASSAGE_END, "<u2")
        text[concat_ranges(starts[:-1], lengths)] = data + np.uint16(_FIRST_BYTE)
        text[block_starts[1:] - 1] = _BLOCK_END
        block_by_position = np.repeat(block_ids, lengths + 1)

        suffixes = suffix_array(text, block_by_position)
        bwt = block_by_position << _SYMBOL_BITS | text[suffixes - 1]
        # Number runs by symbol and then by row, which matches their row order after LF mapping.
        run_offsets = find_run_offsets(bwt)
        run_order = (
            np.sort(bwt[run_offsets[:-1]] << 32 | np.arange(len(run_offsets) - 1))
            & 0xFFFFFFFF
        )
        self._heads = run_offsets[run_order]
        self._ends = run_offsets[run_order + 1]
        self._letters = bwt[self._heads]
        self._keys = self._letters << 32 | self._heads
        self._head_samples, self._tail_samples = (
            suffixes[self._heads],
            suffixes[self._ends - 1],
        )

        mapped_heads = lengths_to_offsets(self._ends - self._heads)[:-1]
        run_ids = np.empty_like(run_order)
        run_ids[run_order] = np.arange(len(run_ids))
        self._shifts = mapped_heads - self._heads
        self._next_runs = np.repeat(run_ids, np.diff(run_offsets))[mapped_heads]
        self._text = text
        self._block_starts = block_starts
        self._packed_text = np.ndarray(
            len(text),
            "<u8",
            np.pad(text, (0, _SYMBOLS_PER_WORD)),
            strides=text.itemsize,
        )

    @property
    def n_runs(self) -> int:
        return len(self._heads)

    def matching_statistics(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        block_ids: np.ndarray,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within the pattern's block.

        A search stops early, leaving zeros, once no match of ``min_length`` bytes can start further left.
        """
        statistics = np.zeros(len(data), np.int32)
        starts = offsets[:-1]
        pattern_pos = offsets[1:]
        symbol_bases = (block_ids << _SYMBOL_BITS) + _FIRST_BYTE
        rows = self._block_starts[block_ids]
        text_pos = self._block_starts[block_ids + 1] - 1
        cursors = _Cursors(rows, np.zeros_like(rows), text_pos, np.zeros_like(rows))
        for step in count(1):
            active = np.flatnonzero(
                (pattern_pos > starts)
                & (pattern_pos - starts + cursors.matched >= min_length)
            )
            if not len(active):
                return statistics
            starts = starts[active]
            pattern_pos = pattern_pos[active] - 1
            symbol_bases = symbol_bases[active]
            cursors = self._extend(
                symbol_bases + data[pattern_pos],
                _Cursors(*(column[active] for column in cursors)),
            )
            statistics[pattern_pos] = cursors.matched
            if step == _STEPS_TO_SETTLE:
                done = self._reads_on(data, starts, pattern_pos, cursors.places)
                remaining = (pattern_pos - starts)[done]
                statistics[concat_ranges(starts[done], remaining)] = -concat_ranges(
                    -cursors.matched[done] - remaining, remaining
                )
                pattern_pos[done] = starts[done]

    def _reads_on(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        pattern_pos: np.ndarray,
        text_pos: np.ndarray,
    ) -> np.ndarray:
        """Check whether each match extends left from its text position over the pattern's whole remaining prefix."""
        remaining = pattern_pos - starts
        mismatches = (
            self._text.take(concat_ranges(text_pos - remaining, remaining), mode="wrap")
            - _FIRST_BYTE
            != data[concat_ranges(starts, remaining)]
        )
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(mismatches), lengths_to_offsets(remaining)
                )
            )
            == 0
        )

    def _extend(self, symbols: np.ndarray, cursors: _Cursors) -> _Cursors:
        """Prepend one symbol to each match. The row is usually in the predicted run, avoiding a binary search."""
        rows, runs, text_pos, match_lengths = cursors
        found = (self._letters[runs] == symbols) & (rows < self._ends[runs])
        misses = np.flatnonzero(~found)
        runs[misses] = preceding_runs = (
            np.searchsorted(
                self._keys, symbols[misses] << 32 | rows[misses], side="right"
            )
            - 1
        )
        found[misses] = (self._letters[preceding_runs] == symbols[misses]) & (
            rows[misses] < self._ends[preceding_runs]
        )
        if len(mismatched := misses[~found[misses]]):
            found[self._move(mismatched, symbols[mismatched], cursors)] = True
        rows = rows + found * self._shifts[runs]
        runs = found * self._next_runs[runs]
        return _Cursors(rows, runs, text_pos - found, match_lengths + 1)

    def _move(
        self, mismatched: np.ndarray, symbols: np.ndarray, cursors: _Cursors
    ) -> np.ndarray:
        """Move each mismatched cursor to the previous or next run of its symbol, whichever gives the longer match.

        Returns the indices of the moved cursors. The others have no such symbol in their block, so their matches reset.
        """
        preceding_runs = cursors.runs[mismatched]
        runs = np.stack(
            (preceding_runs, np.minimum(preceding_runs + 1, self.n_runs - 1))
        )
        rows = np.stack((self._ends[runs[0]] - 1, self._heads[runs[1]]))
        text_pos = np.stack((self._tail_samples[runs[0]], self._head_samples[runs[1]]))
        limits = np.where(
            self._letters[runs] == symbols, cursors.matched[mismatched], -1
        )
        lcp = self._common_lengths(
            np.tile(cursors.places[mismatched], 2), text_pos.ravel(), limits.ravel()
        ).reshape(2, -1)

        cursors.matched[mismatched] = best_lcp = np.maximum(*lcp)
        movable = np.flatnonzero(best_lcp >= 0)
        selected = movable + len(mismatched) * (lcp[1] > lcp[0])[movable]
        moved = mismatched[movable]
        for column, candidates in (
            (cursors.rows, rows),
            (cursors.runs, runs),
            (cursors.places, text_pos),
        ):
            column[moved] = candidates.take(selected)
        return moved

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return common prefix lengths of suffix pairs, capped at ``limits``. Most differ in the first comparison."""
        lengths = _common_prefix_length(
            self._packed_text[left], self._packed_text[right]
        ).astype(np.int64)
        if len(
            active := np.flatnonzero(
                (lengths == _SYMBOLS_PER_WORD) & (limits > _SYMBOLS_PER_WORD)
            )
        ):
            steps = np.arange(0, limits[active].max(), _SYMBOLS_PER_WORD)
            last_pos = len(self._packed_text) - 1
            word_pairs = (
                self._packed_text[np.minimum(starts[active, None] + steps, last_pos)]
                for starts in (left, right)
            )
            word_lcp = _common_prefix_length(*word_pairs)
            lengths[active] = np.where(
                word_lcp < _SYMBOLS_PER_WORD, steps + word_lcp, last_pos
            ).min(axis=1)
        return np.minimum(lengths, limits)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return np.bitwise_count(diff_bits - 1 & ~diff_bits) // (64 // _SYMBOLS_PER_WORD)


def suffix_array(text: np.ndarray, block_by_position: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, ordered by block and then by suffix.

    Each block must end in a sentinel that is unique within it. Each pass sorts only the suffixes still tied.
    """
    positions = np.arange(len(text))
    position_bits = len(text).bit_length()
    depth = (
        63 - position_bits - int(block_by_position[-1]).bit_length()
    ) // _SYMBOL_BITS
    prefixes = block_by_position.copy()
    padded = np.pad(text, (0, depth))
    for step in range(depth):
        prefixes <<= _SYMBOL_BITS
        prefixes |= padded[step : step + len(text)]
    prefixes = np.sort(prefixes << position_bits | positions)

    suffixes = prefixes & (1 << position_bits) - 1
    ranks = np.empty_like(positions)
    ranks[suffixes] = positions
    rows, keys = positions, prefixes >> position_bits
    while True:
        is_group_start = changes(keys)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffixes
        rows = rows[tied]
        tied_suffixes = suffixes[rows]
        ranks[tied_suffixes] = group_ranks = np.maximum.accumulate(
            rows * is_group_start[tied]
        )
        keys = group_ranks << 32 | ranks[tied_suffixes + depth]
        order = np.argsort(keys, kind="stable")
        suffixes[rows], keys = tied_suffixes[order], keys[order]
        ranks[tied_suffixes[order]] = rows
        depth *= 2
