"""Prefix-filter signatures built from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

Tokens are sorted by document frequency, rarest first. For a set of size n, at most n - ceil(t * n) of
its tokens can be missing from a set with similarity t or higher. Rare tokens are signatures on their own.
Frequent tokens would generate too many candidate pairs, so they are hashed into cells and only
combinations of k tokens from one cell are signatures. Two sets with no common signature then share at
most k - 1 tokens per cell, and the prefix is extended until that overlap is too small to meet the threshold.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

import numpy as np

from tillstar.llm.batches import (
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shared tokens a set of each size needs to meet the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def compute_signatures(
    sizes: np.ndarray,
    rows: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, signature) pairs for a batch of sets. Any two similar sets share a signature.

    Tokens unique to one set may be omitted, as long as ``sizes`` counts them. A token's arity k is one
    plus the number of ``class_limits`` that its frequency exceeds.

    Larger sets get more cells, which keeps the combinations per token constant. The cell count depends on
    the level, floor(log2(size)), and a set emits signatures at every level a smaller matching set could have.
    """
    order = np.lexsort((tokens, frequencies, rows))
    rows = rows[order]
    tokens = tokens[order].view(np.uint64)
    frequencies = frequencies[order]
    arities = 1 + np.searchsorted(class_limits, frequencies)
    required_overlap = min_overlap(sizes, threshold)
    required_coverage = np.bincount(rows, minlength=len(sizes)) - required_overlap + 1
    min_levels = np.frexp(required_overlap)[1] - 1
    max_levels = np.frexp(sizes)[1] - 1

    signature_rows = [rows[:0]]
    signatures = [tokens[:0]]
    for level in range(max_levels.max(initial=-1) + 1):
        token_indices = np.flatnonzero(
            ((min_levels <= level) & (level <= max_levels))[rows]
        )
        n_cells = _cell_count(2**level, threshold, len(class_limits))
        level_arities = (
            arities[token_indices] if n_cells else np.ones(len(token_indices), np.int64)
        )
        cells = (tokens[token_indices] % max(n_cells, 1)).astype(np.int64) * (
            level_arities > 1
        )
        prefix, cell_offsets = _extended_prefixes(
            rows[token_indices], level_arities, cells, required_coverage
        )
        for last_indices, hashes in _hash_token_combinations(
            tokens[token_indices][prefix], level_arities[prefix], cell_offsets
        ):
            signature_rows.append(rows[token_indices][prefix][last_indices])
            signatures.append(hashes)
    rows = np.concatenate(signature_rows)
    hashes = np.concatenate(signatures).view(np.int64)
    order = np.lexsort((hashes, rows))
    distinct_indices = order[changes(rows[order], hashes[order])]
    return rows[distinct_indices], hashes[distinct_indices]


def _cell_count(size: int, threshold: Fraction, n_frequent_classes: int) -> int:
    """Return the cell count: about one per prefix token, capped so a set of this size can complete its prefix."""
    uncounted_per_cell = max(sum(range(n_frequent_classes + 1)), 1)
    return min(
        floor((1 - threshold) * size),
        (ceil(threshold * size) - 1) // uncounted_per_cell,
    )


def _extended_prefixes(
    rows: np.ndarray,
    arities: np.ndarray,
    cells: np.ndarray,
    required_coverage: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix token indices, grouped by cell, and the cell offsets.

    The first k - 1 tokens of a cell cannot form a signature, so they add no coverage. A prefix ends once it
    contains ``required_coverage`` other tokens.
    """
    cell_order = np.lexsort((cells, arities, rows))
    cell_sizes = np.diff(
        find_run_offsets(rows[cell_order], arities[cell_order], cells[cell_order])
    )
    adds_coverage = np.empty(len(rows), bool)
    adds_coverage[cell_order] = concat_ranges(0, cell_sizes) >= arities[cell_order] - 1
    cumulative_coverage = lengths_to_offsets(adds_coverage)
    prior_coverage = (
        cumulative_coverage[:-1] - cumulative_coverage[np.searchsorted(rows, rows)]
    )
    prefix = cell_order[(prior_coverage < required_coverage[rows])[cell_order]]
    return prefix, find_run_offsets(rows[prefix], arities[prefix], cells[prefix])


def _hash_token_combinations(
    tokens: np.ndarray, arities: np.ndarray, cell_offsets: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For k = 1, 2, ..., return the last token index and the hash of every k-token combination in each cell of arity k."""
    cell_ends = np.repeat(cell_offsets[1:], np.diff(cell_offsets))
    last_indices = np.arange(len(tokens))
    hashes = tokens
    combinations = []
    while len(last_indices):
        is_complete = arities[last_indices] == len(combinations) + 1
        combinations.append((last_indices[is_complete], hashes[is_complete]))
        last_indices = last_indices[~is_complete]
        hashes = hashes[~is_complete]
        n_extensions = cell_ends[last_indices] - last_indices - 1
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = mix64(np.repeat(hashes, n_extensions)) + tokens[last_indices]
    return combinations
