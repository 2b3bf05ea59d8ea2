"""Tests for near-duplicate grouping and prefix signatures, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_and_check_rows,
    words,
)
from tillstar.llm.batches import mix64
from tillstar.llm.jaccard_join import group_near_duplicates
from tillstar.llm.prefix_signatures import compute_signatures


def alike(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def compute_signature_sets(
    token_sets: list[set[int]], frequency_fn, threshold: Fraction
) -> list[set[int]]:
    sizes = np.array([len(s) for s in token_sets])
    members = [token for s in token_sets for token in s]
    tokens = mix64(np.array(members)).view(np.int64)
    frequencies = np.array([frequency_fn(token) for token in members])
    rows, hashes = compute_signatures(
        sizes,
        np.repeat(np.arange(len(token_sets)), sizes),
        tokens,
        frequencies,
        threshold,
        (2, 5),
    )
    return [set(hashes[rows == row]) for row in range(len(token_sets))]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
@pytest.mark.parametrize("size", [1, 4, 9, 17, 70, 260])
def test_similar_sets_share_a_signature(threshold, size):
    rng = random.Random(size)
    sample_rates = np.linspace(0.4, 1.1, 60)
    token_sets = [
        {0, *(n for n in range(size + size // 4) if rng.random() < rate)}
        for rate in sample_rates
    ]
    for frequency_fn in (lambda token: token % 9, lambda token: 4, lambda token: 9):
        for (left, left_sigs), (right, right_sigs) in combinations(
            zip(
                token_sets, compute_signature_sets(token_sets, frequency_fn, threshold)
            ),
            2,
        ):
            assert left_sigs & right_sigs or not alike(left, right, threshold)


def test_single_shared_token_is_a_signature_only_if_rare():
    token_sets = [{0, *range(100, 160)}, {0, *range(200, 260)}]
    for frequency, should_match in ((2, True), (3, False), (6, False)):
        left_sigs, right_sigs = compute_signature_sets(
            token_sets, lambda token: 9 if token else frequency, Fraction(4, 5)
        )
        assert bool(left_sigs & right_sigs) == should_match


def replace_words(text: str, positions: list[int], prefix: str) -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "shingle_words, threshold, class_limits", [(5, 0.8, (16, 1024)), (1, 0.6, (3, 8))]
)
def test_groups_match_brute_force(spark, shingle_words, threshold, class_limits):
    rng = random.Random(2)
    base_text = random_text(1, 120)
    long_doc = random_text(2, 400).split()
    short_doc = random_text(3, 14).split()
    rows = [
        *edge_case_rows(),
        (1, "Two  Words"),
        (2, "two\nwords"),
        (3, "ÉCOLE"),
        (4, "école"),
        (5, " ".join(short_doc)),
        (6, " ".join(short_doc[:12])),
        (7, " ".join(short_doc[3:])),
        (None, base_text),
        *(
            (
                100 + n,
                replace_words(base_text, rng.sample(range(120), n % 5), f"e{n % 7}"),
            )
            for n in range(60)
        ),
        *((300 - n, " ".join(long_doc[10 * n : 10 * n + 110])) for n in range(12)),
        *((400 + n, " ".join(rng.sample(long_doc[300:324], 10))) for n in range(80)),
    ]
    shingle_sets = []
    for doc_words in (words(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(doc_words[i : i + shingle_words])
                for i in range(max(len(doc_words) - shingle_words + 1, 1))
                if doc_words
            }
        )
    groups = [{row} for row in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if alike(shingle_sets[left], shingle_sets[right], Fraction(str(threshold))):
            for member in (merged_group := groups[left] | groups[right]):
                groups[member] = merged_group

    grouped = collect_and_check_rows(
        group_near_duplicates(
            documents(spark, rows), shingle_words, threshold, class_limits
        ),
        rows,
    )
    for row, shingles, group in zip(grouped, shingle_sets, groups):
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        assert (row.n_shingles, row.component_id, row.group_size) == (
            len(shingles),
            min_doc_id,
            len(group),
        ), row.doc_id
        representatives = {
            rows[member] for member in group if grouped[member].is_representative
        }
        assert [doc_id for doc_id, _ in representatives] == [min_doc_id]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_duplicates(documents(spark, [])).select("component_id").collect()
        == []
    )
