"""Tests for substring deduplication and the run-length index, checked against brute-force implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_and_check_rows,
)
from tillstar.llm.batches import flatten_bytes
from tillstar.llm.run_index import RunLengthIndex
from tillstar.llm.substring_dedup import remove_repeated_substrings

PASSAGES = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=4,
)


def brute_force_substring_dedup(
    rows: list[tuple], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each row."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_id_by_substring, results = {}, []
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - min_bytes + 1):
            first_id_by_substring.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_id_by_substring[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def flatten_blocks(
    blocks: list[list[bytes]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block_ids = np.repeat(np.arange(len(blocks)), [len(block) for block in blocks])
    return (
        *flatten_bytes(
            pa.array([passage for block in blocks for passage in block], pa.binary())
        ),
        block_ids,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(PASSAGES, PASSAGES), min_size=1, max_size=3), st.integers(0, 6)
)
def test_matching_statistics_return_longest_match_within_block(blocks, min_length):
    indexed_texts, patterns = zip(*blocks)
    expected = [
        max(
            n
            for n in range(len(pattern) - start + 1)
            if any(pattern[start : start + n] in text for text in block_texts)
        )
        for block_texts, block_patterns in blocks
        for pattern in block_patterns
        for start in range(len(pattern))
    ]
    actual = RunLengthIndex(*flatten_blocks(indexed_texts)).matching_statistics(
        *flatten_blocks(patterns), min_length
    )
    assert all(
        actual_len == expected_len or actual_len == 0 and expected_len < min_length
        for actual_len, expected_len in zip(actual, expected, strict=True)
    )


def test_duplicate_texts_add_at_most_two_runs():
    single_index, duplicated_index = (
        RunLengthIndex(*flatten_blocks([[random_text(1, 30).encode()] * n_copies]))
        for n_copies in (1, 200)
    )
    assert duplicated_index.n_runs <= single_index.n_runs + 2


@pytest.mark.parametrize("min_bytes, crowd", [(50, 2000), (9, 12)])
def test_substring_removal_matches_brute_force(spark, min_bytes, crowd):
    rng = random.Random(1)
    shared_text = random_text(1, 40)
    accented_text = random_text(2, 20, "éèêë")
    rows = [
        *edge_case_rows(),
        (1, shared_text),
        (2, f"#{shared_text[10:60]}#"),
        (3, f"%{shared_text[100:149]}%"),
        (4, shared_text),
        (None, shared_text),
        (5, "ab" * 400),
        (6, "ba" * 30),
        (7, f"é{accented_text}è"),
        (8, f"©{accented_text}ê"),
        (9, f"{random_text(3, 20)} one"),
        (9, f"{random_text(3, 20)} two"),
        (10, random_text(4, 20)[:30]),
        (11, random_text(4, 20)[30:60]),
        (12, random_text(4, 20)[:60]),
        *(
            (
                100 - n,
                f"{random_text(10 + n, 3)}{shared_text[rng.randrange(40) : 130]}{random_text(200 + n, 3)}",
            )
            for n in range(40)
        ),
    ]
    cleaned_rows = collect_and_check_rows(
        remove_repeated_substrings(documents(spark, rows), min_bytes, crowd), rows
    )
    for row, (spans, kept_bytes) in zip(
        cleaned_rows, brute_force_substring_dedup(rows, min_bytes)
    ):
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        ), row.doc_id
        assert row.n_bytes - row.n_removed == len(kept_bytes)
        assert row.kept_text.replace("�", "") == kept_bytes.decode(errors="ignore")


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_substrings(documents(spark, [])).select("kept_bytes").collect()
        == []
    )
