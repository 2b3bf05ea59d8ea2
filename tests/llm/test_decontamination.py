"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_and_check_rows,
    words,
)
from tests.support import make_df
from tillstar.llm.decontamination import find_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("filter_bits", [2**26, 64])
def test_hits_match_brute_force_regardless_of_filter_saturation(spark, filter_bits):
    question = random_text(1, 25).split()
    items = [
        (10, " ".join(question)),
        (10, " ".join(question)),
        (9, " ".join(question[5:15])),
        (2, "Ωne"),
        (3, "red, green"),
        (4, "a b c a b c a b c a"),
        (5, "to be or not to be"),
        (None, "nameless item"),
        (6, None),
        (7, "?!"),
    ]
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(2, 8)} {'; '.join(question).upper()}."),
        (2, " ".join(question[:9])),
        (3, " ".join(question[9:18])),
        (4, " ".join([*question[:10], "gap", *question[15:]])),
        (5, "RED-green red_green green red"),
        (6, "b c a b c a b c a b"),
        (7, "a b c " * 6),
        (8, "to be or not to be or not to be"),
        (None, "a nameless item"),
    ]
    result = find_contamination(
        documents(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        filter_bits=filter_bits,
    )
    for row in collect_and_check_rows(result, rows):
        doc_words, hit_positions, item_ids = words(row.text, WORD_PATTERN), set(), set()
        for item_id, item in (
            (item_id, words(text, WORD_PATTERN)) for item_id, text in items
        ):
            size = min(len(item), 10)
            windows = {
                tuple(item[i : i + size]) for i in range(len(item) - size + 1) if item
            }
            for start in (
                i
                for i in range(len(doc_words))
                if tuple(doc_words[i : i + size]) in windows
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(doc_words),
            len(hit_positions),
            bool(hit_positions),
        ), row.doc_id
        assert [i for start, end in row.hit_spans for i in range(start, end)] == sorted(
            hit_positions
        )
        assert row.item_ids == sorted(item_ids - {None})


def test_lower_containment_matches_edited_but_not_reordered_copies(spark):
    item = random_text(1, 20).split()
    texts = [
        [*item[:9], "changed", *item[10:]],
        [*item[:9], "inserted", *item[9:]],
        [*item[10:], *item[:10]],
        [word if i % 4 else "changed" for i, word in enumerate(item)],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    result = find_contamination(
        documents(spark, rows), benchmark, window_words=20, containment=0.8
    )
    assert [row.contaminated for row in collect_and_check_rows(result, rows)] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_input_returns_no_hits(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in result.collect()] == [
        (2, 0, [])
    ] * len(rows)
