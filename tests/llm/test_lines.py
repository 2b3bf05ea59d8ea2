"""Tests for text statistics, boilerplate removal and line-block deduplication."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    collect_and_check_rows,
)
from tests.support import evaluate_column_function
from tillstar.llm.expressions import split_lines
from tillstar.llm.line_chunks import chunk_spans, remove_repeated_chunks
from tillstar.llm.line_frequency import remove_frequent_lines
from tillstar.llm.text_statistics import with_text_statistics


def test_text_statistics_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (1, "a a a a"),
        (2, "a a a"),
        (3, "x y z <#>\n\n\nx y z <#>\nX y z\n \n "),
        (4, "p q"),
    ]
    for row in collect_and_check_rows(
        with_text_statistics(documents(spark, rows)), rows
    ):
        text = row.text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        assert (row.n_words, row.word_chars) == (
            len(words),
            len(b"".join(words).decode()),
        )
        assert row.n_symbols == sum(map(text.count, "#*$%&|<>"))
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )


def test_removes_lines_above_both_per_source_thresholds(spark):
    body = [random_text(n, 12) for n in range(60)]
    cases = [
        ((1, f"{body[1]}\nPage 1 of 9", "shop"), body[1], True),
        (
            (2, f" page  2\tOF 9\r\n\n{body[2]}\nPage 2 of 9", "shop"),
            f"\n{body[2]}",
            True,
        ),
        ((3, "Page 3 of 9\nhello", "shop"), "hello", False),
        ((4, "Page 4 of 9\nhello there", "shop"), "hello there", True),
        ((5, "Page 5 of 9", "shop"), "", False),
        (
            (6, "Page 1 of 9\nPage 2 of 9\nPage 3 of 9", "blog"),
            "Page 1 of 9\nPage 2 of 9\nPage 3 of 9",
            True,
        ),
        *[((7, "Page 4 of 9", "blog"), "Page 4 of 9", True)] * 3,
        *(((n, f"Home\n{body[n]}", None), body[n], True) for n in (10, 11, 12)),
        *(
            ((n, f"Home\n{body[n]}", "large"), f"Home\n{body[n]}", True)
            for n in (20, 21, 22)
        ),
        *(((n, body[n], "large"), body[n], True) for n in range(23, 50)),
        *(
            ((doc_id, text, "odd"), text, bool(text and text.strip()))
            for doc_id, text in edge_case_rows()
        ),
    ]
    rows = [row for row, *_ in cases]
    cleaned_df = remove_frequent_lines(
        documents(spark, rows, ", source string"), max_documents=2, max_share=0.1
    )
    assert [
        (row.kept_text, row.kept) for row in collect_and_check_rows(cleaned_df, rows)
    ] == [case[1:] for case in cases]
    assert "Python" not in get_executed_plan(
        cleaned_df
    ) and "Arrow" not in get_executed_plan(cleaned_df)


def test_removes_lines_above_absolute_threshold_regardless_of_share(spark):
    unique_text_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    text_expr = f"CASE WHEN id < 21 THEN 'Sign in' WHEN id < 41 THEN 'Thanks' ELSE {unique_text_expr} END"
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "'large' AS source"
    )
    rejected_df = (
        remove_frequent_lines(docs_df).filter("NOT kept").select("doc_id", "kept_text")
    )
    assert sorted(rejected_df.collect()) == [(doc_id, "") for doc_id in range(21)]


def compute_chunk_spans(spark, texts: list[str | None], *chunk_args: int) -> list:
    return evaluate_column_function(
        spark, lambda text: chunk_spans(split_lines(text), *chunk_args), texts
    )


@pytest.mark.parametrize("min_lines, window", [(2, 2), (4, 3)])
def test_chunk_boundaries_are_shift_invariant(spark, min_lines, window):
    block = random_text(1, 600, per_line=3)
    texts = [
        f"{random_text(10 + shift, shift, per_line=1)}\n{block}"
        for shift in range(1, 6)
    ]
    boundaries = []
    for shift, spans in enumerate(
        compute_chunk_spans(spark, texts, min_lines, window), 1
    ):
        assert (spans[0].start, spans[-1].end) == (0, shift + 200)
        assert all(left.end == right.start for left, right in pairwise(spans))
        assert all(end - start >= min_lines for start, end in spans)
        boundaries.append(
            [end - shift for _, end in spans if end - shift > min_lines + window]
        )
    assert len(boundaries[0]) > 15 and all(
        doc_boundaries == boundaries[0] for doc_boundaries in boundaries
    )


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 2, min_bytes: int = 50
) -> dict[tuple, str | None]:
    """Return each row's text after removing previously seen line blocks that meet both size thresholds."""
    seen_lines = []
    line_positions = {}
    deduped_texts = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            for position in line_positions.setdefault(line, []):
                matches = [
                    current == previous
                    for current, previous in zip(lines[start:], seen_lines[position:])
                ]
                end = start + [*matches, False].index(False)
                if (
                    end - start >= min_lines
                    and len("\n".join(lines[start:end]).encode()) >= min_bytes
                ):
                    removed_indices.update(range(start, end))
            line_positions[line].append(len(seen_lines))
            seen_lines.append(line)
        seen_lines.append(None)
        deduped_texts[doc_id, text] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduped_texts


def test_keeps_only_first_occurrence_of_chunk(spark):
    shared_block = random_text(1, 200, per_line=10)
    intra_doc_block = random_text(2, 200, per_line=10)
    rows = [
        *edge_case_rows(),
        (5, f"{random_text(3, 30, per_line=10)}\n{shared_block}"),
        (2, f"{shared_block}\n{random_text(4, 20, per_line=10)}\n"),
        (None, shared_block),
        (6, shared_block.upper()),
        (7, f"{intra_doc_block}\n{intra_doc_block}"),
        *(
            (doc_id, text)
            for doc_id in (8, 9)
            for text in (
                "too\nshort",
                random_text(5, 40),
                random_text(6, 40, per_line=20),
            )
        ),
    ]
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    spans_per_doc = compute_chunk_spans(spark, [text for _, text in distinct_rows])
    seen_chunks = set()
    expected = {}
    deduped_texts = brute_force_line_dedup(rows)
    for (doc_id, text), spans in zip(distinct_rows, spans_per_doc):
        kept_chunks = []
        for chunk in (
            "\n".join(text.split("\n")[start:end]) for start, end in spans or []
        ):
            if (
                chunk not in seen_chunks
                or "\n" not in chunk
                or len(chunk.encode()) < 50
            ):
                kept_chunks.append(chunk)
            seen_chunks.add(chunk)
        expected[doc_id, text] = (
            deduped_texts[doc_id, text],
            len(spans or []) - len(kept_chunks),
        )

    cleaned_rows = collect_and_check_rows(
        remove_repeated_chunks(documents(spark, rows)), rows
    )
    assert [(row.kept_text, row.n_removed_chunks) for row in cleaned_rows] == [
        expected[row] for row in rows
    ]
    assert {row.doc_id for row in cleaned_rows if row.n_removed_lines} == {
        5,
        7,
        9,
        None,
    }


def test_fully_removes_short_duplicate_passages_in_different_contexts(spark):
    rows, expected = [], []
    for n, n_lines in enumerate([2, 3, 4, 5] * 5):
        passage = random_text(n, 12 * n_lines, per_line=12)
        a, b, c, d = (
            random_text(100 * side + n, 36, per_line=12) for side in range(1, 5)
        )
        rows += [(n, f"{a}\n{passage}\n{b}"), (100 + n, f"{c}\n{passage}\n{d}")]
        expected += [(f"{a}\n{passage}\n{b}", 0), (f"{c}\n{d}", n_lines)]
    cleaned_rows = collect_and_check_rows(
        remove_repeated_chunks(documents(spark, rows)), rows
    )
    assert [(row.kept_text, row.n_removed_lines) for row in cleaned_rows] == expected


@pytest.mark.parametrize("min_lines, min_bytes", [(2, 50), (3, 20)])
def test_dedup_of_short_blank_and_identical_lines_matches_brute_force(
    spark, min_lines, min_bytes
):
    rng = random.Random(1)
    line_pool = ["", "a", "é" * 6, "b" * 24, "c" * 25, "d" * 60]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14)))) for n in range(150)
    ]
    rows += [
        (200, "\n" * 49),
        (201, "\n" * 50),
        (202, "\n" * 50),
        (203, "\n".join(["e" * 30] * 5)),
    ]
    cleaned_df = remove_repeated_chunks(
        documents(spark, rows), min_lines, min_bytes=min_bytes
    )
    expected = brute_force_line_dedup(rows, min_lines, min_bytes)
    assert [row.kept_text for row in collect_and_check_rows(cleaned_df, rows)] == [
        expected[row] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    for transform in (
        with_text_statistics,
        remove_frequent_lines,
        remove_repeated_chunks,
    ):
        assert transform(documents(spark, [], ", source string")).collect() == []
