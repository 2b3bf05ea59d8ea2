"""Tests for the pipeline, using a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    CONFLICTING_RESULT_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
)
from tests.llm.test_classifiers import make_low_quality_text
from tests.support import make_df
from tillstar.llm.frames import materialize
from tillstar.llm.tables import CORPUS_SCHEMAS


@pytest.fixture
def write_folder(spark, tmp_path):
    def write_tables(**tables: list) -> str:
        for name, table_schema in CORPUS_SCHEMAS.items():
            make_df(spark, tables.get(name, []), table_schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_only_expected_documents(spark, write_folder):
    block = random_text(500, 300, per_line=10)
    single_line = random_text(501, 200)
    question = random_text(502, 20)
    high_quality = [(n, random_text(n, 60, per_line=12)) for n in range(90)]
    low_quality = [(n, make_low_quality_text(n)) for n in range(100, 145)]
    stage_cases = [
        (200, block),
        (201, block),
        (202, f"{random_text(503, 100, per_line=10)}\n{block}"),
        (203, single_line),
        (204, f"{single_line} more"),
        (205, f"{random_text(504, 80)} {question}"),
    ]
    labels = [(n, 1, 0) for n, _ in high_quality] + [(n, 0, 0) for n, _ in low_quality]
    data_dir = write_folder(labels=labels, benchmark=[(1, question)])
    rows = [
        (doc_id, text, text and len(text) or 0)
        for doc_id, text in (
            *high_quality,
            *low_quality,
            *stage_cases,
            *edge_case_rows(),
        )
    ]
    docs_df = documents(spark, rows, ", n_chars bigint")

    remaining_ids = {row[0] for row in rows}
    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and all(
            row.n_chars == len(row.text or "") for row in output_rows
        )
        assert all(
            row[name] == "mine"
            for row in output_rows
            for name in (*CONFLICTING_COLUMNS, *CONFLICTING_RESULT_COLUMNS)
        )
        dropped_per_stage.append(
            (remaining_ids - {row.doc_id for row in output_rows}) & set(range(1000))
        )
        remaining_ids = {row.doc_id for row in output_rows}
    assert dropped_per_stage == [{n for n, _ in low_quality}, {201}, {204}, {205}]

    encoded_rows = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    assert [row.doc_id for row in encoded_rows].count(9007) == 1 and all(
        row.round_trips for row in encoded_rows
    )
    assert (
        next(row.n_chars for row in encoded_rows if row.doc_id == 202)
        < len(stage_cases[2][1]) / 2
    )


def test_removes_duplicate_two_line_block(spark, write_folder):
    line_pair = random_text(1, 24, per_line=12)
    docs_df = documents(
        spark, [(1, f"one\n{line_pair}\ntwo"), (2, f"three\n{line_pair}\nfour")]
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, write_folder())
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: f"one\n{line_pair}\ntwo",
        2: "three\nfour",
    }


def test_empty_input_returns_no_rows(spark, write_folder):
    assert (
        corpus_pipeline.run(spark, write_folder())
        .select("doc_id", "token_ids")
        .collect()
        == []
    )
