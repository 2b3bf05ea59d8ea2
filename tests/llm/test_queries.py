"""Tests for corpus queries on the sample tables, checked against reference SQL, brute force or held-out labels."""

from collections import Counter
from hashlib import sha256
from math import log10
from statistics import fmean
from zlib import crc32

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import read_sample_table, words
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_same_rows
from tillstar.llm import queries
from tillstar.llm.definitions import get_sql_definition
from tillstar.llm.tables import CORPUS_SCHEMAS, read_piece_model


@pytest.fixture(scope="module")
def sample(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_sample_table(data_dir, "documents")}


def fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name", ["quality_rules", "benchmark_decontamination", "jaccard_join"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in CORPUS_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    expected = connection.execute(get_sql_definition(name))
    result_df = getattr(queries, name)(spark, data_dir)
    expected_dtypes = [
        (column, str(dtype).lower().replace("varchar", "string"))
        for column, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected.fetchall())


def test_substring_dedup_matches_brute_force(spark, data_dir, sample):
    rows = [(doc_id, row["text"]) for doc_id, row in sample.items()]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force_substring_dedup(rows, 50)
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)


def test_lm_scoring_uses_training_counts_and_generalizes_to_held_out_docs(
    spark, data_dir, sample
):
    tokens_by_doc = {
        doc_id: [*words(row["text"]), " end"] for doc_id, row in sample.items()
    }
    counts = Counter(
        token
        for doc_id in sample
        if fold(doc_id, 10)
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = queries.lm_scoring(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample)
    for row in rows:
        tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            fold(row.doc_id, 10) == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
    train_score, held_out_score = (
        fmean(row.score / row.n_subwords for row in rows if row.held_out == held_out)
        for held_out in (False, True)
    )
    assert -2.5 < held_out_score == pytest.approx(train_score, abs=0.1)


def test_language_id_accuracy_on_held_out_docs(spark, data_dir, sample):
    rows = queries.language_id(spark, data_dir).collect()
    assert len(rows) == len(sample) and all(
        row.held_out == (fold(row.doc_id, 3) == 1) for row in rows
    )
    assert (
        fmean(
            row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
        )
        > 0.95
    )


def test_quality_classifier_recall_on_held_out_docs(spark, data_dir, sample):
    predictions = {
        row.doc_id: row.predicted
        for row in queries.quality_classifier(spark, data_dir).collect()
    }
    held_out = [
        row
        for row in read_sample_table(data_dir, "labels")
        if fold(row["doc_id"], 3) == 1
    ]
    assert predictions.keys() == sample.keys()
    for label in (0, 1):
        assert (
            fmean(
                predictions[row["doc_id"]] == label
                for row in held_out
                if row["quality"] == label
            )
            > 0.9
        )


def test_full_document_encoding_matches_sentencepiece(spark, data_dir, sample):
    reference = SentencePieceProcessor(model_proto=read_piece_model())
    rows = queries.sentencepiece_encoding(spark, data_dir).collect()
    assert len(rows) == len(sample) and all(
        row.parity and row.round_trips for row in rows
    )
    assert all(
        row.token_ids == reference.encode(sample[row.doc_id]["text"]) for row in rows
    )


def test_license_scan_finds_exactly_the_declared_licenses(spark, data_dir, sample):
    license_ids = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    actual = {
        row.doc_id: set(row.licenses.split(",")) - {""}
        for row in queries.license_scan(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: {license_ids[name] for name in license_ids if name in row["text"]}
        for doc_id, row in sample.items()
    }


def test_line_dedup_empties_duplicate_docs_and_keeps_unique_lines(
    spark, data_dir, sample
):
    rows = queries.line_dedup(spark, data_dir).collect()
    line_counts = Counter(
        line for row in sample.values() for line in row["text"].split("\n")
    )
    first_id_by_text = {
        row["text"]: doc_id for doc_id, row in sorted(sample.items(), reverse=True)
    }
    for row in rows:
        text = sample[row.doc_id]["text"]
        assert {line for line in text.split("\n") if line_counts[line] == 1} <= set(
            row.kept_text.split("\n")
        )
        assert row.n_removed_bytes == len(text.encode()) - len(row.kept_text.encode())
        if (
            first_id_by_text[text] != row.doc_id
            and "\n" in text
            and min(map(len, text.split("\n"))) >= 25
        ):
            assert row.kept_text == ""
    assert any(row.kept_text == "" for row in rows)
