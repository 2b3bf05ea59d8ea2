"""Tests for language identification, the quality classifier and training data sampling. The languages are synthetic."""

from zlib import crc32

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_and_check_rows,
)
from tests.support import make_df, collect_sorted_rows
from tillstar.llm.language_id import (
    NgramHasher,
    fit_language_identifier,
    identify_languages,
)
from tillstar.llm.quality_classifier import fit_quality_model, score_quality
from tillstar.llm.sampling import training_sample
from tillstar.llm.tables import quality_examples

ALPHABETS = {"north": "aeiklnst", "south": "aeomprsu", "east": "αειλμνοσ"}
EXAMPLE_SCHEMA = "text string, label int"


def test_kernel_counts_shared_ngrams():
    texts = [b"banana", b"", b"a", b"nab, ban", b"ab"]
    normalized = [text.replace(b",", b" ") for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in normalized
    ]
    (presence,) = NgramHasher(longest=3, bits=20).presence(pa.array(texts))
    assert (presence.astype(int) @ presence.T).tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]


def test_identifies_language_of_unseen_texts(spark):
    languages = list(ALPHABETS) * 20
    training = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    training += [
        (100, random_text(100, 30), None),
        (101, None, "west"),
        (102, "12 34", "west"),
    ]
    model = fit_language_identifier(
        documents(spark, training, ", lang string"), landmarks=15
    )
    assert model.languages == sorted(ALPHABETS)

    unseen = [
        (n, random_text(500 + n, 4 + 10 * n, ALPHABETS[lang]).upper())
        for n, lang in enumerate(languages)
    ]
    rows = [*unseen, (200, "12 + 34 = 46 😀"), *edge_case_rows()]
    identified = collect_and_check_rows(
        identify_languages(documents(spark, rows), model), rows
    )
    assert [row.lang_pred for row in identified[: len(unseen)]] == languages
    for row in identified:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in ALPHABETS and 0 <= row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )


def make_low_quality_text(seed: int) -> str:
    words = random_text(seed, 40).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * 40),
    ][seed % 3]


def test_quality_model_rejects_unseen_low_quality_text_and_is_partition_invariant(
    spark,
):
    training = [
        *((random_text(n, 40), 1) for n in range(90)),
        *((make_low_quality_text(n), 0) for n in range(100, 145)),
        ("x", None),
        ("y", 7),
    ]
    model, repartitioned_model = (
        fit_quality_model(
            make_df(spark, training, EXAMPLE_SCHEMA).repartition(n), buckets=2**14
        )
        for n in (1, 5)
    )
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)

    rows = [
        *((n, random_text(n, 60)) for n in range(200, 230)),
        *((n, make_low_quality_text(n)) for n in range(300, 330)),
        *edge_case_rows(),
    ]
    scored = collect_and_check_rows(score_quality(documents(spark, rows), model), rows)
    assert [row.predicted for row in scored[:60]] == [1] * 30 + [0] * 30
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


def test_empty_training_set_gives_default_predictions(spark):
    empty_docs = documents(spark, [], ", lang string")
    single_doc = documents(spark, [(1, "words")])
    quality_model = fit_quality_model(make_df(spark, [], EXAMPLE_SCHEMA))
    lang_id_model = fit_language_identifier(empty_docs)
    assert collect_sorted_rows(
        score_quality(single_doc, quality_model), "score", "predicted"
    ) == [(0.5, 1)]
    assert collect_sorted_rows(
        identify_languages(single_doc, lang_id_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert (
        score_quality(empty_docs, quality_model).collect()
        == identify_languages(empty_docs, lang_id_model).collect()
        == []
    )


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    examples = make_df(
        spark, [(f"text {n}", int(n < 10)) for n in range(3000)], EXAMPLE_SCHEMA
    )
    sample, labels = training_sample(examples, max_rows=100, shards=2, balanced=True)
    counts = dict(collect_sorted_rows(sample.groupBy("label").count()))
    assert labels == [0, 1] and counts[1] == 10 and 25 < counts[0] <= 90


def test_held_out_labels_are_excluded_from_training(spark):
    docs = make_df(spark, [(n, str(n)) for n in range(8)], "doc_id bigint, text string")
    labels = make_df(
        spark, [(n, 1) for n in range(8)] * 2, "doc_id bigint, quality int"
    )
    expected = [(str(n), 1) for n in range(8) if crc32(str(n).encode()) % 3 != 1]
    assert (
        collect_sorted_rows(quality_examples(docs, labels)) == expected
        and len(expected) < 8
    )
