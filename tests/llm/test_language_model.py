"""Tests for the attention layer, context windows, model training and the word-count baseline."""

import random
from collections import Counter
from itertools import product
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_and_check_rows,
    words,
)
from tillstar.llm.attention import (
    Attention,
    Optimiser,
    Weights,
    build_windows,
    exp_in_place,
)
from tillstar.llm.batches import lengths_to_offsets
from tillstar.llm.fluency import compute_fluency_scores
from tillstar.llm.language_model import (
    LanguageModel,
    score_with_language_model,
    train_language_model,
    with_subwords,
)
from tillstar.llm.lexicon import fit_lexicon
from tillstar.llm.word_counts import count_words, score_by_word_counts


def random_weights() -> Weights:
    rng = np.random.default_rng(1)
    return Weights(
        *(rng.normal(0, 0.7, param.shape) for param in Weights.initial(11, 3, 4, 6))
    )


def test_gradients_match_finite_differences():
    weights = random_weights()
    ids = np.arange(12).reshape(2, 6)
    classes = ids[:, :4] % 3
    loss_mask = ids[:, :4] != 7
    gradients = Attention(weights, ids, 4).gradients(classes, loss_mask)
    for param, gradient in zip(weights, gradients):
        for i in range(param.size):
            losses = []
            for step in (1e-6, -1e-6):
                param.flat[i] += step
                losses.append(
                    -Attention(weights, ids, 4)
                    .log_probabilities(classes)[loss_mask]
                    .sum()
                )
                param.flat[i] -= step
            assert gradient.flat[i] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_float32_exp_is_accurate_positive_and_monotonic():
    narrow_range = np.linspace(-6, 6, 999, dtype=np.float32)
    wide_range = np.linspace(-99, 99, 999, dtype=np.float32)
    assert np.allclose(
        exp_in_place(narrow_range.copy()), np.exp(narrow_range), rtol=3e-4, atol=0
    )
    values = exp_in_place(wide_range)
    assert values[0] > 0 and isfinite(values[-1]) and (np.diff(values) >= 0).all()


def test_float32_gradients_match_float64():
    weights = random_weights()
    ids = np.arange(12).reshape(2, 6)
    grads_float64, grads_float32 = (
        Attention(params, ids, 4).gradients(ids[:, :4] % 3, ids[:, :4] != 7).flat()
        for params in (weights, weights.with_values(weights.flat()))
    )
    assert np.linalg.norm(grads_float32 - grads_float64) < 1e-3 * np.linalg.norm(
        grads_float64
    )


def test_predictions_sum_to_one_and_are_causal():
    ids = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 9, 5, 6]])
    layer = Attention(random_weights(), ids, 6)
    log_probs = np.array(
        [layer.log_probabilities(np.full(ids.shape, class_id)) for class_id in range(3)]
    )
    assert np.allclose(np.exp(log_probs).sum(axis=0), 1)
    assert (
        np.isclose(log_probs[0, 0], log_probs[0, 1]).tolist()
        == [True] * 3 + [False] * 3
    )


@pytest.mark.parametrize("context, stride", [(16, 12), (4, 4), (5, 1)])
def test_windows_predict_each_token_once_within_text_boundaries(context, stride):
    offsets = lengths_to_offsets(np.array([0, 1, 11, 12, 13, 50, 0]))
    windows, bounds = build_windows(
        np.arange(offsets[-1]), offsets, context, stride, end=-2, padding=-1
    )
    for i in range(len(offsets) - 1):
        doc_windows, expected = windows[bounds[i] : bounds[i + 1]], [
            *range(offsets[i], offsets[i + 1]),
            -2,
        ]
        assert [
            token_id for token_id in doc_windows[:, -stride:].ravel() if token_id != -1
        ] == expected
        assert set(doc_windows.ravel()) <= {-1, *expected}
        assert np.array_equal(doc_windows[1:, :-stride], doc_windows[:-1, stride:])


def test_attention_learns_context_beyond_previous_token():
    ids = np.random.default_rng(0).integers(0, 4, (6000, 1)) * np.tile(
        [1, 0], 12
    ) + np.tile([0, 4], 12)
    offsets = lengths_to_offsets(np.full(len(ids), 24))
    model = LanguageModel(
        b"",
        np.array([0, 1, 2, 3, 4, 5, 0]),
        np.zeros(7),
        Weights.initial(6, 6, 8, 8),
        stride=4,
    )
    model.learn(ids.ravel(), offsets, Optimiser(model.weights, 0.02))
    bigram_baseline = 12 * log10(1 / 4)
    assert model.log10_probabilities(ids.ravel(), offsets).mean() > bigram_baseline / 2


def test_long_training_does_not_diverge():
    # Synthetic three-token words, with Zipf-distributed frequencies to mimic real text.
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.1, (50_000, 3)) % 8000)[rng.zipf(1.1, 800_000) % 50_000].ravel()
    offsets = lengths_to_offsets(np.full(2000, 1200))
    classes = np.append(np.arange(8001) % 16, 0)
    model = LanguageModel(
        b"", classes, np.zeros(8002), Weights.initial(8001, 16, 8, 16), stride=12
    )
    model.learn(ids, offsets, Optimiser(model.weights, 0.05))
    assert np.isfinite(model.weights.flat()).all()
    assert (
        model.log10_probabilities(ids[: offsets[50]], offsets[:51])
        > 1200 * log10(1 / 10)
    ).all()


def test_model_scores_training_word_order_above_shuffled(spark):
    sentence = "the small cat sat on a warm mat and then slept".split()
    training = [(n, " ".join((sentence * 40)[n % 11 :])) for n in range(1200)]
    model = train_language_model(documents(spark, training))
    assert np.allclose(
        np.bincount(model.classes[:-1], np.exp(model.log_shares[:-1])), 1
    )

    rows = [
        (1, " ".join(sentence * 3)),
        (2, " ".join(random.Random(0).sample(sentence * 3, 33))),
        *edge_case_rows(),
    ]
    ordered, shuffled, *edge_cases = collect_and_check_rows(
        score_with_language_model(documents(spark, rows), model), rows
    )
    assert (
        ordered.score > shuffled.score / 2
        and ordered.n_subwords == shuffled.n_subwords == 34
    )
    assert all(isfinite(row.score) and row.score < 0 for row in edge_cases)
    assert {row.n_subwords for row in edge_cases if not (row.text or "").strip()} == {1}


def test_model_outperforms_baseline_on_held_out_texts_with_long_words(spark):
    # Two synthetic languages whose words each span several subwords.
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices(alphabet, k=9)) for _ in range(60)]
        for alphabet in ("bcdfghj", "kpqvwxz")
    ]
    rows = [(n, " ".join(rng.choices(vocabularies[n % 2], k=150))) for n in range(1000)]
    scored = compute_fluency_scores(documents(spark, rows), col("doc_id") < 50).filter(
        "held_out"
    )
    score, base_score = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 50 * 150 * log10(1 / 60)


@pytest.mark.parametrize("limit", [2, 99])
def test_text_probabilities_sum_to_one_regardless_of_lexicon_size(spark, limit):
    starts_word = np.array([False, True, True, True])
    training = [[1, 0, 2, 1, 0, 2, 1, 0, 1, 1, 0, 2], [2, 0, 0], []]
    lexicon = fit_lexicon(
        spark.createDataFrame([(bytes(ids),) for ids in training], "ids binary"),
        starts_word,
        limit,
    )
    log_shares = np.log([1, 0.05, 0.05, 0.9, 1])
    model = LanguageModel(
        b"",
        np.array([0, 1, 1, 1, 0]),
        log_shares,
        Weights.initial(4, 2, 4, 4),
        3,
        lexicon,
    )
    texts = [ids for length in range(12) for ids in product(range(3), repeat=length)]
    ids = np.array([token_id for text in texts for token_id in text], np.uint8)
    assert (
        0.995
        < (
            10
            ** model.log10_probabilities(ids, lengths_to_offsets(list(map(len, texts))))
        ).sum()
        < 1.00001
    )


def test_pretokenized_input_gives_same_model_and_scores(spark):
    rows = [(1, random_text(1, 400, "ab")), *edge_case_rows()]
    docs = documents(spark, rows)
    text_model = train_language_model(docs)
    subword_model = train_language_model(with_subwords(docs), "subwords")
    assert np.array_equal(text_model.weights.flat(), subword_model.weights.flat())
    expected = collect_and_check_rows(score_with_language_model(docs, text_model), rows)
    actual = collect_and_check_rows(
        score_with_language_model(with_subwords(docs), subword_model, "subwords"), rows
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )


def test_baseline_is_exact_with_partially_broadcast_vocabulary(spark):
    training = [
        (1, "The the THE cat É"),
        (1, "The the THE cat É"),
        (2, None),
        (3, random_text(1, 400, "ab")),
        (4, "x" * 99),
    ]
    rows = [*training, (5, "the é dog"), *edge_case_rows()]
    counts = Counter(token for _, text in training for token in [*words(text), " end"])
    total = counts.total() + 0.1 * (len(counts) + 1)
    scored = score_by_word_counts(
        documents(spark, rows), count_words(documents(spark, training)), common_words=20
    )
    for row in collect_and_check_rows(scored, rows):
        tokens = [*words(row.text), " end"]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.1) / total) for token in tokens)
        )


def test_combined_scoring_matches_separate_scoring(spark):
    rare_word = "x" * 99
    docs = documents(
        spark,
        [
            (1, random_text(1, 400, "ab")),
            (4, rare_word),
            (4, rare_word),
            (5, f"{rare_word} y"),
            *edge_case_rows(),
        ],
    )
    training = docs.filter("doc_id IS DISTINCT FROM 5")
    attention_scored = score_with_language_model(docs, train_language_model(training))
    separate = score_by_word_counts(attention_scored, count_words(training))
    columns = ["doc_id", "n_tokens", "n_known", "n_subwords", "base_score", "score"]
    combined = compute_fluency_scores(docs, col("doc_id") == 5)
    actual, expected = (
        scored.select(columns).orderBy(columns).collect()
        for scored in (combined, separate)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert compute_fluency_scores(documents(spark, []), lit(False)).collect() == []


def test_scores_are_defined_for_empty_training_set(spark):
    empty_docs = documents(spark, [])
    counts = count_words(empty_docs)
    model = train_language_model(empty_docs)
    (row,) = score_by_word_counts(
        score_with_language_model(documents(spark, [(1, "a b")]), model), counts
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and isfinite(
        row.score
    )
    assert (
        score_by_word_counts(
            score_with_language_model(empty_docs, model), counts
        ).collect()
        == []
    )
