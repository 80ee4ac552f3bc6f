from __future__ import annotations

import random

import numpy as np
import pytest

from loadline.llm import recurrent_network
from loadline.llm.arrays import lengths_to_offsets
from loadline.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from loadline.llm.recurrent_network import END, Network
from tests.llm import plainly
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

COUNTS = np.array([9.0, 30, 20, 9, 5, 4, 3, 2, 2, 1, 1])
NETWORK = Network.for_counts(COUNTS, width=3, classes=4)
WEIGHTS = np.random.default_rng(1).normal(
    0, 0.7, len(NETWORK.initial_weights(COUNTS, 0))
)


def reference_log_likelihood(symbols):
    layers = NETWORK.layers(WEIGHTS)
    bounds = NETWORK.class_bounds
    state, total = np.zeros(3), 0.0
    for prev, symbol in zip([END, *symbols], symbols):
        input_proj = layers.incoming @ [*layers.embedding[prev], 1]
        hidden_proj = layers.recurrent @ state
        reset, update = np.split(1 / (1 + np.exp(-input_proj[:6] - hidden_proj[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        class_scores = np.exp(layers.classes @ [*state, 1])
        member_scores = np.split(np.exp(layers.members @ [*state, 1]), bounds[1:-1])
        probs = [
            c / class_scores.sum() * m / m.sum()
            for c, m in zip(class_scores, member_scores)
        ]
        total += np.log(np.concatenate(probs)[symbol])
    return total


@pytest.mark.parametrize("window", [2, 7, 10_000])
def test_hidden_state_persists_across_scoring_windows(window, monkeypatch):
    monkeypatch.setattr(recurrent_network, "SCORING_WINDOW", window)
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(1, 11, length), END] for length in (5, 0, 90, 17, 17, 1)]
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = NETWORK.log_likelihoods(WEIGHTS, np.concatenate(texts), offsets)
    assert actual == pytest.approx(
        [reference_log_likelihood(text) for text in texts], rel=1e-5
    )


@pytest.mark.parametrize("bias", [-500.0, 500.0])
def test_softmax_is_stable_for_extreme_logits(bias):
    shifted_weights = WEIGHTS.astype(np.float32)
    symbols = np.array([3, 9, 10, END])
    layers = NETWORK.layers(shifted_weights)
    layers.classes[:, -1] += bias
    layers.members[:, -1] += bias
    (actual,) = NETWORK.log_likelihoods(
        shifted_weights, symbols, lengths_to_offsets([4])
    )
    assert actual == pytest.approx(reference_log_likelihood(symbols), abs=1e-3)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 11, (7, 5))
    state = rng.normal(0, 0.5, (3, 5))

    def loss(weights):
        return NETWORK.gradient(weights, symbols, state)[0]

    steps = 1e-5 * np.eye(len(WEIGHTS))
    expected = [(loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-5 for step in steps]
    assert NETWORK.gradient(WEIGHTS, symbols, state)[1] == pytest.approx(
        expected, abs=1e-6
    )


def test_model_learns_dependencies_beyond_bigrams(spark):
    def make_text(seed, matched=True):
        """Generate synthetic clauses whose first and last words share a number if `matched`."""
        rng = random.Random(seed)
        numbers = [rng.randrange(6) for _ in range(40)]
        return " ".join(
            f"open{n} then close{n if matched else (n + 1) % 6}" for n in numbers
        )

    model = train_language_model(
        documents(spark, [(seed, make_text(seed)) for seed in range(400)])
    )
    held_out_df = documents(
        spark, [(1, make_text(1000)), (2, make_text(1000, matched=False))]
    )
    matched_row, mismatched_row = (
        score_documents(held_out_df, model).orderBy("doc_id").collect()
    )
    assert 0.35 * matched_row.base_score < matched_row.score < -40 * np.log10(6) * 0.9
    assert mismatched_row.score < 2 * matched_row.score


def test_scores_are_independent_of_broadcast_word_list_size(spark):
    texts = [generate_text(seed, 120) for seed in range(20)]
    docs = documents(spark, enumerate(texts))

    def train_and_score(listed_words):
        config = TrainingConfig(
            vocabulary=10, listed_words=listed_words, min_parts=1, replicas=1
        )
        model = train_language_model(docs.filter("doc_id < 15"), config)
        return score_documents(docs, model).drop("text").toArrow()

    result = train_and_score(10)
    unigram_scores = plainly.compute_unigram_scores(texts, texts[:15])
    assert_same_rows(result, train_and_score(100_000))
    expected = [
        (doc_id, n, known, base)
        for doc_id, (n, known, _, base) in enumerate(unigram_scores)
    ]
    assert_same_rows(result.drop_columns("score"), expected)
