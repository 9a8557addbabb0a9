"""Test the GRU against a reference implementation and numerical gradients, and unigram scores against SQL."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fairsketch.llm import queries, queries_sql
from fairsketch.llm.gru import GruModel, windows
from fairsketch.llm.lm_scoring import train_language_model
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    collect_sorted_by_doc_id,
    make_docs_df,
    generate_text,
)

CLASS_OFFSETS = np.array([0, 1, 3, 7])


@pytest.fixture
def network():
    num_params = len(GruModel(CLASS_OFFSETS, units=3).vector)
    return GruModel(
        CLASS_OFFSETS, 3, np.random.default_rng(0).normal(0, 0.7, num_params)
    )


def reference_log_probs(network, symbols):
    """Return the log probability of each symbol in a document, using the standard GRU equations."""
    state, prev_symbol, log_probs = np.zeros(network.units), -1, []
    for symbol in symbols:
        input_proj = (network.input_weights @ network.embeddings[prev_symbol]).reshape(
            3, -1
        )
        state_proj = (network.state_weights @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * state_proj[2]
        )
        class_id = network.classes[symbol]
        class_scores, symbol_scores = (
            np.exp(w @ np.append(state, 1))
            for w in (network.class_weights, network.symbol_weights)
        )
        log_probs.append(
            np.log(
                class_scores[class_id]
                / class_scores.sum()
                * symbol_scores[symbol]
                / symbol_scores[network.classes[:-1] == class_id].sum()
            )
        )
        prev_symbol = symbol
    return log_probs


@pytest.mark.parametrize("steps", [1, 4, 1000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, steps
):
    rng = np.random.default_rng(1)
    docs = [
        rng.integers(7, size=length)
        for length in [1, 90, 2, 17, *rng.integers(1, 6, size=1100)]
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)]), steps
    )
    np.testing.assert_allclose(
        scores, [sum(reference_log_probs(network, doc)) for doc in docs]
    )


def test_probabilities_of_all_fixed_length_documents_sum_to_one(network):
    symbols = np.ravel(list(product(range(7), repeat=3)))
    assert np.exp(
        network.log_likelihoods(symbols, np.arange(0, len(symbols) + 1, 3))
    ).sum() == pytest.approx(1)


def test_backpropagation_matches_numerical_gradients(network):
    symbols = np.random.default_rng(2).integers(7, size=17)
    offsets = np.array([0, 6, 9, 10, 17])
    (window,) = windows(symbols, offsets, lanes=np.array([0, 9, 17]), steps=20)
    gradient, _ = network.backpropagate(window, np.zeros((3, 2)))

    def compute_loss(delta):
        return (
            -network.with_vector(network.vector + delta)
            .log_likelihoods(symbols, offsets)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_counts_and_base_scores_match_sql(spark, corpus_dir):
    result = queries.text_likelihoods(spark, corpus_dir)
    assert_matches_corpus_sql(
        result.drop("score"), corpus_dir, queries_sql.UNIGRAM_LIKELIHOODS
    )
    assert all(-np.inf < row.score < 0 for row in result.collect())


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.text_likelihoods(spark, sample_dir).where("held_out")
    assert (
        held_out_df.agg(avg((col("score") > col("base_score")).cast("int"))).first()[0]
        > 0.9
    )


def test_gru_learns_word_order(spark):
    words = [f"w{n}" for n in range(12)]
    texts = [" ".join((words * 30)[n % 12 : 100 + n % 173]) for n in range(4000)]
    model = train_language_model(make_docs_df(spark, texts))
    scores_df = model.score(
        make_docs_df(spark, [" ".join(words * 5), " ".join(words[::-1] * 5)])
    )
    (forward_score, forward_base), (reversed_score, reversed_base) = (
        collect_sorted_by_doc_id(scores_df, "score", "base_score")
    )
    assert (
        forward_base == pytest.approx(reversed_base)
        and forward_score > forward_base + 20
        and reversed_score < reversed_base
    )


def test_scores_match_for_broadcast_and_joined_counts(spark):
    docs_df = make_docs_df(spark, [generate_text(seed, 80) for seed in range(60)])
    train_df = docs_df.where("doc_id < 40")
    broadcast_scores_df, joined_scores_df = (
        train_language_model(train_df, symbols=5, common_tokens=n).score(docs_df)
        for n in (2**18, 30)
    )
    assert_rows_equal(joined_scores_df, collect_rows(broadcast_scores_df))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = train_language_model(make_docs_df(spark, [])).score(
        make_docs_df(spark, ["a b", None])
    )
    assert collect_sorted_by_doc_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
