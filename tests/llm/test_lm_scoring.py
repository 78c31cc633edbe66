"""Test the GRU against numerical gradients and a token-by-token reference, and scores against unigram counts."""

import math
import random
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest

from creditroll.llm import queries
from creditroll.llm.arrays import lengths_to_offsets
from creditroll.llm.gru import END_TOKEN_ID, Network
from creditroll.llm.lm_scoring import fit_recurrent_model, score_documents
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import documents, edge_case_rows, read_rows

NETWORK = Network(class_bounds=(0, 1, 3, 8), hidden=4)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(NETWORK.initial_weights(np.ones(9)))
    )


def reference_sequence_score(network, flat_weights, tokens):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    w = network.unpack(flat_weights.astype(float))
    state = np.zeros(network.hidden)
    log_likelihood = 0.0
    for prev_token, token in zip([END_TOKEN_ID, *tokens], tokens):
        input_proj = w.embeddings[prev_token] @ w.input_gates + w.gate_biases[:, 0]
        state_proj = state @ w.state_gates
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        is_rare = token == network.class_bounds[-1]
        log_likelihood += log_softmax(w.rare_outputs @ np.append(state, 1))[
            int(is_rare)
        ]
        if is_rare:
            continue
        word_class = bisect_right(network.class_bounds, token) - 1
        start, end = network.class_bounds[word_class : word_class + 2]
        log_likelihood += log_softmax(w.class_outputs @ np.append(state, 1))[word_class]
        log_likelihood += log_softmax(w.word_outputs[start:end] @ np.append(state, 1))[
            token - start
        ]
    return log_likelihood


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_base_metrics(train_docs, docs):
    counts = Counter(token for _, text, *_ in train_docs for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 1) / total) for count in token_counts
        )


def test_hidden_state_persists_within_documents_and_resets_between_them(weights):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 9, length), END_TOKEN_ID] for length in (5, 0, 9_000, 5, 300)
    ]
    actual = NETWORK.log_likelihoods(
        weights, np.concatenate(docs), lengths_to_offsets(list(map(len, docs)))
    )
    assert actual == pytest.approx(
        [reference_sequence_score(NETWORK, weights, tokens) for tokens in docs]
    )


def test_window_of_only_rare_tokens_has_zero_class_and_word_gradients(weights):
    rare_tokens = np.full((3, 2), NETWORK.class_bounds[-1])
    grads = NETWORK.unpack(
        NETWORK.gradient(weights, rare_tokens, rare_tokens, np.zeros((2, 4)))[0]
    )
    assert (
        grads.rare_outputs.all()
        and not grads.class_outputs.any()
        and not grads.word_outputs.any()
    )


def test_next_token_probabilities_sum_to_one(weights):
    assert np.exp(
        NETWORK.log_likelihoods(weights, np.arange(9), np.arange(10))
    ).sum() == pytest.approx(1)


def test_frequent_tokens_are_assigned_to_small_classes():
    counts = np.array([500, *(1_000_000 // np.arange(1, 4095)), 6_000_000])
    network = Network.for_counts(counts, hidden=4)
    sizes = np.diff(network.class_bounds)
    assert sizes.sum() == len(counts) - 1 and sizes[0] == 1
    # Equal-sized classes would need two 64-way softmaxes per token.
    assert 2 + (len(sizes) + sizes[network.class_of]) @ counts[:-1] / counts.sum() < 60


@pytest.mark.parametrize(
    "counts", [[0, 0], [3, 90, 40, 40, 7, 1, 0], [9, 5, 5, 5, 5, 700]]
)
def test_initial_output_biases_match_unigram_model(counts):
    counts = np.array(counts)
    network = Network.for_counts(counts, hidden=4)
    flat_weights = network.initial_weights(counts)
    params = network.unpack(flat_weights)
    for outputs in (params.rare_outputs, params.class_outputs, params.word_outputs):
        outputs[:, :-1] = 0
    log_probs = network.log_likelihoods(
        flat_weights, np.arange(len(counts)), np.arange(len(counts) + 1)
    )
    assert np.exp(log_probs) == pytest.approx(
        (counts + 1) / (counts + 1).sum(), rel=1e-5
    )


def test_gradients_match_finite_differences(weights):
    targets = np.array(
        [[3, 8, 1, END_TOKEN_ID, 4, END_TOKEN_ID], [7, 7, 2, 5, 6, END_TOKEN_ID]]
    )
    gradient, _ = NETWORK.gradient(
        weights, np.roll(targets, 1, axis=1).T, targets.T, np.ones((2, 4))
    )

    def loss(flat_weights):
        return (
            -NETWORK.log_likelihoods(
                flat_weights, targets.ravel(), np.array([0, 4, 6, 12])
            ).sum()
            / targets.size
        )

    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_training_learns_dependencies_beyond_bigrams(spark):
    """Each closing word depends on the word three tokens earlier, which unigram and bigram models cannot capture."""

    def make_text(seed, matching):
        openers = random.Random(seed).choices(range(4), k=20)
        return " ".join(
            f"open{n} and then close{n if matching else (n + 1) % 4}" for n in openers
        )

    model = fit_recurrent_model(
        documents(spark, [(i, make_text(i, True)) for i in range(900)])
    )
    held_out_df = documents(
        spark, [(1, make_text(-1, True)), (2, make_text(-1, False))]
    )
    matched, mismatched = sorted(score_documents(held_out_df, model).collect())
    assert (
        matched.score > 0.3 * matched.base_score
        and matched.score > mismatched.score + 20
    )


def test_edge_case_scores_match_reference(spark):
    docs = edge_case_rows() + [(20, "never seen before " + "x" * 100)]
    train_docs = [row for row in edge_case_rows() if row[0] != 7]
    model = fit_recurrent_model(
        documents(spark, train_docs), named_words=24, broadcast_words=50
    )
    scored = score_documents(documents(spark, docs), model).collect()
    assert_same_rows(
        [row[:4] for row in scored], list(reference_base_metrics(train_docs, docs))
    )

    word_to_id = {
        word: i for i, word in enumerate(model.vocabulary.words[:24].to_pylist())
    }
    rare_counts = Counter(
        token
        for _, text, _ in train_docs
        for token in tokenize(text)
        if token not in word_to_id
    )
    rare_total = rare_counts.total() + len(rare_counts) + 1

    def reference_score(tokens):
        network_score = reference_sequence_score(
            model.network,
            model.weights,
            [word_to_id.get(token, 24) for token in tokens],
        ) / math.log(10)
        return network_score + sum(
            math.log10((rare_counts[token] + 1) / rare_total)
            for token in tokens
            if token not in word_to_id
        )

    expected = sorted(reference_score(tokenize(text)) for _, text, *_ in docs)
    assert sorted(row.score for row in scored) == pytest.approx(expected, rel=1e-5)


def test_uses_salted_join_for_long_word_in_every_document(spark, as_if_large):
    docs = [(i, f"word{i % 7} {'footer' * 20}") for i in range(60)]
    scored_df = score_documents(
        documents(spark, docs), fit_recurrent_model(documents(spark, docs))
    )
    assert "_salt" in physical_plan(scored_df)
    assert_same_rows(
        [row[:4] for row in scored_df.collect()],
        list(reference_base_metrics(docs, docs)),
    )


def test_model_fitted_on_empty_input_still_scores_documents(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scored = sorted(
        score_documents(docs_df, fit_recurrent_model(docs_df.limit(0))).collect()
    )
    assert [row[:4] for row in scored] == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)] and all(
        row.score < 0 for row in scored
    )


def test_query_matches_reference_counts_and_beats_unigrams_on_held_out_documents(
    spark, data_root
):
    docs = read_rows(f"{data_root}/sf0.01")
    train_docs = [row for row in docs if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = queries.language_model_scores(spark, f"{data_root}/sf0.01").collect()
    metrics = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored
    ]
    assert_same_rows(metrics, list(reference_base_metrics(train_docs, docs)))
    assert {row.doc_id for row in scored if not row.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {row.train_tokens for row in scored} == {
        sum(len(tokenize(text)) for _, text in train_docs)
    }
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.8
