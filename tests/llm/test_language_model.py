"""Tests for the log-bilinear language model and corpus scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm.samples import (
    make_edge_case_documents,
    create_documents_df,
    split_into_words,
)
from tillframe.llm import jobs, log_bilinear
from tillframe.llm.language_model import (
    EOS_TOKEN,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from tillframe.llm.log_bilinear import LogBilinear


def tokenize(text):
    return [*map(str.encode, split_into_words(text, lower=True)), EOS_TOKEN]


def compute_expected_baseline(text, counts):
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


def make_random_network():
    network = LogBilinear.untrained(np.arange(1, 7) / 21, context=2, dimensions=3)
    network.state[0] = np.random.default_rng(0).normal(0, 0.5, network.state[0].shape)
    return network


def test_gradient_matches_finite_differences_of_nce_objective():
    network = make_random_network()
    rng = np.random.default_rng(1)
    batch_size = log_bilinear.GROUPS * log_bilinear.GROUP_SIZE
    num_noise_samples = log_bilinear.NOISE_SAMPLES
    contexts = rng.integers(6, size=(2, batch_size))
    targets = rng.integers(6, size=batch_size)
    noise = rng.integers(6, size=(log_bilinear.GROUPS, num_noise_samples))
    mask = (np.arange(batch_size) < 200).astype(np.float32)

    def compute_objective(weights):
        inputs, outputs, positions, bias = network._parts(weights)
        predicted = (
            inputs[contexts[0]] @ positions[0] + inputs[contexts[1]] @ positions[1]
        )
        odds = np.exp(predicted @ outputs.T + bias) / num_noise_samples
        noise_odds = np.take_along_axis(
            odds, noise.repeat(log_bilinear.GROUP_SIZE, 0), 1
        )
        return -mask @ (
            np.log1p(1 / odds[np.arange(batch_size), targets])
            + np.log1p(noise_odds).sum(1)
        )

    weights = network.state[0].astype(float)
    deltas = 1e-5 * np.eye(len(weights))
    numerical_gradient = [
        (compute_objective(weights + delta) - compute_objective(weights - delta)) / 2e-5
        for delta in deltas
    ]
    assert np.allclose(
        network._gradient(contexts, targets, mask, noise), numerical_gradient, atol=1e-3
    )


def test_network_learns_dependency_two_symbols_back():
    rng = np.random.default_rng(2)
    network = LogBilinear.untrained(np.full(8, 1 / 8), context=2, dimensions=8)
    contexts = rng.integers(8, size=(2, 300_000))
    network.learn(contexts[:, 1000:], (contexts[1, 1000:] + 3) % 8, rng)
    held_out_log_probs = network.log_probabilities(
        contexts[:, :1000], (contexts[1, :1000] + 3) % 8
    )
    assert np.exp(held_out_log_probs).min() > 0.9


def test_edge_case_scores_match_per_token_reference(spark, as_if_large):
    rows = [*make_edge_case_documents(), (600, "never Seen in training")]
    docs = create_documents_df(spark, rows)
    # Broadcast only a few words so that most counts must come from the join.
    config = TrainingConfig(
        word_symbols=8, spelling_symbols=8, broadcast_words=30, mixing_steps=2
    )
    model = fit_language_model(docs.filter("doc_id IS DISTINCT FROM 600"), config)
    counts = Counter(token for _, text in rows[:-1] for token in tokenize(text))
    assert len(model.common_counts.value) <= 31 < len(counts)

    def compute_token_probs(tokens, contexts):
        symbols = model.symbols.of(pa.array(tokens))
        probs_given_symbol = (
            np.array([counts[token] + 1 for token in tokens])
            / model.symbol_mass[symbols]
        )
        return (
            np.exp(model.network.log_probabilities(contexts, symbols))
            * probs_given_symbol
        )

    def compute_expected_score(text):
        padded_symbols = np.append([0, 0], model.symbols.of(pa.array(tokenize(text))))
        log_prob = np.log10(
            compute_token_probs(
                tokenize(text), np.stack([padded_symbols[1:-1], padded_symbols[:-2]])
            )
        ).sum()
        return pytest.approx(log_prob, rel=1e-5)

    unmatched_rows = collect_rows(score_texts(docs, model))
    for doc_id, text in rows:
        unmatched_rows.remove(
            (
                doc_id,
                *compute_expected_baseline(text, counts),
                compute_expected_score(text),
            )
        )
    assert not unmatched_rows

    shared_symbols = np.arange(8, 16)
    shared_symbol_probs = np.exp(
        model.network.log_probabilities(np.full((2, 8), 3), shared_symbols)
    )
    vocab_probs = compute_token_probs(list(counts), np.full((2, len(counts)), 3))
    assert vocab_probs.sum() + (
        shared_symbol_probs / model.symbol_mass[shared_symbols]
    ).sum() == pytest.approx(1, rel=1e-5)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    model = fit_language_model(
        create_documents_df(spark, []), TrainingConfig(mixing_steps=1)
    )
    ((*counts, score),) = collect_rows(
        score_texts(create_documents_df(spark, [(1, "two words")]), model)
    )
    assert counts == [1, 3, 0, 0, 0.0]
    assert -math.inf < score < 0


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_data):
    texts = dict(
        collect_rows(
            jobs.read_table(spark, medium_data, "documents").select("doc_id", "text")
        )
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        t for doc_id in texts.keys() - held_out_ids for t in tokenize(texts[doc_id])
    )
    rows = sorted(jobs.language_model_scores(spark, medium_data).collect())
    assert [row[:6] for row in rows] == [
        (
            doc_id,
            doc_id in held_out_ids,
            *compute_expected_baseline(texts[doc_id], counts),
        )
        for doc_id in sorted(texts)
    ]
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.base_score < row.score < 0 for row in held_out_rows]) > 0.95
