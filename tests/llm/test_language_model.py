import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import language_model, queries
from riskloom.llm.gru import EOS_ID, Network
from riskloom.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def network():
    template = Network(np.array([0, 1, 4, 9]), hidden=3)
    return Network(
        template.bounds,
        3,
        np.random.default_rng(1).normal(0, 0.7, len(template.weights)),
    )


def compute_expected_log_likelihood(network: Network, symbols) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(network.hidden), 0.0
    for previous, symbol in zip([EOS_ID, *symbols], symbols):
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.bounds, symbol, "right") - 1
        start, end = network.bounds[class_id : class_id + 2]
        total += log_softmax(network.class_outputs @ [*state, 1])[class_id]
        total += log_softmax(network.symbol_outputs[start:end] @ [*state, 1])[
            symbol - start
        ]
    return total


def compute_expected_base_scores(train_docs: list, eval_docs: list) -> list[tuple]:
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    normalizer = counts.total() + len(counts) + 1
    doc_counts = [
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text in eval_docs
    ]
    return [
        (
            n,
            len(c),
            sum(map(bool, c)),
            math.fsum(math.log10((x + 1) / normalizer) for x in c),
        )
        for n, c in doc_counts
    ]


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = rng.integers(0, 9, (7, 5))
    state = rng.normal(size=(5, 3))

    def loss(weights):
        perturbed = Network(network.bounds, 3, weights)
        states, _ = perturbed.run(window[:-1], state)
        return -perturbed.predict(states.reshape(-1, 3), window[1:].ravel())[0].sum()

    steps = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.backpropagate(window, state)[0].weights, expected, atol=1e-6
    )


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(3)
    docs = [[*rng.integers(1, 9, length), EOS_ID] for length in (0, 9000, 3, 3, 700, 1)]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    np.testing.assert_allclose(
        actual, [compute_expected_log_likelihood(network, doc) for doc in docs]
    )


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sequences = [
        [f"w{(start + n) % 20}" for n in range(30)]
        for start in rng.choices(range(20), k=400)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, sequences)))
    config = TrainingConfig(phases=2, updates=40, max_lanes=4)
    model = fit_language_model(docs_df, config)
    eval_df = documents(
        spark,
        [(1, " ".join(sequences[0])), (2, " ".join(rng.sample(sequences[0], 30)))],
    )
    ordered, shuffled = sorted(score_documents(eval_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score
    refitted = fit_language_model(docs_df.repartition(3), config)
    assert np.array_equal(refitted.network.weights, model.network.weights)


def test_edge_case_rows_and_tail_words_are_scored_exactly(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(language_model, "_MAX_HEAD_WORDS", 8)
    train_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, prose(1, 500) + " " + "long" * 50),
        (7, "again"),
        (None, "Again"),
    ]
    eval_docs = [*train_docs, (7, "again"), (8, prose(1, 30_000))]
    untrained = fit_language_model(
        documents(spark, train_docs), TrainingConfig(vocabulary=3, phases=0)
    )
    rows = score_documents(documents(spark, eval_docs), untrained).collect()
    assert_same_rows(
        [row[:4] for row in rows], compute_expected_base_scores(train_docs, eval_docs)
    )
    # Untrained, the symbol probabilities and each word's share of the rare-word symbol reduce to the unigram model.
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-5
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(empty_df, model).isEmpty()


def test_query_beats_baseline_on_held_out_documents(spark, corpus_dir):
    docs = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 7 != 2]
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_same_rows(base_scores, compute_expected_base_scores(train_docs, docs))
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95
