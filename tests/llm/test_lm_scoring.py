from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pitchpace.llm import queries
from pitchpace.llm.hidden_markov import WINDOW, HiddenMarkovModel
from pitchpace.llm.lm_scoring import (
    SHUFFLE_CLEANUP_SETTING,
    TrainingSettings,
    score_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_numbered_documents,
    generate_text,
)

SEQUENCES = [[2, 0, 3], [1], [0, 1, 1, 2, 3], [3, 3, 0]]


@pytest.fixture
def model() -> HiddenMarkovModel:
    rng = np.random.default_rng(1)
    params = (
        rng.dirichlet([1] * 3),
        rng.dirichlet([1] * 3, 3),
        rng.dirichlet([1] * 4, 3).T,
    )
    return HiddenMarkovModel(*params)


def flatten_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])


def compute_path_probabilities(model, sequence) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * math.prod(model.transition[step] for step in itertools.pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(sequence, path))
        for path in itertools.product(range(3), repeat=len(sequence))
    }


def expected_baseline(rows, is_held_out) -> Counter:
    tokenized_docs = [
        (doc_id, [*brute_force.tokenize_lowercase(text), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for t in tokens
    )
    total = counts.total() + len(counts) + 1
    return to_multiset(
        (doc_id, is_held_out(doc_id), len(tokens), n_known, counts.total(), log_prob)
        for doc_id, tokens in tokenized_docs
        for n_known in [sum(t in counts for t in tokens)]
        for log_prob in [
            round(math.fsum(math.log10((counts[t] + 1) / total) for t in tokens), 4)
        ]
    )


def extract_baseline(rows) -> Counter:
    return to_multiset((*row[:5], round(row.base_score, 4)) for row in rows)


def compute_reference_scores(texts, train_slice, settings) -> list[float]:
    """Train and score with textbook Baum-Welch, using one emission table and no windowing."""
    tokenized_docs = [[*brute_force.tokenize_lowercase(text), "</S>"] for text in texts]
    vocab = {word: i for i, word in enumerate(set(itertools.chain(*tokenized_docs)))}
    sequences = [[vocab[word] for word in tokens] for tokens in tokenized_docs]
    counts = np.bincount(np.concatenate(sequences[train_slice]), minlength=len(vocab))[
        :, None
    ]
    emit_counts = counts * settings.first_shares(
        pa.array([word.encode() for word in vocab])
    )
    trans_counts = 0 * settings.first_transitions
    init_counts = np.zeros(settings.states)
    for _ in range(settings.iterations + 1):
        transition = (trans_counts + settings.first_transitions) / (
            trans_counts.sum(axis=1)[:, None] + 1
        )
        initial = (init_counts + 1 / settings.states) / (init_counts.sum() + 1)
        scaled_counts = (
            (1 - settings.smoothing)
            * emit_counts
            / emit_counts.sum(axis=0)
            * counts.sum()
        )
        emission = scaled_counts + settings.smoothing * counts + 1
        emission /= counts.sum() + np.count_nonzero(counts) + 1
        emit_counts = 0 * emit_counts
        trans_counts = 0 * trans_counts
        init_counts = 0 * init_counts
        scores = []
        for doc_index, sequence in enumerate(sequences):
            forward = []
            scales = []
            backward = np.ones(settings.states)
            for token_id in sequence:
                joint = (forward[-1] @ transition if forward else initial) * emission[
                    token_id
                ]
                scales.append(joint.sum())
                forward.append(joint / joint.sum())
            scores.append(np.log10(scales).sum())
            if doc_index in range(len(texts))[train_slice]:
                for t in range(len(sequence) - 1, 0, -1):
                    emit_counts[sequence[t]] += forward[t] * backward
                    weighted_backward = emission[sequence[t]] * backward / scales[t]
                    trans_counts += (
                        np.outer(forward[t - 1], weighted_backward) * transition
                    )
                    backward = transition @ weighted_backward
                emit_counts[sequence[0]] += forward[0] * backward
                init_counts += forward[0] * backward
    return scores


@pytest.mark.parametrize("window", [1, 2, WINDOW])
def test_forward_recursion_sums_over_all_paths(model, window):
    expected = [
        sum(compute_path_probabilities(model, sequence).values())
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(
        *flatten_sequences(SEQUENCES), window
    ) == pytest.approx(np.log10(expected))


@pytest.mark.parametrize("window", [1, 2, WINDOW])
def test_expected_counts_weight_paths_by_posterior(model, window):
    expected = np.zeros((4 + 3 + 1, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(model, sequence)
        for path, probability in path_probs.items():
            row_indices = [*sequence, *(4 + state for state in path[:-1]), 7]
            posterior = probability / sum(path_probs.values())
            np.add.at(expected, (row_indices, [*path, *path[1:], path[0]]), posterior)
    assert model.expected_counts(
        *flatten_sequences(SEQUENCES), window
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("changes", "tolerance"),
    [({"share_bytes": 8, "window": 50, "block_bytes": 4000}, 1e-11), ({}, 1e-4)],
)
def test_scores_match_reference_baum_welch(spark, changes, tolerance):
    texts = [generate_text(n, 37 * n, "abcd" if n % 2 else "defgh") for n in range(16)]
    texts.append(" ".join(texts[8:]))
    settings = TrainingSettings(states=3, iterations=3, **changes)
    original_cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    actual = score_documents(
        make_numbered_documents(spark, texts), col("doc_id") < 4, settings
    )
    expected = compute_reference_scores(texts, slice(4, None), settings)
    assert [row.score for row in sorted(actual.collect())] == pytest.approx(
        expected, rel=tolerance
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == original_cleanup_setting


def test_training_recovers_hidden_states_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    hidden_states = [np.cumsum(rng.random(400) < 0.05) % 2 for _ in range(30)]
    sequences = [2 * states + rng.integers(2, size=400) for states in hidden_states]
    docs = make_numbered_documents(
        spark, [" ".join(map(str, sequence)) for sequence in sequences]
    )
    settings = TrainingSettings(states=2, iterations=8, smoothing=0.001, share_bytes=8)
    single_partition_scores, multi_partition_scores = (
        [
            row.score
            for row in sorted(
                score_documents(docs.repartition(n), None, run_settings).collect()
            )
        ]
        for n, run_settings in [(1, settings), (5, replace(settings, block_bytes=8000))]
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores)
    transition = np.array([[0.95, 0.05], [0.05, 0.95]])
    true_model = HiddenMarkovModel(
        transition[0], transition, np.eye(2).repeat(2, axis=0) / 2
    )
    eos_correction = math.log10((400 / 401) ** 400 / 401)
    expected = (
        true_model.log10_likelihoods(*flatten_sequences(sequences)) + eos_correction
    )
    assert sum(multi_partition_scores) == pytest.approx(expected.sum(), rel=0.005)


def test_query_beats_unigram_baseline_on_held_out_texts(spark, sample_dir, sample_rows):
    actual = queries.hmm_scores(spark, sample_dir).collect()
    expected = expected_baseline(
        sample_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert extract_baseline(actual) == expected
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1


@pytest.mark.parametrize("states", [1, 8])
def test_edge_case_rows(odd_docs, states):
    settings = TrainingSettings(states, iterations=1, block_bytes=50_000)
    actual = score_documents(odd_docs, col("doc_id") > 8, settings).collect()
    assert extract_baseline(actual) == expected_baseline(
        EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id > 8
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    if states == 1:
        assert [row.score for row in actual] == pytest.approx(
            [row.base_score for row in actual]
        )


def test_empty_training_set(spark, no_docs):
    settings = TrainingSettings(iterations=1)
    actual = score_documents(
        make_numbered_documents(spark, ["a b"]), lit(True), settings
    ).first()
    assert tuple(actual) == (0, True, 3, 0, 0, 0.0, pytest.approx(0))
    assert score_documents(no_docs, settings=settings).isEmpty()
