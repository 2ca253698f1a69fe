"""Test the conditional random field (CRF) against brute-force enumeration of all label paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from hexcast.llm.crf import PackedSequences, Crf, Observations, fit_crf

LENGTHS = np.array([3, 1, 5, 3, 2])


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    fixed_features = rng.integers(9, size=4)
    form_ids = rng.integers(4, size=LENGTHS.sum())
    feature_ids = rng.integers(9, size=7)
    feature_form_ids = rng.integers(4, size=7)
    observations = Observations(
        PackedSequences(LENGTHS),
        [fixed_features],
        form_ids,
        (feature_ids, feature_form_ids),
    )
    emissions = np.array(
        [
            model.weights[
                [fixed_features[form_id], *feature_ids[feature_form_ids == form_id]]
            ].sum(axis=0)
            for form_id in form_ids
        ]
    )

    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for tokens in np.split(np.arange(len(form_ids)), LENGTHS.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(
            model.initial[paths[:, 0]]
            + emissions[tokens, paths].sum(axis=1)
            + transition_scores
        )
        best_labels += paths[weights.argmax()].tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability

    actual_marginals, actual_transition_counts = model.forward_backward(observations)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_transition_counts == pytest.approx(transition_counts)
    assert model.viterbi(observations).tolist() == best_labels


def test_learns_labels_from_transitions_alone():
    observations = Observations(PackedSequences(np.array([6, 4])), [np.zeros(10, int)])
    labels = np.array([1, 0] * 5)
    assert (
        fit_crf([(observations, labels)], 2, epochs=30, learning_rate=0.5)
        .viterbi(observations)
        .tolist()
        == labels.tolist()
    )
