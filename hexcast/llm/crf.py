"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001).

Computation is vectorised across all chains in a block, so the Python loops run once per time step, not once per token.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hexcast.llm.text import mix64, lengths_to_offsets, concat_ranges

FEATURE_BITS = 18
MAX_CHAIN_TOKENS = 4_096


def feature_slots(template_id: int, values: np.ndarray) -> np.ndarray:
    """Hash the values of one feature template to row indices in the weight table."""
    multiplier = mix64(np.array([template_id])) | 1
    slots = (values.astype(np.uint64, copy=False) + 1) * multiplier
    slots >>= 64 - FEATURE_BITS
    return slots.view(np.int64)


class PackedSequences:
    """The tokens of consecutive chains in time-major order: all first tokens, then all second tokens, and so on.

    Chains are sorted longest first, so the tokens at one time step align with the leading tokens of the previous step.
    A line longer than `MAX_CHAIN_TOKENS` is split into several chains, so all of its tokens are labelled.
    """

    def __init__(self, line_lengths: np.ndarray):
        n_chains = -(-line_lengths // MAX_CHAIN_TOKENS)
        remaining = (
            np.repeat(line_lengths, n_chains)
            - concat_ranges(np.zeros_like(n_chains), n_chains) * MAX_CHAIN_TOKENS
        )
        lengths = np.minimum(remaining, MAX_CHAIN_TOKENS)
        widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        self.order = starts[concat_ranges(np.zeros_like(widths), widths)] + np.repeat(
            np.arange(len(widths)), widths
        )
        self.heads = slice(0, len(lengths))
        step_offsets = lengths_to_offsets(widths).tolist()
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]

    def arrange(self, scores: np.ndarray) -> np.ndarray:
        """Transpose (token, label) scores to (label, token), with the tokens in time-major order."""
        return np.ascontiguousarray(
            np.take(scores, self.order, axis=0).T, dtype=np.float64
        )

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Restore per-token values or rows to the original text order."""
        restored = np.empty(values.shape, values.dtype)
        restored[self.order] = values
        return restored


class Observations(NamedTuple):
    """The features of a batch of token chains.

    Features are stored per *form*. `forms` maps each token to its form, or is None if every token has its own. Each
    array in `fixed` holds one feature slot per form; `bag` pairs any number of additional slots with their forms.
    """

    chains: PackedSequences
    fixed: Sequence[np.ndarray]
    forms: np.ndarray | None = None
    bag: tuple[np.ndarray, np.ndarray] | None = None

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission scores: the sum of each token's feature weights, per label."""
        scores = sum(np.take(weights, slots, axis=0) for slots in self.fixed)
        if self.bag is not None:
            slots, form_ids = self.bag
            scores = scores + sum_rows_by_group(
                np.take(weights, slots, axis=0), form_ids, len(scores)
            )
        return scores if self.forms is None else np.take(scores, self.forms, axis=0)

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient: the active feature slots and the sum of the token errors for each."""
        n_forms = len(self.fixed[0])
        if self.forms is not None:
            errors = sum_rows_by_group(errors, self.forms, n_forms)
        pairs = [(slots, np.arange(n_forms)) for slots in self.fixed] + (
            [] if self.bag is None else [self.bag]
        )
        slots, form_ids = map(np.concatenate, zip(*pairs))
        active_slots, inverse = np.unique(slots, return_inverse=True)
        return active_slots, sum_rows_by_group(
            np.take(errors, form_ids, axis=0), inverse, len(active_slots)
        )


def sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by group, for groups 0 to `n_groups` - 1."""
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    )


class Crf(NamedTuple):
    """CRF parameters: emission weights per feature slot and label, transition weights and initial label weights."""

    weights: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray

    def forward_backward(
        self, observations: Observations
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's marginal label probabilities and the expected transition counts."""
        chains = observations.chains
        scores = chains.arrange(observations.scores(self.weights))
        scores[:, chains.heads] += self.initial[:, None]
        emissions = np.exp(scores - scores.max(axis=0))
        transitions = np.exp(self.transitions - self.transitions.max())

        forward = emissions / emissions.sum(axis=0)
        for prev, curr in chains.steps:
            alpha = (transitions.T @ forward[:, prev]) * emissions[:, curr]
            forward[:, curr] = alpha / alpha.sum(axis=0)

        backward = np.ones_like(forward)
        pairwise_sums = np.zeros_like(transitions)
        for prev, curr in reversed(chains.steps):
            weighted_backward = emissions[:, curr] * backward[:, curr]
            beta = transitions @ weighted_backward
            norm = (forward[:, prev] * beta).sum(axis=0)
            backward[:, prev] = beta / norm
            pairwise_sums += forward[:, prev] @ (weighted_backward / norm).T
        return chains.restore((forward * backward).T), pairwise_sums * transitions

    def viterbi(self, observations: Observations) -> np.ndarray:
        """Return each token's label on the most probable path through its chain."""
        chains = observations.chains
        path_scores = chains.arrange(observations.scores(self.weights))
        path_scores[:, chains.heads] += self.initial[:, None]
        for prev, curr in chains.steps:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)

        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(chains.steps):
            labels[prev] = (
                path_scores[:, prev] + self.transitions[:, labels[curr]]
            ).argmax(axis=0)
        return chains.restore(labels)


def fit_crf(
    batches: Sequence[tuple[Observations, np.ndarray]],
    n_labels: int,
    *,
    epochs: int,
    learning_rate: float,
) -> Crf:
    """Maximise the conditional likelihood of the labels with AdaGrad, one step per batch and epoch."""
    model = Crf(
        np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
        np.zeros(n_labels),
    )
    grad_sq_sums = Crf(*(np.ones_like(param) for param in model))
    for observations, labels in list(batches) * epochs:
        marginals, expected_transitions = model.forward_backward(observations)
        one_hot = np.eye(n_labels)[labels]
        errors = one_hot - marginals
        head_indices, tail_indices = np.split(
            observations.chains.order, [observations.chains.heads.stop]
        )
        gradients = (
            observations.gradient(errors),
            (
                slice(None),
                one_hot[tail_indices - 1].T @ one_hot[tail_indices]
                - expected_transitions,
            ),
            (slice(None), errors[head_indices].sum(axis=0)),
        )
        for param, grad_sq_sum, (indices, gradient) in zip(
            model, grad_sq_sums, gradients
        ):
            grad_sq_sum[indices] += gradient**2
            param[indices] += learning_rate * gradient / np.sqrt(grad_sq_sum[indices])
    return model
