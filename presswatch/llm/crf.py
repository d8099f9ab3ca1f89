"""A linear-chain conditional random field over categorical features, trained and decoded in NumPy batches.

Sequences are packed in time-major order, longest first, so each timestep is one vectorised operation over all active
sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from presswatch.llm.ragged import lengths_to_offsets, ragged_indices


def _order_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices of concatenated sequences in time-major order, and the slice for each timestep."""
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, seq_idx = ragged_indices(batch_sizes)
    return starts[seq_idx] + step, [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the part of `step` whose sequences continue into `next_step`."""
    return slice(step.start, step.start + next_step.stop - next_step.start)


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF parameterised by `weights[feature, label]` and `transitions[label, next_label]`.

    Methods take `features`, a matrix of feature indices with one row per template and one column per token, and the
    `lengths` of the concatenated sequences.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and label."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring path of each sequence and return one label per token."""
        token_order, steps = _order_by_timestep(lengths)
        scores = np.ascontiguousarray(
            self.emissions(features).take(token_order, axis=0).T
        )
        for step, next_step in pairwise(steps):
            prev = scores[:, _continuing_slice(step, next_step)]
            scores[:, next_step] += (
                (prev - prev[0])[:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        labels = np.zeros(len(token_order), np.int64)
        next_labels = np.zeros(0, np.int64)
        for step in reversed(steps):
            scores[:, step.start : step.start + len(next_labels)] += self.transitions[
                :, next_labels
            ]
            labels[token_order[step]] = next_labels = scores[:, step].argmax(axis=0)
        return labels

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
        token_order, steps = _order_by_timestep(lengths)
        scores = self.emissions(features)[token_order].astype(np.float64)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions, dtype=np.float64)
        beliefs = exp_emit / exp_emit.sum(axis=1, keepdims=True)
        for step, next_step in pairwise(steps):
            joint = (
                beliefs[_continuing_slice(step, next_step)]
                @ exp_trans
                * exp_emit[next_step]
            )
            beliefs[next_step] = joint / joint.sum(axis=1, keepdims=True)
        expected_trans = np.zeros_like(exp_trans)
        for step, next_step in reversed(list(pairwise(steps))):
            prev = beliefs[_continuing_slice(step, next_step)]
            smoothing_ratio = beliefs[next_step] / (prev @ exp_trans)
            expected_trans += exp_trans * (prev.T @ smoothing_ratio)
            prev *= smoothing_ratio @ exp_trans.T
        return beliefs[np.argsort(token_order)], expected_trans


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.1,
    num_iterations: int = 60,
) -> ChainCrf:
    """Fit a CRF with weights of the given `shape`, maximising L2-regularised conditional likelihood with Rprop."""
    feature_count, label_count = shape
    used_ids, dense_ids = np.unique(features, return_inverse=True)
    parameters = np.zeros((len(used_ids) + label_count, label_count), np.float32)
    model = ChainCrf(parameters[: len(used_ids)], parameters[len(used_ids) :])
    next_idx = np.flatnonzero(ragged_indices(lengths)[1])
    observed_trans = np.bincount(
        labels[next_idx - 1] * label_count + labels[next_idx], minlength=label_count**2
    )
    step_sizes = np.full(parameters.shape, 0.1)
    prev_signs = np.zeros(parameters.shape)
    for _ in range(num_iterations):
        errors, expected_trans = model.marginals(dense_ids, lengths)
        errors[np.arange(len(labels)), labels] -= 1
        emit_grads = [
            np.bincount(dense_ids.ravel(), np.tile(err, len(dense_ids)), len(used_ids))
            for err in errors.T
        ]
        gradient = np.vstack(
            [
                np.column_stack(emit_grads),
                expected_trans - observed_trans.reshape(label_count, -1),
            ]
        )
        signs = np.sign(gradient + l2_penalty * parameters)
        sign_product = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_product < 0, 0, signs)
        parameters -= step_sizes * prev_signs
    weights = np.zeros((feature_count, label_count), np.float32)
    weights[used_ids] = model.weights
    return ChainCrf(weights, model.transitions)
