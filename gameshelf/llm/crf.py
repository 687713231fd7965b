"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for labels that are mostly 0.

Sequences are processed in batches. ``features`` has one row per feature template and one column per token, holding
the index of the active feature; ``offsets`` splits the columns into sequences. Every sequence is implicitly padded
with label 0 at both ends.
"""

from dataclasses import dataclass

import numpy as np

from gameshelf.llm.arrays import runs
from gameshelf.llm.linear import minimise


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
    ) -> "LinearChainCRF":
        """Maximise the L2-regularised log-likelihood of the labels. ``shape`` is ``(n_features, n_labels)``."""
        active_ids, feature_idx = np.unique(features, return_inverse=True)
        n_labels = shape[1]
        padded = np.insert(labels, offsets, 0)
        is_empty = np.diff(offsets) == 0
        observed_counts = np.bincount(
            padded[:-1] * n_labels + padded[1:], minlength=n_labels**2
        ).reshape(n_labels, -1)
        observed_counts[0, 0] -= is_empty.sum()
        targets = np.eye(n_labels)[labels]
        starts = offsets[:-1][~is_empty]
        ends = offsets[1:][~is_empty]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(*np.vsplit(params.reshape(-1, n_labels), [len(active_ids)]))
            scores = model.scores(feature_idx)
            log_partition, marginals, expected_counts = model._forward_backward(
                scores, starts, ends
            )
            errors = (marginals - targets).T
            weight_grads = [
                np.bincount(
                    feature_idx.ravel(),
                    np.tile(error, len(feature_idx)),
                    len(active_ids),
                )
                for error in errors
            ]
            loss = (
                log_partition
                - (scores * targets).sum()
                - (observed_counts * model.transitions).sum()
            )
            gradient = np.vstack(
                [np.column_stack(weight_grads), expected_counts - observed_counts]
            )
            return (
                loss + penalty / 2 * params @ params,
                gradient.ravel() + penalty * params,
            )

        fitted = minimise(
            objective, np.zeros((len(active_ids) + n_labels) * n_labels), tolerance=1e-3
        ).reshape(-1, n_labels)
        weights = np.zeros(shape, np.float32)
        weights[active_ids] = fitted[: len(active_ids)]
        return cls(weights, fitted[len(active_ids) :])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        total = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            total += self.weights.take(template, axis=0)
        return total

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using exact Viterbi decoding."""
        scores = self.scores(features)
        starts, ends = runs(self._contested(scores), offsets)
        timesteps = _indices_by_timestep(starts, ends)
        best_scores = np.empty(scores.shape)
        backpointers = np.empty(scores.shape, np.int8)
        for step, idx in enumerate(timesteps):
            path_scores = (
                best_scores[idx - 1, :, None] + self.transitions
                if step
                else self.transitions[None, :1]
            )
            best_scores[idx], backpointers[idx] = path_scores.max(axis=1) + scores[
                idx
            ], path_scores.argmax(axis=1)

        labels = np.zeros(len(scores), np.int8)
        labels[ends - 1] = (best_scores[ends - 1] + self.transitions[:, 0]).argmax(
            axis=1
        )
        for idx in reversed(timesteps[1:]):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def _contested(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in spans where non-zero labels could score higher. All others have label 0 on an optimal path."""
        transition_gains = self.transitions - self.transitions[0, 0]
        upper_bounds = [
            scores[:, label] + transition_gains[:, label].max()
            for label in range(1, len(transition_gains))
        ]
        cum_gain = np.concatenate(
            [
                [0],
                np.cumsum(np.maximum.reduce(upper_bounds) - scores[:, 0], dtype=float),
            ]
        )
        max_span_gain = np.maximum.accumulate(cum_gain[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(cum_gain[:-1])
        return max_span_gain + transition_gains[1:, 0].max() > 0

    def _forward_backward(
        self, scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Return the summed log partition functions, per-token label marginals and expected transition counts."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_scores)
        backward = np.empty_like(exp_scores)
        scales = np.empty_like(max_scores)
        timesteps = _indices_by_timestep(starts, ends)
        for step, idx in enumerate(timesteps):
            unscaled = (
                forward[idx - 1] @ exp_transitions if step else exp_transitions[0]
            ) * exp_scores[idx]
            scales[idx] = unscaled.sum(axis=1, keepdims=True)
            forward[idx] = unscaled / scales[idx]

        end_scales = forward[ends - 1] @ exp_transitions[:, :1]
        backward[ends - 1] = exp_transitions[:, 0] / end_scales
        expected_counts = np.zeros_like(exp_transitions)
        for idx in reversed(timesteps[1:]):
            message = backward[idx] * exp_scores[idx] / scales[idx]
            backward[idx - 1] = message @ exp_transitions.T
            expected_counts += forward[idx - 1].T @ message * exp_transitions

        marginals = forward * backward
        expected_counts[0] += marginals[starts].sum(axis=0)
        expected_counts[:, 0] += marginals[ends - 1].sum(axis=0)
        return (
            max_scores.sum() + np.log(scales).sum() + np.log(end_scales).sum(),
            marginals,
            expected_counts,
        )


def _indices_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep, omitting sequences that have already ended."""
    timesteps = []
    while len(starts):
        timesteps.append(starts)
        has_next = starts + 1 < ends
        starts = starts[has_next] + 1
        ends = ends[has_next]
    return timesteps
