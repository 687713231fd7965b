"""Estimate the accuracy of heuristic labelling functions from their agreement, without ground-truth labels.

This is the Dawid-Skene (1979) model with abstentions: labelling functions vote independently given a document's
latent class, each with separate accuracies on bad and good documents. It is fitted by expectation-maximisation (EM)
on the counts of distinct vote patterns, which are few regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from gameshelf.llm.linear import softmax

BAD, ABSTAIN, GOOD = -1, 0, 1

# The prior assumes that a labelling function detects some bad documents and has a low false positive rate.
# It makes the two classes identifiable and keeps the fit stable when the corpus is tiny or lacks one class.
_PRIOR_ACCURACY = np.array([0.5, 0.98])
_CLASS_PRIORS = np.array([0.2, 0.8])
_PRIOR_PSEUDO_COUNT = 30
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """The bad and good class proportions (``shares``) and each labelling function's per-class ``accuracies``."""

    shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit on the distinct vote patterns (one column per labelling function) and their document counts."""
        is_correct = np.stack([votes == BAD, votes == GOOD], axis=-1)
        model = cls(_CLASS_PRIORS, np.tile(_PRIOR_ACCURACY, (votes.shape[1], 1)))
        for _ in range(_EM_ITERATIONS):
            expected_counts = model.posterior(votes) * counts[:, None]
            class_counts = (
                expected_counts.sum(axis=0) + _PRIOR_PSEUDO_COUNT * _CLASS_PRIORS
            )
            correct_votes = (
                np.einsum("pc,plc->lc", expected_counts, is_correct)
                + _PRIOR_PSEUDO_COUNT * _PRIOR_ACCURACY
            )
            total_votes = (votes != ABSTAIN).T @ expected_counts + _PRIOR_PSEUDO_COUNT
            previous_model = model
            model = cls(class_counts / class_counts.sum(), correct_votes / total_votes)
            if np.allclose(previous_model.accuracies, model.accuracies, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of the bad and good classes for each row of votes."""
        log_p_correct = np.log(self.accuracies)
        log_p_incorrect = np.log1p(-self.accuracies)
        log_likelihood_bad = (votes == BAD) @ log_p_correct[:, 0] + (
            votes == GOOD
        ) @ log_p_incorrect[:, 0]
        log_likelihood_good = (votes == GOOD) @ log_p_correct[:, 1] + (
            votes == BAD
        ) @ log_p_incorrect[:, 1]
        return softmax(
            np.column_stack([log_likelihood_bad, log_likelihood_good])
            + np.log(self.shares)
        )
