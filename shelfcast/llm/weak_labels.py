"""Label model that estimates the accuracy of heuristic labellers from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

# Prior probabilities of a labeller voting bad, voting good or abstaining (columns), given a bad or good text (rows).
# Each labeller detects only one kind of low-quality text, so it has low recall but few false positives. This prior
# prevents label switching and keeps a clean corpus from being split into two classes.
_PRIOR_VOTE_PROBS = np.array([[0.3, 0.6, 0.1], [0.005, 0.95, 0.045]])
_PRIOR_CLASS_PROBS = np.array([0.2, 0.8])
# The prior's strength is a fixed pseudocount plus a fraction of the class size. The second term stops one very common
# kind of low-quality text from becoming the only kind that is recognized.
_PRIOR_PSEUDOCOUNT = 20
_PRIOR_WEIGHT_FRACTION = 0.25
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Conditional vote probabilities ``chances[true_class, labeller, vote]`` and priors ``class_shares[true_class]``."""

    chances: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote ``patterns``, weighted by their text ``counts``."""
        one_hot_votes = np.eye(3)[patterns]
        prior = np.repeat(_PRIOR_VOTE_PROBS[:, None], patterns.shape[1], axis=1)
        model = cls(prior, _PRIOR_CLASS_PROBS)
        for _ in range(_MAX_ITERATIONS):
            prob_good = model.chance_of_good(patterns)
            expected_counts = np.stack([1 - prob_good, prob_good]) * counts
            class_sizes = expected_counts.sum(axis=1)
            vote_counts = np.einsum("tp,plv->tlv", expected_counts, one_hot_votes)
            vote_counts += (
                prior
                * (_PRIOR_PSEUDOCOUNT + _PRIOR_WEIGHT_FRACTION * class_sizes)[
                    :, None, None
                ]
            )
            smoothed_sizes = class_sizes + _PRIOR_PSEUDOCOUNT * _PRIOR_CLASS_PROBS
            previous = model
            model = cls(
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
                smoothed_sizes / smoothed_sizes.sum(),
            )
            if np.abs(model.chances - previous.chances).max() < _TOLERANCE:
                break
        return model

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of ``votes``."""
        log_likelihood_ratio = np.log(self.chances[GOOD] / self.chances[BAD])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(
            log_likelihood_ratio
            + np.log(self.class_shares[GOOD] / self.class_shares[BAD])
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.class_shares[:, None, None]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint[:, :, :ABSTAIN].sum(
            axis=(0, 2)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
