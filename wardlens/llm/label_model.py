"""Estimate the accuracy of overlapping labellers from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

# Each labeller has a prior of ten pseudo-votes, eight of them correct. This breaks the symmetry between the two classes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10.0

# Cap accuracy, because labellers based on correlated statistics agree more often than independent ones would.
_MAX_ACCURACY = 0.99

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good texts) and each labeller's estimated accuracy."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes (1 good, -1 bad, 0 abstain)."""
        return 1 / (
            1 + np.exp(-_log_odds(self.good_share) - votes @ _log_odds(self.accuracies))
        )


def fit_label_model(vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation, given the distinct vote patterns and the text count of each."""
    model = LabelModel(0.5, np.full(vote_patterns.shape[1], _PRIOR_ACCURACY))
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * model.posterior(vote_patterns)
        expected_correct = expected_good @ (vote_patterns > 0) + (
            counts - expected_good
        ) @ (vote_patterns < 0)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (vote_patterns != 0) + _PRIOR_VOTES
        )
        previous = model
        model = LabelModel(
            (expected_good.sum() + 1) / (counts.sum() + 2),
            accuracies.clip(0.5, _MAX_ACCURACY),
        )
        if (
            np.abs(
                [
                    *(model.accuracies - previous.accuracies),
                    model.good_share - previous.good_share,
                ]
            ).max()
            < _TOLERANCE
        ):
            break
    return model


def _log_odds(probability):
    return np.log(probability / (1 - probability))
