"""Generative model of many weak voters, and a linear classifier trained on its labels.

Voters mark a text or abstain.  The model estimates how often each voter marks texts of
either class, and how voters move together within a class.  Voters that say the same
thing share one vote instead of counting several times.
"""

from __future__ import annotations

import numpy as np

from barlake.llm.additive_model import sigmoid

ROUNDS = 25
# Correlation from which voters share their vote; below, it is mostly chance.
MIN_CORRELATION = 0.3


class LabelModel:
    """Fitted by expectation maximisation to 0/1 ``votes`` (texts by voters).

    ``known`` holds 0 or 1 for texts whose class is known and -1 for the rest.  ``labels``
    are the posterior labels of all texts, which for known ones is what is known.  The
    others are calibrated: among known texts with equal evidence, that share is of class 1.
    """

    def __init__(self, votes: np.ndarray, known: np.ndarray):
        labelled = known >= 0
        self.labels = known.astype(float)
        # Known classes give the first estimate; without any, texts with more votes start higher.
        first = labelled
        if not labelled.any():
            marks = votes.sum(axis=1)
            first, self.labels = ~labelled, marks / max(marks.max(initial=0), 1)
        self._estimate(votes[first], self.labels[first])
        for _ in range(ROUNDS):
            self.labels = np.where(labelled, known, self.posterior(votes))
            self._estimate(votes, self.labels)
        if len(np.unique(known[labelled])) == 2:
            evidence = self.evidence(votes)[:, None]
            calibration = LinearClassifier(evidence[labelled], known[labelled])
            self.labels = np.where(labelled, known, calibration.score(evidence))

    def _estimate(self, votes: np.ndarray, posterior: np.ndarray) -> None:
        sides = np.stack([1 - posterior, posterior])
        mass = sides.sum(axis=1)
        self.prior = (mass[1] + 1) / (mass.sum() + 2)
        self.rates = (sides @ votes + 0.1) / (mass[:, None] + 1)
        # Correlation within the classes: what is left of each vote after its class's rate.
        rest = votes - (posterior[:, None] * self.rates[1] + (1 - posterior[:, None]) * self.rates[0])
        covariance = rest.T @ rest / max(len(votes), 1)
        spread = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        self.correlations = np.clip(covariance / np.outer(spread, spread), -1, 1)
        np.fill_diagonal(self.correlations, 1)
        together = np.abs(self.correlations) >= MIN_CORRELATION
        self.weights = 1 / np.where(together, np.square(self.correlations), 0).sum(axis=1)

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of votes."""
        # A voter that marks nothing abstains: most insults are missing from most toxic texts.
        weighed = votes @ (self.weights * np.log(self.rates[1] / self.rates[0]))
        return np.log(self.prior / (1 - self.prior)) + weighed

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of votes, if the voters are as the model has them."""
        return sigmoid(self.evidence(votes))


class LinearClassifier:
    """Logistic regression on soft labels, fitted by Newton's method.

    ``trust`` is how much each row counts; by default all count fully.
    """

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, trust: np.ndarray | float = 1.0, penalty: float = 0.1
    ):
        rows = np.column_stack([features, np.ones(len(features))])
        self.weights = np.zeros(rows.shape[1])
        ridge = np.full(rows.shape[1], penalty)
        ridge[-1] = 1e-3
        for _ in range(30):
            p = sigmoid(rows @ self.weights)
            slope = rows.T @ (trust * (p - labels)) + ridge * self.weights
            curve = (rows * (trust * p * (1 - p))[:, None]).T @ rows + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            self.weights -= step
            if np.abs(step).max() < 1e-6:
                break

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights[:-1] + self.weights[-1])
