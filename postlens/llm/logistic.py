"""Logistic regression on a sample that fits in memory, applied to columns of any length."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_PENALTY = 0.01
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Logistic:
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, trust: np.ndarray | float = 1.0
    ) -> "Logistic":
        """Newton's method with a light ridge, until the loss stops falling. ``trust`` weighs the rows."""
        design = np.column_stack([features, np.ones(len(features))])

        def loss(point: np.ndarray) -> float:
            odds = design @ point
            return (
                np.sum(trust * (np.logaddexp(0, odds) - targets * odds))
                + _L2_PENALTY * point @ point / 2
            )

        point = np.zeros(design.shape[1])
        while True:
            chances = (1 + np.tanh(design @ point / 2)) / 2
            before = loss(point)
            slope = design.T @ (trust * (chances - targets)) + _L2_PENALTY * point
            curvature = design.T * (
                trust * chances * (1 - chances)
            ) @ design + _L2_PENALTY * np.eye(len(point))
            step = np.linalg.solve(curvature, slope)
            while loss(point - step) > before:
                step /= 2
            point = point - step
            if not before - loss(point) > _TOLERANCE * (1 + before):
                return cls(point[:-1], float(point[-1]))

    @classmethod
    def fit_rising(cls, features: np.ndarray, targets: np.ndarray) -> "Logistic":
        """Like ``fit``, for features that can only speak for the target. One that seems not to is left out."""
        model = cls.fit(features, targets)
        return (
            cls.fit_rising(features * (model.weights >= 0), targets)
            if (model.weights < 0).any()
            else model
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        return features @ self.weights + self.bias

    def then(self, scale: "Logistic") -> "Logistic":
        """This model followed by one whose only feature is this one's log-odds."""
        return Logistic(
            self.weights * scale.weights[0],
            float(self.bias * scale.weights[0] + scale.bias),
        )

    def column(self, features: Column) -> Column:
        """The log-odds of an array column."""
        terms = F.zip_with(
            features, F.lit(self.weights), lambda feature, weight: feature * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda total, term: total + term)


def sigmoid(log_odds: Column) -> Column:
    """The probability that has the given log-odds."""
    return 1 / (1 + F.exp(-log_odds))
