"""Logistic regression on sparse features, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A matrix of the given shape as its entries; those for the same cell add up."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        """The entries of a matrix that are not zero."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    @classmethod
    def stacked(cls, parts: Iterable[SparseRows]) -> SparseRows:
        """Matrices of one width below one another, with a single entry per cell."""
        height, entries = 0, []
        for part in parts:
            width = part.shape[1]
            cells, places = np.unique(
                part.rows * width + part.columns, return_inverse=True
            )
            values = np.bincount(places, part.values, len(cells))
            entries.append((cells // width + height, cells % width, values))
            height += part.shape[0]
        return cls(*map(np.concatenate, zip(*entries)), (height, width))

    def transposed(self) -> SparseRows:
        """The matrix with rows and columns exchanged."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The product with a matrix of a few columns."""
        terms = (
            self.values * column[self.columns]
            for column in np.ascontiguousarray(dense.T)
        )
        return np.stack(
            [np.bincount(self.rows, term, self.shape[0]) for term in terms], axis=1
        )


def softmax(margins: np.ndarray) -> np.ndarray:
    """The class probabilities for each row of margins."""
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def cross_entropy(probabilities: np.ndarray, targets: np.ndarray) -> float:
    """The summed negative log likelihood of the target probabilities."""
    return -float((targets * np.log(np.maximum(probabilities, 1e-300))).sum())


@dataclass(frozen=True)
class LinearModel:
    """The log odds of classes 1, 2, ... against class 0: a column of weights and a bias each."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, targets: np.ndarray, penalty: float
    ) -> LinearModel:
        """Fit one row of class probabilities per example, with a ridge ``penalty`` on the sum.

        Biases are penalised too, so there is an answer even if a class has no example.
        """
        used, columns = np.unique(features.columns, return_inverse=True)
        compact = SparseRows(
            features.rows, columns, features.values, (len(targets), len(used))
        )
        shape = (len(used) + 1, targets.shape[1] - 1)

        def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
            parameters = flat.reshape(shape)
            probabilities = cls(parameters[:-1], parameters[-1]).probabilities(compact)
            errors = (probabilities - targets)[:, 1:]
            gradient = np.vstack(
                [compact.transposed().times(errors), errors.sum(axis=0)]
            )
            loss = cross_entropy(probabilities, targets) + penalty / 2 * (flat @ flat)
            return loss, gradient.ravel() + penalty * flat

        fitted = _minimize(objective, np.zeros(shape).ravel()).reshape(shape)
        weights = np.zeros((features.shape[1], shape[1]))
        weights[used] = fitted[:-1]
        return cls(weights, fitted[-1])

    def margins(self, features: SparseRows) -> np.ndarray:
        """The log odds of every class against class 0."""
        return np.pad(features.times(self.weights) + self.biases, ((0, 0), (1, 0)))

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """The probability of every class."""
        return softmax(self.margins(features))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search, for a strictly convex objective."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    scale = 1 / max(1.0, np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, shares = -gradient, []
        for moved, turned, curvature in reversed(history):
            shares.append(moved @ step / curvature)
            step -= shares[-1] * turned
        step *= scale
        for moved, turned, curvature in history:
            step += (shares.pop() - turned @ step / curvature) * moved

        new_loss, new_gradient = objective(point + step)
        while new_loss > loss + 1e-4 * min(0.0, gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(point + step)
        point = point + step
        turned = new_gradient - gradient
        if loss - new_loss <= _TOLERANCE * max(1.0, loss):
            break
        history.append((step, turned, step @ turned))
        loss = new_loss
        gradient = new_gradient
        scale = step @ turned / (turned @ turned)
    return point
