"""Sparse logistic regression in numpy, for training sets that fit into the session's process."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows as lists of feature numbers (each present or not) with a few dense columns beside."""

    def __init__(self, rows: list[np.ndarray], size: int) -> None:
        self.size = size
        self.index = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.dense = np.ones((len(rows), 1))

    def with_columns(self, columns: np.ndarray) -> SparseRows:
        """The same rows with dense columns (one row each) after the constant one."""
        other = SparseRows([], self.size)
        other.index, other.row = self.index, self.row
        other.dense = np.column_stack([np.ones(len(self.dense)), columns])
        return other

    def take(self, chosen: np.ndarray) -> SparseRows:
        """Only the rows for which ``chosen`` is true."""
        other = SparseRows([], self.size)
        kept = chosen[self.row]
        other.index, other.row = self.index[kept], (np.cumsum(chosen) - 1)[self.row[kept]]
        other.dense = self.dense[chosen]
        return other

    def scores(self, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index], len(self.dense)) + self.dense @ dense


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def fit_logistic(
    rows: SparseRows, target: np.ndarray, sparsity: float = 1e-4, steps: int = 150
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the dense columns, by accelerated proximal steps.

    The penalty on absolute weights drives features that say nothing to exactly zero.
    """
    count = max(1, len(target))
    seen = np.bincount(rows.index, minlength=rows.size) / count
    rate = 1 / (0.25 * (np.bincount(rows.row, minlength=1).mean() + (rows.dense**2).sum(axis=1).mean()) + 1e-9)
    rate_by_feature = np.minimum(4 / np.maximum(seen, 1e-9), 200.0) * min(1.0, rate * 4)
    weights, dense = np.zeros(rows.size), np.zeros(rows.dense.shape[1])
    ahead, ahead_dense, pace = weights, dense, 1.0
    for _ in range(steps):
        error = (sigmoid(rows.scores(ahead, ahead_dense)) - target) / count
        moved = ahead - rate_by_feature * np.bincount(rows.index, error[rows.row], rows.size)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate_by_feature * sparsity, 0)
        new_dense = ahead_dense - min(1.0, rate * 4) * (rows.dense.T @ error)
        if (new - weights) @ (ahead - new) > 0:
            pace = 1.0
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        push = (pace - 1) / next_pace
        ahead, ahead_dense = new + push * (new - weights), new_dense + push * (new_dense - dense)
        weights, dense, pace = new, new_dense, next_pace
    return weights, dense
