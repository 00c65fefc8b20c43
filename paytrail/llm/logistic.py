"""Logistic regression on sparse rows, and probability calibration of a single score."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def class_weights(labels: np.ndarray) -> np.ndarray:
    """Weights under which both classes count alike."""
    positive = max(1, int(labels.sum()))
    negative = max(1, len(labels) - positive)
    return np.where(labels == 1, 0.5 / positive, 0.5 / negative)


def fit_sparse(
    features: np.ndarray, values: np.ndarray, bounds: np.ndarray, labels: np.ndarray, size: int,
    rounds: int = 150, rate: float = 0.3, decay: float = 1e-7,
) -> np.ndarray:
    """Weights for ``size`` features, then the bias. Row i holds entries ``bounds[i]:bounds[i + 1]``."""
    weights, bias = np.zeros(size), 0.0
    moment, square = np.zeros(size + 1), np.zeros(size + 1)
    rows = np.repeat(np.arange(len(labels)), np.diff(bounds))
    importance = class_weights(labels)
    for n in range(1, rounds + 1):
        scores = np.bincount(rows, values * weights[features], minlength=len(labels)) + bias
        error = (sigmoid(scores) - labels) * importance
        slope = np.bincount(features, values * error[rows], minlength=size) + decay * weights
        slope = np.append(slope, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        step = rate * (moment / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
        weights -= step[:-1]
        bias -= step[-1]
    return np.append(weights, bias)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) so that sigmoid(slope * score + offset) is a probability (Platt scaling)."""
    centre, spread = float(np.mean(scores)), float(np.std(scores)) or 1.0
    x = (scores - centre) / spread
    positive, negative = labels.sum(), len(labels) - labels.sum()
    wanted = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(slope * x + offset)
        w = np.maximum(p * (1 - p), 1e-9)
        gradient = np.array([((p - wanted) * x).sum(), (p - wanted).sum()])
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        change = np.linalg.solve(hessian, gradient)
        slope, offset = slope - np.clip(change[0], -2, 2), offset - np.clip(change[1], -2, 2)
    return float(slope / spread), float(offset - slope * centre / spread)
