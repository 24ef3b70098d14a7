"""Sparse multinomial logistic regression, trained on a bounded sample and calibrated with temperature scaling.

The optimizer is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013), whose L1 term
leaves most weights at exactly zero. Calibration follows Guo et al., "On calibration of modern neural networks"
(2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


class Example(NamedTuple):
    """A class label and a sparse feature vector. The indices in ``features`` must be unique."""

    label: int
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SoftmaxModel:
    """A sparse softmax classifier. ``rows`` maps features to rows of ``weights``; zero-weight features share row 0."""

    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights.take(self.rows.take(features), axis=0) + self.bias

    def probabilities(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(self.logits(features, values) / self.temperature)

    def calibrated(self, held_out: Sequence[Example]) -> SoftmaxModel:
        """Return the model with the temperature that minimizes cross-entropy on held-out examples.

        Label smoothing assumes one more error than observed, so a perfectly classified sample does not make the model
        overconfident.
        """
        if not held_out:
            return self
        logits = np.array(
            [self.logits(example.features, example.values) for example in held_out],
            np.float64,
        )
        smoothing = 1 / (len(held_out) + 2)
        targets = (1 - smoothing) * np.eye(len(self.bias))[
            [example.label for example in held_out]
        ] + smoothing / len(self.bias)

        def compute_loss(temperature: float) -> float:
            scaled_logits = logits / temperature
            return (
                np.logaddexp.reduce(scaled_logits, axis=1)
                - (targets * scaled_logits).sum(axis=1)
            ).sum()

        return replace(self, temperature=float(min(_TEMPERATURES, key=compute_loss)))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates and an elastic-net penalty.

    Small samples are trained for more than ``epochs`` passes, to reach about ``min_steps`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_steps: int = 1_000

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> SoftmaxModel:
        """Train a model. The result is deterministic given the same examples in the same order."""
        feature_mask = np.zeros(n_features, bool)
        for example in examples:
            feature_mask[example.features] = True
        # Row 0 is the bias, treated as a feature present in every example.
        feature_rows = np.cumsum(feature_mask)
        linear_accum, squared_grad_accum = np.zeros(
            (2, feature_mask.sum() + 1, n_classes), np.float32
        )

        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, self.min_steps // len(examples))):
            for index in rng.permutation(len(examples)):
                label, features, values = examples[index]
                active_rows = np.append(feature_rows[features], 0)
                values = np.append(values, np.float32(1))
                z = linear_accum.take(active_rows, axis=0)
                n = squared_grad_accum.take(active_rows, axis=0)
                weights = self._weights(z, n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                updated_n = n + gradient**2
                linear_accum[active_rows] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_grad_accum[active_rows] = updated_n

        bias, weights = np.split(self._weights(linear_accum, squared_grad_accum), [1])
        feature_mask[feature_mask] = is_nonzero = weights.any(axis=1)
        feature_rows = np.where(feature_mask, np.cumsum(feature_mask), 0).astype(
            np.int32
        )
        return SoftmaxModel(
            feature_rows,
            np.vstack([np.zeros_like(bias), weights[is_nonzero]]),
            bias[0].astype(np.float64),
        )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
