"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). For temperature scaling,
see Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimiser.

    `alpha` and `beta` set per-coordinate learning rates; `l1` and `l2` are elastic net penalties.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.05
    epochs: int = 2

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix to (unique feature indices, values) examples."""
        z = np.zeros(shape, np.float32)
        grad_norms = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels, strict=True):
                active_z = z.take(features, axis=0)
                active_norms = grad_norms.take(features, axis=0)
                weights = self._weights(active_z, active_norms)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                updated_norms = np.sqrt(
                    active_norms * active_norms + gradient * gradient
                )
                z[features] = (
                    active_z
                    + gradient
                    - (updated_norms - active_norms) / self.alpha * weights
                )
                grad_norms[features] = updated_norms
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Compute weights from the linear accumulator `z`. They are exactly 0 where `|z| <= l1`."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Targets use add-one smoothing to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[list(labels)] * num_examples + 1) / (
        num_examples + num_classes
    )
    losses = []
    for temperature in _TEMPERATURES:
        scaled = logits / temperature
        log_probs = scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)
        losses.append(-(targets * log_probs).sum())
    return float(_TEMPERATURES[np.argmin(losses)])
