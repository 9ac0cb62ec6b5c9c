"""A linear-chain conditional random field (CRF) with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with emission scores for true labels and transition scores for adjacent labels.

    Attributes:
        weights: One emission weight per feature.
        transitions: A 2x2 score matrix, indexed by (current label, next label).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of each sequence using Viterbi. Ties resolve to true."""
        emissions = (features * self.weights).sum(axis=1).tolist()
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        labels = [True] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            # With two labels, only the margin between the best paths to true and to false matters.
            margins = [emissions[start]]
            for emission in emissions[start + 1 : end]:
                margin = margins[-1]
                margins.append(
                    emission
                    + max(to_true, margin + stay_true)
                    - max(stay_false, margin + to_false)
                )
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins.pop() >= threshold
                threshold = to_true - stay_true if labels[i] else stay_false - to_false
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each item's P(true) and the expected transition counts using forward-backward.

        Args:
            features: Shape (positions, sequences, features). Sequences must have equal length.
        """
        probs = 0.5 + np.tanh(np.clip(features @ self.weights, -30, 30) / 2) / 2
        unary = np.stack([1 - probs, probs], axis=2)
        transition = np.exp(self.transitions)
        forward = unary.copy()
        backward = np.ones_like(unary)
        for step in range(1, len(unary)):
            forward[step] = _normalise_pairs(
                forward[step - 1] @ transition * unary[step]
            )
            backward[-step - 1] = _normalise_pairs(
                (backward[-step] * unary[-step]) @ transition.T
            )
        prefix = forward[:-1].reshape(-1, 2)
        suffix = (backward * unary)[1:].reshape(-1, 2)
        totals = (prefix @ transition * suffix).sum(axis=1, keepdims=True)
        return _normalise_pairs(forward * backward)[..., 1], transition * (
            prefix.T @ (suffix / totals)
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, steps: int = 200, l2_penalty: float = 1e-3
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised mean conditional log-likelihood with Adam.

    Args:
        features: Shape (positions, sequences, features).
        labels: Shape (positions, sequences).
    """
    flat_features = features.reshape(-1, features.shape[-1])
    scales = np.append(
        np.maximum(np.sqrt((flat_features**2).mean(axis=0)), 0.05), np.ones(4)
    )
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    params, mean, variance = np.zeros((3, len(scales)))

    def build_model() -> LinearChainCRF:
        return LinearChainCRF((params / scales)[:-4], params[-4:].reshape(2, 2))

    for step in range(1, steps + 1):
        probs, expected_counts = build_model().marginals(features)
        grad = np.append(
            (labels - probs).ravel() @ flat_features,
            observed_counts - expected_counts.ravel(),
        )
        grad = grad / scales / labels.size - l2_penalty * params
        mean = 0.9 * mean + 0.1 * grad
        variance = 0.99 * variance + 0.01 * grad**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        params += 0.15 * (1 - step / steps) * direction
    return build_model()


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
