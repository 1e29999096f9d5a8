"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
_TOKENS_PER_CHAIN = 48
_CHAINS_PER_BATCH = 128


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-feature `weights` for BEGIN and INSIDE. OUTSIDE has an emission score of 0."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        tags: np.ndarray,
        num_features: int,
        epochs: int = 8,
        learning_rate: float = 0.5,
        l2: float = 0.003,
    ) -> Self:
        """Fit by maximum likelihood with AdaGrad, splitting the tagged tokens into short chains.

        `features` has one array per feature template, holding each token's feature index.
        """
        feature_ids = np.column_stack(features)
        chains = np.arange(len(tags) - len(tags) % _TOKENS_PER_CHAIN).reshape(
            -1, _TOKENS_PER_CHAIN
        )
        model = cls(np.zeros((num_features, 2), np.float32), np.zeros((3, 3)))
        params = model.weights, model.transitions
        accumulators = [np.full(param.shape, 1.0) for param in params]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            shuffled = rng.permutation(chains)
            for start in range(0, len(chains), _CHAINS_PER_BATCH):
                token_indices = shuffled[start : start + _CHAINS_PER_BATCH].T
                gradients = model.gradients(
                    feature_ids[token_indices], tags[token_indices]
                )
                for param, gradient, accumulator in zip(
                    params, gradients, accumulators
                ):
                    gradient += l2 * param
                    accumulator += gradient**2
                    param -= learning_rate * gradient / np.sqrt(accumulator)
        return model

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's emission scores for BEGIN and INSIDE."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def gradients(
        self, feature_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights and transitions.

        `feature_ids` has shape (positions, chains, templates).
        """
        scores = _prepend_outside_scores(self.scores(np.moveaxis(feature_ids, -1, 0)))
        marginals, expected_transitions = _compute_marginals(scores, self.transitions)
        one_hot = np.eye(len(TAGS))[tags]
        errors = np.repeat(
            (marginals - one_hot).reshape(-1, len(TAGS)), feature_ids.shape[-1], axis=0
        )
        weight_gradients = [
            np.bincount(feature_ids.ravel(), errors[:, tag], len(self.weights))
            for tag in TAGS[1:]
        ]
        return np.column_stack(weight_gradients), expected_transitions - np.einsum(
            "tci,tcj->ij", one_hot[:-1], one_hot[1:]
        )

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence, assuming OUTSIDE before and after the input.

        A run of tags can be on the best path only if it scores at least as high as all OUTSIDE.
        Prefix sums of an upper bound identify the candidate spans, and Viterbi runs only on those.
        The result is the same as running Viterbi on the full sequence.
        """
        transition_gains = (
            self.transitions.max(axis=0) - self.transitions[OUTSIDE, OUTSIDE]
        )
        gains = np.maximum(
            scores[:, 0] + transition_gains[BEGIN],
            scores[:, 1] + transition_gains[INSIDE],
        )
        prefix_sums = np.concatenate([[0.0], np.cumsum(gains, dtype=np.float64)])
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        is_candidate = max_span_gain + transition_gains[OUTSIDE] >= -1e-6
        boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        for start, end in boundaries.reshape(-1, 2).tolist():
            tags[start:end] = viterbi(
                _prepend_outside_scores(scores[start:end]), self.transitions
            )
        return tags


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the best path through (token, tag) scores, assuming OUTSIDE before and after it."""
    path_scores = transitions[OUTSIDE] + scores[0]
    backpointers = []
    for token_scores in scores[1:]:
        candidate_scores = path_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        path_scores = candidate_scores.max(axis=0) + token_scores
    path = [int((path_scores + transitions[:, OUTSIDE]).argmax())]
    for previous_tags in reversed(backpointers):
        path.append(int(previous_tags[path[-1]]))
    return path[::-1]


def _prepend_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((*scores.shape[:-1], 1)), scores], axis=-1)


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with forward-backward."""
    emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(len(scores)):
        if t:
            forward[t] *= forward[t - 1] @ exp_transitions
        scale = forward[t].sum(axis=-1, keepdims=True)
        forward[t] /= scale
        emissions[t] /= scale
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = (backward[t] * emissions[t]) @ exp_transitions.T
    expected_counts = exp_transitions * np.einsum(
        "tci,tcj->ij", forward[:-1], (backward * emissions)[1:]
    )
    return forward * backward, expected_counts
