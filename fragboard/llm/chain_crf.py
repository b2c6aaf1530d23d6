"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

Each item in a sequence has named features, whose weights apply when its label is 1, and a
transition type (link) from the previous item, which has a weight for each label pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fragboard.llm.training import minimize_with_adam

NUM_TRANSITION_TYPES = 5

_TRAINING_STEPS = 120
_L2_PENALTY = 0.3

# Without regularization, the transitions would explain most labels and leave the feature weights
# too small to classify an isolated item.
_TRANSITION_PENALTY_PER_CHAIN = 0.1


class LabeledSequence(NamedTuple):
    """A labeled training sequence. The first item follows an implicit start state with label 0."""

    features: Sequence[Sequence[str]]
    links: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF, with transition weights indexed as ``transitions[type][prev_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(cls, sequences: Sequence[LabeledSequence]) -> "ChainCrf":
        """Fit by maximizing the L2-regularized log-likelihood. Sequences must be non-empty."""
        items = [features for seq in sequences for features in seq.features]
        feature_names = sorted({name for features in items for name in features})
        name_to_idx = {name: idx for idx, name in enumerate(feature_names)}
        feature_idx = np.array(
            [name_to_idx[name] for features in items for name in features]
        )
        item_idx = np.repeat(
            np.arange(len(items)), [len(features) for features in items]
        )
        transition_types = np.concatenate([seq.links for seq in sequences])
        labels = np.concatenate([seq.labels for seq in sequences])
        prev_labels = np.concatenate([[0, *seq.labels[:-1]] for seq in sequences])
        lengths = np.array([len(seq.labels) for seq in sequences])
        weights = np.zeros(len(feature_names))
        transitions = np.zeros((NUM_TRANSITION_TYPES, 2, 2))
        transition_penalty = _TRANSITION_PENALTY_PER_CHAIN * len(sequences)

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            potentials = transitions[transition_types]
            potentials[:, :, 1] += np.bincount(
                item_idx, weights[feature_idx], len(items)
            )[:, None]
            residuals = compute_pairwise_marginals(potentials, lengths)
            residuals[np.arange(len(items)), prev_labels, labels] -= 1
            weight_grad = np.bincount(
                feature_idx, residuals[:, :, 1].sum(axis=1)[item_idx]
            )
            transition_grad = np.tensordot(
                np.eye(NUM_TRANSITION_TYPES)[transition_types], residuals, (0, 0)
            )
            return (
                weight_grad + _L2_PENALTY * weights,
                transition_grad + transition_penalty * transitions,
            )

        minimize_with_adam(
            (weights, transitions), compute_gradients, _TRAINING_STEPS, rate=0.3
        )
        return cls(dict(zip(feature_names, weights.tolist())), transitions.tolist())

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to 0."""
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for feature_names, transition_type in zip(features, transition_types):
            (from_0_to_0, from_0_to_1), (from_1_to_0, from_1_to_1) = self.transitions[
                transition_type
            ]
            scores_0 = best_0 + from_0_to_0, best_1 + from_1_to_0
            scores_1 = best_0 + from_0_to_1, best_1 + from_1_to_1
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(
                self.weights.get(name, 0.0) for name in feature_names
            )
        label, labels = best_1 > best_0, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def compute_pairwise_marginals(
    log_potentials: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each (previous label, label) pair for every item.

    ``log_potentials`` holds the log weights of those pairs for concatenated sequences of the given
    ``lengths``. The forward-backward passes are vectorized across all sequences.
    """
    potentials = np.exp(log_potentials - log_potentials.max(axis=(1, 2), keepdims=True))
    offsets = np.cumsum(lengths) - lengths
    step_indices = [offsets[lengths > step] + step for step in range(1, lengths.max())]
    forward = np.tile([1.0, 0.0], (len(potentials), 1))
    backward = np.ones((len(potentials), 2))
    for idx in step_indices:
        alpha = np.einsum("ij,ijk->ik", forward[idx - 1], potentials[idx - 1])
        forward[idx] = alpha / alpha.sum(axis=1, keepdims=True)
    for idx in reversed(step_indices):
        beta = np.einsum("ijk,ik->ij", potentials[idx], backward[idx])
        backward[idx - 1] = beta / beta.sum(axis=1, keepdims=True)
    pair_scores = forward[:, :, None] * potentials * backward[:, None, :]
    return pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)
