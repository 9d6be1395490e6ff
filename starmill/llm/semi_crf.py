"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels whole segments of a token sequence, so features can describe an entire candidate entity. Label 0
(``OUTSIDE``) marks a single non-entity token. A segmentation's score is the sum of its entities' feature weights and
the transition weights between adjacent labels.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

OUTSIDE = 0

Segment = tuple[int, int]


class Lattice(Protocol):
    """The candidate entity segments in a sequence of ``length`` tokens. Features are computed on demand."""

    length: int

    def starts(self, end: int) -> Sequence[int]:
        """Return the start indices of candidate segments that end at ``end`` (exclusive)."""

    def features(self, start: int, end: int) -> Sequence[str]:
        """Return the features of a candidate segment."""


@dataclass(frozen=True)
class SemiMarkovModel:
    """A trained model: the ``features`` index, a feature-by-label ``weights`` matrix and label ``transitions``."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Sequence[str]) -> np.ndarray:
        """Return the per-label scores of a segment with these features. ``OUTSIDE`` is masked with ``-inf``."""
        scores = self.weights[
            [self.features[name] for name in features if name in self.features]
        ].sum(axis=0)
        scores[OUTSIDE] = -np.inf
        return scores

    def decode(self, lattice: Lattice) -> dict[Segment, int]:
        """Return the entities of the best segmentation. Viterbi decoding selects boundaries and labels jointly."""
        outside_scores = np.where(
            np.arange(len(self.transitions)) == OUTSIDE, 0.0, -np.inf
        )
        best_scores, incoming_scores = np.zeros(
            (2, lattice.length + 1, len(outside_scores))
        )
        backpointers = np.zeros(best_scores.shape, np.int32)
        best_scores[0] = outside_scores
        for end in range(1, lattice.length + 1):
            incoming_scores[end - 1] = (
                best_scores[end - 1, :, None] + self.transitions
            ).max(axis=0)
            starts = np.array([end - 1, *lattice.starts(end)])
            scores = [
                outside_scores,
                *(
                    self.scores(lattice.features(start, end))
                    for start in lattice.starts(end)
                ),
            ]
            path_scores = incoming_scores[starts] + scores
            best_scores[end], backpointers[end] = (
                path_scores.max(axis=0),
                starts[path_scores.argmax(axis=0)],
            )

        entities, end, label = {}, lattice.length, int(best_scores[-1].argmax())
        while end:
            start = int(backpointers[end, label])
            if label != OUTSIDE:
                entities[start, end] = label
            end, label = start, int(
                (best_scores[start] + self.transitions[:, label]).argmax()
            )
        return entities


def fit_semi_markov(
    examples: Sequence[tuple[Lattice, Mapping[Segment, int]]],
    labels: int,
    steps: int = 60,
    penalty: float = 0.05,
) -> SemiMarkovModel:
    """Fit the model with Adagrad, maximising the conditional log-likelihood with an L2 ``penalty``."""
    training_set = _TrainingSet(examples, labels)
    parameters = [
        np.zeros((len(training_set.features), labels)),
        np.zeros((labels, labels)),
    ]
    grad_sq_sums = [np.ones_like(param) for param in parameters]
    for _ in range(steps if training_set.features else 0):
        for param, grad_sq_sum, gradient in zip(
            parameters, grad_sq_sums, training_set.gradients(*parameters)
        ):
            gradient -= penalty * param
            grad_sq_sum += gradient**2
            param += gradient / np.sqrt(grad_sq_sum)
    return SemiMarkovModel(training_set.features, *parameters)


class _TrainingSet:
    """Training examples stored as flat arrays, so the forward-backward algorithm is vectorized across examples."""

    def __init__(
        self, examples: Sequence[tuple[Lattice, Mapping[Segment, int]]], labels: int
    ) -> None:
        feature_ids = defaultdict(lambda: len(feature_ids))
        segments, segment_features = [], []
        self._true_transitions = np.zeros((labels, labels))
        for example_id, (lattice, entities) in enumerate(examples):
            for segment in (
                (start, end)
                for end in range(1, lattice.length + 1)
                for start in lattice.starts(end)
            ):
                segment_features += [
                    (len(segments), feature_ids[name])
                    for name in lattice.features(*segment)
                ]
                segments.append((example_id, *segment, entities.get(segment, OUTSIDE)))
            self._count_transitions(lattice.length, entities)
        self.features = dict(feature_ids)
        self._lengths = np.array([lattice.length for lattice, _ in examples], int)
        self._example, self._start, self._end, self._label = (
            np.array(segments, int).reshape(-1, 4).T.copy()
        )
        self._use_segment, self._use_feature = (
            np.array(segment_features, int).reshape(-1, 2).T.copy()
        )

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for features and transitions."""
        batch_size = len(self._lengths)
        max_length = self._lengths.max()
        num_labels = len(transitions)
        potential = np.exp(
            _sum_rows(weights, self._use_feature, self._use_segment, len(self._label))
        )
        potential[:, OUTSIDE] = 0
        exp_transitions = np.exp(transitions)

        alpha, alpha_start = np.zeros((2, max_length + 1, batch_size, num_labels))
        alpha[0, :, OUTSIDE] = 1
        for pos in range(max_length):
            alpha_start[pos] = alpha[pos] @ exp_transitions
            alpha[pos + 1, :, OUTSIDE] = alpha_start[pos, :, OUTSIDE]
            mask = self._start == pos
            alpha[self._end[mask], self._example[mask]] += (
                alpha_start[pos, self._example[mask]] * potential[mask]
            )

        # Initialize beta to 1 / Z for each example, so forward-backward products are already normalized probabilities.
        beta = np.zeros_like(alpha)
        beta_start = np.zeros_like(alpha)
        beta[self._lengths, np.arange(batch_size)] = 1 / alpha[
            self._lengths, np.arange(batch_size)
        ].sum(axis=1, keepdims=True)
        for pos in reversed(range(max_length)):
            beta_start[pos, :, OUTSIDE] = beta[pos + 1, :, OUTSIDE]
            mask = self._start == pos
            np.add.at(
                beta_start[pos],
                self._example[mask],
                potential[mask] * beta[self._end[mask], self._example[mask]],
            )
            beta[pos] += beta_start[pos] @ exp_transitions.T

        segment_grads = (
            -alpha_start[self._start, self._example]
            * potential
            * beta[self._end, self._example]
        )
        segment_grads[np.arange(len(segment_grads)), self._label] += (
            self._label != OUTSIDE
        )
        expected_transitions = exp_transitions * (
            alpha.reshape(-1, num_labels).T @ beta_start.reshape(-1, num_labels)
        )
        feature_grads = _sum_rows(
            segment_grads, self._use_segment, self._use_feature, len(weights)
        )
        return feature_grads, self._true_transitions - expected_transitions

    def _count_transitions(self, length: int, entities: Mapping[Segment, int]) -> None:
        entities_by_start = {
            start: (end, label) for (start, end), label in entities.items()
        }
        pos, prev_label = 0, OUTSIDE
        while pos < length:
            pos, label = entities_by_start.get(pos, (pos + 1, OUTSIDE))
            self._true_transitions[prev_label, label] += 1
            prev_label = label


def _sum_rows(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add each row ``matrix[sources[i]]`` into row ``targets[i]`` of a new matrix with ``num_rows`` rows."""
    return np.stack(
        [np.bincount(targets, column[sources], num_rows) for column in matrix.T.copy()],
        axis=1,
    )
