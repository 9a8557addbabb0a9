"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Each token has one active feature per template. Sequences are stored as ragged arrays, and each timestep is
vectorized across all sequences.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from fairsketch.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from fairsketch.llm.training import Adam

OUTSIDE, BEGIN, INSIDE = range(3)

# Added to the learned transition scores to forbid the invalid OUTSIDE -> INSIDE transition.
TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, its flat token index in every sequence that is long enough, longest sequence first."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [
        starts[:count] + timestep
        for timestep, count in enumerate(active_counts.tolist())
    ]


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence, using ``OUTSIDE`` as the implicit start and end state."""
    timesteps = _timestep_indices(offsets)
    best_scores = emissions + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int8)
    for idx in timesteps[1:]:
        candidate_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx], best_scores[idx] = (
            candidate_scores.argmax(axis=1),
            candidate_scores.max(axis=1) + emissions[idx],
        )
    tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(timesteps[1:]):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    timesteps = _timestep_indices(offsets)
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -200)
    )
    forward = exp_emissions * exp_transitions[OUTSIDE]
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_emissions), 1))
    for idx in timesteps[1:]:
        unnormalized = forward[idx - 1] @ exp_transitions * exp_emissions[idx]
        forward[idx] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    expected_counts = np.zeros((3, 3))
    for idx in reversed(timesteps[1:]):
        weighted_backward = exp_emissions[idx] * backward[idx]
        unnormalized = weighted_backward @ exp_transitions.T
        backward[idx - 1] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        expected_counts += (
            (
                forward[idx - 1]
                / (forward[idx - 1] * unnormalized).sum(axis=1, keepdims=True)
            ).T
            @ weighted_backward
            * exp_transitions
        )
    probabilities = forward * backward
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    expected_counts[OUTSIDE] += probabilities[offsets[:-1]].sum(axis=0)
    expected_counts[:, OUTSIDE] += probabilities[offsets[1:] - 1].sum(axis=0)
    return probabilities, expected_counts


@dataclass(frozen=True)
class Crf:
    """CRF parameters. ``weights`` has one row per feature, with its ``BEGIN`` and ``INSIDE`` scores relative to ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's emission scores for the three tags. ``features`` yields one array of feature IDs per template."""
        return np.pad(
            sum(self.weights.take(feature_ids, axis=0) for feature_ids in features),
            ((0, 0), (1, 0)),
        )

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the same tags as ``viterbi`` on full sequences, but decode only segments that could contain a span.

        Every span on the best path scores higher than tagging the same tokens ``OUTSIDE``, and ``gain`` is an upper
        bound on each token's contribution to that margin. A token can be in a span only if it lies in a run whose
        total gain exceeds the entry and exit transition costs; prefix sums identify these candidates. All other
        tokens are tagged ``OUTSIDE`` and split the chain into independent segments.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_span_transition = relative_transitions[BEGIN:, BEGIN:].max()
        gain = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE]) + max_span_transition
        )
        prefix_sums = np.append(0, np.cumsum(gain, dtype=np.float64))
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        candidate_indices = np.flatnonzero(
            max_run_gain
            + relative_transitions[OUTSIDE, BEGIN]
            + relative_transitions[BEGIN:, OUTSIDE].max()
            - max_span_transition
            > -1e-3
        )
        sequence_ids = np.searchsorted(offsets, candidate_indices, "right")
        segment_offsets = run_offsets(
            candidate_indices - np.arange(len(candidate_indices)), sequence_ids
        )
        tags = np.zeros(len(emissions), np.int8)
        tags[candidate_indices] = viterbi(
            emissions[candidate_indices], segment_offsets, self.transitions
        )
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    steps: int = 240,
    batch_size: int = 256,
    l2_penalty: float = 2e-4,
    seed: int = 0,
) -> Crf:
    """Fit a CRF by maximizing the conditional likelihood of ``tags`` with mini-batch Adam. Sequences must be non-empty."""
    weights = np.zeros((feature_count, 2))
    transitions = np.zeros((3, 3))
    optimizer = Adam([weights, transitions], rate=0.1)
    rng = np.random.default_rng(seed)
    for step in range(steps):
        batch_indices = rng.integers(len(offsets) - 1, size=batch_size)
        lengths = offsets[batch_indices + 1] - offsets[batch_indices]
        token_indices = concat_ranges(offsets[batch_indices], lengths)
        batch_offsets = lengths_to_offsets(lengths)
        batch_features, batch_tags = features[:, token_indices], tags[token_indices]
        emission_grads, transition_grads = marginals(
            Crf(weights, transitions).emissions(batch_features),
            batch_offsets,
            transitions + TRANSITION_MASK,
        )
        emission_grads[np.arange(len(batch_tags)), batch_tags] -= 1
        padded_tags = np.insert(batch_tags, batch_offsets, OUTSIDE)
        np.subtract.at(transition_grads, (padded_tags[:-1], padded_tags[1:]), 1)
        weight_grads = [
            np.bincount(
                batch_features.ravel(),
                np.tile(grad, len(batch_features)),
                feature_count,
            )
            for grad in emission_grads.T[BEGIN:]
        ]
        optimizer.rate = 0.1 * (1 - step / steps)
        optimizer.step(
            [
                np.column_stack(weight_grads) / batch_size + l2_penalty * weights,
                transition_grads / batch_size + l2_penalty * transitions,
            ]
        )
    return Crf(weights.astype(np.float32), transitions + TRANSITION_MASK)
