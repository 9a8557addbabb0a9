"""A GRU language model in NumPy, with a class-factored softmax.

A symbol's probability is factored as P(class) * P(symbol | class), so the cost per step is about twice the
square root of the vocabulary size. Documents are packed into parallel *lanes* (the batch dimension) and
processed in *windows* of a few time steps. The hidden state carries over between windows and is reset only at
the start of a document. Training truncates backpropagation at window boundaries; scoring uses the full context.

Per-window arrays are indexed by (step, unit, lane).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fairsketch.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from fairsketch.llm.training import Adam

NUM_LANES = 256
TRAINING_STEPS = 16
SCORING_STEPS = 64

# Output weights are clipped so that no logit exceeds this value, which keeps exponentials finite in float32.
MAX_LOGIT = 80.0
MAX_BIAS = 24.0


@dataclass(frozen=True)
class SequenceBatch:
    """Target symbols and their preceding input symbols, indexed by (step, lane). -1 marks a missing symbol."""

    places: np.ndarray
    targets: np.ndarray
    inputs: np.ndarray


def windows(
    symbols: np.ndarray, offsets: np.ndarray, lanes: np.ndarray, steps: int
) -> Iterator[SequenceBatch]:
    """Yield windows of up to ``steps`` time steps. ``offsets`` delimits the documents and ``lanes`` the lanes."""
    targets = np.append(symbols, np.int32(-1))
    inputs = np.append(np.int32(-1), symbols)
    inputs[offsets] = -1
    max_length = np.diff(lanes).max()
    for start in range(0, max_length, steps):
        positions = (
            lanes[:-1] + np.arange(start, min(start + steps, max_length))[:, None]
        )
        positions[positions >= lanes[1:]] = len(symbols)
        yield SequenceBatch(positions, targets[positions], inputs[positions])


def _assign_docs_to_lanes(lengths: np.ndarray) -> list[list[int]]:
    """Greedily pack whole documents into balanced lanes, each roughly as long as the longest document or longer."""
    lanes = [[] for _ in range(min(NUM_LANES, -(-lengths.sum() // lengths.max())))]
    loads = [(0, lane) for lane in range(len(lanes))]
    for doc in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        lanes[lane].append(doc)
        heapq.heapreplace(loads, (load + int(lengths[doc]), lane))
    return lanes


def _softmax(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray, training: bool
) -> tuple:
    """Return ``(target probabilities, None)``, or ``(None, loss gradient w.r.t. the logits)`` if ``training``.

    The gradient has one column per row of ``features``.
    """
    scores = weights @ features.T
    np.exp(scores, out=scores)
    totals = scores.sum(axis=0)
    target_idx = targets * len(targets) + np.arange(len(targets))
    flat_scores = scores.reshape(-1)
    if not training:
        return np.divide(flat_scores[target_idx], totals, dtype=np.float64), None
    scores /= totals
    flat_scores[target_idx] -= 1
    return None, scores


def _negated_sigmoid_inplace(values: np.ndarray) -> None:
    """Replace each value x with sigmoid(-x), in place."""
    np.exp(values, out=values)
    values += 1
    np.divide(1, values, out=values)


class GruModel:
    """GRU network over symbols whose IDs are contiguous within each class. All weights are views into ``vector``."""

    def __init__(
        self, class_offsets: np.ndarray, units: int, vector: np.ndarray | None = None
    ):
        self.class_offsets = class_offsets
        self.units = units
        num_symbols = class_offsets[-1]
        num_classes = len(class_offsets) - 1
        # Symbol -1 sorts after all classes, and its embedding marks the start of a document. Last columns act as biases.
        self.classes = np.append(
            offsets_to_row_indices(class_offsets), num_classes
        ).astype(np.int16)
        shapes = [
            (num_symbols + 1, units + 1),
            (3 * units, units + 1),
            (3 * units, units),
            (num_classes + num_symbols, units + 1),
        ]
        param_offsets = lengths_to_offsets(np.prod(shapes, axis=1))
        self.vector = (
            np.zeros(param_offsets[-1], np.float32) if vector is None else vector
        )
        views = [
            self.vector[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(param_offsets), shapes)
        ]
        self.embeddings, self.input_weights, self.state_weights, self.output_weights = (
            views
        )
        self.class_weights, self.symbol_weights = (
            self.output_weights[:num_classes],
            self.output_weights[num_classes:],
        )

    def __reduce__(self) -> tuple:
        return GruModel, (self.class_offsets, self.units, self.vector)

    def with_vector(self, vector: np.ndarray) -> GruModel:
        return GruModel(self.class_offsets, self.units, vector)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, class_offsets: np.ndarray, units: int, seed: int
    ) -> GruModel:
        """Initialize an untrained model that predicts the unigram distribution given by ``frequencies``."""
        model = cls(class_offsets, units)
        rng = np.random.default_rng(seed)
        model.embeddings[:] = rng.normal(0, 0.1, model.embeddings.shape)
        for weights in (model.input_weights[:, :-1], model.state_weights):
            weights[:] = rng.normal(0, 0.5 * units**-0.5, weights.shape)
        # Spread the update gate biases so that the units start with time scales ranging from short to long.
        model.embeddings[:, -1], model.input_weights[:units, -1] = 1, np.linspace(
            -2, 3, units
        )
        class_totals = np.add.reduceat(frequencies, class_offsets[:-1])
        model.class_weights[:, -1] = np.log(class_totals / class_totals.sum())
        model.symbol_weights[:, -1] = np.log(
            frequencies / class_totals[model.classes[:-1]]
        )
        return model

    def _recur(
        self, window: SequenceBatch, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step, appending activations for backpropagation to ``cache`` if given."""
        units = self.units
        # Both gates and the candidate's tanh are computed from exponentials, which is twice as fast in NumPy.
        scales = np.repeat(np.array([-1, -1, -2], state.dtype), units)[:, None]
        input_weights = scales * self.input_weights
        state_weights = scales * self.state_weights
        states = np.empty((len(window.inputs), *state.shape), state.dtype)
        with np.errstate(over="ignore"):
            for inputs, state_mask, next_state in zip(
                window.inputs, (window.inputs >= 0).astype(state.dtype), states
            ):
                embedded, prev_state = (
                    self.embeddings.take(inputs, axis=0),
                    state * state_mask,
                )
                input_proj, state_proj = (
                    input_weights @ embedded.T,
                    state_weights @ prev_state,
                )
                gates, candidate = input_proj[: 2 * units], input_proj[2 * units :]
                gates += state_proj[: 2 * units]
                _negated_sigmoid_inplace(gates)
                update_gate, reset_gate = gates[:units], gates[units:]
                reset_term = reset_gate * state_proj[2 * units :]
                candidate += reset_term
                _negated_sigmoid_inplace(candidate)
                candidate += candidate
                candidate -= 1
                update_term = prev_state - candidate
                update_term *= update_gate
                state = np.add(candidate, update_term, out=next_state)
                if cache is not None:
                    cache.append(
                        (
                            embedded,
                            state_mask,
                            prev_state,
                            update_gate,
                            reset_gate,
                            reset_term,
                            candidate,
                            update_term,
                        )
                    )
        return states

    def _predict(
        self,
        window: SequenceBatch,
        states: np.ndarray,
        gradient: GruModel | None = None,
    ) -> np.ndarray:
        """Return the target probability for each step and lane.

        If ``gradient`` is given, fill in its output weights and return the loss gradient w.r.t. the states instead.
        """
        classes = self.classes[window.targets.ravel()]
        training = gradient is not None
        order = np.argsort(classes, kind="stable")
        class_bounds = np.searchsorted(
            classes[order], np.arange(len(self.class_offsets), dtype=np.int16)
        ).tolist()
        order = order[: class_bounds[-1]]
        targets = window.targets.ravel()[order].astype(np.int64)
        features = np.ones((*window.targets.shape, self.units + 1), states.dtype)
        features[:, :, :-1] = states.transpose(0, 2, 1)
        features = features.reshape(len(classes), -1).take(order, axis=0)

        probs, grad_logits = _softmax(
            self.class_weights, features, classes[order].astype(np.int64), training
        )
        if training:
            gradient.class_weights[:], grad_states = (
                grad_logits @ features,
                grad_logits.T @ self.class_weights[:, :-1],
            )
        for (start, stop), (symbol_start, symbol_stop) in zip(
            pairwise(class_bounds), pairwise(self.class_offsets.tolist())
        ):
            if stop > start and symbol_stop - symbol_start > 1:
                weights = self.symbol_weights[symbol_start:symbol_stop]
                class_features = features[start:stop]
                conditional_probs, grad_logits = _softmax(
                    weights,
                    class_features,
                    targets[start:stop] - symbol_start,
                    training,
                )
                if training:
                    np.matmul(
                        grad_logits,
                        class_features,
                        out=gradient.symbol_weights[symbol_start:symbol_stop],
                    )
                    grad_states[start:stop] += grad_logits.T @ weights[:, :-1]
                else:
                    probs[start:stop] *= conditional_probs
        result = (
            np.zeros((len(classes), self.units), states.dtype)
            if training
            else np.ones(len(classes))
        )
        result[order] = grad_states if training else probs
        return result.reshape(*window.targets.shape, *result.shape[1:])

    def backpropagate(
        self, window: SequenceBatch, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the window's negative log-likelihood w.r.t. ``vector``, and the final hidden state."""
        units = self.units
        gradient = self.with_vector(np.zeros_like(self.vector))
        cache = []
        states = self._recur(window, state, cache)
        grad_states = self._predict(window, states, gradient)
        grad_embedded = np.empty((*window.inputs.shape, units + 1), state.dtype)
        grad_gates = np.empty((3 * units, state.shape[1]), state.dtype)
        grad_hidden = np.zeros_like(state)
        grad_update, grad_reset, grad_candidate = grad_gates.reshape(3, units, -1)
        for step in reversed(range(len(cache))):
            (
                embedded,
                state_mask,
                prev_state,
                update_gate,
                reset_gate,
                reset_term,
                candidate,
                update_term,
            ) = cache[step]
            grad_hidden += grad_states[step].T
            grad_carry = grad_hidden * update_gate
            grad_hidden -= grad_carry
            np.multiply(grad_hidden, update_term, out=grad_update)
            np.multiply(grad_hidden, 1 - candidate * candidate, out=grad_candidate)
            # reset_term still includes the -2 scale factor used for the exponential in the forward pass.
            np.multiply(
                grad_candidate * reset_term, 0.5 * (reset_gate - 1), out=grad_reset
            )
            gradient.input_weights += grad_gates @ embedded
            np.matmul(grad_gates.T, self.input_weights, out=grad_embedded[step])
            grad_candidate *= reset_gate
            gradient.state_weights += grad_gates @ prev_state.T
            grad_hidden = self.state_weights.T @ grad_gates
            grad_hidden += grad_carry
            grad_hidden *= state_mask
        flat_indices = window.inputs[:, :, None] * (units + 1) + np.arange(units + 1)
        np.add.at(
            gradient.embeddings.reshape(-1), flat_indices.ravel(), grad_embedded.ravel()
        )
        return gradient.vector, states[-1]

    def learn(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Train on (symbols, document offsets) batches with one Adam step per window. Return the symbol count."""
        optimizer = Adam([self.vector], learning_rate)
        num_symbols = 0
        clip_bounds = np.full(
            self.output_weights.shape,
            (MAX_LOGIT - MAX_BIAS) / self.units,
            self.vector.dtype,
        )
        clip_bounds[:, -1] = MAX_BIAS
        for symbols, offsets in batches:
            state = np.zeros((self.units, NUM_LANES), self.vector.dtype)
            for window in windows(
                symbols,
                offsets,
                np.arange(NUM_LANES + 1) * len(symbols) // NUM_LANES,
                TRAINING_STEPS,
            ):
                gradient, state = self.backpropagate(window, state)
                optimizer.step([gradient])
                np.maximum(
                    np.minimum(self.output_weights, clip_bounds),
                    -clip_bounds,
                    out=self.output_weights,
                )
            num_symbols += len(symbols)
        return num_symbols

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, steps: int = SCORING_STEPS
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document. Documents must be non-empty."""
        lengths = np.diff(offsets)
        lanes = _assign_docs_to_lanes(lengths)
        doc_order = np.concatenate(lanes)
        packed_symbols = np.concatenate(
            [symbols[offsets[doc] : offsets[doc + 1]] for doc in doc_order]
        )
        packed_offsets = lengths_to_offsets(lengths[doc_order])
        log_probs = np.zeros(len(symbols) + 1)
        state = np.zeros((self.units, len(lanes)), self.vector.dtype)
        for window in windows(
            packed_symbols,
            packed_offsets,
            packed_offsets[lengths_to_offsets(list(map(len, lanes)))],
            steps,
        ):
            states = self._recur(window, state)
            log_probs[window.places], state = (
                np.log(self._predict(window, states)),
                states[-1],
            )
        return np.add.reduceat(log_probs, packed_offsets[:-1])[np.argsort(doc_order)]
