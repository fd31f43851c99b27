"""A GRU language model over word ids with a class-factored softmax, trained and applied within a single task.

Hidden states have shape (batch, units), with one independent sequence per row. ``EOS_SYMBOL`` terminates a text and is
also the input that precedes the first word of a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from mailscope.llm.blocks import sizes_to_offsets

EOS_SYMBOL = 0
WINDOW = 32

_PARALLEL_SEQUENCES = 256
_MIN_STEPS = 64
_MAX_SAFE_LOGIT = 60
# Adam epsilon, relative to one token's gradient. Keeps noisy rare-word gradients from being scaled up to full steps.
_DAMPING = 0.05


class GRUNetwork:
    """GRU weights, stored as views into one flat array. The symbols of class ``c`` start at ``class_starts[c]``.

    Probabilities are factored as P(class) * P(symbol | class), which keeps both softmaxes small.
    """

    def __init__(
        self, class_starts: np.ndarray, n_units: int, flat: np.ndarray | None = None
    ) -> None:
        n_symbols = class_starts[-1]
        n_classes = len(class_starts) - 1
        shapes = [
            (n_symbols, n_units),
            (3, n_units, n_units),
            (3, n_units, n_units),
            (3, 1, n_units),
        ]
        shapes += [(n_classes, n_units + 1), (n_symbols, n_units + 1)]
        offsets = sizes_to_offsets([np.prod(shape) for shape in shapes])
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        views = (
            self.flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), shapes)
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_symbol,
        ) = views
        self.class_starts = class_starts
        self.n_units = n_units
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_starts)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, class_starts: np.ndarray, n_units: int, seed: int
    ) -> GRUNetwork:
        """Create a network with random hidden weights that predicts the unigram distribution given by ``counts``."""
        network = cls(class_starts, n_units)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.5, network.embedding.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(0, n_units**-0.5, weights.shape)
        class_counts = np.add.reduceat(counts, class_starts[:-1])
        network.to_class[:, -1] = np.log(class_counts / counts.sum())
        network.to_symbol[:, -1] = np.log(counts / class_counts[network.class_of])
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, carrying the hidden state across windows."""
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        gate_weights = self._gate_weights()
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch in np.split(
            longest_first, range(_PARALLEL_SEQUENCES, len(lengths), _PARALLEL_SEQUENCES)
        ):
            state = np.zeros((len(batch), self.n_units), self.flat.dtype)
            start = 0
            while len(batch := batch[lengths[batch] > start]):
                steps = np.arange(
                    start,
                    min(
                        start + WINDOW * _PARALLEL_SEQUENCES // len(batch),
                        lengths[batch[0]],
                    ),
                )[:, None]
                positions = np.minimum(offsets[batch] + steps, offsets[batch + 1] - 1)
                states = _forward(*gate_weights, inputs[positions], state[: len(batch)])
                log_probs, _ = self._predict(states, symbols[positions])
                totals[batch] += log_probs.sum(
                    axis=0, dtype=np.float64, where=steps < lengths[batch]
                )
                state, start = states[-1], start + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's summed negative log-likelihood, and the final hidden state.

        Backpropagation is truncated at the initial ``state``.
        """
        grads = GRUNetwork(self.class_starts, self.n_units, np.zeros_like(self.flat))
        cache = []
        states = _forward(*self._gate_weights(), inputs, state, cache)
        _, d_states = self._predict(states, targets, grads)
        d_embedded = np.empty_like(d_states)
        d_hidden = np.zeros_like(state)
        d_gates = np.empty((3, *state.shape), state.dtype)
        ones = np.ones((1, len(state)), state.dtype)
        input_weights_t = self.from_input.mT.copy()
        recurrent_weights_t = self.from_state.mT.copy()
        for step in reversed(range(len(inputs))):
            prev_state, (update, reset, candidate), gated_recurrent, gated_delta = (
                cache[step]
            )
            d_hidden += d_states[step]
            d_prev_direct = d_hidden * update
            d_hidden -= d_prev_direct
            np.multiply(d_hidden, gated_delta, out=d_gates[0])
            np.multiply(d_hidden, 1 - candidate * candidate, out=d_gates[2])
            d_recurrent = d_gates[2] * reset
            np.multiply(d_gates[2] - d_recurrent, gated_recurrent, out=d_gates[1])
            grads.from_input += self.embedding.take(inputs[step], axis=0).T @ d_gates
            grads.bias += ones @ d_gates
            (d_gates @ input_weights_t).sum(axis=0, out=d_embedded[step])
            d_gates[2] = d_recurrent
            grads.from_state += prev_state.T @ d_gates
            d_hidden = d_prev_direct + (d_gates @ recurrent_weights_t).sum(axis=0)
            d_hidden[inputs[step] == EOS_SYMBOL] = 0
        flat_indices = inputs.reshape(-1, 1) * self.n_units + np.arange(self.n_units)
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return grads.flat, states[-1]

    def _gate_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-symbol input projections and recurrent weights for the update gate, reset gate and candidate.

        The values for both gates are halved, because the sigmoid is computed as (1 + tanh(x / 2)) / 2.
        """
        scale = np.array([0.5, 0.5, 1], self.flat.dtype)[:, None, None]
        return (
            self.embedding @ (scale * self.from_input) + scale * self.bias,
            scale * self.from_state,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: GRUNetwork | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``grads`` is given, the gradient with respect to ``states``.

        The output layer gradients are written to ``grads`` in place.
        """
        features = np.ones((*targets.shape, self.n_units + 1), self.flat.dtype)
        features[..., :-1] = states
        classes = self.class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        features = features.reshape(targets.size, -1).take(order, axis=0)
        symbols = targets.ravel()[order]

        log_probs, d_logits = _softmax(
            self.to_class, features, classes[order], grads is not None
        )
        if grads:
            grads.to_class[:], d_features = (
                d_logits @ features,
                d_logits.T @ self.to_class[:, :-1],
            )
        for members, rows in self._classes_with_a_choice(classes):
            in_class_targets = symbols[rows] - members.start
            in_class_log_probs, d_logits = _softmax(
                self.to_symbol[members],
                features[rows],
                in_class_targets,
                grads is not None,
            )
            log_probs[rows] += in_class_log_probs
            if grads:
                grads.to_symbol[members] = d_logits @ features[rows]
                d_features[rows] += d_logits.T @ self.to_symbol[members, :-1]

        inverse_order = np.empty(targets.shape, np.intp)
        inverse_order.ravel()[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_features.take(inverse_order, axis=0) if grads else None
        )

    def _classes_with_a_choice(
        self, classes: np.ndarray
    ) -> Iterator[tuple[slice, slice]]:
        """Yield the symbol slice and row slice of each multi-symbol class in ``classes``, for rows sorted by class."""
        row_offsets = sizes_to_offsets(np.bincount(classes))
        for (symbol_start, symbol_end), (row_start, row_end) in zip(
            pairwise(self.class_starts), pairwise(row_offsets)
        ):
            if symbol_end - symbol_start > 1 and row_end > row_start:
                yield slice(symbol_start, symbol_end), slice(row_start, row_end)


class GRUTrainer:
    """Trains a network in place using truncated backpropagation through time and the Adam optimizer."""

    def __init__(self, network: GRUNetwork, learning_rate: float) -> None:
        self.network = network
        self.rate = learning_rate
        self.n_steps = 0
        self.mean, self.square = np.zeros((2, len(network.flat)), network.flat.dtype)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over ``symbols``, split into a batch of equal-length sequences plus the remainder."""
        batch_size = int(
            np.clip(len(symbols) // (WINDOW * _MIN_STEPS), 1, _PARALLEL_SEQUENCES)
        )
        inputs = np.roll(symbols, 1)
        cutoff = len(symbols) // batch_size * batch_size
        self._learn_lanes(
            inputs[:cutoff].reshape(batch_size, -1).T,
            symbols[:cutoff].reshape(batch_size, -1).T,
            batch_size,
        )
        self._learn_lanes(inputs[cutoff:, None], symbols[cutoff:, None], batch_size)

    def _learn_lanes(
        self, inputs: np.ndarray, targets: np.ndarray, batch_size: int
    ) -> None:
        state = np.zeros((inputs.shape[1], self.network.n_units), self.mean.dtype)
        for start in range(0, len(inputs), WINDOW):
            window = slice(start, start + WINDOW)
            gradient, state = self.network.gradient(
                inputs[window].copy(), targets[window].copy(), state
            )
            gradient *= 1 / max(WINDOW * batch_size, np.linalg.norm(gradient))
            self._step(gradient, _DAMPING / (WINDOW * batch_size))

    def _step(self, gradient: np.ndarray, epsilon: float) -> None:
        """Apply one Adam update, overwriting ``gradient``.

        The moments are stored as decaying sums, which needs fewer passes over the weights.
        """
        self.n_steps += 1
        # Without this, the moments of a weight with zero gradient decay into slow subnormal numbers.
        gradient += 1e-15
        self.mean *= 0.9
        self.mean += gradient
        self.square *= 0.99
        self.square += np.square(gradient, out=gradient)
        mean_correction = 10 * (1 - 0.9**self.n_steps)
        square_correction = 100 * (1 - 0.99**self.n_steps)
        step = np.sqrt(self.square, out=gradient)
        step += epsilon * square_correction**0.5
        np.divide(self.mean, step, out=step)
        step *= self.rate * square_correction**0.5 / mean_correction
        self.network.flat -= step


def _forward(
    input_proj: np.ndarray,
    recurrent_weights: np.ndarray,
    inputs: np.ndarray,
    state: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return the hidden state after each time step, appending activations for backpropagation to ``cache`` if given."""
    states = np.empty((len(inputs), *state.shape), state.dtype)
    for symbols, has_eos, next_state in zip(
        inputs, (inputs == EOS_SYMBOL).any(axis=1), states
    ):
        prev_state = state.copy() if has_eos else state
        if has_eos:
            prev_state[symbols == EOS_SYMBOL] = 0
        activations = input_proj.take(symbols, axis=1)
        recurrent_proj = prev_state @ recurrent_weights
        gates, candidate = activations[:2], activations[2]
        gates += recurrent_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        gated_recurrent = gates[1] * recurrent_proj[2]
        candidate += gated_recurrent
        np.tanh(candidate, out=candidate)
        gated_delta = prev_state - candidate
        gated_delta *= gates[0]
        state = np.add(candidate, gated_delta, out=next_state)
        if cache is not None:
            cache.append((prev_state, activations, gated_recurrent, gated_delta))
    return states


def _softmax(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray, return_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and, optionally, the logit gradient (softmax minus one-hot targets)."""
    scores = weights @ features.T
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    # Features lie in [-1, 1], so exp cannot overflow when the weights are small.
    if np.abs(weights).sum(axis=1).max() > _MAX_SAFE_LOGIT:
        scores -= scores.max(axis=0)
    target_logits = scores.take(flat_indices)
    sum_exp = np.ones(len(scores), scores.dtype) @ np.exp(scores, out=scores)
    if return_grad:
        scores *= 1 / sum_exp
        scores.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp), scores if return_grad else None
