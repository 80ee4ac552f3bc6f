"""A gated recurrent unit (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

``p(symbol | state) = p(class | state) * p(symbol | class, state)``, so a prediction costs about
twice the square root of the vocabulary size. Texts are processed in batches, one per batch slot.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from loadline.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size

# End-of-sequence symbol. It also serves as the start-of-sequence input for the next text.
END = 0
SCORING_WINDOW = 16_384
ROWS_IN_CACHE = 1_024


class Layers(NamedTuple):
    """Views into a flat weight vector. The last three layers store a bias in their last column."""

    embedding: np.ndarray
    recurrent: np.ndarray
    incoming: np.ndarray
    classes: np.ndarray
    members: np.ndarray


_CLASSES, _MEMBERS = map(Layers._fields.index, ("classes", "members"))


@dataclass(frozen=True)
class Network:
    """GRU architecture. Class ``c`` covers symbols ``[class_bounds[c], class_bounds[c + 1])``."""

    width: int
    class_bounds: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, width: int, classes: int) -> Network:
        """Build a network whose classes have roughly equal total square-root frequency.

        This puts frequent symbols in small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(counts))
        split_points = (
            np.searchsorted(
                cumulative_mass, cumulative_mass[-1] * np.arange(1, classes) / classes
            )
            + 1
        )
        return cls(width, np.unique([0, *split_points, len(counts)]))

    def layers(self, weights: np.ndarray) -> Layers:
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self._shapes()])[:-1]
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize embedding and GRU weights randomly, and output biases from unigram counts."""
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.recurrent, layers.incoming):
            layer[:] = rng.normal(0, 0.5 / np.sqrt(self.width), layer.shape)
        layers.classes[:, -1] = np.log(np.add.reduceat(counts, self.class_bounds[:-1]))
        layers.members[:, -1] = np.log(counts)
        return weights

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text. Texts must end with :data:`END`.

        Texts are sorted by descending length, so the active ones are always a prefix of the batch.
        Time steps run in windows of bounded size, with the hidden state carried between windows.
        """
        layers = self.layers(weights)
        lengths = np.diff(offsets)
        text_order = np.argsort(-lengths, kind="stable")
        active_counts = len(text_order) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((self.width, len(text_order)), np.float32)
        totals = np.zeros(len(text_order))
        for window in slice_by_size(active_counts, SCORING_WINDOW):
            batch_sizes = active_counts[window]
            text_idx = text_order[
                concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            ]
            positions = offsets[text_idx] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            embedded = _append_bias_column(
                layers.embedding.take(symbols[positions - 1], 0)
            )
            states = np.ones((len(positions), self.width + 1), np.float32)
            for start, batch_size in zip(
                lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()
            ):
                step_rows = slice(start, start + batch_size)
                state = self._step(layers, embedded[step_rows], state[:, :batch_size])[
                    0
                ]
                states[step_rows, :-1] = state.T
            log_probs = self._predict(layers, states, symbols[positions])
            totals += np.bincount(text_idx, log_probs, len(text_order))
        return totals

    def gradient(
        self, weights: np.ndarray, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run truncated backpropagation through time on ``symbols`` of shape (steps + 1, batch).

        Returns the summed loss, its gradient, and the hidden state for the next window.
        """
        gradient = np.zeros_like(weights)
        width = self.width
        layers = self.layers(weights)
        layer_grads = self.layers(gradient)
        inputs, targets = symbols[:-1], symbols[1:]
        embedded = _append_bias_column(layers.embedding.take(inputs, 0))
        state_mask = (inputs != END).astype(np.float32)

        states, forward_cache = np.ones_like(embedded), []
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            state, *activations = self._step(layers, embedded[step], prev_state)
            states[step, :, :-1] = state.T
            forward_cache.append((prev_state, *activations))

        flat_states = states.reshape(-1, width + 1)
        grad_output = np.empty_like(states)
        grad_buffers = layer_grads, grad_output.reshape(flat_states.shape)
        loss = -self._predict(layers, flat_states, targets.ravel(), grad_buffers).sum(
            dtype=float
        )

        grad_state = np.zeros_like(state)
        grad_embedded = np.empty((*inputs.shape, width), weights.dtype)
        input_weights = layers.incoming[:, :-1].copy()
        grad_gates = np.empty((3 * width, state.shape[1]), weights.dtype)
        for step in reversed(range(len(inputs))):
            prev_state, gates, hidden_proj, candidate = forward_cache[step]
            grad_state += grad_output[step, :, :-1].T
            grad_carry = grad_state * gates[width:]
            np.multiply(
                grad_state - grad_carry,
                1 - candidate * candidate,
                out=grad_gates[2 * width :],
            )
            np.multiply(
                grad_state, prev_state - candidate, out=grad_gates[width : 2 * width]
            )
            np.multiply(grad_gates[2 * width :], hidden_proj, out=grad_gates[:width])
            grad_gates[: 2 * width] *= gates
            grad_gates[: 2 * width] *= 1 - gates
            layer_grads.incoming[:] += grad_gates @ embedded[step]
            grad_embedded[step] = grad_gates.T @ input_weights
            grad_gates[2 * width :] *= gates[:width]
            layer_grads.recurrent[:] += grad_gates @ prev_state.T
            grad_state = (grad_carry + layers.recurrent.T @ grad_gates) * state_mask[
                step
            ]
        flat_idx = inputs[..., None] * np.int64(width) + np.arange(width)
        np.add.at(
            layer_grads.embedding.ravel(), flat_idx.ravel(), grad_embedded.ravel()
        )
        return loss, gradient, state

    def _shapes(self) -> list[tuple[int, int]]:
        width = self.width
        vocab_size = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        shapes_with_bias = [
            (rows, width + 1) for rows in (3 * width, n_classes, vocab_size)
        ]
        return [(vocab_size, width), (3 * width, width), *shapes_with_bias]

    def _step(
        self, layers: Layers, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU time step.

        Returns the next state of shape (width, batch), the reset and update gates, the candidate's
        recurrent projection, and the candidate state.
        """
        width = self.width
        input_proj = layers.incoming @ embedded.T
        hidden_proj = layers.recurrent @ state
        gates = hidden_proj[: 2 * width]
        hidden_proj = hidden_proj[2 * width :]
        # Compute the sigmoid in place, using tanh to avoid overflow.
        gates += input_proj[: 2 * width]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = gates[:width] * hidden_proj
        candidate += input_proj[2 * width :]
        next_state = state - np.tanh(candidate, out=candidate)
        next_state *= gates[width:]
        next_state += candidate
        return next_state, gates, hidden_proj, candidate

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grad_buffers: tuple[Layers, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target.

        If ``grad_buffers`` is given, accumulate layer gradients into its first element and write
        hidden state gradients to its second.
        """
        class_sizes = np.diff(self.class_bounds)
        class_offsets = self.class_bounds.tolist()
        class_ids = np.repeat(
            np.arange(len(class_sizes), dtype=np.int16), class_sizes
        ).take(targets)
        order = np.argsort(class_ids, kind="stable")
        states, class_ids = states.take(order, 0), class_ids.take(order).astype(np.intp)
        member_idx = targets.take(order) - self.class_bounds.take(class_ids)
        row_offsets = np.searchsorted(
            class_ids, np.arange(len(class_sizes) + 1)
        ).tolist()
        log_probs = np.zeros(len(order), states.dtype)
        grad_states = np.zeros_like(states)
        columns = np.arange(len(order))
        ones = np.ones(class_offsets[-1], states.dtype)

        def accumulate_log_softmax(
            layer_idx: int, output_slice: slice, rows: slice, labels: np.ndarray
        ) -> None:
            output_weights = layers[layer_idx][output_slice]
            inputs = states[rows]
            logits = output_weights @ inputs.T
            scores, normalizer = _stable_exp(logits, ones[: len(output_weights)])
            target_idx = labels * len(labels) + columns[: len(labels)]
            log_probs[rows] += logits.take(target_idx) - np.log(normalizer)
            if grad_buffers:
                scores *= 1 / normalizer
                scores.ravel()[target_idx] -= 1
                grad_buffers[0][layer_idx][output_slice] += scores @ inputs
                grad_states[rows] += scores.T @ output_weights

        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(order), ROWS_IN_CACHE):
                rows = slice(start, start + ROWS_IN_CACHE)
                accumulate_log_softmax(_CLASSES, slice(None), rows, class_ids[rows])
            for class_id in np.flatnonzero(
                (class_sizes > 1) & (np.diff(row_offsets) > 0)
            ).tolist():
                rows = slice(row_offsets[class_id], row_offsets[class_id + 1])
                accumulate_log_softmax(
                    _MEMBERS,
                    slice(class_offsets[class_id], class_offsets[class_id + 1]),
                    rows,
                    member_idx[rows],
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if grad_buffers:
            grad_buffers[1][:] = grad_states.take(inverse_order, 0)
        return log_probs[inverse_order]


def _stable_exp(logits: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``exp(logits)`` and its column sums.

    Column maxima are subtracted from ``logits`` in place only if the sums risk overflow or underflow.
    """
    exp_logits = np.exp(logits)
    column_sums = ones @ exp_logits
    if not 1e-30 < column_sums.min() <= column_sums.max() < 1e30:
        logits -= logits.max(0)
        column_sums = ones @ np.exp(logits, out=exp_logits)
    return exp_logits, column_sums


def _append_bias_column(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([vectors, np.ones_like(vectors[..., :1])], axis=-1)
