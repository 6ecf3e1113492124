"""A bidirectional LSTM in NumPy that predicts a probability for every element of concatenated sequences."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattloom.llm.arrays import lengths_to_offsets
from wattloom.llm.learning import Adam, sigmoid


@dataclass(frozen=True)
class BidirectionalLstm:
    """``weights`` holds the input projection, input and recurrent weights for each direction, and the output weights.

    There are no bias vectors; the inputs are expected to include a constant feature.
    """

    weights: list[np.ndarray]

    @classmethod
    def untrained(
        cls, n_inputs: int, hidden_size: int, seed: int = 0
    ) -> "BidirectionalLstm":
        rng = np.random.default_rng(seed)
        shapes = [
            (n_inputs, hidden_size),
            *[(hidden_size, 4 * hidden_size)] * 4,
            (3 * hidden_size,),
        ]
        return cls(
            [
                rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )

    def train(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
    ) -> None:
        """Train on (inputs, labels) pairs. A label is 0, 1, or NaN if unknown."""
        rng = np.random.default_rng(0)
        optimiser = Adam(self.weights, rate=0.02)
        for step in range(steps):
            inputs, labels = zip(
                *[sequences[i] for i in rng.integers(len(sequences), size=batch_size)]
            )
            gradients = self.gradients(
                np.vstack(inputs),
                lengths_to_offsets(list(map(len, labels))),
                np.concatenate(labels),
            )
            regularised_gradients = [
                gradient + 1e-4 * weights
                for gradient, weights in zip(gradients, self.weights)
            ]
            optimiser.step(regularised_gradients, 1 - step / steps)

    def probabilities(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self._read(inputs, offsets, None, None) @ self.weights[-1])

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        _, w_forward_ih, w_forward_hh, w_backward_ih, w_backward_hh, w_output = (
            self.weights
        )
        forward_tape, backward_tape = [], []
        features = self._read(inputs, offsets, forward_tape, backward_tape)
        d_logits = np.nan_to_num(sigmoid(features @ w_output) - labels).astype(
            features.dtype
        ) / len(labels)
        embedded = features[:, : len(w_forward_ih)]
        d_embedded, d_forward, d_backward = np.split(
            np.outer(d_logits, w_output), 3, axis=1
        )
        d_forward, d_w_forward_hh = _backward_pass(
            forward_tape, d_forward, w_forward_hh
        )
        d_backward, d_w_backward_hh = _backward_pass(
            backward_tape, d_backward, w_backward_hh
        )
        d_embedded = (
            d_embedded + d_forward @ w_forward_ih.T + d_backward @ w_backward_ih.T
        ) * (1 - embedded**2)
        lstm_gradients = [
            embedded.T @ d_forward,
            d_w_forward_hh,
            embedded.T @ d_backward,
            d_w_backward_hh,
        ]
        return [inputs.T @ d_embedded, *lstm_gradients, d_logits @ features]

    def _read(
        self, inputs: np.ndarray, offsets: np.ndarray, *tapes: list | None
    ) -> np.ndarray:
        """Concatenate each element's projection with both directions' hidden states. Sequences run as one batch."""
        w_projection, w_forward_ih, w_forward_hh, w_backward_ih, w_backward_hh, _ = (
            self.weights
        )
        embedded = np.tanh(inputs @ w_projection)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        first_rows = offsets[:-1][longest_first]
        last_rows = offsets[1:][longest_first] - 1
        forward = [first_rows[:count] + step for step, count in enumerate(batch_sizes)]
        backward = [last_rows[:count] - step for step, count in enumerate(batch_sizes)]
        forward = _forward_pass(
            embedded @ w_forward_ih, w_forward_hh, forward, tapes[0]
        )
        return np.hstack(
            [
                embedded,
                forward,
                _forward_pass(
                    embedded @ w_backward_ih, w_backward_hh, backward, tapes[1]
                ),
            ]
        )


def _forward_pass(
    gate_inputs: np.ndarray,
    w_hh: np.ndarray,
    rows_by_step: list[np.ndarray],
    tape: list | None,
) -> np.ndarray:
    """Compute one direction's hidden states. ``rows_by_step`` has the active sequences' row indices per time step."""
    hidden_size = len(w_hh)
    states = np.zeros((len(gate_inputs), hidden_size), gate_inputs.dtype)
    hidden = cell = np.zeros_like(states)
    for rows in rows_by_step:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivations = gate_inputs[rows] + prev_hidden @ w_hh
        gates = sigmoid(preactivations[:, : 3 * hidden_size])
        candidate = np.tanh(preactivations[:, 3 * hidden_size :])
        input_gate = gates[:, :hidden_size]
        forget_gate = gates[:, hidden_size : 2 * hidden_size]
        output_gate = gates[:, 2 * hidden_size :]
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        states[rows] = hidden = output_gate * tanh_cell
        if tape is not None:
            tape.append(
                (
                    rows,
                    prev_hidden,
                    prev_cell,
                    gates,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    tanh_cell,
                )
            )
    return states


def _backward_pass(
    tape: list, d_states: np.ndarray, w_hh: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients with respect to one direction's gate inputs and recurrent weights."""
    d_gate_inputs = np.zeros((len(d_states), w_hh.shape[1]), w_hh.dtype)
    d_w_hh = np.zeros_like(w_hh)
    d_hidden_next = np.zeros_like(d_states)
    d_cell_next = np.zeros_like(d_states)
    for (
        rows,
        prev_hidden,
        prev_cell,
        gates,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        tanh_cell,
    ) in reversed(tape):
        d_hidden = d_states[rows] + d_hidden_next[: len(rows)]
        d_cell = d_hidden * output_gate * (1 - tanh_cell**2) + d_cell_next[: len(rows)]
        d_gates = (
            np.hstack([d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell])
            * gates
            * (1 - gates)
        )
        d_gate_inputs[rows] = d_preactivations = np.hstack(
            [d_gates, d_cell * input_gate * (1 - candidate**2)]
        )
        d_w_hh += prev_hidden.T @ d_preactivations
        d_hidden_next[: len(rows)], d_cell_next[: len(rows)] = (
            d_preactivations @ w_hh.T,
            d_cell * forget_gate,
        )
    return d_gate_inputs, d_w_hh
