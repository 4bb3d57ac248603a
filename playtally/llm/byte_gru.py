"""A bidirectional GRU that classifies every byte in a window.

Both directions and all three gates (update, reset, candidate) are stacked, so each time step takes
only a few vectorized operations over the batch. Windows are arrays of shape (time, batch).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_GATES, _DIRECTIONS, _BYTES = 3, 2, 256


class ByteGru(NamedTuple):
    """GRU weights. Each byte's row in `inputs` acts as both its embedding and the gate bias."""

    inputs: np.ndarray  # (gate, direction x byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights, biasing the update gates to cover a range of time scales."""
        inputs = rng.normal(0, 0.3, (_GATES, _DIRECTIONS * _BYTES, units))
        inputs[0] += np.linspace(1, -3, units)
        recurrent = rng.normal(0, units**-0.5, (_GATES, _DIRECTIONS, units, units))
        outputs = rng.normal(0, units**-0.5, (_DIRECTIONS, num_classes, units))
        return cls(
            *map(np.float32, (inputs, recurrent, outputs, np.zeros((num_classes, 1))))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (time, class, batch)."""
        return self._softmax(
            np.stack([self._votes(step[0]) for step in self._steps(windows)])
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Compute the weighted cross-entropy loss and its gradient by backpropagation through time.

        `labels` holds one class per window and `loss_weights` one weight per position.
        """
        states, update, reset, candidate, recurrent_term = map(
            np.stack, zip(*self._steps(windows))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._softmax(self._votes(states))
        batch_indices = np.arange(len(labels))
        loss = -(
            loss_weights * np.log(d_logits[:, labels, batch_indices] + 1e-12)
        ).sum()
        d_logits[:, labels, batch_indices] -= 1
        d_logits *= loss_weights[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_outputs = d_direction_logits.swapaxes(-1, -2) @ self.outputs

        # Local derivatives of the hidden state with respect to each gate's input and recurrent term.
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - prev_states) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        recurrent_transposed = self.recurrent.swapaxes(-1, -2).copy()
        d_prev = 0
        for t in reversed(range(len(windows))):
            d_state = d_prev + d_state_from_outputs[t]
            d_inputs[t] *= d_state
            d_recurrent[t] *= d_state
            d_prev = d_state * (1 - update[t]) + (
                d_recurrent[t] @ recurrent_transposed
            ).sum(axis=0)

        return float(loss), ByteGru(
            self._sum_by_byte(windows, d_inputs),
            (prev_states.swapaxes(-1, -2)[:, None] @ d_recurrent).sum(axis=0),
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state, three gates and candidate recurrent term."""
        state = np.zeros(
            (_DIRECTIONS, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for rows in _input_rows(windows):
            gates = self.inputs.take(rows, axis=1)
            recurrent = state @ self.recurrent
            (update, reset, candidate), sigmoid_gates = gates, gates[:2]
            sigmoid_gates += recurrent[:2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += reset * recurrent[2]
            np.tanh(candidate, out=candidate)
            state = state + update * (candidate - state)
            yield state, update, reset, candidate, recurrent[2]

    def _votes(self, states: np.ndarray) -> np.ndarray:
        return self.outputs @ states.swapaxes(-1, -2)

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _sum_by_byte(self, windows: np.ndarray, d_inputs: np.ndarray) -> np.ndarray:
        _, rows, units = self.inputs.shape
        indices = (_input_rows(windows)[..., None] * units + np.arange(units)).ravel()
        sums = [
            np.bincount(indices, gate.ravel(), rows * units)
            for gate in d_inputs.swapaxes(0, 1)
        ]
        return np.reshape(sums, self.inputs.shape).astype(self.inputs.dtype)


def fit(network: ByteGru, batches: list[tuple], learning_rate: float = 0.03) -> ByteGru:
    """Train a copy of the network using Adam with gradient clipping and learning rate decay.

    Takes one step per batch, where each batch is a tuple of arguments to `ByteGru.gradients`.
    """
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    network = ByteGru(*(weights.copy() for weights in network))
    for step, batch in enumerate(batches, 1):
        _, grads = network.gradients(*batch)
        norm = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        step_size = learning_rate * min(1.0, 2 * (1 - (step - 1) / len(batches)))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _input_rows(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into `inputs`, with shape (time, direction, batch)."""
    forward_rows = windows.astype(np.intp)
    return np.stack([forward_rows, forward_rows[::-1] + _BYTES], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
