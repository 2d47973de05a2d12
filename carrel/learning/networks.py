"""Multilayer perceptron and LSTM networks, with forward and backward passes over a mini-batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Layers = list[np.ndarray]
# Maps the loss gradient with respect to the logits to the weight gradients of each layer.
BackwardFn = Callable[[np.ndarray], Layers]

RATES, CLASSES = "rates", "classes"


@dataclass(frozen=True)
class Network:
    """Base class holding layer sizes and the output type, `predicts`: RATES (Poisson loss) or CLASSES (cross-entropy).

    Weights are stored in a single flat vector for averaging in Spark and for checkpointing.
    """

    inputs: int
    hidden: int
    outputs: int
    predicts: str

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random hidden weights and a zero output layer, giving rates of 1 or uniform probabilities."""
        (num_rows, num_cols), rng = self._hidden_shape(), np.random.default_rng(seed)
        return np.r_[
            rng.normal(0, num_rows**-0.5, num_rows * num_cols),
            np.zeros((self.hidden + 1) * self.outputs),
        ]

    def predict(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Predict positive rates or class probabilities for each row of `features`."""
        return self._activate(self._forward(self._layers(weights), features)[0])

    def gradient(
        self, weights: np.ndarray, features: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean loss. For both losses, the logit gradient is prediction minus target.

        NaN targets are treated as missing and do not contribute to the gradient.
        """
        logits, backward = self._forward(self._layers(weights), features)
        errors = np.where(np.isnan(targets), 0, self._activate(logits) - targets)
        return np.concatenate(backward(errors / len(targets)), axis=None)

    def _activate(self, logits: np.ndarray) -> np.ndarray:
        if self.predicts == RATES:
            return np.exp(logits)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _layers(self, weights: np.ndarray) -> Layers:
        num_rows, num_cols = self._hidden_shape()
        w_hidden = weights[: num_rows * num_cols]
        w_output = weights[num_rows * num_cols :]
        return [
            w_hidden.reshape(num_rows, num_cols),
            w_output.reshape(self.hidden + 1, self.outputs),
        ]

    def _hidden_shape(self) -> tuple[int, int]:
        raise NotImplementedError

    def _forward(
        self, layers: Layers, features: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        raise NotImplementedError


class Perceptron(Network):
    """A feed-forward network with one hidden layer."""

    def _hidden_shape(self) -> tuple[int, int]:
        return self.inputs + 1, self.hidden

    def _forward(
        self, layers: Layers, features: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        w_hidden, w_output = layers
        inputs_with_bias = _with_bias(features)
        hidden_state = np.tanh(inputs_with_bias @ w_hidden)
        hidden_with_bias = _with_bias(hidden_state)

        def backward(grad_output: np.ndarray) -> Layers:
            grad_hidden = grad_output @ w_output[:-1].T * (1 - hidden_state**2)
            return [inputs_with_bias.T @ grad_hidden, hidden_with_bias.T @ grad_output]

        return hidden_with_bias @ w_output, backward


class Lstm(Network):
    """An LSTM (Hochreiter and Schmidhuber 1997) whose final hidden state feeds the output layer.

    Each feature row is the concatenation of `inputs` equal-length series.
    """

    def _hidden_shape(self) -> tuple[int, int]:
        return self.hidden + self.inputs + 1, 4 * self.hidden

    def _forward(
        self, layers: Layers, features: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        w_gates, w_output = layers
        hidden_size = self.hidden
        batch_size = len(features)
        seq_len = features.shape[1] // self.inputs
        inputs = np.ones((seq_len, batch_size, len(w_gates)))
        inputs[:, :, hidden_size:-1] = features.reshape(
            batch_size, self.inputs, seq_len
        ).transpose(2, 0, 1)
        hidden_state = cell_state = np.zeros((batch_size, hidden_size))
        cache = []
        for step_input in inputs:
            step_input[:, :hidden_size] = hidden_state
            # Make each gate contiguous in memory, since NumPy is much slower on strided column slices.
            gates = (
                (step_input @ w_gates)
                .reshape(batch_size, 4, hidden_size)
                .swapaxes(0, 1)
                .copy()
            )
            (forget_gate, input_gate, output_gate, candidate), sigmoid_gates = (
                gates,
                gates[:3],
            )
            # Bias the forget gate to start open so that early time steps can influence the output.
            forget_gate += 2
            # sigmoid(x) = 0.5 * tanh(x / 2) + 0.5, so one tanh call covers all three gates and the candidate state.
            sigmoid_gates *= 0.5
            np.tanh(gates, out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            prev_cell_state, cell_state = (
                cell_state,
                forget_gate * cell_state + input_gate * candidate,
            )
            cell_tanh = np.tanh(cell_state)
            hidden_state = output_gate * cell_tanh
            cache.append((step_input, gates, prev_cell_state, cell_tanh))

        def backward(grad_output: np.ndarray) -> Layers:
            grad_hidden = grad_output @ w_output[:-1].T
            grad_cell = 0.0
            grad_weights = np.zeros_like(w_gates)
            grad_per_gate = np.empty((4, batch_size, hidden_size))
            for step_input, gates, prev_cell_state, cell_tanh in reversed(cache):
                forget_gate, input_gate, output_gate, candidate = gates
                grad_cell = grad_cell + grad_hidden * output_gate * (1 - cell_tanh**2)
                np.multiply(grad_cell, prev_cell_state, out=grad_per_gate[0])
                np.multiply(grad_cell, candidate, out=grad_per_gate[1])
                np.multiply(grad_hidden, cell_tanh, out=grad_per_gate[2])
                np.multiply(
                    grad_cell * input_gate, 1 - candidate**2, out=grad_per_gate[3]
                )
                grad_per_gate[:3] *= gates[:3]
                grad_per_gate[:3] *= 1 - gates[:3]
                grad_gates = grad_per_gate.swapaxes(0, 1).reshape(batch_size, -1)
                grad_weights += step_input.T @ grad_gates
                grad_hidden = grad_gates @ w_gates[:hidden_size].T
                grad_cell = grad_cell * forget_gate
            return [grad_weights, _with_bias(hidden_state).T @ grad_output]

        return _with_bias(hidden_state) @ w_output, backward


def _with_bias(matrix: np.ndarray) -> np.ndarray:
    augmented = np.empty((len(matrix), matrix.shape[1] + 1))
    augmented[:, :-1], augmented[:, -1] = matrix, 1
    return augmented
