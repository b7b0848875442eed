"""A bidirectional LSTM in NumPy for binary sequence labeling.

Sequences are packed: sorted by length and interleaved by timestep, so a batch needs no padding
and one very long sequence costs only its own timesteps. Arrays of the recurrent layer have a
leading axis of size two, for the forward and backward directions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from instep.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class BiLstm:
    """A dense input layer, an LSTM in each direction, and a logistic output over all three."""

    weights: Weights

    @classmethod
    def untrained(
        cls, input_dim: int, width: int, hidden: int, seed: int = 0
    ) -> "BiLstm":
        rng = np.random.default_rng(seed)
        gate_bias = np.zeros((2, 1, 4 * hidden))
        gate_bias[..., hidden : 2 * hidden] = 1
        weights = {
            "embed": rng.normal(0, 0.05, (input_dim, width)),
            "embed_bias": np.full(width, 0.1),
            "input": rng.normal(0, width**-0.5, (2, width, 4 * hidden)),
            "recurrent": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "gate_bias": gate_bias,
            "output": rng.normal(0, 0.1, width + 2 * hidden),
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def probabilities(self, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability per timestep for sequences concatenated in the rows of `steps`."""
        return _ForwardPass(self.weights, steps, lengths).probabilities

    def gradients(
        self, steps: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradients of the mean logistic loss."""
        return _ForwardPass(self.weights, steps, lengths).backward(labels)

    def trained(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        updates: int,
        batch_size: int = 16,
        learning_rate: float = 0.02,
        weight_decay: float = 0.05,
    ) -> "BiLstm":
        """Train a copy on (steps, labels) pairs using AdamW with linear learning rate decay."""
        model = BiLstm({name: value.copy() for name, value in self.weights.items()})
        exp_avg, exp_avg_sq = (
            {n: np.zeros_like(w) for n, w in self.weights.items()} for _ in "12"
        )
        rng = np.random.default_rng(0)
        for update in range(1, updates + 1):
            steps, labels = zip(
                *(examples[i] for i in rng.integers(len(examples), size=batch_size))
            )
            lengths = np.array(list(map(len, labels)))
            gradients = model.gradients(
                np.concatenate(steps), lengths, np.concatenate(labels)
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**update)) + 1e-6
                delta = (
                    exp_avg[name] / (1 - 0.9**update) / denom
                    + weight_decay * model.weights[name]
                )
                model.weights[name] -= (
                    learning_rate * (1 - (update - 1) / updates) * delta
                )
        return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _ForwardPass:
    """A single forward pass that caches the activations needed for backpropagation."""

    def __init__(
        self, weights: Weights, steps: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._weights, self._steps = weights, steps
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        seq_idx = longest_first[concat_ranges(0, batch_sizes)]
        timestep = parent_indices(batch_sizes)
        offsets = lengths_to_offsets(lengths)
        self._rows = np.stack(
            [offsets[seq_idx] + timestep, offsets[seq_idx + 1] - 1 - timestep]
        )
        starts = lengths_to_offsets(batch_sizes).tolist()
        self._times = list(map(slice, starts, starts[1:]))

        self._embedded = np.maximum(steps @ weights["embed"] + weights["embed_bias"], 0)
        packed = self._recur(len(lengths))
        states = np.empty_like(packed)
        states[[[0], [1]], self._rows] = packed
        self._joined = np.concatenate([self._embedded, *states], axis=1)
        self.probabilities = _sigmoid(
            self._joined @ weights["output"] + weights["output_bias"]
        )

    def _recur(self, n_sequences: int) -> np.ndarray:
        recurrent = self._weights["recurrent"]
        hidden = recurrent.shape[1]
        gates = (
            self._embedded[self._rows] @ self._weights["input"]
            + self._weights["gate_bias"]
        )
        self._gates = input_gate, forget_gate, output_gate, candidate = np.split(
            gates, 4, axis=2
        )
        self._old_states, self._old_cells, self._squashed = np.empty(
            (3, *candidate.shape), gates.dtype
        )
        state = cell = np.zeros((2, n_sequences, hidden), gates.dtype)
        for step in self._times:
            state = self._old_states[:, step] = state[:, : step.stop - step.start]
            cell = self._old_cells[:, step] = cell[:, : step.stop - step.start]
            preactivation = gates[:, step] + state @ recurrent
            gates[:, step, : 3 * hidden] = _sigmoid(preactivation[..., : 3 * hidden])
            candidate[:, step] = np.tanh(preactivation[..., 3 * hidden :])
            cell = (
                forget_gate[:, step] * cell + input_gate[:, step] * candidate[:, step]
            )
            self._squashed[:, step] = np.tanh(cell)
            state = output_gate[:, step] * self._squashed[:, step]
        return output_gate * self._squashed

    def backward(self, labels: np.ndarray) -> Weights:
        weights = self._weights
        width = self._embedded.shape[1]
        d_logits = (self.probabilities - labels) / len(labels)
        d_joined = np.outer(d_logits, weights["output"])
        d_states = np.stack(np.split(d_joined[:, width:], 2, axis=1))[
            [[0], [1]], self._rows
        ]
        d_gates = self._recur_backward(d_states)

        d_embedded = d_joined[:, :width]
        for rows, d_inputs in zip(
            self._rows, d_gates @ weights["input"].mT, strict=True
        ):
            d_embedded[rows] += d_inputs
        d_embedded = d_embedded * (self._embedded > 0)
        return {
            "embed": self._steps.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": self._embedded[self._rows].mT @ d_gates,
            "recurrent": self._old_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ self._joined,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _recur_backward(self, d_states: np.ndarray) -> np.ndarray:
        input_gate, forget_gate, output_gate, candidate = self._gates
        local_grads = [
            candidate * input_gate * (1 - input_gate),
            self._old_cells * forget_gate * (1 - forget_gate),
            self._squashed * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_cells = np.zeros_like(d_states)
        cell_local_grad = output_gate * (1 - self._squashed**2)
        for t, step in reversed(list(enumerate(self._times))):
            d_cell = d_cells[:, step] + d_states[:, step] * cell_local_grad[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=2
            )
            if t:
                start = self._times[t - 1].start
                prev_step = slice(start, start + step.stop - step.start)
                d_states[:, prev_step] += (
                    d_gates[:, step] @ self._weights["recurrent"].mT
                )
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
        return d_gates
