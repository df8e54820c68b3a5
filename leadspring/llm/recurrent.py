"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so every operation is vectorised over a batch of windows.
The first axis of the GRU weights is the direction (forward or backward).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Weights(NamedTuple):
    """Network parameters. GRU weights are stacked in the order reset, update, candidate."""

    input: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return Weights(
        input=init_normal(2, 3 * hidden_size, input_size),
        recurrent=init_normal(2, 3 * hidden_size, hidden_size) / 2,
        bias=np.zeros((2, 3 * hidden_size, 1), np.float32),
        attention=init_normal(2 * hidden_size),
        output=init_normal(2 * hidden_size),
        offset=np.zeros(1, np.float32),
    )


class ForwardPass:
    """A forward pass that computes ``logits`` for a batch of windows.

    Set ``for_training`` to cache the gate activations required by ``gradients``.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ) -> None:
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        seq_len = len(inputs)
        hidden_size = weights.recurrent.shape[-1]
        batch_size = inputs.shape[-1]
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            input_proj = weights.input @ self._inputs[step] + weights.bias
            hidden_proj = weights.recurrent @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            if for_training:
                self._gates.append(
                    (state, reset, update, candidate, hidden_proj[:, -hidden_size:])
                )
            state = candidate + update * (state - candidate)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        attn_scores = weights.attention @ self._states
        self._focus = np.exp(attn_scores - attn_scores.max(0))
        self._focus /= self._focus.sum(0)
        self._votes = weights.output @ self._states
        self._pooled = (self._focus * self._votes).sum(0)
        self.logits = self._pooled + weights.offset

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        weights, states = self._weights, self._states
        grad_step_logits = self._focus * grad_logits
        grad_attn_scores = grad_step_logits * (self._votes - self._pooled)
        grad_states = (
            weights.output[:, None] * grad_step_logits[:, None]
            + weights.attention[:, None] * grad_attn_scores[:, None]
        )
        grad_forward, grad_backward = np.split(grad_states, 2, axis=1)
        grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_recurrent = np.zeros_like(weights.recurrent)
        input_proj_grads = []
        grad_state = 0
        for step in reversed(range(len(states))):
            prev_state, reset, update, candidate, hidden_proj = self._gates[step]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            input_proj_grads.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_recurrent += grad_hidden_proj @ prev_state.mT
            grad_state = grad_state * update + weights.recurrent.mT @ grad_hidden_proj

        grad_input_proj = np.stack(input_proj_grads[::-1])
        grad_inputs = weights.input.mT @ grad_input_proj
        grad_weights = Weights(
            input=(grad_input_proj @ self._inputs.mT).sum(0),
            recurrent=grad_recurrent,
            bias=grad_input_proj.sum((0, 3))[..., None],
            attention=np.einsum("sfw,sw->f", states, grad_attn_scores),
            output=np.einsum("sfw,sw->f", states, grad_step_logits),
            offset=grad_logits.sum(keepdims=True),
        )
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, self._moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weight -= rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
