"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, unit, window), so each operation is vectorized over both
directions and all windows in a batch. The gates follow Cho et al. (2014).
"""

import numpy as np

from funnelmart.llm.training import Weights, sigmoid


def init_weights(input_size: int, hidden_size: int, seed: int) -> Weights:
    """Randomly initialize the weights for ``hidden_size`` units per direction."""
    rng = np.random.default_rng(seed)

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": scaled_normal(2 * hidden_size),
        "output": scaled_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Flip the backward direction's time axis, converting between processing and text order."""
    return np.stack([values[:, 0], values[::-1, 1]], axis=1)


class ForwardPass:
    """Computes ``logits`` for a batch of windows from ``inputs`` shaped (step, feature, window)."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        seq_len = len(inputs)
        n_hidden = weights["recurrent"].shape[-1]
        n_windows = inputs.shape[-1]
        states = np.empty((seq_len, 2, n_hidden, n_windows), inputs.dtype)
        state = np.zeros_like(states[0])
        for step, step_input in enumerate(self._inputs):
            input_proj = weights["input"] @ step_input + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, n_hidden:] + hidden_proj[:, n_hidden:])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate_proj = hidden_proj[:, :n_hidden]
            candidate = np.tanh(input_proj[:, :n_hidden] + reset * candidate_proj)
            self._steps.append((state, update, reset, candidate_proj, candidate))
            state = state + update * (candidate - state)
            states[step, 0], states[-1 - step, 1] = state
        self._states = states.reshape(seq_len, 2 * n_hidden, n_windows)
        self._opinions = weights["output"] @ self._states
        attn_scores = weights["attention"] @ self._states
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._opinions).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the gradients for the weights and the inputs."""
        weights = self._weights
        grad_step_logits = self._attention * grad_logits
        grad_attn_scores = grad_step_logits * (self._opinions - self._pooled)
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_states = _reverse_backward_direction(
            grad_states.reshape(len(grad_states), 2, -1, len(grad_logits))
        )
        grad_state = 0
        grad_recurrent = 0
        grad_input_proj = []
        for grad_output, (prev_state, update, reset, candidate_proj, candidate) in zip(
            grad_states[::-1], reversed(self._steps)
        ):
            grad_state = grad_state + grad_output
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_candidate, grad_update, grad_reset], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_candidate * reset, grad_update, grad_reset], axis=1
            )
            grad_recurrent = grad_recurrent + grad_hidden_proj @ prev_state.mT
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_hidden_proj
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": grad_recurrent,
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("suw,sw->u", self._states, grad_attn_scores),
            "output": np.einsum("suw,sw->u", self._states, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, _reverse_backward_direction(
            weights["input"].mT @ grad_input_proj
        ).sum(axis=1)
