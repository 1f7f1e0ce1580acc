"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Both directions run in one loop, stacked on an axis
of length two. The GRU cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016).
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights with a zero output layer, so every window starts at logit 0."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "keys": scaled_normal(hidden_size, 2 * hidden_size),
        "context": scaled_normal(hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_directions(forward_seq: np.ndarray, backward_seq: np.ndarray) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)


def _recurrent_forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Compute both directions' hidden states at each step. Padding leaves the state unchanged."""
    hidden_size = weights["recurrent"].shape[-1]
    inputs = _stack_directions(inputs, inputs)
    step_mask = _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, mask.shape[1]), inputs.dtype)
    activations = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        update, reset = gates[:, :hidden_size] * step_mask[step], gates[:, hidden_size:]
        gated_hidden = reset * hidden_proj[:, :hidden_size]
        candidate = np.tanh(input_proj[:, :hidden_size] + gated_hidden)
        np.add(state, update * (candidate - state), out=states[step + 1])
        activations.append((update, reset, gated_hidden, candidate))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_states = _stack_directions(
            d_states[:, :hidden_size], d_states[:, hidden_size:]
        )
        d_input_proj = np.empty(
            (len(inputs), 2, 3 * hidden_size, mask.shape[1]), inputs.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step, (update, reset, gated_hidden, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * gated_hidden * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_candidate, d_update, d_reset], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_candidate * reset, d_update, d_reset], axis=1
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1), backward


def _attention_forward(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Compute each window's logit from the attention-weighted mean of its hidden states."""
    keys = np.tanh(weights["keys"] @ states)
    scores = np.where(mask, weights["context"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention * ((states - pooled) * d_pooled).sum(axis=1)
        d_keys = d_scores[:, None] * weights["context"][:, None] * (1 - keys**2)
        gradients = {
            "keys": (d_keys @ states.mT).sum(axis=0),
            "context": np.einsum("tb,tkb->k", d_scores, keys),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, attention[:, None] * d_pooled + weights["keys"].T @ d_keys

    return weights["output"] @ pooled + weights["output_bias"], backward


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return per-window logits and a backward function.

    ``mask`` has shape (steps, windows) and is false for padding. The backward function takes the
    loss gradient with respect to the logits and returns the weight and input gradients.
    """
    states, recurrent_backward = _recurrent_forward(weights, inputs, mask)
    logits, attention_backward = _attention_forward(weights, states, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        attention_gradients, d_states = attention_backward(d_logits)
        recurrent_gradients, d_inputs = recurrent_backward(d_states)
        return attention_gradients | recurrent_gradients, d_inputs

    return logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._steps = 0
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        """Perform one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                lr * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )
