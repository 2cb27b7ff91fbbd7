"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities per byte.

Text windows are processed in batches. ``symbols`` is an integer array of shape (time, window) that
holds byte values, right-padded with `PAD`. Both directions are computed in the same arrays, whose
axes are (gate, direction, window, unit); the gates are update, reset and candidate.

`PAD` contributes nothing to the gates, so the backward state stays zero until it reaches the
window's last byte.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1


class Weights(NamedTuple):
    """The model parameters, or their gradients."""

    inputs: np.ndarray  # (gate, direction * symbol, unit), including the gate biases
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)


def init_weights(units: int, num_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, biasing the update gates toward retaining the hidden state."""
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
    inputs[0] += np.linspace(-0.5, 1.5, units)
    inputs[:, PAD::_VOCAB_SIZE] = 0
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
    outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_classes, units))
    params = (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
    return Weights(*(param.astype(np.float32) for param in params))


def predict_probabilities(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return probabilities of shape (time, class, window), zero at `PAD`.

    If ``cache`` is given, the activations needed by `compute_gradients` are appended to it.
    """
    num_steps, batch_size = symbols.shape
    state = np.zeros((2, batch_size, weights.recurrent.shape[-1]), weights.bias.dtype)
    direction_logits = np.empty(
        (num_steps, 2, len(weights.bias), batch_size), state.dtype
    )
    for step, input_indices in enumerate(_get_input_indices(symbols)):
        gates = weights.inputs.take(input_indices, axis=1)
        hidden_proj = state @ weights.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= sigmoid_gates[0]
        next_state += candidate
        if cache is not None:
            cache.append((state, gates, hidden_proj[2], next_state))
        state = next_state
        np.matmul(weights.outputs, state.mT, out=direction_logits[step])

    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (symbols != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per window."""
    cache: list = []
    valid_mask = (symbols != PAD)[:, None]
    grad_logits = predict_probabilities(weights, symbols, cache)
    grad_logits -= valid_mask & (np.arange(len(weights.bias))[:, None] == labels)
    grad_logits /= valid_mask.sum()

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    grad_gates = np.empty((3, len(symbols), *cache[0][0].shape), grad_logits.dtype)
    grad_state = 0
    for step, (prev_state, (update, reset, candidate), hidden_proj, next_state) in [
        *enumerate(cache)
    ][::-1]:
        grad_step_logits = grad_logits[[step, -1 - step]]
        grads.outputs[:] += grad_step_logits @ next_state
        grad_state = grad_state + grad_step_logits.mT @ weights.outputs
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (prev_state - candidate) * 2 * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_gates[:, step] = grad_update, grad_reset, grad_candidate
        grad_hidden_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grads.recurrent[:] += prev_state.mT @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ weights.recurrent.mT
        ).sum(axis=0)

    units = grads.inputs.shape[-1]
    flat_indices = (
        _get_input_indices(symbols)[..., None] * units + np.arange(units)
    ).ravel()
    for grad_input, grad_gate in zip(grads.inputs, grad_gates):
        grad_input[:] = np.bincount(
            flat_indices, grad_gate.ravel(), grad_input.size
        ).reshape(grad_input.shape)
    grads.inputs[:, PAD::_VOCAB_SIZE] = 0
    return grads


def train(
    weights: Weights, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Apply one in-place Adam update for each learning rate and ``(symbols, labels)`` batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for param, grad, m, v in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _get_input_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the row indices into `Weights.inputs`, with shape (time, direction, window)."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
