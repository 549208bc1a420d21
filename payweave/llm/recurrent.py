"""A byte-level bidirectional GRU that predicts a class for every position in a sequence.

Token arrays have shape (position, sequence). The three gates are, in order, the update gate, the
reset gate and the candidate state (Cho et al., 2014).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token. Its input weights stay zero, so it leaves a zero hidden state unchanged.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class GruNetwork(NamedTuple):
    """GRU weights. The first axis of each array is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


class _GruStep(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> GruNetwork:
    """Return a randomly initialized network with ``hidden_size`` units per direction."""
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    inputs[:, 0] -= 1
    inputs[:, :, PADDING] = 0
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
    return GruNetwork(
        *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
    )


def predict_position_probabilities(
    network: GruNetwork, tokens: np.ndarray
) -> np.ndarray:
    """Return probabilities with shape (position, class, sequence), set to zero at padding."""
    logits = np.zeros(
        (len(tokens), network.outputs.shape[1], tokens.shape[1]), np.float32
    )
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _forward_steps(network, direction, tokens[order])
        ):
            step_logits += network.outputs[direction] @ step.after.T
    return _softmax(logits) * (tokens != PADDING)[:, None]


def loss_and_gradient(
    network: GruNetwork, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, GruNetwork]:
    """Return the mean cross-entropy over non-padding positions and its gradient, using BPTT."""
    passes = [
        list(_forward_steps(network, n, tokens[order]))
        for n, order in enumerate(_DIRECTIONS)
    ]
    states = [
        np.stack([s.after for s in steps])[order]
        for steps, order in zip(passes, _DIRECTIONS)
    ]
    probabilities = _softmax(
        sum(w @ h.swapaxes(1, 2) for w, h in zip(network.outputs, states))
    )
    targets = np.arange(probabilities.shape[1])[:, None] == labels
    mask = (tokens != PADDING)[:, None]
    loss_weights = (mask / mask.sum()).astype(probabilities.dtype)
    loss = -(loss_weights * targets * np.log(probabilities + 1e-12)).sum()
    logit_grads = (loss_weights * (probabilities - targets)).swapaxes(1, 2)

    gradient = GruNetwork(*map(np.zeros_like, network))
    for direction, order in enumerate(_DIRECTIONS):
        gradient.outputs[direction] = (
            logit_grads.swapaxes(1, 2) @ states[direction]
        ).sum(axis=0)
        state_grads = (logit_grads @ network.outputs[direction])[order]
        gate_grads = _backprop_through_time(
            network.recurrent[direction],
            passes[direction],
            state_grads,
            gradient.recurrent[direction],
        )
        unique_tokens, inverse = np.unique(tokens[order].ravel(), return_inverse=True)
        one_hot = (np.arange(len(unique_tokens))[:, None] == inverse).astype(
            gate_grads.dtype
        )
        gradient.inputs[direction][:, unique_tokens] = one_hot @ gate_grads.reshape(
            3, len(inverse), -1
        )
    gradient.inputs[:, :, PADDING] = 0
    return float(loss), gradient


def train(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the network in place with Adam, taking one step per batch and learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (tokens, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        _, gradient = loss_and_gradient(network, tokens, labels)
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weights -= lr * m / (1 - 0.9**step) / scale


def _forward_steps(
    network: GruNetwork, direction: int, tokens: np.ndarray
) -> Iterator[_GruStep]:
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((tokens.shape[1], inputs.shape[2]), inputs.dtype)
    for step_tokens in tokens:
        gates = inputs.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent
        update, reset, candidate = gates
        sigmoids = gates[:2]
        sigmoids += hidden_proj[:2]
        sigmoids *= 0.5
        np.tanh(sigmoids, out=sigmoids)
        sigmoids *= 0.5
        sigmoids += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= update
        next_state += state
        yield _GruStep(state, gates, hidden_proj[2], next_state)
        state = next_state


def _backprop_through_time(
    recurrent: np.ndarray,
    steps: list[_GruStep],
    state_grads: np.ndarray,
    recurrent_grad: np.ndarray,
) -> np.ndarray:
    """Return the gate input gradients for every step, accumulating ``recurrent_grad`` in place."""
    gate_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    transposed = recurrent.swapaxes(1, 2).copy()
    carried_grad = 0
    for position in reversed(range(len(steps))):
        prev_state, (update, reset, candidate), hidden_proj, _ = steps[position]
        d_state = state_grads[position] + carried_grad
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        gate_grads[:, position] = d_hidden_proj = np.array(
            [d_update, d_reset, d_candidate]
        )
        d_hidden_proj[2] *= reset
        recurrent_grad += prev_state.T @ d_hidden_proj
        carried_grad = d_state * (1 - update) + (d_hidden_proj @ transposed).sum(axis=0)
    return gate_grads


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
