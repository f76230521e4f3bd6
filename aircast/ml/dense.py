"""The arithmetic of a small dense network, for use inside tasks. All parameters live in one flat vector."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Adam's step size, decay rates and guard against division by zero (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
MOMENTUM_DECAY = 0.9
SCALE_DECAY = 0.999
EPSILON = 1e-7

_ZERO = np.zeros((), np.float32)

Layers = list[tuple[np.ndarray, np.ndarray]]


def init_training_state(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Three rows: Glorot-uniform parameters with zero biases, and Adam's two running averages."""
    state = np.zeros(
        (3, sum((rows + 1) * units for rows, units in pairwise(sizes))),
        dtype=np.float32,
    )
    random = np.random.default_rng(seed)
    for weights, _ in get_layer_views(state[0], sizes):
        limit = np.sqrt(6 / sum(weights.shape))
        weights[:] = random.uniform(-limit, limit, weights.shape)
    return state


def get_layer_views(vector: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Views of a flat vector as each layer's weights and biases."""
    layers, start = [], 0
    for rows, units in pairwise(sizes):
        block = vector[start : start + (rows + 1) * units].reshape(rows + 1, units)
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def forward(layers: Layers, x: np.ndarray) -> list[np.ndarray]:
    """The input, each rectified hidden layer, and last the linear output as a column."""
    values = [x]
    for number, (weights, biases) in enumerate(layers, 1):
        layer = np.dot(values[-1], weights)
        layer += biases
        values.append(
            np.maximum(layer, _ZERO, out=layer) if number < len(layers) else layer
        )
    return values


def backward(layers: Layers, gradients: Layers, x: np.ndarray, y: np.ndarray) -> None:
    """Write the gradient of the mean squared error on a batch into `gradients`."""
    *values, error = forward(layers, x)
    error -= y[:, None]
    error *= 2 / len(y)
    for index in reversed(range(len(layers))):
        np.dot(values[index].T, error, out=gradients[index][0])
        np.add.reduce(error, axis=0, out=gradients[index][1])
        if index:
            error = np.dot(error, layers[index][0].T)
            error *= values[index] > _ZERO


def train(
    state: np.ndarray,
    steps: int,
    sizes: Sequence[int],
    rows: np.ndarray,
    batch_size: int,
) -> int:
    """Take one Adam step per batch of `rows`, whose last column is the label. Returns the new count of steps."""
    parameters, momentum, scale = state
    averages = state[1:]
    changes = np.zeros_like(state[1:])
    gradient, square = changes
    layers = get_layer_views(parameters, sizes)
    gradients = get_layer_views(gradient, sizes)
    x = np.ascontiguousarray(rows[:, :-1])
    y = np.ascontiguousarray(rows[:, -1])
    constants = 1 - MOMENTUM_DECAY, 1 - SCALE_DECAY, EPSILON
    momentum_share, scale_share, epsilon = (
        np.array(constant, state.dtype) for constant in constants
    )
    # A step is so short that making an array costs about as much as filling it, so all work is done in `changes`.
    for start in range(0, len(rows), batch_size):
        backward(
            layers,
            gradients,
            x[start : start + batch_size],
            y[start : start + batch_size],
        )
        steps += 1
        np.multiply(gradient, gradient, out=square)
        changes -= averages
        gradient *= momentum_share
        square *= scale_share
        averages += changes
        rate = (
            LEARNING_RATE
            * (1 - SCALE_DECAY**steps) ** 0.5
            / (1 - MOMENTUM_DECAY**steps)
        )
        step = np.multiply(momentum, rate, out=gradient)
        root = np.sqrt(scale, out=square)
        root += epsilon
        step /= root
        parameters -= step
    return steps
