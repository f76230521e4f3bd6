"""The arithmetic of the network inside a task."""

import tracemalloc

import numpy as np

from aircast.ml import dense


def test_training_takes_plain_adam_steps_without_copies_of_the_parameters():
    sizes = (200, 300, 1)
    rows = np.random.default_rng(1).normal(size=(7, 201)).astype(np.float32)
    state = dense.init_training_state(sizes, 0)
    parameters, momentum, scale = state.copy()
    gradient = np.zeros_like(parameters)
    for step, batch in enumerate([rows[:4], rows[4:]], 1):
        layers = dense.get_layer_views(parameters, sizes)
        gradients = dense.get_layer_views(gradient, sizes)
        dense.backward(layers, gradients, batch[:, :-1], batch[:, -1])
        momentum += (1 - 0.9) * (gradient - momentum)
        scale += (1 - 0.999) * (gradient * gradient - scale)
        parameters -= (
            0.001
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
            * momentum
            / (np.sqrt(scale) + 1e-7)
        )

    tracemalloc.start()
    try:
        assert dense.train(state, 0, sizes, rows, 4) == 2
        assert tracemalloc.get_traced_memory()[1] < 3 * parameters.nbytes
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(state, [parameters, momentum, scale])
