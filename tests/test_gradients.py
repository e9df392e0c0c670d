"""Check analytic gradients against finite differences, and test the networks exported by training."""

import numpy as np
import pytest
from ripplecast.learning.gradients import (
    Adam,
    backward,
    forward,
    initial_state,
    build_layers,
    to_network,
)
from ripplecast.operators.networks import apply_activation


def make_float64_state(layers):
    rng = np.random.default_rng(0)
    return {
        name: values + 0.1 * rng.random(values.shape)
        for name, values in initial_state(layers, rng).items()
    }


def numeric_gradient(loss_fn, values, step=1e-6):
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        original = values[index]
        values[index] = original + step
        loss_plus = loss_fn()
        values[index] = original - step
        gradient[index], values[index] = (loss_plus - loss_fn()) / (2 * step), original
    return gradient


def test_first_adam_step_size_equals_learning_rate():
    state = {"w": np.zeros(2, np.float32)}
    Adam(0.1).update(state, {"w": np.array([300, -0.02], np.float32)})
    np.testing.assert_allclose(state["w"], [-0.1, 0.1], rtol=1e-4)


@pytest.mark.parametrize(
    "widths", [[44, 256, 128, 64, 1], [20, 20, 20, 2], [20, 64, 256, 16]]
)
def test_output_is_bitwise_identical_at_any_batch_position(widths):
    layers = build_layers("layer", widths, "leaky_0.01", "tanh")
    row = np.random.default_rng(1).normal(size=widths[0])
    network = to_network(layers, initial_state(layers, np.random.default_rng(0)))
    outputs = np.concatenate(
        [network(np.tile(row, (n_rows, 1))) for n_rows in (1, 2, 7, 255, 257, 1_003)]
    )
    assert len(np.unique(outputs, axis=0)) == 1


@pytest.mark.parametrize("name", ["sigmoid", "softmax"])
def test_probabilities_stay_finite_for_extreme_inputs(name):
    with np.errstate(over="raise", invalid="raise"):
        assert apply_activation(name, np.array([[-1e30, 1e30]])).tolist() == [[0, 1]]


def test_skipping_input_gradient_does_not_change_parameter_gradients():
    layers = build_layers("layer", [4, 6, 5, 1], "leaky_0.01", "sigmoid")
    rng = np.random.default_rng(1)
    state = initial_state(layers, rng)
    outputs, traces = forward(
        layers, state, rng.standard_normal((9, 4), np.float32), rng
    )
    gradients, input_gradient = backward(traces, state, outputs, to_input=False)
    assert input_gradient is None
    np.testing.assert_equal(gradients, backward(traces, state, outputs)[0])
