"""Mini-batch training within a task: forward and backward passes through dense layers, and Adam updates.

A model's entire training state is a flat dictionary of float32 arrays: weights, normalisation
statistics and optimiser moments. This allows states from different shards to be averaged key by key.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ripplecast.operators.networks import (
    LEAKY_PREFIX,
    NORM_COLUMNS,
    NORM_EPSILON,
    Layer,
    Network,
    apply_activation,
)

State = dict[str, np.ndarray]

BATCH_NORM_MOMENTUM = 0.1
ADAM_EPSILON = 1e-8


class Dense(NamedTuple):
    """A dense layer: linear transform, optional batch normalisation, activation and dropout.

    ``tied_to`` names the layer whose transposed weight matrix this layer shares. If ``linear`` is False,
    the linear transform is skipped, giving a normalisation-only layer.
    """

    name: str
    inputs: int
    outputs: int
    activation: str
    normalised: bool = False
    dropout: float = 0.0
    tied_to: str | None = None
    linear: bool = True

    def weights(self, state: State) -> np.ndarray:
        return (
            state[f"{self.tied_to}.weights"].T
            if self.tied_to
            else state[f"{self.name}.weights"]
        )


class LayerCache(NamedTuple):
    """A layer's forward-pass values, cached for backpropagation. ``kept`` is the scaled dropout mask."""

    layer: Dense
    inputs: np.ndarray
    standardised: np.ndarray | None
    deviation: np.ndarray | None
    activated: np.ndarray
    kept: np.ndarray | None


def build_layers(
    prefix: str,
    widths: Sequence[int],
    hidden_activation: str,
    output_activation: str,
    normalised: bool = True,
    dropout: float = 0.0,
) -> list[Dense]:
    """Build hidden layers with shared settings, followed by an output layer without normalisation or dropout."""
    layers = [
        Dense(f"{prefix}{i}", *shape, hidden_activation, normalised, dropout)
        for i, shape in enumerate(pairwise(widths), 1)
    ]
    return [
        *layers[:-1],
        layers[-1]._replace(
            activation=output_activation, normalised=False, dropout=0.0
        ),
    ]


def initial_state(layers: Sequence[Dense], rng: np.random.Generator) -> State:
    state = {}
    for layer in layers:
        if layer.linear:
            state[f"{layer.name}.bias"] = np.zeros(layer.outputs)
        if layer.linear and not layer.tied_to:
            state[f"{layer.name}.weights"] = rng.uniform(
                -1, 1, (layer.outputs, layer.inputs)
            ) / np.sqrt(layer.inputs)
        if layer.normalised:
            for column, value in zip(NORM_COLUMNS, (0, 1, 1, 0)):
                state[f"{layer.name}.{column}"] = np.full(layer.outputs, value)
    return {name: values.astype(np.float32) for name, values in state.items()}


def forward(
    layers: Sequence[Dense], state: State, values: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, list[LayerCache]]:
    """Run a training-mode forward pass with dropout and batch normalisation, updating the running statistics."""
    caches = []
    for layer in layers:
        inputs = values
        standardised = None
        std = None
        dropout_mask = None
        if layer.linear:
            values = values @ layer.weights(state).T
            values += state[f"{layer.name}.bias"]
        if layer.normalised:
            running_mean, running_variance, scale, shift = (
                state[f"{layer.name}.{c}"] for c in NORM_COLUMNS
            )
            mean = values.mean(axis=0)
            standardised = np.subtract(
                values, mean, out=values if layer.linear else None
            )
            variance = np.einsum("ij,ij->j", standardised, standardised) / len(values)
            momentum = max(
                BATCH_NORM_MOMENTUM,
                1 / _increment_counter(state, f"{layer.name}.batches"),
            )
            running_mean += momentum * (mean - running_mean)
            running_variance += momentum * (variance - running_variance)
            std = np.sqrt(variance + NORM_EPSILON)
            standardised *= 1 / std
            values = standardised * scale
            values += shift
        values = activated = apply_activation(layer.activation, values)
        if layer.dropout:
            dropout_mask = (
                rng.random(values.shape, np.float32) >= layer.dropout
            ) * np.float32(1 / (1 - layer.dropout))
            values = values * dropout_mask
        caches.append(
            LayerCache(layer, inputs, standardised, std, activated, dropout_mask)
        )
    return values, caches


def backward(
    caches: Sequence[LayerCache],
    state: State,
    grad: np.ndarray,
    from_logits: bool = False,
    to_input: bool = True,
    to_weights: bool = True,
) -> tuple[State, np.ndarray | None]:
    """Backpropagate the output gradient ``grad`` and return the parameter and input gradients.

    If ``from_logits`` is True, ``grad`` is with respect to the final pre-activation values, as with cross entropy.
    If ``to_input`` is False, the input gradient is None, saving one matrix multiplication.
    If ``to_weights`` is False, linear weight and bias gradients are omitted, saving one multiplication per layer.
    """
    gradients: State = {}
    for depth, (layer, inputs, standardised, std, activated, dropout_mask) in enumerate(
        reversed(caches)
    ):
        if dropout_mask is not None:
            grad = grad * dropout_mask
        if depth or not from_logits:
            grad = _backprop_activation(layer.activation, activated, grad)
        if layer.normalised:
            scale_grad = gradients[f"{layer.name}.norm_scale"] = np.einsum(
                "ij,ij->j", grad, standardised
            )
            shift_grad = gradients[f"{layer.name}.norm_shift"] = grad.sum(axis=0)
            projection = standardised * (scale_grad / len(grad))
            grad = np.subtract(grad, projection, out=projection)
            grad -= shift_grad / len(grad)
            grad *= state[f"{layer.name}.norm_scale"] / std
        if layer.linear and to_weights:
            gradients[f"{layer.name}.bias"] = grad.sum(axis=0)
            weight_key = f"{layer.tied_to or layer.name}.weights"
            weight_grad = grad.T @ inputs
            weight_grad = weight_grad.T if layer.tied_to else weight_grad
            gradients[weight_key] = (
                gradients[weight_key] + weight_grad
                if weight_key in gradients
                else weight_grad
            )
        if layer.linear and (to_input or depth + 1 < len(caches)):
            # Use np.dot: for a single-unit layer, ``@`` falls back to a plain loop that is several times slower.
            grad = np.dot(grad, layer.weights(state))
    return gradients, grad if to_input else None


def _backprop_activation(
    activation: str, activated: np.ndarray, grad: np.ndarray
) -> np.ndarray:
    if not activation.startswith(LEAKY_PREFIX):
        return grad * _activation_derivative(activation, activated)
    derivative = (activated > 0).astype(grad.dtype)
    derivative.clip(float(activation.removeprefix(LEAKY_PREFIX)), 1, out=derivative)
    return np.multiply(grad, derivative, out=derivative)


def _activation_derivative(activation: str, activated: np.ndarray) -> np.ndarray | int:
    if activation == "none":
        return 1
    if activation == "relu":
        return activated > 0
    if activation == "tanh":
        return 1 - activated**2
    if activation == "sigmoid":
        return activated * (1 - activated)
    raise ValueError(
        f"A layer with activation {activation!r} can only be trained from its logits"
    )


def _increment_counter(state: State, key: str) -> float:
    state[key] = state.get(key, np.zeros(1)) + 1
    return state[key].item()


class Adam(NamedTuple):
    """Adam optimiser. Moments are stored in the state; ``name`` distinguishes optimisers that share a state."""

    learning_rate: float
    momentum: float = 0.9
    smoothing: float = 0.999
    name: str = "adam"

    def update(self, state: State, gradients: State) -> None:
        steps = _increment_counter(state, f"{self.name}.steps")
        bias_correction = (1 - self.smoothing**steps) ** 0.5 / (
            1 - self.momentum**steps
        )
        for param_name, grad in gradients.items():
            if f"{param_name}.moments" not in state:
                state[f"{param_name}.moments"] = np.zeros((2, *grad.shape), np.float32)
            first_moment, second_moment = state[f"{param_name}.moments"]
            delta = grad - first_moment
            buffer = np.square(grad)
            delta *= 1 - self.momentum
            first_moment += delta
            buffer -= second_moment
            buffer *= 1 - self.smoothing
            second_moment += buffer
            np.sqrt(second_moment, out=buffer)
            buffer += ADAM_EPSILON
            np.multiply(first_moment, self.learning_rate * bias_correction, out=delta)
            delta /= buffer
            state[param_name] -= delta


def to_network(layers: Sequence[Dense], state: State) -> Network:
    def export_layer(layer: Dense) -> Layer:
        weights = layer.weights(state) if layer.linear else np.eye(layer.outputs)
        bias = state.get(f"{layer.name}.bias", np.zeros(layer.outputs))
        norm = [
            state.get(f"{layer.name}.{column}", np.full(layer.outputs, np.nan))
            for column in NORM_COLUMNS
        ]
        return Layer(
            *(
                np.array(values, np.float64, order="C")
                for values in (weights, bias, norm)
            ),
            layer.activation,
        )

    return Network(tuple(map(export_layer, layers)))


def from_network(layers: Sequence[Dense], network: Network) -> State:
    """Build a training state from a saved network so that training can resume."""
    state = {}
    for layer, saved_layer in zip(layers, network.layers, strict=True):
        if layer.linear:
            state[f"{layer.name}.bias"] = saved_layer.bias
        if layer.linear and not layer.tied_to:
            state[f"{layer.name}.weights"] = saved_layer.weights
        if layer.normalised:
            state |= {
                f"{layer.name}.{column}": values
                for column, values in zip(NORM_COLUMNS, saved_layer.norm)
            }
    return {name: values.astype(np.float32) for name, values in state.items()}
