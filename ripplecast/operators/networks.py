"""Storage of trained feed-forward networks as tables, and inference on vector columns.

A network table has one row per unit: ``network``, ``layer`` (from 1), ``unit`` (from 0), ``weights``,
``bias``, the four batch normalisation ``NORM_COLUMNS``, and the layer's ``activation``. Normalisation is
skipped for a unit if any of those four columns is null.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.vectors import map_vectors, to_matrix, to_vectors
from ripplecast.operators.held import Held
from ripplecast.operators.small_tables import collect_bounded
from ripplecast.sources.versions import MissingStateError, Version

NORM_COLUMNS = ("norm_mean", "norm_var", "norm_scale", "norm_shift")
NORM_EPSILON = 1e-5
# Networks are sent to every task, which does not scale to models much larger than this.
MAX_UNITS = 2**14
# Rows per matrix multiplication; small enough for intermediate values to stay in the CPU cache.
MATMUL_BATCH_ROWS = 256
LEAKY_PREFIX = "leaky_"
_HYPERBOLIC_ACTIVATIONS = {"tanh": np.tanh, "sinh": np.sinh, "asinh": np.arcsinh}
_UNIT_SCHEMA = (
    "network string, layer int, unit int, weights array<double>, bias double, norm_mean double,"
    " norm_var double, norm_scale double, norm_shift double, activation string"
)


def apply_activation(name: str, values: np.ndarray) -> np.ndarray:
    if name == "none":
        return values
    if name == "relu":
        return np.maximum(values, 0)
    if name.startswith(LEAKY_PREFIX):
        scaled = values * float(name.removeprefix(LEAKY_PREFIX))
        return np.maximum(values, scaled, out=scaled)
    if name in _HYPERBOLIC_ACTIVATIONS:
        return _HYPERBOLIC_ACTIVATIONS[name](values)
    if name == "sigmoid":
        exp_neg_abs = np.exp(-np.abs(values))
        return np.where(values < 0, exp_neg_abs, 1) / (1 + exp_neg_abs)
    if name == "softmax":
        exp_values = np.exp(values - values.max(axis=1, keepdims=True))
        return exp_values / exp_values.sum(axis=1, keepdims=True)
    raise ValueError(f"Unknown activation {name!r}")


@dataclass(frozen=True)
class Layer:
    """A dense layer. ``weights`` has a row per unit; ``norm`` has a row per ``NORM_COLUMNS`` entry, NaN if absent."""

    weights: np.ndarray
    bias: np.ndarray
    norm: np.ndarray
    activation: str

    @classmethod
    def elementwise(
        cls, scales: np.ndarray, offsets: np.ndarray | float, activation: str = "none"
    ) -> "Layer":
        """Build a diagonal layer that scales and shifts each input independently."""
        no_norm = np.full((len(NORM_COLUMNS), len(scales)), np.nan)
        return cls(
            np.diag(scales), offsets + np.zeros(len(scales)), no_norm, activation
        )

    def as_affine(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix and bias with batch normalisation folded in."""
        mean, variance, scale, shift = self.norm
        skip_norm = np.isnan(self.norm).any(axis=0)
        gain = np.where(skip_norm, 1, scale / np.sqrt(variance + NORM_EPSILON))
        return self.weights.T * gain, np.where(
            skip_norm, self.bias, (self.bias - mean) * gain + shift
        )


@dataclass(frozen=True)
class Network:
    """A network in inference mode. It uses stored normalisation statistics and no dropout, so rows are independent."""

    layers: tuple[Layer, ...]

    @property
    def widths(self) -> list[int]:
        return [
            self.layers[0].weights.shape[1],
            *(len(layer.bias) for layer in self.layers),
        ]

    @property
    def fingerprint(self) -> str:
        params = [param.ravel() for layer in self.layers for param in layer.as_affine()]
        return hashlib.sha256(np.concatenate(params)).hexdigest()

    def without_output_layer(self) -> "Network":
        return Network(self.layers[:-1])

    def then(self, next_network: "Network") -> "Network":
        return Network(self.layers + next_network.layers)

    def __call__(
        self, inputs: np.ndarray, hidden_dtype: type = np.float64
    ) -> np.ndarray:
        """Run a forward pass in fixed-size batches, so identical rows get identical outputs at any position.

        Layers between the first and last use ``hidden_dtype``. The first must handle inputs of any magnitude.
        """
        steps = [(*layer.as_affine(), layer.activation) for layer in self.layers]
        steps[1:-1] = [
            (w.astype(hidden_dtype), b.astype(hidden_dtype), name)
            for w, b, name in steps[1:-1]
        ]
        padded = np.pad(inputs, ((0, -len(inputs) % MATMUL_BATCH_ROWS), (0, 0)))
        outputs = np.empty((len(padded), self.widths[-1]))
        for start in range(0, len(padded), MATMUL_BATCH_ROWS):
            values = padded[start : start + MATMUL_BATCH_ROWS]
            for weights, bias, activation in steps:
                values = values.astype(weights.dtype, copy=False) @ weights
                values += bias
                values = apply_activation(activation, values)
            outputs[start : start + MATMUL_BATCH_ROWS] = values
        return outputs[: len(inputs)]

    def apply(self, vectors: Column | str) -> Column:
        """Apply the network to each vector in an array column."""
        return map_vectors(self, vectors)

    def save(self, version: Version, name: str) -> None:
        version.write_small(name, _network_to_table(self, name))

    @classmethod
    def load(cls, version: Version, name: str) -> "Network":
        return _build_network(version.read_small(name), name)


def save_held(network: Held[Network], version: Version, name: str) -> None:
    """Save a network directly from the executors, in the same format as ``Network.save``."""
    version.write_small_rows(
        name,
        network.map(lambda model: _network_to_table(model, name)).rows(_UNIT_SCHEMA),
    )


def predict_probabilities(networks: Sequence[Network], vectors: Column | str) -> Column:
    """Return an array column of engagement probabilities, taken from each network's last output."""
    return map_vectors(
        lambda inputs: np.column_stack(
            [network(inputs)[:, -1] for network in networks]
        ),
        vectors,
    )


def read_networks(table: DataFrame, names: Sequence[str]) -> list[Network]:
    """Load the named networks from a network table. Raises ``MissingStateError`` if any is missing."""
    units = collect_bounded(
        table.where(F.col("network").isin(*names)),
        MAX_UNITS * len(names),
        "network units",
    )
    return [_build_network(units, name) for name in names]


def _build_network(units: pa.Table, name: str) -> Network:
    units = units.filter(pc.equal(units["network"], name))
    if not units.num_rows:
        raise MissingStateError(f"No network named {name} is stored")
    layers = []
    for layer_id in np.unique(units["layer"].to_numpy()):
        rows = units.filter(pc.equal(units["layer"], layer_id)).sort_by("unit")
        norm = np.stack([rows[column].to_numpy() for column in NORM_COLUMNS])
        layers.append(
            Layer(
                to_matrix(rows["weights"]),
                rows["bias"].to_numpy(),
                norm,
                rows["activation"][0].as_py(),
            )
        )
    return Network(tuple(layers))


def _network_to_table(network: Network, name: str) -> pa.Table:
    return pa.concat_tables(
        _layer_to_table(name, *entry) for entry in enumerate(network.layers, 1)
    )


def _layer_to_table(name: str, layer_id: int, layer: Layer) -> pa.Table:
    n_units = len(layer.bias)
    return pa.table(
        {
            "network": [name] * n_units,
            "layer": np.full(n_units, layer_id, np.int32),
            "unit": np.arange(n_units, dtype=np.int32),
            "weights": to_vectors(layer.weights),
            "bias": layer.bias,
            **{
                column: pa.array(values, from_pandas=True)
                for column, values in zip(NORM_COLUMNS, layer.norm)
            },
            "activation": [layer.activation] * n_units,
        }
    )
