"""The common component of a set of vectors: the first singular vector of their matrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.vectors import map_vectors, to_matrix

MODES = ("project", "remove")


class CommonComponent(NamedTuple):
    """The first singular vector, fitted without centring (unlike PCA). Its largest-magnitude entry is positive."""

    direction: list[float]
    singular_value: float
    energy_share: float

    @classmethod
    def fit(cls, df: DataFrame, column: str, dim: int) -> "CommonComponent":
        gram = _gram_matrix(df, column, dim)
        if not gram.any():
            return cls([0.0] * dim, 0.0, 0.0)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        direction = eigenvectors[:, -1]
        direction = direction * np.sign(direction[np.abs(direction).round(12).argmax()])
        return cls(
            direction.tolist(),
            float(np.sqrt(eigenvalues[-1])),
            float(eigenvalues[-1] / np.trace(gram)),
        )

    def part(self, vectors: Column | str, mode: str) -> Column:
        """Return each vector's projection onto the component (mode ``project``) or its residual (``remove``)."""
        direction = np.array(self.direction)

        def project(matrix: np.ndarray) -> np.ndarray:
            return np.outer((matrix * direction).sum(axis=1), direction)

        return map_vectors(
            {"project": project, "remove": lambda matrix: matrix - project(matrix)}[
                mode
            ],
            vectors,
        )


def _gram_matrix(df: DataFrame, column: str, dim: int) -> np.ndarray:
    """Compute X'X for each partition, then sum the partial results element-wise in Spark."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch.column(0))
            product += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partials = df.select(column).mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return gram.reshape(dim, dim)
