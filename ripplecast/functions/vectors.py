"""Operations on fixed-length vectors stored in array columns.

Simple arithmetic is unrolled per dimension, because Spark generates code for such expressions but
interprets higher-order array functions. Matrix arithmetic uses ``map_vectors``, since unrolling it
would generate methods too large for the JVM to compile.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def vector_of(expressions: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")


def to_float32(vector_col: str) -> Column:
    """Cast a vector column to float32, the training precision, which halves cache and transfer size."""
    return F.col(vector_col).cast("array<float>").alias(vector_col)


def numbered_names(prefix: str, dim: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(dim)]


def vector_to_columns(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Expand the array column ``vector_col`` into one scalar column for each of ``names``, in order."""
    return [F.expr(f"get({vector_col}, {i}) AS {name}") for i, name in enumerate(names)]


def dot(left: str, right: str, dim: int) -> Column:
    return _balanced_sum([f"get({left}, {i}) * get({right}, {i})" for i in range(dim)])


def mean_squared_error(left: str, right: str, dim: int) -> Column:
    return (
        _balanced_sum(
            [f"pow(get({left}, {i}) - get({right}, {i}), 2)" for i in range(dim)]
        )
        / dim
    )


def _balanced_sum(terms: list[str]) -> Column:
    """Sum terms pairwise to keep the expression tree shallow for high-dimensional vectors."""
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return F.expr(terms[0])


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray], vectors: Column | str
) -> Column:
    """Apply a matrix-to-matrix function to a vector column, one Arrow batch at a time.

    Spark fuses nested calls, so chaining them costs only one round trip to the Python worker.
    """

    def mapped_vectors(batch: pa.Array) -> pa.Array:
        return to_vectors(function(to_matrix(batch)))

    return F.arrow_udf(mapped_vectors, "array<double>")(vectors)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View an Arrow column of equal-length vectors as a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )
