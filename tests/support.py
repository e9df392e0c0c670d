"""Shared test helpers: log builders, DuckDB views, and NumPy reference implementations of the metrics."""

from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.queries.tables import LOG_SCHEMA, SCHEMAS
from ripplecast.schema import LOG_FIELDS

# Default values for a synthetic log row.
DEFAULT_ROW = dict.fromkeys(LOG_FIELDS) | {
    "text_tokens": "101\t7\t7\t102",
    "tweet_id": "T1",
    "tweet_type": "TopLevel",
    "language_id": "en",
    "tweet_ts": 1_612_137_600,
    "author_id": "U1",
    "author_followers": 100,
    "author_following": 10,
    "author_verified": True,
    "author_created": 1_300_000_000,
    "reader_id": "U2",
    "reader_followers": 5,
    "reader_following": 50,
    "reader_verified": False,
    "reader_created": 1_400_000_000,
    "author_follows_reader": False,
}


def make_log(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a log DataFrame with one row per dictionary of overrides to ``DEFAULT_ROW``."""
    rows = [
        {"row_id": i} | DEFAULT_ROW | overrides
        for i, overrides in enumerate(row_overrides)
    ]
    return create_small_dataframe(spark, [row.values() for row in rows], LOG_SCHEMA)


def make_text_log(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_log(spark, *({"text_tokens": text} for text in texts))


def make_line(**overrides: object) -> str:
    """Serialize ``DEFAULT_ROW`` with the given overrides as a log file line."""

    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    return "\x01".join(map(format_field, (DEFAULT_ROW | overrides).values()))


def make_vectors(spark: SparkSession, **vectors: Sequence[float]) -> WordVectors:
    rows = [
        (token, i, list(map(float, vector)), 0.0)
        for i, (token, vector) in enumerate(vectors.items())
    ]
    return WordVectors.of(create_small_dataframe(spark, rows, SCHEMAS["word_vectors"]))


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert left.equals(right), name


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def reference_rce(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)

    def log_loss(probabilities: np.ndarray) -> float:
        clipped = np.clip(probabilities, 1e-15, 1 - 1e-15)
        return -np.log(np.where(labels == 1, clipped, 1 - clipped)).mean()

    return 100 * (1 - log_loss(np.asarray(scores)) / log_loss(labels.mean()))


def lift(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return average precision divided by the random baseline (the positive rate)."""
    return reference_average_precision(labels, scores) / np.mean(labels)
