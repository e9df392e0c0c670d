"""Helpers for moving small tables, such as model parameters and histograms, into and out of Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARTIAL_RANKINGS = 1_024


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``. Coalesces first because one task merges every partition's top rows."""
    return df.coalesce(MAX_PARTIAL_RANKINGS).orderBy(*order_by).limit(n)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raises ValueError instead of truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
