"""Ordinal and one-hot encoding for a categorical column."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.operators.lookup import lookup_join
from ripplecast.operators.running_totals import with_dense_ids
from ripplecast.session import checkpoint

_ENTRY_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Categories:
    """The distinct non-null values of a string column, stored as a ``(category)`` table."""

    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Categories":
        return cls(rows.select(F.col(column).alias("category")).dropna().distinct())

    def codes(self) -> DataFrame:
        """Return ``(category, code)`` rows, numbered from 0 in code point order."""
        return with_dense_ids(self.table, "category", "code")

    def encode(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the ``code`` and ``one_hot`` columns. Null or unseen values get a null code and an all-zero vector."""
        codes = checkpoint(
            self.codes().selectExpr(f"category AS {column}", "int(code) AS code")
        )
        n_codes, n_bytes = codes.selectExpr(
            "count(*)", f"sum(octet_length({column}) + {_ENTRY_OVERHEAD_BYTES})"
        ).first()
        one_hot = F.expr(
            f"transform(array_repeat(0, {n_codes}), (zero, position) -> int(position <=> code))"
        )
        return lookup_join(rows, codes, column, n_bytes or 0, "left").withColumn(
            "one_hot", one_hot
        )
