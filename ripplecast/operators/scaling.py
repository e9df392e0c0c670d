"""Feature scalers that are fitted on one DataFrame and can be applied to any other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.functions.vectors import double_literal, vector_of
from ripplecast.operators.order_statistics import (
    OrderStatistics,
    compute_order_statistics,
)
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import run_concurrently

QUARTILES = (0.25, 0.5, 0.75)


class Quartiles(NamedTuple):
    """Count and quartiles of a column's non-null values. The quartiles are None if the count is zero."""

    n_values: int = 0
    q25: float | None = None
    median: float | None = None
    q75: float | None = None

    @property
    def scale(self) -> float:
        """The interquartile range, or 1 if it is zero or undefined."""
        return self.q75 - self.q25 if self.q75 != self.q25 else 1.0


@dataclass(frozen=True)
class RobustScaler:
    """Scales x to (x - median) / interquartile range, which is robust to outliers such as very large accounts."""

    quartiles: dict[str, Quartiles]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RobustScaler":
        """Fit exact, linearly interpolated quartiles in a few passes with bounded memory."""
        values_df = df.select(F.posexplode(vector_of(columns)).alias("series", "value"))
        stats = compute_order_statistics(values_df, _quartile_ranks)
        return cls(
            {
                name: _interpolate_quartiles(stats[i]) if i in stats else Quartiles()
                for i, name in enumerate(columns)
            }
        )

    @classmethod
    def fit_approximately(
        cls, df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
    ) -> "RobustScaler":
        """Fit approximate quartiles from mergeable sketches, each within ``rank_error`` * n of its exact rank."""
        counts, estimates = run_concurrently(
            df.sparkSession,
            lambda: df.selectExpr(*(f"count({name})" for name in columns)).first(),
            lambda: df.approxQuantile(list(columns), list(QUARTILES), rank_error / 2),
        )
        return cls(
            {
                name: Quartiles(n, *quartiles)
                for name, n, quartiles in zip(columns, counts, estimates)
            }
        )

    def scaled_sql(self, feature: str, column: str | None = None) -> str:
        """Return SQL that scales ``feature``, read from ``column`` if given. Yields null if fitted on no values."""
        stats = self.quartiles[feature]
        if not stats.n_values:
            return "double(NULL)"
        return f"({column or feature} - {double_literal(stats.median)}) / {double_literal(stats.scale)}"

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(self.scaled_sql(name)) for name in self.quartiles}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            [
                (name, i, *stats, stats.scale)
                for i, (name, stats) in enumerate(self.quartiles.items())
            ],
            "feature string, feature_index int, n_values bigint, q25 double, median double, q75 double, scale double",
        )

    def shift_from(self, other: "RobustScaler", df: DataFrame) -> DataFrame:
        """Return the mean and max absolute difference between the two scalers' outputs on ``df``, per feature."""

        def shift_summary_sql(name: str) -> str:
            shift_sql = f"abs({self.scaled_sql(name)} - {other.scaled_sql(name)})"
            return (
                f"struct('{name}', count({name}), avg({shift_sql}), max({shift_sql}))"
            )

        summary_df = df.selectExpr(
            f"array({', '.join(map(shift_summary_sql, self.quartiles))}) AS summaries"
        )
        return summary_df.selectExpr(
            "inline(summaries) AS (feature, n_values, mean_shift, max_shift)"
        )


def _quartile_ranks(n_values: int) -> list[int]:
    return [
        round_fn(q * (n_values - 1))
        for q in QUARTILES
        for round_fn in (math.floor, math.ceil)
    ]


def _interpolate_quartiles(stats: OrderStatistics) -> Quartiles:
    def quantile(q: float) -> float:
        rank = q * (stats.n_values - 1)
        lower = stats.at_rank[math.floor(rank)]
        upper = stats.at_rank[math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return Quartiles(stats.n_values, *map(quantile, QUARTILES))


class MinMaxScaler(NamedTuple):
    """Scales each dimension's fitted range to [0, 1] without clipping. A constant dimension maps to 0."""

    minima: list[float]
    maxima: list[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str, width: int) -> "MinMaxScaler":
        bounds = (
            vector_of(f"coalesce({agg}({column}[{i}]), 0)" for i in range(width))
            for agg in ("min", "max")
        )
        return cls(*df.select(*bounds).first())

    def scaled(self, column: str) -> Column:
        return vector_of(
            f"({column}[{i}] - {double_literal(low)}) / {double_literal(high - low or 1)}"
            for i, (low, high) in enumerate(zip(self.minima, self.maxima))
        )
