"""Engagement count and rate aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.schema import TARGETS


def engagement_count_exprs() -> list[Column]:
    """Return aggregate expressions for the log's row count ``n_rows`` and each target's positive count."""
    return [
        F.count("*").alias("n_rows"),
        *(F.count(target.timestamp).alias(f"n_{target.name}") for target in TARGETS),
    ]


def engagement_rate_exprs() -> list[Column]:
    """Return expressions for the four positive rates, using the columns from ``engagement_count_exprs``."""
    return [
        F.expr(f"n_{target.name} / n_rows AS {target.plain_name}_rate")
        for target in TARGETS
    ]


def compute_rate_breakdowns(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute rates overall and by each string column in one scan. ``breakdown`` names the grouping column."""
    breakdown = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns), F.lit("all")
    )
    return (
        log.groupingSets([[], *([name] for name in columns)], *columns)
        .agg(breakdown.alias("breakdown"), *engagement_count_exprs())
        .select(
            "breakdown",
            F.coalesce(*columns).alias("group_value"),
            "n_rows",
            *engagement_rate_exprs(),
        )
    )
