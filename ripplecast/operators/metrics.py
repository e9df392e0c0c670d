"""Evaluation metrics for predicted probabilities, overall or for any number of groups of any size.

Metrics are computed from *outcomes*: rows with the grouping columns ``by``, a ``score``, and the counts
``n_rows`` and ``n_positives`` of the observations that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.losses import (
    relative_cross_entropy,
    summed_log_loss,
    summed_smooth_l1,
)
from ripplecast.operators.running_totals import with_running_totals

LOSS_SUM_COLUMNS = ("n_rows", "n_positives", "score_sum", "log_loss_sum", "smooth_l1")


def as_outcomes(df: DataFrame) -> DataFrame:
    """Convert individual observations with a ``score`` and a 0/1 ``label`` to outcomes."""
    return df.selectExpr("*", "1L AS n_rows", "bigint(label) AS n_positives")


def _loss_sum_exprs() -> list[Column]:
    outcome = (F.col("score"), F.col("n_rows"), F.col("n_positives"))
    terms = (
        "n_rows",
        "n_positives",
        F.expr("score * n_rows"),
        summed_log_loss(*outcome),
        summed_smooth_l1(*outcome),
    )
    return [F.sum(term).alias(name) for name, term in zip(LOSS_SUM_COLUMNS, terms)]


def sum_losses(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``LOSS_SUM_COLUMNS`` per group. The sums are additive across batches, so a stream can update them."""
    return outcomes.groupBy(*by).agg(*_loss_sum_exprs())


def with_loss_metrics(loss_sums: DataFrame) -> DataFrame:
    """Add ``positive_rate``, ``mean_score``, ``log_loss`` and ``rce`` to the result of ``sum_losses``."""
    rate = F.expr("n_positives / n_rows")
    log_loss = F.expr("log_loss_sum / n_rows")
    return loss_sums.withColumns(
        {
            "positive_rate": rate,
            "mean_score": F.expr("score_sum / n_rows"),
            "log_loss": log_loss,
            "rce": relative_cross_entropy(log_loss, rate),
        }
    )


def evaluate(
    outcomes: DataFrame, by: Sequence[str] = (), tie_decimals: int | None = None
) -> DataFrame:
    """Compute the loss metrics and exact average precision ``ap``, which is null for groups without positives.

    Tied scores form one step of the precision-recall curve, with no interpolation. If ``tie_decimals`` is set,
    scores are rounded to that many decimals for ranking; the losses still use the unrounded scores.
    """
    threshold = (
        F.col("score") if tie_decimals is None else F.round("score", tie_decimals)
    )
    steps = _with_cumulative_counts(
        sum_losses(outcomes.withColumn("threshold", threshold), [*by, "threshold"]), by
    )
    ap = F.expr(
        "try_divide(sum(n_positives * (n_hits / n_selected)), sum(n_positives)) AS ap"
    )
    return with_loss_metrics(
        steps.groupBy(*by).agg(
            *(F.sum(name).alias(name) for name in LOSS_SUM_COLUMNS), ap
        )
    )


def precision_and_recall(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the precision-recall curve: ``precision_at`` and ``recall_at`` for each distinct score ``threshold``."""
    steps = outcomes.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positives").alias("n_positives")
    )
    return _with_cumulative_counts(steps, by).selectExpr(
        *by,
        "threshold",
        "n_selected",
        "n_hits",
        "n_hits / n_selected AS precision_at",
        "try_divide(n_hits, total_n_positives) AS recall_at",
    )


def calibration_curve(
    outcomes: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return ``mean_score`` and ``positive_rate`` for equal-width score bins, numbered from 0."""
    binned = outcomes.withColumn(
        "score_band", F.expr(f"int(least(floor(score * {n_bins}), {n_bins - 1}))")
    )
    metrics = with_loss_metrics(sum_losses(binned, [*by, "score_band"]))
    return metrics.select(
        *by, "score_band", "n_rows", "n_positives", "mean_score", "positive_rate"
    )


def _with_cumulative_counts(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the counts of rows (``n_selected``) and positives (``n_hits``) scoring at or above each ``threshold``."""
    cumulative = with_running_totals(
        steps, by, F.desc("threshold"), ["n_rows", "n_positives"]
    )
    return cumulative.withColumnsRenamed(
        {"running_n_rows": "n_selected", "running_n_positives": "n_hits"}
    )
