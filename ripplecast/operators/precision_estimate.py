"""Approximate average precision from a score histogram, with bounded error and without sorting the rows.

Row order within a bin is unknown, but the best- and worst-case orderings bound the bin's contribution,
and the estimate is their midpoint. Where scores are so dense that the bounds are too wide, bins are
split and recounted. A bin needs splitting only if its size is at least a fixed fraction of the rows
above it, so the number of such bins, and the histogram size, grows only logarithmically with the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.operators.lookup import broadcast_if_small
from ripplecast.session import checkpoint

BINS_PER_LOGIT = 512
# Sentinel for the infinite logits of scores 0 and 1; no other double has a logit close to it.
MAX_ABS_LOGIT = 750
SUB_BINS_PER_SPLIT = 256


def estimate_average_precision(
    outcomes: DataFrame, by: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Compute ``approx_ap`` per group, with an error of at most ``max(tolerance, 0.5 / n_positives)``."""
    logit = F.expr(
        f"coalesce(ln(score) - ln(1 - score), signum(score - 0.5) * {MAX_ABS_LOGIT})"
    )
    # A struct makes the join key null-safe, and still works when there are no grouping columns.
    group_key = F.struct(F.lit(0).alias("_all"), *by).alias("group")
    df = outcomes.select(
        group_key,
        F.floor(logit * BINS_PER_LOGIT).alias("cell"),
        "score",
        "n_rows",
        "n_positives",
    )
    bins = checkpoint(_with_precision_bounds(_build_histogram(df), tolerance))

    while (
        n_bytes := bins.filter("to_split")
        .selectExpr("sum(64 + length(string(group)))")
        .first()[0]
    ):
        ranges = broadcast_if_small(
            bins.filter("to_split").select("group", "cell", "low", "high"), n_bytes
        )
        in_range_df = checkpoint(
            df.join(ranges, ["group", "cell"]).filter("score BETWEEN low AND high")
        )
        sub_bins = _build_histogram(
            in_range_df,
            F.expr(
                f"struct(low, floor((score - low) / (high - low) * {SUB_BINS_PER_SPLIT}))"
            ),
        )
        bins = checkpoint(
            _with_precision_bounds(
                bins.filter("NOT to_split").select(sub_bins.columns).union(sub_bins),
                tolerance,
            )
        )
        df = in_range_df.drop("low", "high")

    estimates = bins.groupBy("group").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(p) AS n_positives"),
        F.expr("try_divide(sum(p * (best + worst) / 2), sum(p)) AS approx_ap"),
    )
    return estimates.select("group.*", "n_rows", "n_positives", "approx_ap").drop(
        "_all"
    )


def _build_histogram(df: DataFrame, *sub_bin_keys: Column) -> DataFrame:
    """Aggregate the row count ``n``, positive count ``p`` and score range by group, cell and any ``sub_bin_keys``."""
    return (
        df.groupBy("group", "cell", *sub_bin_keys)
        .agg(
            *map(
                F.expr,
                [
                    "sum(n_rows) AS n",
                    "sum(n_positives) AS p",
                    "min(score) AS low",
                    "max(score) AS high",
                ],
            )
        )
        .select("group", "cell", "n", "p", "low", "high")
    )


def _with_precision_bounds(bins: DataFrame, tolerance: float) -> DataFrame:
    """Add ``best`` and ``worst`` bounds on the mean precision of each bin's positives, and a ``to_split`` flag.

    At best, the positives tie above the bin's negatives. At worst, they rank below them with distinct scores.
    """
    window = Window.partitionBy("group").orderBy(F.desc("low"))
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = bins.withColumns(
        {
            "selected": F.sum("n").over(running_frame),
            "hits": F.sum("p").over(running_frame),
        }
    )
    is_exact = "low = high OR p = 0"
    end_precision = "hits / selected"
    bounds = cumulative.selectExpr(
        *bins.columns,
        f"if({is_exact}, {end_precision}, hits / (selected - n + p)) AS best",
        f"if({is_exact}, {end_precision}, ((hits - p + 1) / (selected - p + 1) + {end_precision}) / 2) AS worst",
    )
    max_error = F.expr("(best - worst) / 2")
    exceeds_tolerance = F.sum(F.col("p") * max_error).over(full_frame) > F.greatest(
        tolerance * F.sum("p").over(full_frame), F.lit(0.5)
    )
    return bounds.withColumn("to_split", exceeds_tolerance & (max_error > tolerance))
