"""Isotonic calibration (Zadrozny and Elkan, 2002): the best-fitting non-decreasing map from score to positive rate.

The pool adjacent violators algorithm merges neighbouring scores into blocks until their rates strictly increase. Merge
order does not matter, so each task pools its own range of sorted scores and only the remaining blocks are combined.
Block rates are distinct fractions, so n rows yield at most about n^(2/3) blocks, and typically about n^(1/3).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplecast.operators.lookup import broadcast_if_small
from ripplecast.session import checkpoint
from ripplecast.sources.versions import Version

BLOCKS_PER_TASK = 1_000_000
# Scores are equi-joined to segments by bin. Bins have equal width in log odds because rare events score near 0.
CELLS_PER_LOG_ODDS, SMALLEST_CELL = 32, 1e-9
SCORE_UPPER_SENTINEL = 2.0
_BYTES_PER_ROW = 96
_SEGMENT_FIELDS = "start double, end double, start_value double, end_value double"


@dataclass(frozen=True)
class IsotonicMaps:
    """One piecewise linear calibration map per ``by`` group, stored as ``segments`` covering scores in [0, 1]."""

    segments: DataFrame
    by: Sequence[str]

    @classmethod
    def fit(
        cls,
        outcomes: DataFrame,
        by: Sequence[str],
        blocks_per_task: int = BLOCKS_PER_TASK,
    ) -> "IsotonicMaps":
        """Fit to outcomes as defined in ``operators.metrics``. ``blocks_per_task`` does not affect the result.

        For a group of n rows, values are clipped to [0.5/n, 1 - 0.5/n]. Each map interpolates linearly between
        observed scores and is constant outside their range.
        """
        blocks = outcomes.groupBy(*by, "score").agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_positives"))
        )
        blocks = blocks.selectExpr(
            *by, "score AS low", "score AS high", "n_rows", "n_positives"
        )

        def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (
                _pool_adjacent_violators(
                    batch, batch.groupby(list(by), dropna=False).ngroup().to_numpy()
                )
                for batch in batches
            )

        def fit_group(group: pd.DataFrame) -> pd.DataFrame:
            pooled = _pool_adjacent_violators(
                group.sort_values("low"), np.zeros(len(group))
            )
            return _build_segments(pooled).assign(
                **{name: group[name].iloc[0] for name in by}
            )

        prev_n_blocks = np.inf
        while True:
            sorted_blocks = blocks.repartitionByRange(*by, "low").sortWithinPartitions(
                *by, "low"
            )
            blocks = checkpoint(
                sorted_blocks.mapInPandas(pool_batches, sorted_blocks.schema)
            )
            n_blocks = blocks.count()
            if n_blocks <= blocks_per_task or 2 * n_blocks > prev_n_blocks:
                break
            prev_n_blocks = n_blocks
        schema = StructType(
            blocks.select(*by).schema.fields
            + StructType.fromDDL(_SEGMENT_FIELDS).fields
        )
        return cls(checkpoint(blocks.groupBy(*by).applyInPandas(fit_group, schema)), by)

    def transform(
        self, df: DataFrame, score_col: str = "score", output_col: str = "calibrated"
    ) -> DataFrame:
        """Add calibrated scores as ``output_col``. ``df`` must contain the ``by`` columns.

        Scores outside [0, 1] or without a fitted map pass through unchanged.
        """
        group = F.struct(*self.by)
        score = F.col(score_col)
        bins = F.explode(
            F.sequence(_log_odds_bin(F.col("start")), _log_odds_bin(F.col("end")))
        )
        segment = F.struct("start", "end", "start_value", "end_value")
        index = self.segments.select(
            group.alias("_group"), bins.alias("_cell"), segment.alias("_segment")
        )

        start, end, y_start, y_end = (
            F.col(f"_segment.{name}")
            for name in ("start", "end", "start_value", "end_value")
        )
        join_cond = (
            (group == F.col("_group"))
            & (_log_odds_bin(score) == F.col("_cell"))
            & (start <= score)
            & (score < end)
        )
        joined = df.join(
            broadcast_if_small(index, index.count() * _BYTES_PER_ROW),
            join_cond & (score <= 1),
            "left",
        )
        calibrated = F.least(
            y_start + (y_end - y_start) * ((score - start) / (end - start)), y_end
        )
        return joined.withColumn(output_col, F.coalesce(calibrated, score)).drop(
            *index.columns
        )

    def save(self, version: Version) -> None:
        version.write("segments", self.segments)
        version.details["by"] = list(self.by)

    @classmethod
    def load(cls, version: Version) -> "IsotonicMaps":
        return cls(version.read("segments"), version.details["by"])


def _log_odds_bin(score: Column) -> Column:
    clipped = F.least(F.greatest(score, F.lit(SMALLEST_CELL)), F.lit(1 - SMALLEST_CELL))
    return F.floor(CELLS_PER_LOG_ODDS * F.log(clipped / (1 - clipped)))


def _pool_adjacent_violators(
    blocks: pd.DataFrame, group_ids: np.ndarray
) -> pd.DataFrame:
    """Merge adjacent sorted blocks until the positive rate strictly increases within each group."""
    first_indices = np.arange(len(blocks))
    counts = blocks[["n_rows", "n_positives"]].to_numpy()
    while True:
        is_boundary = (np.diff(counts[:, 1] / counts[:, 0]) > 0) | (
            np.diff(group_ids[first_indices]) != 0
        )
        if is_boundary.all():
            break
        starts = np.flatnonzero(np.insert(is_boundary, 0, True))
        first_indices = first_indices[starts]
        counts = np.add.reduceat(counts, starts)
    upper_bounds = np.maximum.reduceat(blocks["high"].to_numpy(), first_indices)
    return blocks.iloc[first_indices].assign(
        high=upper_bounds, n_rows=counts[:, 0], n_positives=counts[:, 1]
    )


def _build_segments(blocks: pd.DataFrame) -> pd.DataFrame:
    """Build a constant segment for each block and an interpolating segment between adjacent blocks."""
    epsilon = 0.5 / blocks["n_rows"].sum()
    values = (
        (blocks["n_positives"] / blocks["n_rows"])
        .clip(epsilon, 1 - epsilon)
        .to_numpy()
        .repeat(2)
    )
    knots = np.concatenate(
        [[0], blocks[["low", "high"]].to_numpy().ravel()[1:-1], [SCORE_UPPER_SENTINEL]]
    )
    segments = {
        "start": knots[:-1],
        "end": knots[1:],
        "start_value": values[:-1],
        "end_value": values[1:],
    }
    return pd.DataFrame(segments)[np.diff(knots) > 0]
